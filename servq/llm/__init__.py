"""Training-data operators: cleaning, de-duplication, mixing, scoring and tokenised output of documents."""
