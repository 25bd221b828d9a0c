"""DataFrame-in, DataFrame-out operators of the survey reports."""
