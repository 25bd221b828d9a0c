"""Jobs over the tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servq.llm import exact_copies, license_notices, line_copies, mixing, ngram_model, packing, personal_data, pieces
from servq.llm import quality, ranked_search, similar_sets, token_counts as counting, word_variants


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents, taken as a stored half and a newly arrived half."""
    return exact_copies.find_copies(documents(spark, folder), second_half())


def second_half():
    """Deals documents out to two arrivals of about the same size; every row is in one of them."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return quality.judge(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that large sources weigh less and small ones more."""
    rows = documents(spark, folder)
    return mixing.replicate(rows, mixing.tempered_rates(rows))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a digest of the spans found by fixed patterns."""
    found = personal_data.find_personal_data(documents(spark, folder))
    return found.select(
        "doc_id",
        *[f"n_{kind}" for kind in personal_data.KINDS],
        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
        "n_added",
    )


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names on the driver and all executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return pieces.encode_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and which exceed a context of 1024 tokens."""
    counted = counting.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return similar_sets.find_similar(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model learned from four fifths of them."""
    return ngram_model.score_documents(documents(spark, folder))


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every document, short ones too, with the earliest one like it."""
    return line_copies.find_repeated_lines(documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item, to find where benchmark passages may have leaked."""
    return ranked_search.rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The longer words of all documents with the common form of each."""
    return word_variants.group_variants(documents(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or whose notice it repeats."""
    return license_notices.scan_licenses(documents(spark, folder))
