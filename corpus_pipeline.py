"""A corpus from raw documents: clean, without copies, mixed to target weights and tokenised."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servq.llm import exact_copies, mixing, pieces, quality, similar_sets
from servq.llm.queries import second_half, tokenizer_file
from servq.llm.store import stored
from servq.session import broadcast_if_small


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return without(docs, lambda rows: quality.judge(rows).where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs, second_half())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; documents without text stay.

    It is the one with the smallest id, where a null or repeated id counts as a hash of its row.
    """
    return without(docs, lambda rows: similar_sets.find_similar(rows).where("component_id != doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their source's target weight, in random order."""
    return mixing.replicate(docs, mixing.tempered_rates(docs)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document of the mixture."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("piece ids", encode_pieces),
]


def with_own_ids(docs: DataFrame) -> DataFrame:
    """The documents with `_own`: their id, or a hash of the row where the id is null or stands on several rows."""
    count = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    shared = stored(count.select(F.col("doc_id").alias("_shared"), F.lit(True).alias("_several")), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("_own", F.col("doc_id"))
    marked = docs.join(broadcast_if_small(shared), docs["doc_id"].eqNullSafe(shared["_shared"]), "left")
    own = F.when(F.col("_several"), F.xxhash64("doc_id", "text", "lang")).otherwise(F.col("doc_id"))
    return marked.withColumn("_own", own).drop("_shared", "_several")


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that `find` does not reject; it sees each under an id of its own, so that none goes for another."""
    rows = with_own_ids(docs)
    rejected = find(rows.withColumn("doc_id", F.col("_own")).drop("_own"))
    gone = stored(rejected.select(F.col("doc_id").alias("_gone")).distinct(), "rejected-documents")
    return rows.join(broadcast_if_small(gone), rows["_own"] == gone["_gone"], "left_anti").select(docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
