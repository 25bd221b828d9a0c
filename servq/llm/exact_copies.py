"""Exact duplicates of documents that arrive in batches.

What was there before is an immutable snapshot: one row per distinct text and
a static fuse filter per shard of digests. A new batch is first grouped by
itself; the filters then tell which of its texts may be known. Only those meet
the snapshot's rows, and their bytes are compared.

Two texts are equal if they are the same without white space. A null text
counts as empty. Of equal texts the longest original stays, then the one with
the smallest id; repeated ids are rows like others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servq.llm import fuse_filter
from servq.llm.store import BLANKS, parts_for, stored, whole_text
from servq.session import broadcast_if_small

# Documents whose digests share a filter, on average.
SHARD_ROWS = 500_000
GROUP = "digest string, n_chars long, keep_id long, keep_mark long, group_size long, shard int, code long"


def bare_text() -> Column:
    return F.translate(whole_text(), BLANKS, "")


def text_mark() -> Column:
    """A hash of the original text; it tells rows with the same id apart."""
    return F.xxhash64(whole_text())


def digests(documents: DataFrame, arrival: Column) -> DataFrame:
    """doc_id, digest of the text without white space, mark and length of the original, and batch of every row."""
    return documents.select(
        "doc_id", F.sha2(bare_text(), 256).alias("digest"), text_mark().alias("mark"), F.length(whole_text()).cast("long").alias("n_chars"), arrival.alias("arrival")
    )


def group_batch(rows: DataFrame, shards: int) -> DataFrame:
    """One row per distinct text of a batch, with the row that stays."""
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("back"), "mark"))
    return (
        rows.groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("digest", "best.n_chars", (-F.col("best.back")).alias("keep_id"), F.col("best.mark").alias("keep_mark"), "group_size")
        .withColumn("code", F.conv(F.substring("digest", 1, 15), 16, 10).cast("long"))
        .withColumn("shard", F.pmod("code", F.lit(shards)).cast("int"))
    )


def snapshot_filters(snapshot: DataFrame) -> DataFrame:
    """A fuse filter of the digests in each shard of a snapshot."""

    def build(part: pa.Table) -> pa.Table:
        return pa.table({"shard": part["shard"][:1], "filter": [fuse_filter.build(part["code"].to_numpy())]})

    return snapshot.select("shard", "code").groupBy("shard").applyInArrow(build, "shard int, filter binary")


def screen(batch: DataFrame, filters: DataFrame) -> DataFrame:
    """The batch with `maybe_known`: false only for texts that the snapshot lacks."""

    def look(part: pa.Table, found: pa.Table) -> pa.Table:
        codes = part["code"].to_numpy()
        known = np.zeros(len(codes), bool)
        for data in found["filter"].to_pylist():
            known |= fuse_filter.contains(data, codes)
        return part.append_column("maybe_known", pa.array(known))

    names = [x.split()[0] for x in GROUP.split(", ")]
    return batch.select(names).groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(look, GROUP + ", maybe_known boolean")


def same_bytes(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Digests of `pairs` whose two texts are the same byte for byte.

    `pairs` has digest and, for each side, id and mark of the text: keep_id,
    keep_mark, old_id, old_mark.
    """
    sides = F.array(F.struct(F.col("keep_id").alias("id"), F.col("keep_mark").alias("mark")), F.struct(F.col("old_id").alias("id"), F.col("old_mark").alias("mark")))
    wanted = stored(pairs.select("digest", F.inline(sides)).distinct(), "copies-to-compare")
    found = documents.select("doc_id", text_mark().alias("own_mark"), bare_text().alias("bare"))
    match = found["doc_id"].eqNullSafe(wanted["id"]) & (found["own_mark"] == wanted["mark"])
    texts = found.join(broadcast_if_small(wanted), match).where(F.sha2("bare", 256) == F.col("digest"))
    return texts.groupBy("digest").agg(F.min("bare").alias("low"), F.max("bare").alias("high")).where("low = high").select("digest")


def mark_copies(documents: DataFrame, arrival: Column) -> DataFrame:
    """What `find_copies` returns, with the mark of each row's text."""
    rows = stored(digests(documents, arrival), "copies-digests")
    shards = parts_for(rows, SHARD_ROWS)
    old = stored(group_batch(rows.where("not arrival"), shards), "copies-snapshot")
    new = stored(screen(group_batch(rows.where("arrival"), shards), snapshot_filters(old)), "copies-screened")

    known = old.select("digest", *[F.col(a).alias(b) for a, b in (("keep_id", "old_id"), ("keep_mark", "old_mark"), ("n_chars", "old_chars"), ("group_size", "old_size"))])
    met = new.where("maybe_known").join(known, "digest")
    met = stored(met.join(same_bytes(documents, met), "digest", "left_semi"), "copies-met")
    first = F.expr("struct(old_chars, -old_id, old_mark) > struct(n_chars, -keep_id, keep_mark)")
    choose = [F.when(first, F.col(a)).otherwise(F.col(b)).alias(b) for a, b in (("old_id", "keep_id"), ("old_mark", "keep_mark"))]
    merged = met.select("digest", *choose, (F.col("group_size") + F.col("old_size")).alias("group_size"))
    apart = old.select(merged.columns).unionByName(new.select(merged.columns))
    groups = merged.unionByName(apart.join(merged.select("digest"), "digest", "left_anti"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("mark") == F.col("keep_mark"))
    return rows.join(groups, "digest").select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"), "mark")


def find_copies(documents: DataFrame, arrival: Column) -> DataFrame:
    """Every row with the row that stays of its group of equal texts.

    `arrival` is true for rows of the new batch and false for those that the
    snapshot holds. A null id is an id like others, and comes last. Of rows with
    the same id one stays, unless they repeat each other in full.
    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    return mark_copies(documents, arrival).drop("mark")


def drop_copies(documents: DataFrame, arrival: Column) -> DataFrame:
    """The documents without those of which an equal text stays; all columns remain.

    Rows that repeat both the id and the text of the row that stays are one
    document delivered again: one of them stays.
    """
    found = stored(mark_copies(documents, arrival), "copies-found")
    left = _without(documents, found.where("not kept").select("doc_id", "mark").distinct())
    again = stored(found.where("kept").groupBy("doc_id", "mark").count().where("count > 1").drop("count"), "copies-repeated")
    if again.isEmpty():
        return left
    match = documents["doc_id"].eqNullSafe(again["doc_id"]) & (text_mark() == again["mark"])
    once = documents.join(broadcast_if_small(again), match, "left_semi").withColumn("_mark", text_mark()).dropDuplicates(["doc_id", "_mark"])
    return _without(left, again).unionByName(once.drop("_mark"))


def _without(documents: DataFrame, rows: DataFrame) -> DataFrame:
    match = documents["doc_id"].eqNullSafe(rows["doc_id"]) & (text_mark() == rows["mark"])
    return documents.join(broadcast_if_small(rows), match, "left_anti")
