"""Repeated lines across documents, up to one edited character.

Lines that differ in one character become equal when that character is
deleted. So each line lists the hashes of all its one-character deletions, and
equal ones are joined. Deletions at the same place mean a changed character;
a deletion equal to a whole line means a missing one. From the earliest line of
each hash follows which lines stay, so pairs within a hash are never listed.

Only lines that share their first or second half with a different line can be
one edit apart; the others list nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from servq.llm.arrays import STEP, mix
from servq.llm.hot_keys import join_each
from servq.llm.store import stored, whole_text
from servq.session import broadcast_if_small

BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
CHANGED, LONGER, WHOLE = range(3)
# Hashes of one line handed on together.
KEYS_AT_ONCE = 1 << 20


def text_lines(documents: DataFrame) -> DataFrame:
    """doc_id, line_no, line, its digest and a short code of that for every line that has more than white space."""
    lines = documents.select(F.col("doc_id").cast("long"), F.posexplode(F.split(whole_text(), "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("digest", F.substring(F.sha2("line", 256), 1, 32)).withColumn("code", F.xxhash64("digest"))


def half_keys() -> Column:
    """Hashes of both halves, as lines of the same length and as one of them a character shorter would cut them."""
    keys = []
    for base in ("n", "n - 1"):
        keys += [f"xxhash64(1, {base}, left(line, ({base}) div 2))", f"xxhash64(2, {base}, right(line, {base} - ({base}) div 2))"]
    return F.expr(f"transform(array(length(line)), n -> array({', '.join(keys)}))[0]")


def deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each line, of the line without each of its characters, and their roles."""
    for batch in batches:
        for first, line in zip(batch["first"], batch["line"].to_pylist(), strict=True):
            codes = mix(np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * np.cumprod(np.full(len(codes), STEP)))])
            without = mix(sums[:-1] + (sums[-1] - sums[1:]) * BACK)
            longer = np.unique(without)
            places = np.arange(len(codes), dtype=np.uint64)
            keys = np.concatenate([mix(without ^ (places * STEP + np.uint64(1))), longer, mix(sums[-1:])]).view(np.int64)
            roles = np.repeat(np.array([CHANGED, LONGER, WHOLE], np.int8), [len(without), len(longer), 1])
            for start in range(0, len(keys), KEYS_AT_ONCE):
                some = slice(start, start + KEYS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(roles[some]), pa.repeat(first, len(keys[some]))], ["key", "role", "first"])


def one_edit_apart(a: str, b: str) -> bool:
    """Whether two texts are one inserted, deleted or changed character apart."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = len(os.path.commonprefix([a, b]))
    short, long = sorted([a, b], key=len)
    return short[at + (len(a) == len(b)) :] == long[at + 1 :]


@F.pandas_udf(BooleanType())
def verified(lines: pd.Series, others: pd.Series) -> pd.Series:
    return pd.Series([one_edit_apart(a, b) for a, b in zip(lines, others, strict=True)], dtype=bool)


def shared_keys(lines: DataFrame) -> DataFrame:
    """key, role and first of every hash by which two of the lines are one edit apart.

    `lines` has line and first, the place (doc_id, line_no) where it first stands.
    """
    keys = stored(lines.select("first", "line").mapInArrow(deletions, "key long, role byte, first struct<doc_id:long,line_no:int>"), "line-deletions")
    # Either several lines with a changed character, or a whole line and longer ones.
    kinds = keys.groupBy("key").agg(F.bit_or(F.expr("shiftleft(1, role)")).alias("roles"), F.count("*").alias("n"))
    shared = stored(kinds.where(f"n > 1 and roles in ({1 << CHANGED}, {1 << LONGER | 1 << WHOLE})").select("key"), "line-shared-keys")
    return stored(keys.join(broadcast_if_small(shared), "key"), "line-shared")


def nearest(keys: DataFrame, others: DataFrame) -> DataFrame:
    """first and near: the earliest of the `others` that share a hash with each line; a line with a changed character can meet itself."""
    earliest = others.groupBy("key").agg(F.min(F.when(F.col("role") != WHOLE, F.col("first"))).alias("other"), F.min(F.when(F.col("role") == WHOLE, F.col("first"))).alias("whole"))
    near = F.when(F.col("role") == LONGER, F.col("whole")).otherwise(F.col("other"))
    return keys.join(earliest, "key").withColumn("near", near).groupBy("first").agg(F.min("near").alias("near"))


def earliest_kept(keys: DataFrame) -> DataFrame:
    """first and near for each line that goes: the earliest line that stays and is one edit away.

    In turn, lines without an earlier neighbour stay and their neighbours go,
    until all are settled. Each turn settles at least the earliest line left.
    """
    left, stays = keys, [keys.select("first").limit(0)]
    while not left.isEmpty():
        stays.append(stored(nearest(left, left).where("near is null or near >= first").select("first"), "line-stay"))
        settled = broadcast_if_small(stays[-1])
        rest = left.join(settled, "first", "left_anti")
        gone = stored(nearest(rest, left.join(settled, "first", "left_semi")).where("near is not null").select("first"), "line-gone")
        left = stored(rest.join(broadcast_if_small(gone), "first", "left_anti"), "line-left")
    stay = broadcast_if_small(reduce(DataFrame.unionByName, stays))
    return nearest(keys.join(stay, "first", "left_anti"), keys.join(stay, "first", "left_semi")).where("near is not null")


def find_repeated_lines(documents: DataFrame, least_chars: int = 1) -> DataFrame:
    """Every line that is not blank, with the line that stays for it.

    Lines are ordered by doc_id, then place. A line goes if an earlier one that
    stays is equal or one edit away, and names the earliest such line; every
    other line stays. Lines of fewer than `least_chars` characters must be equal.
    Null and blank texts have no lines. Repeated rows of one document hold the
    same places, so their lines stay or go together. Lines of any length are
    compared whole, in time and memory in proportion to their length.
    Columns: doc_id, line_no, keep_doc_id, keep_line_no, kept.
    """
    lines = text_lines(documents)
    placed = stored(lines.select("doc_id", "line_no", "digest", "code", F.when(F.length("line") >= least_chars, half_keys()).alias("halves")), "line-places")
    halves = placed.select("code", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("code").alias("low"), F.max("code").alias("high"), F.count("*").alias("members")).where("low != high").select("half", "members")
    close = stored(join_each(halves, stored(shared, "line-halves"), "half").select("code").distinct(), "line-candidates")

    first = placed.groupBy("digest").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("members"))
    texts = lines.select("digest", "code", "line").join(broadcast_if_small(close), "code").drop("code").dropDuplicates(["digest"])
    texts = stored(texts.join(first, "digest").select("first", "line"), "line-texts")
    found = earliest_kept(shared_keys(texts)).join(texts, "first").join(texts.select(F.col("first").alias("near"), F.col("line").alias("near_line")), "near")
    gone = stored(found.where(verified("line", "near_line")).select("first", F.col("near").alias("keep")), "line-verified")
    keep = first.join(broadcast_if_small(gone), "first", "left").select("digest", F.coalesce("keep", "first").alias("keep"), "members")
    return join_each(placed.select("doc_id", "line_no", "digest"), stored(keep, "line-keep"), "digest").select(
        "doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"),
        (F.struct("doc_id", "line_no") == F.col("keep")).alias("kept"),
    )
