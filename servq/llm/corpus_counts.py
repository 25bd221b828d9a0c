"""Corpus-wide counts of 64-bit keys, handed back to the documents that hold them.

Documents are dealt out to blocks. A block sends each of its keys once, in
packed arrays, to the range of keys it belongs to; there the counts are added
up and returned in the order they came. So billions of keys move as a few
large rows, none is dropped, and a frequent key costs one entry per block.

A block sends to at most FAN ranges. With more blocks than that, teams of FAN
blocks first add up their keys range by range; the teams then do the same with
finer ranges. So the rows that move grow in proportion to the blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.store import stored, whole_text

# Set in a returned count for one of the blocks that hold the key.
OWNER = np.uint64(1 << 63)
# Text that is counted together in one task. Small inputs still make enough blocks for all tasks.
BLOCK_BYTES = 8 << 20
LEAST_BLOCKS = 64
# The most parts that a block's keys are split into; smaller ones would cost more than the keys in them.
FAN = 4096
# Sorted distinct keys of a block, and one row of counts per kind of count.
Tally = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
SENT = "member long, range long, keys binary, counts binary"
ANSWERS = "member long, range long, counts binary"


def text_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """doc_id, whole text (null is empty) and block of each row, and the number of blocks, of about BLOCK_BYTES each."""
    rows = documents.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = max(LEAST_BLOCKS, size // BLOCK_BYTES)
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(count)).cast("long")), count


def packed(numbers: np.ndarray) -> bytes:
    """The bytes of all numbers, first bytes first: sorted keys and small counts compress well that way."""
    return np.ascontiguousarray(np.ascontiguousarray(numbers).reshape(-1).view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def squeezed(numbers: np.ndarray) -> bytes:
    """Packed numbers, compressed: the shuffle's own compression leaves small counts much larger."""
    return zstandard.ZstdCompressor(level=1).compress(packed(numbers))


def released(data: bytes, kind: type) -> np.ndarray:
    return unpacked(zstandard.ZstdDecompressor().decompress(data), kind)


def split(member: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """One row of SENT for each of the ranges that the sorted keys fall into."""
    used, first = np.unique(((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), return_index=True)
    ends = [*first, len(keys)]
    spans = list(zip(ends, ends[1:], strict=False))
    columns = [
        pa.array(np.full(len(used), member, np.int64)),
        pa.array(used.astype(np.int64)),
        pa.array([squeezed(keys[a:b]) for a, b in spans], pa.binary()),
        pa.array([squeezed(counts[:, a:b].astype(np.uint64)) for a, b in spans], pa.binary()),
    ]
    return pa.table(columns, ["member", "range", "keys", "counts"])


class Sums(NamedTuple):
    """Keys of several rows of SENT, added up; `place` leads from each row's keys to theirs, `first` to the first row's."""

    keys: np.ndarray
    totals: np.ndarray
    first: np.ndarray
    place: np.ndarray
    ends: np.ndarray


def added(sent: pa.Table) -> Sums:
    keys = [released(x, np.uint64) for x in sent["keys"].to_pylist()]
    counts = [released(x, np.uint64).reshape(-1, len(k)) for x, k in zip(sent["counts"].to_pylist(), keys, strict=True)]
    found, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.stack([np.bincount(place, row, len(found)) for row in np.concatenate(counts, axis=1)]).astype(np.uint64)
    return Sums(found, totals, first, place, np.cumsum([0] + [len(k) for k in keys]))


def answers(sent: pa.Table, sums: Sums, totals: np.ndarray) -> pa.Table:
    """The totals in the order of each row's keys; of the rows with a key only the first keeps its OWNER mark."""
    each = totals[:, sums.place]
    later = np.ones(len(sums.place), bool)
    later[sums.first] = False
    each[0, later] &= ~OWNER
    counts = [squeezed(each[:, a:b]) for a, b in zip(sums.ends, sums.ends[1:], strict=False)]
    return pa.table([sent["member"], sent["range"], pa.array(counts, pa.binary())], ["member", "range", "counts"])


def count_in_corpus(sent: DataFrame, members: int, ranges: int, fan: int = FAN) -> DataFrame:
    """For each row of SENT its keys' totals over all members, as ANSWERS."""
    if members <= fan:

        def add(part: pa.Table) -> pa.Table:
            part = part.sort_by("member")
            sums = added(part)
            sums.totals[0] |= OWNER
            return answers(part, sums, sums.totals)

        return sent.groupBy("range").applyInArrow(add, ANSWERS)

    teams = -(-members // fan)
    pieces = min(teams, fan)
    sent = stored(sent.withColumn("team", F.expr(f"member div {fan}")), "corpus-keys")

    def merge(part: pa.Table) -> pa.Table:
        sums = added(part)
        return split(part["team"][0].as_py(), sums.keys, sums.totals, ranges * pieces)

    def hand_back(part: pa.Table, found: pa.Table) -> pa.Table:
        part = part.sort_by("member")
        sums = added(part)
        totals = [released(x, np.uint64).reshape(len(sums.totals), -1) for x in found.sort_by("range")["counts"].to_pylist()]
        return answers(part, sums, np.concatenate(totals, axis=1))

    merged = sent.groupBy("team", "range").applyInArrow(merge, SENT)
    found = count_in_corpus(merged, teams, ranges * pieces, fan).withColumn("whole", F.expr(f"range div {pieces}"))
    return sent.groupBy("team", "range").cogroup(found.groupBy("member", "whole")).applyInArrow(hand_back, ANSWERS)


def with_counts(documents: DataFrame, tally: Tally, finish: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str, fan: int = FAN) -> DataFrame:
    """Applies finish(block, its sorted keys, their corpus-wide counts) to every block of documents."""
    blocks, members = text_blocks(documents)
    ranges = min(members, fan)

    def send(block: pa.Table) -> pa.Table:
        return split(block["block"][0].as_py(), *tally(block), ranges)

    def join(block: pa.Table, found: pa.Table) -> pa.Table:
        keys, counts = tally(block)
        parts = [released(x, np.uint64).reshape(len(counts), -1) for x in found.sort_by("range")["counts"].to_pylist()]
        return finish(block, keys, np.concatenate(parts, axis=1) if parts else counts)

    found = count_in_corpus(blocks.groupBy("block").applyInArrow(send, SENT), members, ranges, fan)
    return blocks.groupBy("block").cogroup(found.groupBy("member")).applyInArrow(join, schema)
