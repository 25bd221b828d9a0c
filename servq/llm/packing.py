"""Token ids packed into rows of equal length for training.

Documents longer than a row are split without loss. Their parts are placed
longest first, each into the row with the least room that still fits it; a
segment tree over the free lengths finds that row. Every partition packs by
itself, a bounded number of tokens at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.arrays import text_slices
from servq.llm.pieces import CODED_BYTES, MARK, PieceCoder
from servq.llm.store import whole_text

ROW_LENGTH = 4096
# Tokens packed together; more fill rows better and take more memory.
POOL_TOKENS = 4_000_000
PACKED = "doc_ids array<long>, part_starts array<long>, cumulative_lengths array<int>, ids binary, positions binary"


class LibraryCoder(PieceCoder):
    """Leaves new words to the SentencePiece library, but for those that it would not give back unchanged."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__(model)
        self.model = model
        # The library puts a space before each text by itself, so each word must begin with one.
        self.apart[:, np.arange(256) != 32] = False
        self.apart[32, 32] = False

    def solve_all(self, words: list[str]) -> list[list[int]]:
        found = self.model.encode([w[1:] for w in words], num_threads=1)
        return [self.solve(w) if w == " " or MARK in w else ids for w, ids in zip(words, found, strict=True)]


@lru_cache(2)
def load_coder(path: str) -> LibraryCoder:
    """The coder of a model file, once per Python worker."""
    return LibraryCoder(sentencepiece.SentencePieceProcessor(model_file=path))


class Part(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray


class FreeRooms:
    """Rows by free length, with a segment tree that finds the least length that is enough."""

    def __init__(self, longest: int):
        self.leaves = 1 << longest.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(longest + 1)]

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The free length and number of the fullest row with `needed` room, which leaves the tree."""
        node = needed + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: what follows lies above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.rows[free].pop()


def split(doc_id: int | None, ids: np.ndarray, length: int) -> list[Part]:
    return [Part(doc_id, i, ids[i : i + length]) for i in range(0, len(ids), length)]


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Places parts, longest first, into rows of `length`; returns each row's part numbers."""
    rooms, rows = FreeRooms(length), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = rooms.take(sizes[i])
        free, row = found if found else (length, len(rows))
        if not found:
            rows.append([])
        rows[row].append(i)
        rooms.add(free - sizes[i], row)
    return rows


def packed(parts: list[Part], length: int, kind: str) -> pa.RecordBatch:
    """One record per packed row; unused places at the end hold 0."""
    rows = best_fit([len(p.ids) for p in parts], length)
    ids, places = np.zeros((len(rows), length), kind), np.zeros((len(rows), length), kind)
    ends = []
    for r, row in enumerate(rows):
        end = [0]
        for i in row:
            size = len(parts[i].ids)
            ids[r, end[-1] : end[-1] + size] = parts[i].ids
            places[r, end[-1] : end[-1] + size] = np.arange(size)
            end.append(end[-1] + size)
        ends.append(end)
    columns = [
        pa.array([[parts[i].doc_id for i in row] for row in rows], pa.list_(pa.int64())),
        pa.array([[parts[i].start for i in row] for row in rows], pa.list_(pa.int64())),
        pa.array(ends, pa.list_(pa.int32())),
        pa.array([x.tobytes() for x in ids], pa.binary()),
        pa.array([x.tobytes() for x in places], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_ids", "part_starts", "cumulative_lengths", "ids", "positions"])


def pack_documents(documents: DataFrame, model_path: str, length: int = ROW_LENGTH, end_id: int = 2) -> DataFrame:
    """Rows of `length` ids with the parts of documents that they hold.

    `ids` and `positions` are the row's little-endian numbers: 16 bits each if
    the vocabulary and the length allow it, else 32. A part covers
    cumulative_lengths[i] to [i + 1], and its positions start again at 0; it
    holds the document's ids from part_starts[i]. Every document ends with
    `end_id`, so a null or empty text is that one id. Repeated documents are
    packed as often as they occur.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(model_path)
        kind = "<u2" if max(len(coder.bytes_of), length) <= 1 << 16 else "<u4"
        pool, size = [], 0
        for batch in batches:
            for start, stop in text_slices(batch["text"], CODED_BYTES):
                ids, ends = coder.encode(batch["text"][start:stop])
                for doc_id, a, b in zip(batch["doc_id"][start:stop].to_pylist(), ends, ends[1:], strict=False):
                    pool += split(doc_id, np.append(ids[a:b], end_id).astype(kind), length)
                size += len(ids) + stop - start
                if size >= POOL_TOKENS:
                    yield packed(pool, length, kind)
                    pool, size = [], 0
        if pool:
            yield packed(pool, length, kind)

    return documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(pack, PACKED)
