"""Exact token counts of whole documents, however long.

A long text is cut into overlapping chunks, which tasks encode on their own.
The start of a word (a piece of the tokenizer's first, context-free split) that
both neighbours see with the same first token is a stable boundary: up to it
the left chunk is right, from it on the right chunk is. The counts are joined
there. Where neighbours share no such place, the document's chunks and
overlaps are widened until they do, or until one chunk holds the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.arrays import text_slices
from servq.llm.store import stored, whole_text

CHUNK = 32_768
OVERLAP = 256
REMEMBERED = 1_000_000


@lru_cache(2)
def load_tokenizer(path: str):
    """The tokenizer of a file, once per Python worker; Spark's tasks are the parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCounts(dict):
    """Token counts of words with a space before them.

    No token of the first split holds a space after another character. So a
    text whose spaces all stand between two other characters has as many
    tokens as its words have, each counted with its space.
    """

    BESIDE = re.compile(r"^\s|\s$|\s | \s")

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def count_texts(self, texts: list[str]) -> list[int]:
        plain = [not self.BESIDE.search(t) for t in texts]
        words = [t.split(" ") if p else [] for t, p in zip(texts, plain, strict=True)]
        if len(self) > REMEMBERED:
            self.clear()
        new = list({w for own in words for w in own[1:]} - self.keys())
        self.update(zip(new, self.encoded([" " + w for w in new]), strict=True))
        starts = self.encoded([own[0] if own else t for own, t in zip(words, texts, strict=True)])
        return [n + sum(map(self.__getitem__, own[1:])) for n, own in zip(starts, words, strict=True)]

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(2)
def load_counts(path: str) -> WordCounts:
    return WordCounts(load_tokenizer(path))


def count_batches(path: str):
    """Adds n_tokens to batches of whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_counts(path)
        for batch in batches:
            counts = []
            for start, stop in text_slices(batch["text"]):
                counts += known.count_texts(batch["text"][start:stop].to_pylist())
            kept = [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(kept, ["doc_id", "n_bytes", "n_tokens"])

    return count


def word_starts(coded, low: int, high: int) -> tuple[list[int], list[int]]:
    """Marks (place and first token) and token numbers of the words that start from low to high."""
    words, places, ids = coded.word_ids, coded.offsets, coded.ids
    marks, numbers = [], []
    begin = np.searchsorted([p[0] for p in places], low) if low else 0
    for i in range(max(int(begin), 1), len(ids)):
        if places[i][0] >= high:
            break
        if words[i] != words[i - 1] and places[i][0] >= low:
            marks.append((places[i][0] << 20) + ids[i])
            numbers.append(i)
    return marks, numbers


def encode_chunks(path: str, overlap: int):
    """Token counts of chunks, with the word starts in the parts they share with their neighbours."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        # A special string or word that the chunk's end cuts off must not count as a boundary.
        margin = max([len(t.content) for t in tokenizer.get_added_tokens_decoder().values()] + [8])
        for batch in batches:
            rows = []
            for text, own in zip(batch["chunk"].to_pylist(), batch["own"].to_pylist(), strict=True):
                coded = tokenizer.encode(text, add_special_tokens=False)
                head = word_starts(coded, 1, overlap)
                tail = word_starts(coded, own, len(text) - margin) if len(text) > own else ([], [])
                words = coded.word_ids
                whole = [i for i, n in enumerate(tail[1]) if words[n] != words[-1]]
                rows.append((len(coded), *head, [tail[0][i] - (own << 20) for i in whole], [tail[1][i] for i in whole]))
            lists = pa.list_(pa.int64())
            columns = [pa.array(x, pa.int64() if i == 0 else lists) for i, x in enumerate(zip(*rows, strict=True))] if rows else [pa.array([], pa.int64())] + [pa.array([], lists)] * 4
            yield pa.RecordBatch.from_arrays([batch["digest"], batch["no"], *columns], ["digest", "no", "n", "head", "head_n", "tail", "tail_n"])

    return encode


def count_long(texts: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """digest and n_tokens of long texts (digest, text); n_tokens is null where neighbours share no boundary."""
    pieces = texts.select("digest", F.expr(f"regexp_extract_all(text, '(?s).{{1,{chunk}}}', 0)").alias("pieces"))
    chunks = pieces.select(
        "digest",
        F.posexplode(F.expr(f"transform(pieces, (p, i) -> struct(length(p) as own, concat(p, coalesce(left(get(pieces, i + 1), {overlap}), '')) as chunk))")).alias("no", "c"),
    ).select("digest", "no", "c.own", "c.chunk")
    coded = chunks.repartition("digest", "no").mapInArrow(encode_chunks(path, overlap), "digest string, no int, n long, head array<long>, head_n array<long>, tail array<long>, tail_n array<long>")
    coded = stored(coded, "token-chunks").dropDuplicates(["digest", "no"])
    right = coded.select("digest", (F.col("no") - 1).alias("no"), "head", "head_n", F.lit(True).alias("follows"))
    joined = coded.drop("head", "head_n").join(right, ["digest", "no"], "left")
    seam = F.expr("array_min(array_intersect(tail, head))")
    joined = joined.withColumn("seam", seam).withColumn(
        "part",
        F.expr("case when follows then tail_n[cast(array_position(tail, seam) as int) - 1] - head_n[cast(array_position(head, seam) as int) - 1] else n end"),
    )
    return joined.groupBy("digest").agg(F.when(F.count("part") == F.count("*"), F.sum("part")).alias("n_tokens"))


def count_tokens(documents: DataFrame, tokenizer_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every whole text, without added special tokens.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted
    each. The tokenizer file must be readable on every executor.
    """
    rows = documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.length("text") > 2 * chunk
    short = rows.where(~is_long).mapInArrow(count_batches(tokenizer_path), "doc_id long, n_bytes long, n_tokens long")
    long = rows.where(is_long).withColumn("digest", F.sha2("text", 256))

    left, counts = long.select("digest", "text"), None
    while True:
        found = stored(count_long(left, tokenizer_path, chunk, overlap), "token-counts")
        done = found.where("n_tokens is not null")
        counts = done if counts is None else counts.unionByName(done)
        failed = found.where("n_tokens is null").select("digest")
        if failed.isEmpty():
            break
        chunk, overlap = chunk * 4, overlap * 16
        left = long.select("digest", "text").join(failed, "digest", "left_semi")
    return short.unionByName(long.select("doc_id", "n_bytes", "digest").join(counts, "digest").drop("digest"))
