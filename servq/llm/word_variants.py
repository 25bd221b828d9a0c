"""Spelling variants: words one edit apart, and the common form that a rare one stands for.

The vocabulary is counted over all texts. Every word's one-character edits are
then looked up in Bloom filters of the vocabulary, which have a part for each
word length. Only edits that may be words are joined with the vocabulary, which
removes those that are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.arrays import BYTE_KEYS, STEP, mix, text_slices
from servq.llm.store import stored, whole_text

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7
LEAST_TIMES = 2
# How many times as frequent a word must be to count as the form of another.
FORM_RATIO = 10
# One letter is left out of every SLIP_EVERY-th word of a document, on average.
SLIP_EVERY = 31
# Longer words share one part of the filters.
LONGEST = 40
WORDS_PER_BLOCK = 4
# Filter blocks (of 8 bytes) sent to all tasks at once; a larger vocabulary is looked up in turns.
TURN_BLOCKS = 4 << 20
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


class Shards(NamedTuple):
    """The blocks of each word length: from first[length], size[length] of them."""

    first: np.ndarray
    size: np.ndarray


def count_words(documents: DataFrame) -> DataFrame:
    """The vocabulary: word, n. Slips are made by a hash of the document and the word, so they repeat in every run."""
    run = F.explode(F.regexp_extract_all(whole_text(), F.lit(f"[{LETTERS}]{{{LEAST_LENGTH},}}+"), F.lit(0)))
    runs = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), run.alias("run"))
    runs = runs.withColumn("run", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run")))
    hashed = runs.select("run", F.crc32(F.concat_ws(":", "doc_id", "run")).alias("hash"))
    slip = "concat(substring(run, 1, cast(hash % length(run) as int)), substring(run, cast(hash % length(run) as int) + 2))"
    words = hashed.select(F.expr(f"case when hash % {SLIP_EVERY} = 0 then {slip} else run end").alias("word"))
    return words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TIMES)


def length_shards(vocabulary: DataFrame) -> Shards:
    size = np.zeros(LONGEST + 1, np.int64)
    for r in vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).count().collect():
        size[r["length"]] = r["count"] // WORDS_PER_BLOCK + 1
    return Shards(np.cumsum(size) - size, size)


def places(keys: np.ndarray, lengths: np.ndarray, shards: Shards) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each key and the bits it sets there; -1 where no word has that length."""
    lengths = np.minimum(lengths, LONGEST)
    size = shards.size[lengths]
    block = shards.first[lengths] + ((keys >> np.uint64(32)) * size.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(len(keys), np.uint64)
    for shift in (0, 6, 12, 18, 24):
        bits |= np.uint64(1) << (keys >> np.uint64(shift) & np.uint64(63))
    return np.where(size > 0, block, -1), bits


class Spelled(NamedTuple):
    """The letters of some words one after the other, with the word each belongs to and its share of the word's sum."""

    codes: np.ndarray
    own: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    powers: np.ndarray
    sums: np.ndarray


def spell(words: pa.Array) -> Spelled:
    """All letters are among the first 256 code points."""
    texts = words.to_pylist()
    codes = np.frombuffer("".join(texts).encode("latin-1"), np.uint8)
    lengths = np.array([len(t) for t in texts])
    first = np.cumsum(lengths) - lengths
    own = np.repeat(np.arange(len(texts)), lengths)
    powers = np.cumprod(np.full(int(lengths.max()), STEP))[np.arange(len(codes)) - first[own]]
    return Spelled(codes, own, first, lengths, powers, np.add.reduceat(BYTE_KEYS[codes] * powers, first))


def edits(words: Spelled, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashes of the words with one letter left out or changed to a later one of `letters`, the place of that letter, and the new one (0: left out).

    Each pair of words is met from one side only.
    """
    terms = BYTE_KEYS[words.codes] * words.powers
    upto = np.cumsum(terms)
    before = upto - terms - (upto - terms)[words.first][words.own]
    after = words.sums[words.own] - before - terms
    # Leaving out any of several equal letters in a row gives the same word.
    new = np.ones(len(words.codes), bool)
    new[1:] = words.codes[1:] != words.codes[:-1]
    new[words.first] = True
    at = np.flatnonzero(new)
    yield mix(before[at] + after[at] * BACK), at, 0
    for letter in letters:
        at = np.flatnonzero(words.codes < letter)
        yield mix(words.sums[words.own[at]] + (BYTE_KEYS[letter] - BYTE_KEYS[words.codes[at]]) * words.powers[at]), at, int(letter)


def build_filter(vocabulary: DataFrame, shards: Shards, start: int, stop: int) -> np.ndarray:
    """The filter blocks from start to stop, with the bits of all words that belong there."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["word"]):
                words = spell(batch["word"].slice(a, b - a))
                block, bits = places(mix(words.sums), words.lengths, shards)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    rows = vocabulary.select("word").mapInArrow(place, "block long, bits long").where(F.col("block").between(start, stop - 1))
    table = rows.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(stop - start, np.uint64)
    found[table["block"].to_numpy() - start] = table["bits"].to_numpy().view(np.uint64)
    return found


def possible_neighbours(vocabulary: DataFrame, shards: Shards, start: int, stop: int) -> DataFrame:
    """Edits of all words that the filter blocks from start to stop do not rule out: word, n, other."""
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    codes = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint8)
    spark = vocabulary.sparkSession
    sent = spark.sparkContext.broadcast(build_filter(vocabulary, shards, start, stop))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for a, b in text_slices(batch["word"]):
                some = batch.slice(a, b - a)
                words = spell(some["word"])
                for keys, at, letter in edits(words, codes):
                    block, bits = places(keys, words.lengths[words.own[at]] - (letter == 0), shards)
                    inside = np.flatnonzero((block >= start) & (block < stop))
                    hit = at[inside[known[block[inside] - start] & bits[inside] == bits[inside]]]
                    own = words.own[hit]
                    spot = pa.array(hit - words.first[own], pa.int32())
                    yield pa.RecordBatch.from_arrays([*(some.take(pa.array(own)).columns), spot, pa.repeat(chr(letter) if letter else "", len(hit))], ["word", "n", "at", "letter"])

    found = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, at int, letter string")
    return found.select("word", "n", F.expr("concat(substring(word, 1, at), letter, substring(word, at + 2))").alias("other"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word, root: where the forms of each word end. Each is FORM_RATIO times as frequent as the one before, so a few steps do."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(documents: DataFrame) -> DataFrame:
    """Every word of the vocabulary with its neighbours and the form it stands for.

    Words are runs of Latin letters, at least LEAST_LENGTH long and found at
    least LEAST_TIMES; A to Z are lower-cased. Neighbours are one inserted, deleted or replaced
    letter apart. The form of a word is its most frequent neighbour (of equal
    ones the first in code-point order) if that is FORM_RATIO times as frequent.
    Columns: word, form (or null), root (where the forms end; the word itself
    without one), n, n_near, form_n. Null and empty texts have no words, a null
    id counts as empty, repeated rows count each, and words of any length count.
    """
    vocabulary = stored(count_words(documents), "variant-words")
    shards = length_shards(vocabulary)
    blocks = int(shards.size.sum())
    links = None
    for start in range(0, max(blocks, 1), TURN_BLOCKS):
        some = possible_neighbours(vocabulary, shards, start, min(start + TURN_BLOCKS, blocks))
        links = some if links is None else links.unionByName(some)
    others = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = stored(links.join(others, "other"), "variant-pairs")
    both = pairs.select("word", "other", "other_n").unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("back"), "other")).alias("best"))
    joined = vocabulary.join(near, "word", "left").withColumn("has_form", F.expr(f"-best.back >= {FORM_RATIO} * n"))
    words = stored(
        joined.select(
            "word", F.expr("if(has_form, best.other, null)").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.expr("if(has_form, -best.back, null)").alias("form_n")
        ),
        "variant-forms",
    )
    roots = last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
