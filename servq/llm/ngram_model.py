"""Scores of documents under a word bigram model with deleted interpolation.

The probability of a word is a mixture of its share among the words that
follow the word before it, and its smoothed share among all words. How much
the first part weighs depends on how often the context was seen. These weights
are learned by expectation-maximisation on a fold of the training documents
whose counts are deleted from the model for that purpose.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.arrays import STEP, Words, mix, split_words, text_slices
from servq.llm.corpus_counts import OWNER, packed, unpacked, with_counts
from servq.llm.store import stored

# Documents are dealt out by the checksum of their id: one part in five is held out, one gives the weights.
PARTS, HELD_OUT, WEIGHTS_FROM = 5, 1, 2
END = np.uint64(0x5DEECE66D1234567)  # stands for the end of a text
BUCKETS = 32  # of contexts, by the power of two of their count
# Ratios of both probabilities are counted in steps of 1/20 of a power of ten.
STEPS, LOWEST, BINS = 20, -14, 480


def part_of(doc_ids: list[int | None]) -> np.ndarray:
    """The part of each document; a null id counts as an empty string."""
    return np.array([crc32(b"" if i is None else str(i).encode()) % PARTS for i in doc_ids], np.int64)


def text_tokens(texts: pa.ChunkedArray) -> Words:
    """The words of each text, in lower case, with an end after the last."""
    keys, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for chunk in texts.chunks:
        for start, stop in text_slices(chunk):
            words = split_words(chunk[start:stop])
            keys.append(np.insert(words.keys, words.first[1:], END))
            counts.append(np.diff(words.first) + 1)
    return Words(np.concatenate(keys), np.cumsum(np.concatenate([[0], *counts])))


def word_keys(tokens: np.ndarray) -> np.ndarray:
    return tokens | np.uint64(1)


def pair_keys(tokens: Words) -> np.ndarray:
    """A key for each token with the one before it; the end of a text also stands before its first word."""
    before = np.roll(tokens.keys, 1)
    before[tokens.first[:-1]] = END
    return mix(before * STEP + tokens.keys) & ~np.uint64(1)


def tally_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Counts of words and pairs: in all training documents, and in those that give the weights."""
    tokens = text_tokens(block["text"])
    part = np.repeat(part_of(block["doc_id"].to_pylist()), np.diff(tokens.first))
    keys, place = np.unique(np.concatenate([word_keys(tokens.keys), pair_keys(tokens)]), return_inverse=True)
    part = np.tile(part, 2)
    counts = [np.bincount(place, part != HELD_OUT, len(keys)), np.bincount(place, part == WEIGHTS_FROM, len(keys))]
    return keys, np.stack(counts).astype(np.uint32)


def ratio(pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Probability after the context over that among all words, but for the corpus-wide factor."""
    return np.divide(pair, context * (word + 0.5), out=np.zeros(len(pair)), where=context > 0)


def short_floats(values: np.ndarray) -> bytes:
    """The upper three bytes of 32-bit floats, 16 bits of precision; sorted values compress well."""
    return packed((values.astype(np.float32).view(np.uint32) + np.uint32(128)) >> np.uint32(8))[: 3 * len(values)]


def long_floats(data: bytes) -> np.ndarray:
    return (unpacked(data + bytes(len(data) // 3), np.uint32) << np.uint32(8)).view(np.float32)


def bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one bucket for each doubling of its count."""
    return np.minimum(np.frexp(context)[1], BUCKETS - 1)


def measure(block: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """What a document's scores need besides the size of the corpus and the weights."""
    tokens = text_tokens(block["text"])
    totals = (counts & ~OWNER).astype(np.float64)
    at_word, at_pair = np.searchsorted(keys, word_keys(tokens.keys)), np.searchsorted(keys, pair_keys(tokens))
    at_context = np.roll(at_word, 1)
    at_context[tokens.first[:-1]] = at_word[tokens.first[1:] - 1]
    word, pair, context = (totals[0, at] for at in (at_word, at_pair, at_context))
    group, ratios = bucket(context), ratio(pair, context, word)

    part = part_of(block["doc_id"].to_pylist())
    held = np.repeat(part == WEIGHTS_FROM, np.diff(tokens.first))
    rest = totals[0] - totals[1]
    pair, context, word = (rest[at[held]] for at in (at_pair, at_context, at_word))
    left = ratio(pair, context, word)
    bins = np.zeros(len(left), np.int64)
    bins[left > 0] = 1 + np.clip((np.log10(left[left > 0]) - LOWEST) * STEPS, 0, BINS - 2).astype(np.int64)
    codes, numbers = np.unique(bucket(context) * BINS + bins, return_counts=True)

    logs = np.log10(totals[0, at_word] + 0.5)
    rows = []
    for i, (a, b) in enumerate(zip(tokens.first, tokens.first[1:], strict=False)):
        order = a + np.lexsort((ratios[a:b], group[a:b]))
        seen = order[ratios[order] > 0]
        rows.append((
            np.count_nonzero(totals[0, at_word[a:b]]), float(logs[a:b].sum()),
            np.bincount(group[a:b], minlength=BUCKETS), np.bincount(group[seen], minlength=BUCKETS), short_floats(ratios[seen]),
            codes if i == 0 else [], numbers if i == 0 else [],
        ))
    new_words = int(np.count_nonzero((counts[0] & OWNER).astype(bool) & (keys & np.uint64(1)).astype(bool) & (totals[0] > 0)))
    longs = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.float64(), longs, longs, pa.binary(), longs, longs]
    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    fixed = [block["doc_id"], pa.array(part == HELD_OUT), pa.array(np.diff(tokens.first)), pa.array([new_words] + [0] * (len(rows) - 1), pa.int64())]
    return pa.table(fixed + columns, [x.split()[0] for x in MEASURES.split(", ")])


MEASURES = (
    "doc_id long, held_out boolean, n_tokens long, new_words long, n_known long, log_sum double, "
    "contexts array<long>, seen array<long>, ratios binary, codes array<long>, numbers array<long>"
)


def learn_weights(codes: np.ndarray, numbers: np.ndarray, scale: float, rounds: int = 60) -> np.ndarray:
    """The weight of the pair probability in each bucket of contexts, by expectation-maximisation.

    `numbers` says how many tokens of the deleted fold fall on each code, a
    bucket and a step of the ratio. Buckets without tokens take the next lower one's weight.
    """
    groups, bins = codes // BINS, codes % BINS
    ratios = np.where(bins > 0, 10 ** (LOWEST + (bins - 0.5) / STEPS) * scale, 0.0)
    weights = np.full(BUCKETS, 0.5)
    total = np.bincount(groups, numbers, BUCKETS)
    for _ in range(rounds):
        own = weights[groups]
        share = own * ratios / (1 - own + own * ratios)
        weights = np.clip(np.divide(np.bincount(groups, numbers * share, BUCKETS), total, out=weights.copy(), where=total > 0), 1e-4, 1 - 1e-4)
    for i in range(1, BUCKETS):
        if not total[i]:
            weights[i] = weights[i - 1] if i > 1 else 0.5
    weights[0] = 0.0
    return weights


def score_documents(documents: DataFrame) -> DataFrame:
    """One row per document with its log10 probability under the word model and under the mixture.

    A null or blank text is the end token alone. Documents held out of the
    counts are marked. Repeated rows count and are scored each. `score` is exact
    to 0.00001 for each token, since the ratios behind it keep 16 bits. Columns:
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    rows = stored(with_counts(documents, tally_tokens, measure, MEASURES), "model-measures")
    size = rows.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))).alias("tokens"), F.sum("new_words").alias("words")).first()
    tokens, words = size["tokens"] or 0, size["words"] or 0
    scale = tokens + 0.5 * (words + 1)
    # At most one row per bucket and step, however large the corpus.
    steps = rows.select(F.explode(F.arrays_zip("codes", "numbers")).alias("x")).groupBy("x.codes").agg(F.sum("x.numbers").alias("n")).collect()
    weights = learn_weights(np.array([r["codes"] for r in steps], np.int64), np.array([r["n"] for r in steps], np.float64), scale)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for base, contexts, seen, data in zip(*(batch[c].to_pylist() for c in ("base_score", "contexts", "seen", "ratios")), strict=True):
                own = np.repeat(weights, seen)
                new = np.array(contexts) - np.array(seen)
                scores.append(base + float(np.log10(1 - own + own * scale * long_floats(data)).sum() + new @ np.log10(1 - weights)))
            kept = batch.select(["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(scores, pa.float64())], [*kept.schema.names, "score"])

    based = rows.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_sum") - F.col("n_tokens") * float(np.log10(scale))).alias("base_score"), "contexts", "seen", "ratios",
    )
    return based.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
