"""Words of Arrow text columns as numpy arrays: one pass over the bytes, no Python loop over words.

Words are runs of anything but space, tab and the line separators
(`[^\\x20\\x09-\\x0D]+`). Every word gets a 64-bit fingerprint; runs of words get
one made from those of their words. Two different words or runs agree by
chance about once in 10^19 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True
# What separates terms: every ASCII character but letters and digits.
SIGNS = np.array([not chr(x).isalnum() if x < 128 else False for x in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
# Texts are handled a few at a time, so that the working arrays stay in the cache.
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """Fingerprints of all words of some texts; text i has words first[i]:first[i + 1]."""

    keys: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_keys(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A fingerprint of the codes from each start up to the next; codes of 0 at its end do not count."""
    lengths = np.diff(starts, append=len(codes))
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, STEP))
    return mix(np.add.reduceat(codes * powers[place], starts))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about `size` bytes each; a longer text stands alone."""
    ends = offsets(texts)[1:]
    start, n = 0, len(texts)
    while start < n:
        base = ends[start - 1] if start else offsets(texts)[0]
        stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
        yield start, stop
        start = stop


def offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]


def split_words(texts: pa.Array, lower: bool = True, between: np.ndarray = SPACE) -> Words:
    """Fingerprints of the words of each text; a null or blank text has none.

    `between` marks the bytes that separate words; `lower` makes A to Z equal to a to z.
    """
    ends = offsets(texts).astype(np.int64)
    if len(texts) == 0 or ends[-1] == ends[0]:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends -= ends[0]
    solid = ~between[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = ends[1:-1][ends[1:-1] < len(data)]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    codes = BYTE_KEYS[LOWER[data[starts[0] :]] if lower else data[starts[0] :]]
    codes *= solid[starts[0] :]
    keys = span_keys(codes, starts - starts[0])
    return Words(keys, np.searchsorted(starts, ends))


def runs(words: Words, n: int) -> Words:
    """Fingerprints of every run of `n` words inside one text."""
    if n == 1:
        return words
    counts = np.maximum(np.diff(words.first) - (n - 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    size = max(len(words.keys) - n + 1, 0)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = (total + words.keys[i : i + size]) * STEP
    inside = np.repeat(words.first[:-1] - first[:-1], counts) + np.arange(first[-1])
    return Words(mix(total[inside]), first)
