"""Static binary fuse filters: a set of 64-bit keys in about nine bits a key.

Each key owns three cells in neighbouring segments of a byte array; the cells'
bytes xor to the key's fingerprint. A key of the set is always found, another
one by chance once in 256 times. Built once, never changed.
"""

from __future__ import annotations

import math

import numpy as np

from servq.llm.arrays import mix

HEADER = 3  # 64-bit numbers before the cells: seed, segment length, segment starts


def _cells(hashes: np.ndarray, length: int, starts: int) -> np.ndarray:
    """The three cells of each key, one in each of three neighbouring segments."""
    first = ((hashes >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    inner = [(hashes >> np.uint64(shift)) & np.uint64(length - 1) for shift in (0, 11, 22)]
    return np.stack([(first + np.uint64(i)) * np.uint64(length) + inner[i] for i in range(3)]).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    length = min(2 ** max(2, int(math.log(n) / math.log(3.33) + 2.25)), 2048)
    seed = 0
    while True:
        # A rare unlucky seed leaves keys that cannot be told apart; more room and a new seed end that.
        room = n * (max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) + 0.02 * seed)
        starts = max(1, math.ceil(room / length) - 2) + (2 if n < 1000 else 0)
        hashes = mix(keys + np.uint64(seed * 2 + 1))
        cells = _cells(hashes, length, starts)
        table = _solve(hashes, cells, (starts + 2) * length)
        if table is not None:
            return np.array([seed, length, starts], np.uint64).tobytes() + table.tobytes()
        seed += 1


def _solve(hashes: np.ndarray, cells: np.ndarray, size: int) -> np.ndarray | None:
    """Peel keys that are alone in a cell, then fill the cells in reverse order."""
    n = len(hashes)
    used = np.bincount(cells.ravel(), minlength=size)
    owners = np.zeros(size, np.int64)
    np.add.at(owners, cells.ravel(), np.tile(np.arange(n), 3))
    order, left, look = [], n, np.arange(size)
    while left:
        alone = look[used[look] == 1]
        if not len(alone):
            return None
        keys, at = np.unique(owners[alone], return_index=True)
        order.append((keys, alone[at]))
        touched = cells[:, keys].ravel()
        np.subtract.at(used, touched, 1)
        np.subtract.at(owners, touched, np.tile(keys, 3))
        left -= len(keys)
        look = np.unique(touched)
    table = np.zeros(size, np.uint8)
    marks = _fingerprints(hashes)
    for keys, at in reversed(order):
        table[at] = 0
        a, b, c = cells[:, keys]
        table[at] = marks[keys] ^ table[a] ^ table[b] ^ table[c]
    return table


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set; never false for one that is."""
    seed, length, starts = (int(x) for x in np.frombuffer(data, np.uint64, HEADER))
    table = np.frombuffer(data, np.uint8, offset=8 * HEADER)
    hashes = mix(keys.astype(np.uint64) + np.uint64(seed * 2 + 1))
    a, b, c = _cells(hashes, length, starts)
    return table[a] ^ table[b] ^ table[c] == _fingerprints(hashes)
