"""License notices in documents: named licenses, and passages that repeat a known notice.

Each notice is a set of words. It is looked for in blocks of twice its length,
one starting every length of it, so that any copy lies whole in a block. A block
matches if it holds a given share of the notice's words. Words are ordered by
how many documents hold them, rare ones first; a block and a notice can only match if the
first words of both, in that order, have one in common. Of those pairs, most
fall out by the number of words that can still follow; the rest are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.arrays import SIGNS, Words, split_words, text_slices
from servq.llm.store import whole_text

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Standard notices of common licenses, with their labels.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


class Notice(NamedTuple):
    """A notice as ranks of its distinct words, rare ones first, its length in words, and how many must be found."""

    label: str
    ranks: np.ndarray
    length: int
    need: int


def keys_of(text: str) -> np.ndarray:
    return split_words(pa.array([text]), between=SIGNS).keys


def count_words(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word of a sorted vocabulary stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                place, own, _ = known_words(split_words(batch["text"].slice(start, stop - start), between=SIGNS), vocabulary)
                totals += np.bincount(np.unique(own * len(vocabulary) + place) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["word", "n"])

    sums = documents.select(whole_text().alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(vocabulary), np.int64)
    for r in sums.collect():
        totals[r["word"]] = r["n"]
    return totals


def known_words(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a sorted vocabulary: place there, number of the text, and place among its words."""
    place = np.minimum(np.searchsorted(vocabulary, words.keys), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[place] == words.keys)
    own = np.searchsorted(words.first, known, "right") - 1
    return place[known], own, known - words.first[own]


def matching_blocks(ranks: np.ndarray, own: np.ndarray, at: np.ndarray, notice: Notice) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have a block with enough of a notice's words, and the share of them that it holds.

    `ranks`, `own` and `at` are the known words of some texts. A text comes once for each such block.
    """
    prefix = len(notice.ranks) - notice.need + 1
    rare = np.isin(ranks, notice.ranks[:prefix])
    if not rare.any():
        return np.empty(0, int), np.empty(0)
    # The two blocks that a word lies in; every text has numbers of its own.
    span = int(at.max()) // notice.length + 2
    later = own * span + at // notice.length + 1
    blocks = np.unique(np.concatenate([later[rare], later[rare] - 1]))
    pairs = np.concatenate([np.stack([b, ranks]) for b in (later, later - 1)], axis=1)
    pairs = np.unique(pairs[:, np.isin(pairs[0], blocks)], axis=1)
    first = np.searchsorted(pairs[0], np.append(blocks, blocks[-1] + 1))
    sizes = np.diff(first)
    place = np.arange(pairs.shape[1]) - np.repeat(first[:-1], sizes)
    spot = np.searchsorted(notice.ranks, pairs[1])
    shared = notice.ranks[np.minimum(spot, len(notice.ranks) - 1)] == pairs[1]
    # From the first common word on, both must have enough words left.
    group = np.repeat(np.arange(len(blocks)), sizes)
    common = np.flatnonzero(shared)
    head = common[np.unique(group[common], return_index=True)[1]]
    fits = (place[head] <= sizes[group[head]] - notice.need) & (spot[head] < prefix)
    left = np.zeros(len(blocks), bool)
    left[group[head[fits]]] = True
    held = np.bincount(group[shared & left[group]], minlength=len(blocks))
    good = held >= notice.need
    return blocks[good] // span, held[good] / len(notice.ranks)


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase follow each other inside one text."""
    size = max(len(words.keys) - len(phrase) + 1, 0)
    found = np.flatnonzero(np.logical_and.reduce([words.keys[i : i + size] == key for i, key in enumerate(phrase)]))
    return found[np.searchsorted(words.first, found, "right") == np.searchsorted(words.first, found + len(phrase) - 1, "right")]


def scan_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, share: float = 0.9) -> DataFrame:
    """One row per document with the licenses it names or whose notice it repeats.

    n_words counts the words; n_base the places of the named licenses (PHRASES),
    first_word and last_word the first and last of them. base_labels are their
    labels, `labels` also those of every notice of which a block holds at least
    `share` of the words; score is the greatest such share, 0 without one. A null
    text counts as empty; empty texts have no labels (an empty string). Repeated
    rows are scanned each, and long texts whole.
    """
    phrases = [(keys_of(p), label) for p, label in PHRASES.items()]
    texts = [(label, keys_of(text)) for label, text in notices]
    vocabulary = np.unique(np.concatenate([keys for _, keys in texts]))
    order = np.lexsort((vocabulary, count_words(documents, vocabulary)))
    rank = np.argsort(order)
    known = [Notice(label, np.sort(rank[np.searchsorted(vocabulary, np.unique(k))]), len(k), math.ceil(share * len(np.unique(k)))) for label, k in texts]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                yield look(batch.slice(start, stop - start))

    def look(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, words = batch.num_rows, split_words(batch["text"], between=SIGNS)
        base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
        places, score = [], np.zeros(n)
        for keys, label in phrases:
            places.append(phrase_places(words, keys))
            for i in np.unique(np.searchsorted(words.first, places[-1], "right") - 1):
                base[i].add(label)
        place, own, at = known_words(words, vocabulary)
        for notice in known:
            found, held = matching_blocks(rank[place], own, at, notice)
            np.maximum.at(score, found, held)
            for i in np.unique(found):
                labels[i].add(notice.label)
        spots = np.sort(np.concatenate(places))
        own = np.searchsorted(words.first, spots, "right") - 1
        ends = np.searchsorted(own, np.arange(n + 1))
        some = np.diff(ends) > 0
        inner = np.append(spots - words.first[own], 0)
        edges = [pa.array(inner[np.where(some, x, -1)], pa.int64(), mask=~some) for x in (ends[:-1], ends[1:] - 1)]
        joined = [pa.array([",".join(sorted(x)) for x in sets], pa.string()) for sets in (base, [a | b for a, b in zip(base, labels, strict=True)])]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(words.first)), pa.array(np.diff(ends)), *edges, *joined, pa.array(score)], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(scan, schema)
