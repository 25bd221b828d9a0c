"""Ranked search: the best documents for each item of a query set.

Documents are indexed once, for the terms of the items only. A block of
documents is then searched by presence masks: one bit for each term of the item
that a document holds. Documents with the same mask share a highest possible
score. Masks are taken from the highest downwards, until none left can reach the
scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servq.llm.arrays import SIGNS, split_words, text_slices
from servq.llm.store import stored, whole_text

# Items whose texts are held in memory together; more are searched in turns.
ITEM_BYTES = 4 << 20
# Documents scored before the highest mask left is compared with the scores found.
STEP_DOCUMENTS = 256
# Parts in which the best documents of one item are first merged.
MERGE_PARTS = 32
NO_ID = np.iinfo(np.int64).max
INDEX = "doc_ids array<long>, sizes array<long>, ends array<int>, terms array<int>, times array<int>, held array<int>, holders array<int>"


class Items(NamedTuple):
    """Ids of the items and, for each, the places of its terms in the sorted `terms`."""

    ids: list[int | None]
    terms: np.ndarray
    places: list[np.ndarray]


class Block(NamedTuple):
    """Documents with their terms and what each adds to a score; those of document i are ends[i]:ends[i + 1]."""

    doc_ids: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    gains: np.ndarray


def read_items(rows: DataFrame) -> Items:
    """The distinct terms of each item; rows with one id are one item."""
    texts = rows.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text")).collect()
    words = split_words(pa.array([r["text"] for r in texts], pa.string()), between=SIGNS)
    terms = np.unique(np.append(words.keys, np.uint64(0)))  # never empty
    places = [np.searchsorted(terms, np.unique(words.keys[a:b])) for a, b in zip(words.first, words.first[1:], strict=False)]
    return Items([r["item_id"] for r in texts], terms, places)


def postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text its terms with repeats and how many of `terms` it holds; then those, text by text, and how often each occurs."""
    words = split_words(texts, between=SIGNS)
    sizes = np.diff(words.first)
    place = np.minimum(np.searchsorted(terms, words.keys), len(terms) - 1)
    known = terms[place] == words.keys
    pairs, times = np.unique(np.repeat(np.arange(len(texts)), sizes)[known] * len(terms) + place[known], return_counts=True)
    return sizes, np.bincount(pairs // len(terms), minlength=len(texts)), pairs % len(terms), times


def index_documents(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Which of `terms` each document holds, how often, and how many terms it has; one row for each batch of documents."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [postings(batch["text"].slice(start, stop - start), terms) for start, stop in text_slices(batch["text"])]
            if parts:
                sizes, counts, found, times = map(np.concatenate, zip(*parts, strict=True))
                held, holders = np.unique(found, return_counts=True)
                columns = [batch["doc_id"], sizes, np.concatenate([[0], np.cumsum(counts)]), found, times, held, holders]
                lists = [pa.ListArray.from_arrays([0, len(x)], pa.array(x).cast(k)) for x, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(lists, names)

    kinds = [pa.int64(), pa.int64()] + [pa.int32()] * 5
    names = [x.split()[0] for x in INDEX.split(", ")]
    return documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(index, INDEX)


def weights(index: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """Each term's weight, the number of documents with terms, and the number of all their terms."""
    sums = index.select(F.explode("sizes").alias("size")).agg(F.count_if(F.col("size") > 0).alias("n"), F.sum("size").alias("all")).first()
    total = sums["n"] or 0
    found = np.zeros(n_terms, np.int64)
    for r in index.select(F.explode(F.arrays_zip("held", "holders")).alias("x")).groupBy("x.held").agg(F.sum("x.holders").alias("n")).collect():
        found[r["held"]] = math.floor(1000 * math.log((2 * total + 2) / (2 * r["n"] + 1)))
    return found, total, sums["all"] or 0


def read_block(row: dict, weight: np.ndarray, total: int, all_terms: int) -> Block:
    sizes, ends, terms, times = (row[c].values.to_numpy() for c in ("sizes", "ends", "terms", "times"))
    # Python's numbers have no greatest value, so very long texts in very large tables stay exact.
    length = np.array([50 + 50 * n * total // all_terms if n else 0 for n in sizes.tolist()], np.int64)
    times = times.astype(np.int64)
    gains = weight[terms] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, np.diff(ends))))
    return Block(row["doc_ids"].values.fill_null(NO_ID).to_numpy(), ends, terms, gains)


class TermLists(NamedTuple):
    """The documents of a block that hold each term, and the most that the term adds to a score there."""

    documents: np.ndarray
    first: np.ndarray
    most: np.ndarray


def term_lists(block: Block, n_terms: int) -> TermLists:
    order = np.argsort(block.terms, kind="stable")
    most = np.zeros(n_terms, np.int64)
    np.maximum.at(most, block.terms, block.gains)
    own = np.repeat(np.arange(len(block.doc_ids), dtype=np.int32), np.diff(block.ends))
    return TermLists(own[order], np.searchsorted(block.terms[order], np.arange(n_terms + 1)), most)


def presence_masks(lists: TermLists, places: np.ndarray, n: int) -> np.ndarray:
    """For each of `n` documents one bit for each place, in as many 64-bit numbers as that takes."""
    masks = np.zeros((len(places) // 64 + 1, n), np.uint64)
    for i, place in enumerate(places):
        masks[i // 64, lists.documents[lists.first[place] : lists.first[place + 1]]] |= np.uint64(1 << i % 64)
    return masks


def by_mask(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One document of each distinct mask, and the number of the mask of each document."""
    first, group = np.unique(masks[0], return_index=True, return_inverse=True)[1:]
    for more in masks[1:]:
        other = np.unique(more, return_inverse=True)[1]
        first, group = np.unique(group * (other.max() + 1) + other, return_index=True, return_inverse=True)[1:]
    return first, group


def highest(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores and their ids; equal scores by id."""
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def search_block(block: Block, lists: TermLists, places: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """The best documents for one item, of those in `best` and those of a block."""
    masks = presence_masks(lists, places, len(block.doc_ids))
    first, group = by_mask(masks)
    bits = masks[np.arange(len(places)) // 64][:, first] >> (np.arange(len(places), dtype=np.uint64) % np.uint64(64))[:, None] & np.uint64(1)
    ceiling = lists.most[places] @ bits.astype(np.int64)
    least = best[0][-1] if len(best[0]) == top else 1
    left = np.flatnonzero((ceiling >= least)[group])
    left = left[np.argsort(-ceiling[group[left]], kind="stable")]
    wanted = np.zeros(len(lists.most), bool)
    wanted[places] = True
    for start in range(0, len(left), STEP_DOCUMENTS):
        if ceiling[group[left[start]]] < (best[0][-1] if len(best[0]) == top else 1):
            break
        some = left[start : start + STEP_DOCUMENTS]
        sizes = block.ends[some + 1] - block.ends[some]
        own = np.repeat(np.arange(len(some)), sizes)
        at = np.arange(len(own)) + np.repeat(block.ends[some] - np.cumsum(sizes) + sizes, sizes)
        scores = np.zeros(len(some), np.int64)
        np.add.at(scores, own, np.where(wanted[block.terms[at]], block.gains[at], 0))
        good = scores > 0
        best = highest(np.concatenate([best[0], scores[good]]), np.concatenate([best[1], block.doc_ids[some[good]]]), top)
    return best


def search(index: DataFrame, items: Items, top: int) -> DataFrame:
    """The best documents of each task for each item: item, doc_id, score."""
    weight, total, all_terms = weights(index, len(items.terms))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items.ids)
        for batch in batches:
            for row in range(batch.num_rows):
                block = read_block({c: batch[c][row] for c in batch.schema.names}, weight, total, all_terms)
                lists = term_lists(block, len(weight))
                best = [search_block(block, lists, places, own, top) if len(places) else own for places, own in zip(items.places, best, strict=True)]
        number = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        columns = [pa.array(number, pa.int32()), *(pa.array(np.concatenate([b[i] for b in best]) if best else [], pa.int64()) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return index.select("doc_ids", "sizes", "ends", "terms", "times").mapInArrow(find, "item int, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The `top` documents with the highest scores for each item: item_id, rank, doc_id, score.

    `items` has item_id and text; rows with one id are one item, and a null id is
    an id like others. Null and empty texts have no terms: such items get no
    rows, such documents are never found. Only scores above 0 count; equal ones
    go by doc_id, a null id last. Repeated document rows are ranked each.
    Texts are taken whole, however long.
    """
    spark = documents.sparkSession
    turns = (items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // ITEM_BYTES + 1
    found = []
    for turn in range(turns):
        some = read_items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn))
        best = stored(search(stored(index_documents(documents, some.terms), "search-index"), some, top), "search-results")
        # Merged in parts first: no task sorts what all tasks have found for an item.
        for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(some.ids)), "item int, item_id long")
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
