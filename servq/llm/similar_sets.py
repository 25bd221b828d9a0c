"""Near-duplicate documents: an exact Jaccard join on sets of word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. A size-aware join finds every link's component:

1. Each document learns how many others hold each of its shingles. One with
   too few shared shingles cannot link and is done.
2. Equal sets become one set.
3. Small sets list all their subsets of the sizes that a link needs; sets that
   share one link. Large sets are found through inverted lists of their rarest
   shingles, as many as a link cannot avoid. The size where one way takes over
   from the other is where the sum of their costs is least.
4. In a list, sets that sizes, places and parity sketches cannot rule out are
   first compared with a few leaders. What is not yet connected is then
   compared in full. So a large group of near copies takes about as many
   comparisons as it has members, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.arrays import Words, mix, runs, split_words, text_slices
from servq.llm.components import connected
from servq.llm.corpus_counts import OWNER, with_counts
from servq.llm.hot_keys import join_each
from servq.llm.store import parts_for, stored

SHINGLE = 5
SKETCH_BITS = 512
# A posting in an inverted list costs about as much as so many subset keys.
POSTING_COST = 12
LARGEST_SMALL = 20
# Longer lists are compared block by block.
LIST_BLOCK = 20_000
# Postings that one task compares at a time, on average.
PART_POSTINGS = 50_000


def least_overlap(n, m):
    """The shingles that sets of n and m must share for a similarity of 0.8."""
    return -(-4 * (n + m) // 9)


def shortest(n):
    """The size of the smallest set that a set of n can link with, and their overlap then."""
    return -(-4 * n // 5)


def shingle_sets(texts: pa.ChunkedArray) -> Words:
    """The sorted distinct shingles of each text; a text of fewer words has one made of them all."""
    keys, sizes = [], []
    for chunk in texts.chunks:
        for start, stop in text_slices(chunk):
            words = split_words(chunk[start:stop])
            shingles = runs(words, SHINGLE)
            for i in range(stop - start):
                own = shingles.keys[shingles.first[i] : shingles.first[i + 1]]
                if not len(own) and (some := words.keys[words.first[i] : words.first[i + 1]]).size:
                    own = runs(Words(some, np.array([0, len(some)])), len(some)).keys
                keys.append(np.unique(own))
                sizes.append(len(keys[-1]))
    return Words(np.concatenate([np.empty(0, np.uint64), *keys]), np.cumsum([0, *sizes]))


def tally_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(shingle_sets(block["text"]).keys, return_counts=True)
    return keys, counts.astype(np.uint32)[None]


def sketch(keys: np.ndarray) -> bytes:
    """For each of the sketch's bits, whether an odd number of keys falls on it.

    Two sets differ in at least as many keys as their sketches differ in bits.
    """
    hits = np.bincount(((keys >> np.uint64(13)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(hits & 1).tobytes()


def find_candidates(block: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Set sizes of all documents; for those that may link also the set, its sketch and its listed shingles.

    Of a set of n, any set it links with holds one of the n - shortest(n) + 1
    rarest shingles. Those that no other document holds need no list.
    """
    sets = shingle_sets(block["text"])
    shared = (counts[0] & ~OWNER)[np.searchsorted(keys, sets.keys)] if len(keys) else np.empty(0, np.uint32)
    rows = []
    for i, doc_id in enumerate(block["doc_id"].to_pylist()):
        own, others = (x[sets.first[i] : sets.first[i + 1]] for x in (sets.keys, shared))
        n = len(own)
        if n == 0 or np.count_nonzero(others > 1) < shortest(n):
            rows.append((doc_id, n, None, None, None, None))
            continue
        order = np.lexsort((own, others))[: n - shortest(n) + 1]
        places = np.flatnonzero(others[order] > 1)
        listed = [{"key": int(k), "place": int(p)} for k, p in zip(own[order[places]].view(np.int64), places, strict=True)]
        name = np.array([mix(own).sum(), mix(own ^ np.uint64(n)).sum()], np.uint64).tobytes()
        rows.append((doc_id, n, name, sketch(own), listed, own.tobytes()))
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int32())])), pa.binary()]
    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
    return pa.table(columns, ["doc_id", "n_shingles", "name", "sketch", "listed", "shingles"])


CANDIDATES = "doc_id long, n_shingles long, name binary, sketch binary, listed array<struct<key:long,place:int>>, shingles binary"


def size_boundary(sizes: dict[int, int]) -> int:
    """The largest size handled by subsets, so that all keys and postings cost least."""

    def subsets(n: int) -> int:
        return sum(comb(n, k) for k in range(shortest(n), n + 1))

    def cost(limit: int) -> int:
        small = sum(count * subsets(n) for n, count in sizes.items() if n <= limit)
        return small + POSTING_COST * sum(count * (n - shortest(n) + 1) for n, count in sizes.items() if n >= shortest(limit + 1))

    return min(range(4, LARGEST_SMALL + 1), key=cost)


def small_links(sets: DataFrame) -> DataFrame:
    """Links of small sets, a and b: all that share a subset as large as their sizes ask for.

    Of the sets with one subset the smallest links with every set that links
    with any of them, so links to it are enough.
    """

    def enumerate_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, n, data in zip(*(batch[c].to_pylist() for c in ("name", "n_shingles", "shingles")), strict=True):
                keys = mix(np.frombuffer(data, np.uint64))
                for size in range(shortest(n), n + 1):
                    for left_out in combinations(range(n), n - size):
                        rows.append((int(np.delete(keys, left_out).sum().view(np.int64)), size, n, name))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["subset", "size", "n", "name"])

    keys = sets.select("name", "n_shingles", "shingles").mapInArrow(enumerate_subsets, "subset long, size long, n long, name binary")
    least = keys.groupBy("subset", "size").agg(F.min(F.struct("n", "name")).alias("least"), F.count("*").alias("members")).where("members > 1")
    return keys.join(least, ["subset", "size"]).where("name != least.name and 9 * size >= 4 * (n + least.n)").select(F.col("name").alias("a"), F.col("least.name").alias("b")).distinct()


def possible(n: np.ndarray, place: np.ndarray, bits: np.ndarray, i: int, rest: np.ndarray) -> np.ndarray:
    """Which of `rest` may link with set i, as far as sizes, places in the order and sketches tell."""
    need = least_overlap(n[i], n[rest])
    fits = (np.minimum(n[i], n[rest]) * 5 >= np.maximum(n[i], n[rest]) * 4) & (np.minimum(n[i] - place[i], n[rest] - place[rest]) >= need)
    rest = rest[fits]
    differ = np.bitwise_count(bits[i] ^ bits[rest]).sum(1)
    return rest[n[i] + n[rest] - differ >= 2 * need[fits]]


def leader_pairs(n, place, bits, _groups, turn: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set with the first leader it may link with; which sets lead differs between lists."""
    rest = np.roll(np.arange(len(n)), turn % 4 * len(n) // 4)
    while len(rest) > 1:
        found = possible(n, place, bits, rest[0], rest[1:])
        if len(found):
            yield rest[0], found
        rest = rest[1:][~np.isin(rest[1:], found)]


def cross_pairs(n, place, bits, groups, _turn: int) -> Iterator[tuple[int, np.ndarray]]:
    """All sets of different groups that may link; the largest group is never compared with itself."""
    names, group, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    if len(names) == 1:
        return
    # Groups of one size stay whole, so that the end of the order is one group.
    order = np.lexsort((group, sizes[group]))
    for k, i in enumerate(order[: len(order) - sizes.max()]):
        rest = order[k + 1 :]
        found = possible(n, place, bits, i, rest[group[rest] != group[i]])
        if len(found):
            yield i, found


def pairs_in_lists(postings: DataFrame, choose) -> DataFrame:
    """Distinct pairs a, b that `choose` finds in the inverted lists of postings (part, key, name, n, place, sketch, root)."""

    def find(part: pa.Table) -> pa.Table:
        part = part.sort_by([("key", "ascending"), ("name", "ascending")])
        keys, n, place, turn = (part[c].to_numpy() for c in ("key", "n", "place", "turn"))
        names = np.array(part["name"].to_pylist(), "V16")
        roots = np.array(part["root"].to_pylist(), "V16").view("u8").reshape(-1, 2)[:, 0]
        bits = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint64).reshape(len(n), -1)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        left, right = [], []
        for a, b in zip(first, np.r_[first[1:], len(keys)], strict=True):
            if b - a > 1:
                for i, found in choose(n[a:b], place[a:b], bits[a:b], roots[a:b], int(turn[a])):
                    left.append(np.full(len(found), a + i))
                    right.append(a + found)
        if not left:
            return pa.table([pa.array([], pa.binary())] * 2, ["a", "b"])
        pairs = np.unique(np.stack([names[np.concatenate(left)], names[np.concatenate(right)]], 1).view("V32"))
        halves = pairs.view("V16").reshape(-1, 2)
        return pa.table([pa.array([x.tobytes() for x in halves[:, i]], pa.binary()) for i in (0, 1)], ["a", "b"])

    found = postings.groupBy("part").applyInArrow(find, "a binary, b binary")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets have a similarity of 0.8 or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(common >= least_overlap(len(x), len(y)))
            yield batch.filter(pa.array(good, pa.bool_())).select(["a", "b"])

    left, right = (sets.select(F.col("name").alias(end), F.col("shingles").alias(data)) for end, data in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a binary, b binary")


def large_links(sets: DataFrame, postings: DataFrame, known: DataFrame) -> DataFrame:
    """Links of sets that share a listed shingle, enough to connect all that link."""
    spread = 4 * parts_for(postings, 4 * PART_POSTINGS)
    part = F.pmod(F.xxhash64("key", "first_block", "second_block"), F.lit(spread)).cast("int")
    whole = postings.withColumns({"first_block": F.lit(0), "second_block": F.lit(0), "turn": F.col("key") % 4})

    # Leaders need not see a whole list, so long ones are dealt out at random.
    dealt = whole.withColumn("first_block", F.pmod(F.hash("name"), F.ceil(F.col("members") / LIST_BLOCK)).cast("int"))
    leaders = pairs_in_lists(dealt.withColumns({"part": part, "root": F.col("name")}), leader_pairs)
    links = known.unionByName(stored(confirmed(leaders, sets), "similar-leaders"))

    roots = connected(links).withColumnRenamed("node", "name")
    rooted = whole.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
    blocks = F.ceil(F.col("members") / LIST_BLOCK).cast("int")
    own = F.pmod(F.hash("name"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    paired = rooted.join(mixed, "key").withColumn("own", own).withColumn("other", other)
    paired = paired.withColumns({"first_block": F.least("own", "other"), "second_block": F.greatest("own", "other")})
    # Postings of different pairs of blocks stay apart by a key of their own.
    paired = paired.withColumn("part", part).withColumn("key", F.xxhash64("key", "first_block", "second_block"))
    return links.unionByName(confirmed(pairs_in_lists(paired, cross_pairs), sets))


def find_similar(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    The component's id is the smallest doc_id that links lead to. Null and
    blank texts have no shingles and are alone, as is a null doc_id's row
    unless its text links. Repeated rows have equal sets and so link.
    """
    rows = stored(with_counts(documents, tally_shingles, find_candidates, CANDIDATES), "similar-candidates")
    candidates = rows.where("name is not null")
    sets = stored(candidates.select("name", "n_shingles", "sketch", "listed", "shingles").dropDuplicates(["name"]), "similar-sets")

    counted = sets.where(F.col("n_shingles") <= 2 * LARGEST_SMALL).groupBy("n_shingles").count().collect()
    limit = size_boundary({r["n_shingles"]: r["count"] for r in counted})
    small = stored(small_links(sets.where(F.col("n_shingles") <= limit)), "similar-small")

    listed = sets.where(F.col("n_shingles") >= shortest(limit + 1)).select("name", F.col("n_shingles").alias("n"), "sketch", F.explode("listed").alias("l"))
    listed = listed.select("name", "n", "sketch", "l.key", "l.place")
    members = listed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    postings = stored(listed.join(members, "key"), "similar-postings")
    roots = connected(large_links(sets, postings, small)).withColumnRenamed("node", "name")

    copies = candidates.groupBy("name").agg(F.min("doc_id").alias("least"), F.count("*").alias("members"))
    groups = stored(copies.join(roots, "name", "left"), "similar-groups")
    return label_documents(candidates.select("doc_id", "n_shingles", "name"), groups).unionByName(
        rows.where("name is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def label_documents(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of the candidates.

    `groups` has one row for each set: name, the least doc_id with it, its
    members, and the root of its component, null for a set without links. One set
    or one component may hold a large share of the documents.
    """
    linked = groups.where("root is not null").select("root", "name", F.col("members").alias("copies"))
    labels = groups.where("root is not null").groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    named = join_each(linked, stored(labels, "similar-components"), "root").select("name", "component_id", F.col("copies").alias("members"))
    alone = groups.where("root is null").select("name", F.col("least").alias("component_id"), "members")
    return join_each(candidates, stored(named.unionByName(alone), "similar-labels"), "name").select("doc_id", "n_shingles", "component_id")
