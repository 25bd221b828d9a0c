"""SentencePiece ids of whole documents, and the documents back from their ids.

An Aho-Corasick automaton over the pieces reads a text once. At each position
its output links name every piece that ends there, longest first; each relaxes
the best score of that position from where the piece begins. For a vocabulary
made by merges, a piece may only follow another if merging their characters
anew gives the same two pieces. Only one piece that ends at a position can do
so, and the path of these pieces equals the merge order's result.

Texts are cut into words where no piece can reach over: before a run of spaces,
and between any two bytes that stand side by side in no piece. So the distinct
words of some texts are solved once and remembered, and their ids are dealt out
to all places where they stand.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.arrays import BYTE_KEYS, SLICE_BYTES, offsets, span_keys, text_slices
from servq.llm.store import whole_text

MARK = "▁"  # stands for a space inside pieces
# A Python worker keeps its coder for later tasks and jobs, so what is remembered must stay small.
REMEMBERED = 400_000
REMEMBERED_IDS = 8 * REMEMBERED
LONGEST_REMEMBERED = 64  # ids of a word that stays
REMEMBERED_JOINS = 1 << 17
# Texts coded together: the more, the fewer distinct words there are to look up.
CODED_BYTES = 4 << 20


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all spans, one span after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def word_keys(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A fingerprint of the bytes from each start up to the next, made for some words at a time to keep the working arrays small."""
    cuts = np.unique([0, *np.searchsorted(starts, np.arange(SLICE_BYTES, len(data), SLICE_BYTES)), len(starts)])
    bounds = np.append(starts, len(data))
    spans = zip(cuts.tolist(), cuts[1:].tolist(), strict=False)
    return np.concatenate([span_keys(BYTE_KEYS[data[bounds[a] : bounds[b]]], starts[a:b] - starts[a]) for a, b in spans])


class SolvedWords:
    """The ids of words by the words' fingerprints, in packed arrays: Python objects would take several times the memory."""

    def __init__(self):
        self.keys = np.empty(0, np.uint64)  # sorted
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int32)
        self.again = np.empty(0, bool)  # whether a later call asked for the word
        self.ids = np.empty(0, np.int32)

    def find(self, keys: np.ndarray, solve: Callable[[np.ndarray], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in `ids` those of each key start, and how many they are; `solve` gives the ids of keys not yet known, by their places."""
        at = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[at] == keys
        known &= at < len(self.keys)
        self.again[at[known]] = True
        new = np.flatnonzero(~known)
        if len(new):
            found = solve(new)
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            starts = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))])
            columns = ((self.keys, keys[new]), (self.starts, starts), (self.sizes, sizes), (self.again, False))
            self.keys, self.starts, self.sizes, self.again = (np.insert(old, at[new], more) for old, more in columns)
            at = np.searchsorted(self.keys, keys)
        return self.starts[at], self.sizes[at]

    def trim(self) -> None:
        """Once there are too many words or ids, only words stay that were asked for again since the last time."""
        if len(self.keys) <= REMEMBERED and len(self.ids) <= REMEMBERED_IDS:
            return
        stay = self.again & (self.sizes <= LONGEST_REMEMBERED)
        self.ids = self.ids[spread(self.starts[stay], self.sizes[stay])]
        self.keys, self.sizes = self.keys[stay], self.sizes[stay]
        self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        self.again = np.zeros(len(self.keys), bool)


class PieceCoder:
    """Finds the ids of the pieces of texts.

    `merges` tells whether the vocabulary was made by merges (BPE) or is a
    unigram model, where the best sum of scores wins.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor, merges: bool = True):
        self.solved = SolvedWords()
        size = model.get_piece_size()
        self.merges = merges
        self.bytes_of: list[bytes] = []
        self.byte_id, self.scores, self.texts = {}, {}, {}
        # Whether a word may begin between two bytes; never inside a character.
        self.apart = np.ones((256, 256), bool)
        self.apart[:, 0x80:0xC0] = False
        self.pieces = ahocorasick.Automaton()
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                text = piece.replace(MARK, " ")
                if re.search("[^ ] ", text):
                    raise ValueError(f"piece {piece!r} reaches over a word's start")
                self.bytes_of.append(text.encode())
                self.scores[text] = model.get_score(i)
                self.texts[i] = text
                self.pieces.add_word(text, (len(text), i))
        self.pieces.make_automaton()
        for text in self.bytes_of:
            codes = np.frombuffer(text, np.uint8)
            self.apart[codes[:-1], codes[1:]] = False
        self.unknown_score = min(self.scores.values()) - 10
        self.merging = cache(self._merging)
        self.joins = lru_cache(REMEMBERED_JOINS)(self._joins)

    def solve_all(self, words: list[str]) -> list[list[int]]:
        return [self.solve(w) for w in words]

    def _merging(self, piece: int) -> list[tuple[str, str, float]]:
        """The first and last part of a piece before each merge of its characters, with the merge's score, and at the end."""
        parts, steps = list(self.texts[piece]), []
        while True:
            values = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(values, default=-np.inf)
            steps.append((parts[0], parts[-1], best))
            if best == -np.inf:
                return steps
            at = values.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _joins(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces anew gives these two pieces; a `left` of -1 is none."""
        after = self.merging(right)
        if after[-1][0] != self.texts[right]:
            return False
        if left < 0:
            return True
        before = self.merging(left)
        if before[-1][0] != self.texts[left]:
            return False
        i = j = 0
        while True:
            (_, a, left_score), (b, _, right_score) = before[i], after[j]
            # The best merge comes first, of equal ones the leftmost.
            across = self.scores.get(a + b, -np.inf)
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == -np.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def solve(self, word: str) -> list[int]:
        """The ids of the best path through a word; characters without a piece become bytes."""
        last = self.last_by_merges(word) if self.merges else self.last_by_scores(word)
        ids: list[int] = []
        n = len(word)
        while n:
            i = last[n]
            if i >= 0:
                ids.append(i)
                n -= len(self.texts[i])
            else:
                n -= 1
                ids.extend([self.byte_id[b] for b in reversed(word[n].encode())])
        return ids[::-1]

    def last_by_merges(self, word: str) -> list[int]:
        """The last piece of the path to each place; -1 at the start and after a character without a piece, which never merges."""
        last, joins = [-1] * (len(word) + 1), self.joins
        for end, (length, i) in self.pieces.iter(word):
            if last[end + 1] < 0 and joins(last[end + 1 - length], i):
                last[end + 1] = i
        return last

    def last_by_scores(self, word: str) -> list[int]:
        """The last piece of the path with the best sum of scores to each place; -1 for a character without a piece."""
        last, score = [-1] * (len(word) + 1), [0.0] + [-np.inf] * len(word)
        done = 0  # up to here, every place has its final score
        for end, (length, i) in self.pieces.iter(word):
            for at in range(done, end):
                if score[at + 1] == -np.inf:
                    score[at + 1] = score[at] + self.unknown_score
            done = end
            total = score[end + 1 - length] + self.scores[self.texts[i]]
            if total > score[end + 1]:
                score[end + 1], last[end + 1] = total, i
        return last

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids end (after a first 0)."""
        spaced = pc.binary_join_element_wise("", texts, " ")
        bounds = offsets(spaced).astype(np.int64)
        data = np.frombuffer(spaced.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds -= bounds[0]
        begins = np.empty(len(data), bool)
        begins[1:] = self.apart[data[:-1], data[1:]]
        begins[bounds[:-1]] = True
        starts = np.flatnonzero(begins)
        keys, first, word = np.unique(word_keys(data, starts), return_index=True, return_inverse=True)
        stops, raw = np.append(starts[1:], len(data)), data.tobytes()

        def solve(new: np.ndarray) -> list[list[int]]:
            spans = zip(starts[first[new]].tolist(), stops[first[new]].tolist(), strict=True)
            return self.solve_all([raw[a:b].decode() for a, b in spans])

        places, sizes = self.solved.find(keys, solve)
        counts = sizes[word]
        text_starts = np.searchsorted(starts, bounds)
        counts[text_starts[:-1][np.diff(bounds) == 1]] = 0  # an empty text has no ids
        ids = self.solved.ids[spread(places[word], counts)]
        self.solved.trim()
        return ids, np.concatenate([[0], np.cumsum(counts)])[text_starts]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(2)
def load_coder(path: str, merges: bool = True) -> PieceCoder:
    """The coder of a model file, once per Python worker."""
    return PieceCoder(sentencepiece.SentencePieceProcessor(model_file=path), merges)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and n_pieces of every whole text, and whether the ids decode to the same text.

    A null text counts as empty and has no ids. Each row is coded by itself,
    repeated ones too. The model file must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(model_path)
        for batch in batches:
            for start, stop in text_slices(batch["text"], CODED_BYTES):
                texts = batch["text"][start:stop]
                ids, ends = coder.encode(texts)
                same = [coder.decode(ids[a:b]) == t for a, b, t in zip(ends, ends[1:], texts.to_pylist(), strict=False)]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(same)], ["doc_id", "ids", "n_pieces", "same_text"])

    rows = documents.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, n_pieces long, same_text boolean")
