"""Each operator against a plain version of its rule, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from unigram_model import unigram_model

import corpus_pipeline
from servq.llm import components, corpus_counts, exact_copies, fuse_filter, hot_keys, line_copies, mixing, ngram_model, packing, personal_data, pieces, quality, similar_sets, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"
WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t ", "word", "a b c d", "x" * 30_000, "\U0001f600 é 漢字 a b c d e f", "same text here", "same  text here", "same text here"]


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(seed: int, count: int = 120) -> list[str | None]:
    """Random texts with near and exact copies, and the odd ones."""
    draw = random.Random(seed)
    base = [[draw.choice("abcdefgh") + str(draw.randint(0, 40)) for _ in range(draw.randint(3, 60))] for _ in range(20)]
    texts = []
    for _ in range(count):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(len(words))] = draw.choice("XYZ")
        texts.append(" ".join(words))
    return [*ODD, *texts]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(4)))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a column whose name the operators also use, and null sources and languages."""
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x") for i, t in texts.items()], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_operators_take_empty_tables(spark, docs):
    none = docs.where("false")
    found = [
        personal_data.find_personal_data(none), quality.judge(none), mixing.replicate(none, mixing.tempered_rates(none)),
        pieces.encode_documents(none, piece_model()), token_counts.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
        similar_sets.find_similar(none), exact_copies.find_copies(none, F.lit(True)), packing.pack_documents(none, piece_model()),
        ngram_model.score_documents(none), line_copies.find_repeated_lines(none),
    ]
    assert [df.count() for df in found] == [0] * 10


def test_exact_copies_keep_the_longest_then_first(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    found = exact_copies.find_copies(docs, F.col("doc_id") % 2 == 0)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found.collect()} == want
    left = exact_copies.drop_copies(docs.unionByName(docs), F.col("doc_id") % 2 == 0)
    assert left.columns == docs.columns
    assert left.count() == len(groups)


def test_exact_copies_with_an_id_on_two_texts(spark):
    rows = spark.createDataFrame([(1, "alpha"), (1, "beta"), (2, "alpha")], "doc_id long, text string")
    found = exact_copies.find_copies(rows, F.col("doc_id") == 2).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [(1, 1, 1), (1, 1, 2), (2, 1, 2)]


def test_exact_copies_with_null_and_repeated_ids(spark):
    # The last column tells in which half a row arrives.
    rows = [(None, "a b", 0), (None, "ab", 1), (1, "x y z", 0), (1, "xyz", 0), (1, "x yz", 1), (None, "x y z", 1), (2, "x y z", 1), (None, "alone", 1), (3, "q", 0), (3, "q", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, half int")
    found = exact_copies.find_copies(docs, F.col("half") == 1).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == Counter(
        [(None, None, 2, True), (None, None, 2, False), (1, 1, 5, True), (1, 1, 5, False), (1, 1, 5, False), (None, 1, 5, False), (2, 1, 5, False), (None, None, 1, True), (3, 3, 2, True), (3, 3, 2, True)]
    )
    left = exact_copies.drop_copies(docs, F.col("half") == 1).collect()
    assert sorted(r.text for r in left) == ["a b", "alone", "q", "x y z"]


@pytest.mark.parametrize("n", [0, 1, 3, 500, 40_000])
def test_fuse_filter_finds_all_its_keys(n):
    keys = np.random.default_rng(n).integers(0, 2**62, n)
    data = fuse_filter.build(keys)
    assert fuse_filter.contains(data, keys).all()
    assert fuse_filter.contains(data, np.arange(20_000)).mean() < 0.01


def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(similar_sets, "LIST_BLOCK", 5)
    sets, root = {}, {i: i for i in texts}
    for i, t in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    for i in texts:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    found = by_id(similar_sets.find_similar(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("groups", ["ABAB", "ABCABCC", "AABBC", "BAABBA", "AAAA"])
def test_sets_of_different_groups_are_all_compared(groups):
    size = len(groups)
    found = similar_sets.cross_pairs(np.full(size, 10), np.zeros(size, int), np.zeros((size, 8), np.uint64), np.array(list(groups)), 0)
    pairs = sorted(tuple(sorted((int(i), int(j)))) for i, rest in found for j in rest)
    assert pairs == [(i, j) for i in range(size) for j in range(i + 1, size) if groups[i] != groups[j]]


def test_pieces_equal_the_library_and_decode(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    found = by_id(pieces.encode_documents(docs, piece_model()))
    assert {i: r.ids for i, r in found.items()} == {i: model.encode(t or "") for i, t in texts.items()}
    assert all(r.same_text for r in found.values())


def test_a_word_is_solved_once_whatever_stands_beside_it(monkeypatch):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    coder, solved = pieces.PieceCoder(model), []
    monkeypatch.setattr(coder, "solve_all", lambda words: solved.extend(words) or [coder.solve(w) for w in words])
    texts = [f"{word}{sign} {word}" for word in ["thereover", "onwhich"] for sign in ".,;漢"]
    ids, ends = coder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == model.encode(texts)
    assert sorted(solved) == sorted([" thereover", " onwhich", *".,;漢"])


def test_remembered_words_take_little_memory():
    model = sentencepiece.SentencePieceProcessor(model_proto=unigram_model({"▁": -3.0} | {a + b: -2.0 for a in "abcdefghij" for b in ["", *"abcdefghij"]}))
    coder, words = pieces.PieceCoder(model, merges=False), 50_000
    texts = pa.array([" ".join(str(i).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(100_000, 100_000 + words))])
    tracemalloc.start()
    coder.encode(texts)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 100 * words


def test_pieces_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 20)
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    coder, draw = pieces.PieceCoder(model), random.Random(3)
    for _ in range(40):
        texts = [" ".join(f"word{draw.randint(0, 9)} {draw.randint(0, 999)}" for _ in range(draw.randint(0, 6))) for _ in range(5)] + ["", "x" * 300]
        ids, ends = coder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == model.encode(texts)
    assert len(coder.solved.keys) < 100


def test_pieces_of_a_unigram_model_equal_the_library():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.1, "aba": -5.2, "▁a": -2.7, "bb": -6.0, "c": -4.0, ".": -2.0, "▁abc": -3.3}
    model = sentencepiece.SentencePieceProcessor(model_proto=unigram_model(scores))
    draw = random.Random(5)
    texts = ["".join(draw.choice("ababcd. é") for _ in range(draw.randint(0, 30))) for _ in range(500)]
    ids, ends = pieces.PieceCoder(model, merges=False).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == model.encode(texts)


def test_packing_loses_no_token(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    parts = defaultdict(dict)
    for r in packing.pack_documents(docs, piece_model(), length=64).collect():
        ids, places, ends = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2"), r.cumulative_lengths
        for i, (doc_id, start) in enumerate(zip(r.doc_ids, r.part_starts, strict=True)):
            parts[doc_id][start] = ids[ends[i] : ends[i + 1]].tolist()
            assert places[ends[i] : ends[i + 1]].tolist() == list(range(ends[i + 1] - ends[i]))
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in parts.items()} == {i: [*model.encode(t or ""), 2] for i, t in texts.items()}


def test_best_fit_takes_the_fullest_row_that_fits():
    assert best_fit_by_search([5, 7, 3, 2, 8, 4, 1, 6], 10) == packing.best_fit([5, 7, 3, 2, 8, 4, 1, 6], 10)


def best_fit_by_search(sizes, length):
    rows = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free = [(length - sum(sizes[j] for j in row), r) for r, row in enumerate(rows)]
        fits = [x for x in free if x[0] >= sizes[i]]
        rows[min(fits)[1]].append(i) if fits else rows.append([i])
    return rows


@pytest.mark.parametrize(("chunk", "overlap"), [(32_768, 256), (100, 30)])
def test_token_counts_equal_the_library(spark, chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(3)
    bits = ["the", "  ", "\n", "\t", " ", " x", "123", "<|endoftext|>", "é", "漢", "'s", "!!", "<|end", "of"]
    rows = [(i, "".join(draw.choice(bits) for _ in range(draw.randint(0, 600)))) for i in range(80)]
    rows += [(900, "a" * 3000), (901, " " * 3000), (902, "ab " * 900), (903, None), (904, "ab cd <|endoftext|> ef")]
    found = by_id(token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, chunk, overlap))
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in rows}


def test_model_scores(docs, texts):
    tokens = {i: [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if crc32(str(i).encode()) % 5 != 1 for w in own)
    total, size = sum(counts.values()), len(counts)
    found = by_id(ngram_model.score_documents(docs))
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert found[i].base_score == pytest.approx(base)
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_follow_the_mixture(docs, texts, monkeypatch):
    weights = np.linspace(0, 0.9, ngram_model.BUCKETS)
    monkeypatch.setattr(ngram_model, "learn_weights", lambda *_: weights)
    tokens = {i: [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t in texts.items()}
    pairs = {i: list(zip(["\n", *own], own, strict=False)) for i, own in tokens.items()}
    learned = [i for i in tokens if crc32(str(i).encode()) % 5 != 1]
    words, followers = Counter(w for i in learned for w in tokens[i]), Counter(p for i in learned for p in pairs[i])
    scale = sum(words.values()) + 0.5 * (len(words) + 1)

    def log_share(before, word):
        weight = weights[words[before].bit_length()]
        return math.log10(weight * followers[before, word] / max(words[before], 1) + (1 - weight) * (words[word] + 0.5) / scale)

    for i, r in by_id(ngram_model.score_documents(docs)).items():
        assert r.score == pytest.approx(sum(log_share(*p) for p in pairs[i]), abs=0.00001 * r.n_tokens)


def test_learned_weight_is_the_likeliest():
    scale, bins = 100.0, np.array([0, 220, 250])
    numbers = np.array([30.0, 50.0, 20.0])
    ratios = np.where(bins > 0, 10 ** (ngram_model.LOWEST + (bins - 0.5) / ngram_model.STEPS) * scale, 0)
    grid = np.linspace(0.001, 0.999, 999)
    likelihood = [numbers @ np.log(1 - w + w * ratios) for w in grid]
    learned = ngram_model.learn_weights(3 * ngram_model.BINS + bins, numbers, scale, rounds=2000)
    assert learned[3] == pytest.approx(grid[np.argmax(likelihood)], abs=0.002)


@pytest.mark.parametrize("fan", [3, 10, 4096])
def test_corpus_counts_by_any_number_of_teams(spark, docs, texts, fan):
    def tally(block):
        keys, counts = np.unique(similar_sets.shingle_sets(block["text"]).keys, return_counts=True)
        return keys, np.stack([counts, 2 * counts]).astype(np.uint32)

    def finish(_block, keys, counts):
        owned = (counts[0] & corpus_counts.OWNER).astype(bool)
        return pa.table([keys.view(np.int64), (counts[0] & ~corpus_counts.OWNER).astype(np.int64), counts[1].astype(np.int64), owned], ["key", "n", "twice", "owned"])

    rows = corpus_counts.with_counts(docs, tally, finish, "key long, n long, twice long, owned boolean", fan).collect()
    sets = similar_sets.shingle_sets(pa.chunked_array([pa.array([t or "" for t in texts.values()])]))
    want = Counter(sets.keys.view(np.int64).tolist())
    assert {r.key: r.n for r in rows} == want
    assert all(r.twice == 2 * r.n for r in rows)
    assert Counter(r.key for r in rows if r.owned) == Counter(list(want))


def test_a_block_sends_a_bounded_number_of_rows():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))
    for ranges in (1, 7, 64):
        sent = corpus_counts.split(5, keys, np.ones((1, len(keys)), np.uint32), ranges)
        assert sent["range"].to_pylist() == list(range(ranges))
        assert np.array_equal(np.concatenate([corpus_counts.released(x, np.uint64) for x in sent["keys"].to_pylist()]), keys)


def test_quality_counts_equal_plain_ones(docs, texts):
    found = by_id(quality.judge(docs))
    for i, t in texts.items():
        words = re.findall(WORD, t or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        again = {k + j for k, r in enumerate(windows) if seen[r] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if re.search(WORD, x)]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_personal_data_patterns(spark):
    # Addresses, numbers and the token are made up for the test.
    rows = ["a@b.com+c@d.org", "1.2.3.4.5.6.7.8 999.1.1.1", "pay 4111 1111-1111 1111 now", "+1 (222) 333-4444)", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', None]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert [found[i].base for i in range(6)] == [["email:0:7", "email:7:15"], ["ip:0:7", "ip:8:15"], ["card:4:23"], ["phone:0:17"], [], []]
    assert all(set(r.base) <= set(r.spans) for r in found.values())


def plain_personal_data(text):
    """The spans of the fixed patterns, found with Python's own matching."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        tests = {"ip": lambda: all(int(x) <= 255 for x in value.split(".")), "card": lambda: 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": lambda: 9 <= len(digits) <= 15}
        return kind == "email" or tests[kind]()

    return [f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, text or "") if fits(k, m[0])]


def test_personal_data_equals_a_plain_search(spark):
    # Addresses, numbers and tokens are made up for the test.
    draw = random.Random(11)
    bits = ["a@b.com", "x.y@z", "@", ".", "-", " ", "\n", "10.0.0.1", "300.1.2.3", "4111 1111 1111 1111", "4111-1111", "+1 (222) 333-4444", "+", "(", "7", "212-555-0101", "ab12" * 6, "token=", "é", "\U0001f600", "call "]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 60))) for _ in range(400)] + [None, ""]
    texts.append("mail a@b.com or 212-555-0101, 10.0.0.1 and ab12ab12ab12ab12ab12ab12; " * 20_000)
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    order = [*personal_data.KINDS, "secret"]
    for i, text in enumerate(texts):
        assert found[i].base == plain_personal_data(text)
        spans = [(order.index(k), int(a), int(b)) for k, a, b in (x.split(":") for x in found[i].spans)]
        assert spans == sorted(spans)
        assert set(found[i].base) <= set(found[i].spans)
        taken = sorted((a, b) for k, a, b in (x.split(":") for x in found[i].base) for a, b in [(int(a), int(b))])
        added = [(int(a), int(b)) for x in set(found[i].spans) - set(found[i].base) for _, a, b in [x.split(":")]]
        assert i == len(texts) - 1 or not any(a < d and c < b for a, b in taken for c, d in added)
    assert len(found[len(texts) - 1].base) == 40_000


@pytest.mark.parametrize("shared", [None, 7])
def test_no_document_goes_for_another_with_its_id(spark, shared):
    clean, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = spark.createDataFrame([(3, clean, "en"), (shared, clean + " more", "en"), (shared, other, "en"), (shared, "too short", "en")], "doc_id long, text string, lang string")
    good = corpus_pipeline.drop_low_quality(spark, rows, "")
    assert sorted(r.text for r in good.collect()) == sorted([clean, clean + " more", other])
    left = [r.text for r in corpus_pipeline.drop_near_copies(spark, good, "").collect()]
    assert len(left) == 2
    assert other in left


def test_mixture_follows_the_rates(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'abc' as text", "if(id % 2 = 0, 'a', null) as source")
    rates = spark.createDataFrame([("a", 2.5), (None, 0.2)], "source string, rate double")
    mixed = mixing.replicate(docs, rates)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["a"] == pytest.approx(25_000, rel=0.03)
    assert sizes[None] == pytest.approx(2_000, rel=0.1)
    assert mixed.exceptAll(mixing.replicate(docs, rates)).isEmpty()


def test_mixture_keeps_columns_that_share_its_names(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "'abc' as text", "'a' as source", "'mine' as copy_no", "1 as _count")
    mixed = mixing.replicate(docs, spark.createDataFrame([("a", 2.0)], "source string, rate double"))
    assert mixed.columns == [*docs.columns, "shuffle_key"]
    assert mixed.select("copy_no").distinct().collect() == [("mine",)]


def test_repeated_lines_within_one_edit(spark):
    rows = [(1, "The quick brown fox jumps.\nshort"), (2, "The quick brown fix jumps.\nshirt"), (3, "The quick brown fx jumps.\n\nshort"), (4, None)]
    found = line_copies.find_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_chars=20).collect()
    assert {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in found} == {
        (1, 0): (1, 0), (1, 1): (1, 1), (2, 0): (1, 0), (2, 1): (2, 1), (3, 0): (1, 0), (3, 2): (1, 1),
    }


def test_short_lines_within_one_edit(spark):
    lines = ["short", "shirt", "x", "y", "shor", "far away", "ab", "b"]
    found = line_copies.find_repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string"), least_chars=1).collect()
    assert {r.line_no: r.keep_line_no for r in found} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 0, 5: 5, 6: 6, 7: 2}


def test_a_line_goes_only_for_one_that_stays(spark):
    lines = ["Section number 11 of the text", "Section number 12 of the text", "Section number 22 of the text", "Section number 23 of the text", "Nothing like the others here"]
    found = line_copies.find_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_doc_id, r.kept) for r in found} == {0: (0, True), 1: (0, False), 2: (2, True), 3: (2, False), 4: (4, True)}


def test_repeated_lines_equal_a_search_in_order(spark):
    draw = random.Random(6)
    texts = ["\n".join("".join(draw.choices("abé ", k=draw.randint(0, 6))) for _ in range(8)) for _ in range(40)]
    long = "".join(draw.choices("abcd ", k=200_000))
    texts += [None, long, long[:150_000] + "x" + long[150_000:], long[:-1], long + "zz"]
    want, stay = {}, []
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            if line.strip():
                near = next((place for place, other in stay if line == other or line_copies.one_edit_apart(line, other)), None)
                want[i, k] = near or (i, k)
                stay += [] if near else [((i, k), line)]
    found = line_copies.find_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in found} == want


@pytest.mark.parametrize(("a", "b", "near"), [("", "a", True), ("a", "a", False), ("ab", "ba", False), ("abc", "ac", True), ("abc", "axc", True), ("abc", "xbcx", False), ("aab", "ab", True), ("ab", "cd", False)])
def test_one_edit(a, b, near):
    assert line_copies.one_edit_apart(a, b) is line_copies.one_edit_apart(b, a) is near


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(8)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(300, 300)]
    names = list(range(301))
    draw.shuffle(names)
    links = [(names[a], names[b]) for a, b in links]
    root = {i: i for link in links for i in link if link[0] != link[1]}
    for a, b in links * 41:
        if a != b:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in found) == sorted(root.items())


@pytest.mark.parametrize("parts", [1000, 3])
def test_hot_keys_join_like_others(spark, monkeypatch, parts):
    monkeypatch.setattr(hot_keys, "PARTS", parts)
    keys = ["hot"] * 500 + [None, None] + [f"k{i % 40}" for i in range(200)] + ["unknown"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    values = rows.where("key != 'unknown'").groupBy("key").count().selectExpr("key", "upper(key) as value", "count as members")
    found = hot_keys.join_each(rows, values, "key")
    assert sorted(map(tuple, found.select("id", "key", "value").collect())) == [(i, k, k.upper()) for i, k in enumerate(keys) if k and k != "unknown"]
    assert "members" not in found.columns
    assert hot_keys.join_each(rows, values.where("false"), "key").isEmpty()
