"""Ranked search, spelling variants and license notices against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from servq.llm import license_notices, ranked_search, word_variants

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, item long, word string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, texts):
    """The texts with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA)


def ranked(texts, items, top):
    terms = {i: Counter(re.findall(TERM, lower(t))) for i, t in texts}
    filled = [c for c in terms.values() if c]
    n, total = len(filled), sum(c.total() for c in filled)
    df = Counter(t for c in filled for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in terms.items():
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(re.findall(TERM, lower(text))) if c[t])
            scores.append((-score, i))
        found |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top]) if s < 0}
    return found


@pytest.mark.parametrize(("step", "top"), [(256, 50), (3, 7)])
def test_ranked_documents_equal_a_plain_ranking(spark, monkeypatch, step, top):
    monkeypatch.setattr(ranked_search, "STEP_DOCUMENTS", step)
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 2000)
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.4)) % 300}" for _ in range(4000)] + ["É9", "漢字", "Word", "word", "a-b"]
    texts = [(i, " ".join(draw.choices(words, k=draw.randint(0, 90)))) for i in range(300)]
    texts += [(900, None), (901, ""), (902, " -- "), (903, "w1 " * 20_000), (904, texts[3][1]), (905, texts[3][1])]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 30, 150])))) for i in range(25)] + [(90, None), (91, ""), (92, "nowhere")]
    found = ranked_search.rank_documents(table(spark, texts).repartition(5), spark.createDataFrame(items, "item_id long, text string"), top)
    assert {tuple(r) for r in found.collect()} == ranked(texts, items, top)


def test_ranking_of_empty_tables_and_null_ids(spark):
    none, items = table(spark, []), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(none, items).count() == 0
    assert ranked_search.rank_documents(table(spark, [(1, "a")]), items.where("false")).count() == 0
    rows = table(spark, [(None, "a c"), (7, "a c"), (None, "d"), (8, "e"), (9, "f")])
    assert [(r.rank, r.doc_id) for r in ranked_search.rank_documents(rows, items).orderBy("rank").collect()] == [(1, 7), (2, None)]


def variants(texts):
    counts = Counter()
    for i, t in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = lower(run)
            h = crc32(f"{i}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}
    cut = defaultdict(set)
    for w in n:
        for i in range(len(w)):
            cut[w[:i] + "*" + w[i + 1 :]].add(w)
            cut[w[:i] + w[i + 1 :]].add(w)
    near = {w: {v for i in range(len(w)) for key in (w[:i] + "*" + w[i + 1 :], w[:i] + w[i + 1 :]) for v in cut[key] | ({key} & n.keys()) if "*" in key or v == key} for w in n}
    for w in n:
        for v in near[w]:
            near[v].add(w)
    form = {}
    for w in n:
        best = min(((-n[v], v) for v in near[w] - {w}), default=None)
        if best and -best[0] >= 10 * n[w]:
            form[w] = best[1]
    found = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, n[w], len(near[w] - {w}), n.get(form.get(w)))
    return found


@pytest.mark.parametrize("turn", [1 << 20, 40])
def test_spelling_variants_equal_a_plain_version(spark, monkeypatch, turn):
    monkeypatch.setattr(word_variants, "TURN_BLOCKS", turn)
    draw = random.Random(turn)
    base = ["aabbccdd", "aabbccde", "Überlegung", "mississippi", "éléphant", "abcdefgh", "aabbccd", "x" * 9, "y" * 60, "y" * 61]
    texts = []
    for i in range(400):
        words = []
        for _ in range(20):
            w = list(draw.choices(base, [200, 20, 5, 9, 9, 1, 2, 9, 9, 1])[0])
            if draw.random() < 0.1:
                w[draw.randrange(len(w))] = draw.choice(["", "a", "é", "z"])
            words.append("".join(w))
        texts.append((i, draw.choice([" ", "-", "1"]).join(words)))
    texts += [(900, None), (901, ""), (902, "Z" * 100_000 + " " + "Z" * 100_000)]
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in word_variants.group_variants(table(spark, texts)).collect()}
    assert found == variants(texts)
    assert any(r[0] and r[0] != r[1] for r in found.values())


def test_spelling_variants_of_an_empty_table(spark):
    assert word_variants.group_variants(table(spark, [])).count() == 0
    assert word_variants.group_variants(table(spark, [(None, "nothing twice")])).count() == 0


def scanned(text, share=0.9):
    words = re.findall(TERM, lower(text))
    places = {(k, label) for p, label in license_notices.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()}
    base = {label for _, label in places}
    labels, score = set(base), 0.0
    for label, notice in license_notices.NOTICES:
        own = re.findall(TERM, lower(notice))
        for start in range(-len(own), len(words), len(own)):
            held = len(set(own) & set(words[max(start, 0) : start + 2 * len(own)]))
            if held >= math.ceil(share * len(set(own))):
                labels.add(label)
                score = max(score, held / len(set(own)))
    spots = [k for k, _ in places]
    return len(words), len(spots), min(spots, default=None), max(spots, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), pytest.approx(score)


def test_license_notices_equal_a_plain_scan(spark):
    draw = random.Random(2)
    notices = [n for _, n in license_notices.NOTICES]
    vocabulary = [w for n in notices for w in n.split()] + ["mit license", "MIT  License", "apache-license", "general public license", "lorem", "ipsum"] * 4
    texts = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 80)))) for i in range(150)]
    for i in range(150, 300):
        words = draw.choice(notices).split()
        if i % 3 == 0:
            words[draw.randrange(len(words))] = "other"
        texts.append((i, " ".join(draw.choices(["lorem", "the", "software"], k=draw.randint(0, 70)) + words + ["end"] * draw.randint(0, 40))))
    texts += [(900, None), (901, ""), (902, "mit"), (903, "license"), (904, "The MIT license"), (905, "lorem " * 50_000 + notices[2]), (906, "İ mit license"), (907, "mit licenses")]
    found = license_notices.scan_licenses(table(spark, texts).repartition(3))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {i: scanned(t) for i, t in texts}


def test_every_notice_is_found_wherever_it_stands(spark):
    texts = [(1000 * i + k, "word " * k + text) for i, (_, text) in enumerate(license_notices.NOTICES) for k in range(0, 60, 7)]
    found = {r.doc_id: r for r in license_notices.scan_licenses(table(spark, texts)).collect()}
    assert all(license_notices.NOTICES[i // 1000][0] in r.labels.split(",") and r.score == 1 for i, r in found.items())


def test_license_scan_of_an_empty_table(spark):
    assert license_notices.scan_licenses(table(spark, [])).count() == 0
