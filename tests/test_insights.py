"""Detailed reports: hand-derived values on the golden survey, and plain Python versions on sampled data."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import Window
from pyspark.sql import functions as F

from servq.config import CC1_OPTIONS, CC2_OPTIONS, CC3_OPTIONS, SQD_COLUMNS
from servq.operators import privacy
from servq.operators.demographics import PROFILE_COLUMNS, recode_demographics
from servq.operators.ranking import number_in_order
from servq.operators.wording import with_expected_score
from servq.plans import insights, jobs
from tests.golden import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made up for the test: responses two years before the others, one to a service typed by hand.
    early = [
        (8, "G7", "2023-05-01", "REG", "External", "Transcript", "Male", (1, 1, 1), "SSSSSSSSS"),
        (9, "G8", "2023-05-01", None, "Internal", " records  CHECK", "Male", (1, 1, 1), "SSSSSSSSS"),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("insights")), early)


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    """The listed rows of a small survey, by year and office."""
    found = defaultdict(list)
    for r in jobs.listed_year_rows(spark, f"{data_dir}/sf0.001").collect():
        found[r["dashboard_year"], r["office"]].append(r)
    return found


def pct(n, d):
    return pytest.approx(100 * n / d if d else 0, abs=0.0051)


def cells(row, columns=SQD_COLUMNS):
    answers = [row[c] for c in columns if row[c] and row[c].strip() and row[c] != "Not applicable"]
    return sum(a in ("Strongly Agree", "Agree") for a in answers), len(answers)


def test_trend_compares_calendar_years(spark, folder):
    got = {(r["dashboard_year"], r["office"]): tuple(r)[2:] for r in insights.office_year_trend(spark, folder).collect()}
    assert got[2023, "REG"] == (100, None, 1, None, 0, None)
    assert got[2025, "REG"] == (91.43, None, 3, None, 2.73, None)
    assert got[2026, "REG"] == (0, -91.43, 1, -2, 0, None)
    assert got[2026, "LIB"] == (0, None, 0, -1, 0, None)


def test_weighted_scores(spark, folder):
    got = {(r["dashboard_year"], r["office"]): tuple(r)[2:] for r in insights.transaction_weighted_scores(spark, folder).collect()}
    assert got[2025, "REG"] == (92.68, 91.43, 110)
    assert got[2025, "LIB"] == (None, None, 0)


def test_shortfalls_and_conflicts(spark, folder):
    short = {r["service_name"]: r for r in insights.participation_shortfalls(spark, folder).where("dashboard_year = 2025").collect()}
    assert {k: (r["missing_responses"], r["reasons"], r["other_reason"]) for k, r in short.items()} == {"Transcript": (78, [], ""), "Enrollment": (9, [], "")}
    conflicts = insights.coverage_conflicts(spark, folder).where("dashboard_year >= 2025").collect()
    assert {(r["dashboard_year"], r["service_name"], r["conflict"]) for r in conflicts} == {
        (2025, "Borrowing", "responses, but no transactions"), (2026, "Transcript", "responses, but no transactions"),
    }


def test_offices_a_user_may_pick(spark, folder):
    got = sorted((r["username"], r["ordinal"], r["office"], r["label"]) for r in insights.user_office_choices(spark, folder).collect())
    library, registrar = ("LIB", "Library"), ("REG", "Office of the Registrar")
    assert got == [
        ("ann", 1, *library), ("ann", 2, *registrar), ("bob", 1, "All", "All Offices"), ("bob", 2, *library), ("bob", 3, *registrar), ("dan", 1, *registrar),
    ]


def test_remark_terms_equal_a_plain_count(spark, data_dir, rows):
    want = {}
    for key, group in rows.items():
        users, sums = defaultdict(set), defaultdict(lambda: [0, 0])
        for r in group:
            for term in {t.lower() for t in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", r["remarks"] or "")}:
                users[term].add(r["dashboard_response_id"])
                sums[term] = [a + b for a, b in zip(sums[term], cells(r), strict=True)]
        want |= {(*key, t): (len(users[t]), *sums[t]) for t in users}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in insights.remark_terms(spark, f"{data_dir}/sf0.001").collect()}
    assert {k: v[:3] for k, v in got.items()} == want
    assert all(score == (pct(f, n) if n else None) for _, f, n, score in got.values())


def test_dimension_scores_equal_a_plain_count(spark, data_dir, rows):
    got = insights.dimension_scores(spark, f"{data_dir}/sf0.001").collect()
    assert len(got) == 9 * len(rows)
    for r in got:
        group = rows[r["dashboard_year"], r["office"]]
        counts = [cells(x, [r["item"]]) for x in group]
        assert (r["favourable"], r["scorable"]) == tuple(map(sum, zip(*counts, strict=True)))
        assert (r["neither"], r["not_applicable"]) == tuple(sum(x[r["item"]] == label for x in group) for label in ("Neither Agree nor Disagree", "Not applicable"))
        assert r["strongly_agree"] + r["agree"] == r["favourable"]
        assert r["dimension"][0] == r["item"][-1]


def test_charter_answers_equal_a_plain_count(spark, data_dir, rows):
    want = {}
    for key, group in rows.items():
        firsts = {}
        for r in sorted(group, key=lambda r: r["row_seq"]):
            firsts.setdefault(r["dashboard_response_id"], r)
        for question, options in {"cc1": CC1_OPTIONS, "cc2": CC2_OPTIONS, "cc3": CC3_OPTIONS}.items():
            answers = [r[question] for r in firsts.values()]
            base = len(answers) if question == "cc1" else sum(a is not None for a in answers)
            want |= {(*key, question, i): (answers.count(text), pct(answers.count(text), base)) for i, text in enumerate(options, 1)}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in insights.charter_answers(spark, f"{data_dir}/sf0.001").collect()} == want


def test_remarks_of_a_service_keep_the_order_of_the_feed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    own = Window.partitionBy("dashboard_year", "office", "service_name").orderBy("ordinal")
    want = insights.remarks_feed(spark, folder).withColumn("ordinal", F.row_number().over(own))
    assert set(map(tuple, insights.remarks_by_service(spark, folder).collect())) == set(map(tuple, want.collect()))


def test_places_in_a_group_larger_than_a_task(spark, request):
    # Small ranges would be read together, as one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    rows = spark.range(5000).selectExpr("id", "if(id % 50 = 0, null, 'one') as office", "id * 7919 % 5000 as at").repartition(6)
    got = number_in_order(rows, ["office"], [F.col("at").desc()])
    want = rows.withColumn("ordinal", F.row_number().over(Window.partitionBy("office").orderBy(F.desc("at"))))
    assert set(map(tuple, got.collect())) == set(map(tuple, want.collect()))
    ranges = spark.read.parquet(got.inputFiles()[0].rsplit("/", 1)[0]).where("office = 'one'").groupBy("_range").count()
    assert ranges.count() > 1


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_typed_services_find_their_listed_one(spark, folder):
    found = {r["service_name"]: tuple(r)[2:] for r in insights.write_in_matches(spark, folder).where("office = 'REG'").collect()}
    distance, nearest = min((edits("locker rental", name.lower()), name) for name in ("Transcript", "Enrollment", "Records Check"))
    assert found == {"Locker Rental": (1, nearest, distance), " records  CHECK": (1, "Records Check", 0)}


def test_drivers_equal_a_numeric_fit(spark, data_dir, rows):
    steps = {"Strongly Agree": 5, "Agree": 4, "Neither Agree nor Disagree": 3, "Disagree": 2, "Strongly Disagree": 1}
    got = defaultdict(dict)
    for r in insights.satisfaction_drivers(spark, f"{data_dir}/sf0.001").collect():
        got[r["dashboard_year"], r["office"]][r["item"]] = (r["answers"], r["effect"])
    assert got.keys() == rows.keys()
    fitted = 0
    for key, group in rows.items():
        used = np.array([[steps[r[c]] for c in SQD_COLUMNS] for r in group if all(r[c] in steps for c in SQD_COLUMNS)]).reshape(-1, 9)
        x = np.column_stack([np.ones(len(used)), used[:, 1:]])
        found = [got[key][f"sqd_{i}"] for i in range(1, 9)]
        assert {n for n, _ in found} == {len(used)}
        if len(used) and np.linalg.matrix_rank(x) == 9:
            fitted += 1
            assert [e for _, e in found] == pytest.approx(np.linalg.lstsq(x, used[:, 0], rcond=None)[0][1:], abs=1e-4)
        else:
            assert {e for _, e in found} == {None}
    assert fitted


def test_small_groups_are_withheld(spark, data_dir):
    rows = recode_demographics(jobs.listed_year_rows(spark, f"{data_dir}/sf0.01"))
    got = privacy.withhold_small_groups(rows, least=3)
    services, profiles = defaultdict(set), defaultdict(set)
    found = [(tuple(r[c] for c in privacy.SERVICE), tuple(r[c] for c in PROFILE_COLUMNS), r["dashboard_response_id"]) for r in rows.collect()]
    for service, profile, submission in found:
        services[service].add(submission)
        profiles[service, profile].add(submission)
    small = defaultdict(set)
    for (service, _), own in profiles.items():
        small[service] |= own if len(own) < 3 else set()
    want = Counter()
    for service, profile, _ in found:
        if len(services[service]) >= 3:
            hidden = len(profiles[service, profile]) < 3 or 0 < len(small[service]) < 3
            want[service, ("Withheld",) * 4 if hidden else profile] += 1
    assert Counter((tuple(r[c] for c in privacy.SERVICE), tuple(r[c] for c in PROFILE_COLUMNS)) for r in got.collect()) == want
    assert any(profile[0] != "Withheld" for _, profile in want)


def remarks_of(decides, count=1200, seed=5):
    """Made up for the test: remarks of random words, whose score follows the word 'slow' or nothing."""
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        words = [f"w{x}" for x in draw.integers(0, 300, draw.integers(1, 12))]
        slow = draw.random() < 0.4
        score = (0.0 if slow else 100.0) if decides else float(draw.choice([0, 50, 100, 100, 100]))
        rows.append((f"G{i}", " ".join([*words, "Slow!"] if slow else words), score))
    return rows


@pytest.mark.parametrize(("decides", "most"), [(True, 0.1), (False, 1.1)])
def test_expected_scores_follow_the_wording(spark, decides, most):
    df = spark.createDataFrame(remarks_of(decides), "author string, text string, score double")
    found = with_expected_score(df, "text", "score", "author").collect()
    scores = np.array([r["score"] for r in found])
    gaps = scores - np.array([r["expected_score"] for r in found])
    assert len(found) == 1200
    assert (gaps**2).mean() <= most * scores.var()


def test_own_scores_do_not_count(spark):
    rows = remarks_of(True, 60)

    def expected(score):
        df = spark.createDataFrame([*rows, ("H", "slow", score), ("H", None, score)], "author string, text string, score double")
        return {(r["author"], r["text"]): r["expected_score"] for r in with_expected_score(df, "text", "score", "author").collect() if r["author"] == "H"}

    assert expected(0.0) == expected(100.0)


def test_expected_score_of_few_authors(spark):
    def expected(*rows):
        df = spark.createDataFrame(list(rows), "author string, text string, score double")
        return sorted((r["author"], r["expected_score"]) for r in with_expected_score(df, "text", "score", "author").collect())

    assert expected() == []
    assert expected(("A", "good", 100.0), ("A", "!", 50.0)) == [("A", None), ("A", None)]
    assert expected(("A", "good", 100.0), ("B", "bad", 40.0)) == [("A", 40.0), ("B", 100.0)]


def test_hidden_complaints_cover_the_scored_remarks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = {r["row_seq"]: r for r in insights.hidden_complaints(spark, folder).collect()}
    listed = {r["row_seq"]: r for r in jobs.listed_year_rows(spark, folder).collect()}
    feed = [r["row_seq"] for r in insights.remarks_feed(spark, folder).collect()]
    assert set(found) == {x for x in feed if cells(listed[x])[1]}
    groups = defaultdict(list)
    for r in found.values():
        assert r["row_score"] == pct(*cells(listed[r["row_seq"]]))
        assert r["gap"] == r["row_score"] - r["expected_score"]
        groups[r["dashboard_year"], r["office"]].append(r)
    for own in groups.values():
        assert [r["ordinal"] for r in sorted(own, key=lambda r: (-r["gap"], r["row_seq"]))] == list(range(1, len(own) + 1))


def test_rows_to_number_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count(value):
        seen.add(1)
        return value

    rows = spark.range(100).select((F.col("id") % 3).alias("team"), count("id").alias("at"))
    got = number_in_order(rows, ["team"], [F.col("at").desc()]).collect()
    assert {(r.team, r.at, r.ordinal) for r in got} == {(i % 3, i, len(range(i, 100, 3))) for i in range(100)}
    assert seen.value == 100
