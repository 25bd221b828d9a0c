"""Edge cases of the column helpers: rounding, sample sizes, bands, reasons, dates."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from servq.functions.dates import year_of
from servq.functions.numbers import pct, sample_size
from servq.functions.ratings import rating, rating_ordinal
from servq.functions.text import match_key
from servq.operators.intake import final_services


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_pct_ties_to_even(spark):
    got = one(spark, [(1, 32), (3, 32), (2, 3), (5, 0), (5, None), (-3, 8), (1, 8), (10**17, 32 * 10**17), (3 * 10**17, 32 * 10**17)], "n long, d long", pct("n", "d"))
    assert got == [3.12, 9.38, 66.67, 0.0, 0.0, -37.5, 12.5, 3.12, 9.38]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=50, max_size=50))
def test_pct_matches_exact_rational(spark, pairs):
    from fractions import Fraction

    got = one(spark, pairs, "n long, d long", pct("n", "d"))
    expect = [round(Fraction(100 * n, d), 2) for n, d in pairs]
    assert got == [float(e) for e in expect]


def test_sample_size(spark):
    got = one(spark, [(None,), (-1.0,), (0.0,), (1.0,), (50.0,), (100.0,), (1000.0,), (1e6,), (309.0,)], "n double", sample_size("n"))
    assert got == [0, 0, 0, 1, 44, 80, 278, 384, 171]


def test_sample_size_bounds(spark):
    ns = [(float(n),) for n in range(1, 3000, 7)]
    got = one(spark, ns, "n double", sample_size("n"))
    assert all(s <= n[0] and s <= 384 for s, n in zip(got, ns))


def test_rating_bands(spark):
    rows = [(59.99,), (60.0,), (80.0,), (90.0,), (94.99,), (95.0,), (None,)]
    got = one(spark, rows, "s double", rating("s"))
    assert got == ["Poor", "Fair", "Satisfactory", "Very Satisfactory", "Very Satisfactory", "Outstanding", "NA"]
    ords = one(spark, [(g,) for g in got], "r string", rating_ordinal("r"))
    assert ords == [5, 4, 3, 2, 2, 1, 6]


@pytest.mark.parametrize(
    "text,year",
    [
        ("1/1/25", 2025), ("1/1/68", 2068), ("1/1/69", 1969), ("31/12/2025", 2025), ("13/01/25", 2013),
        ("99/99/25", 2025), ("1850-01-01", None), ("", None), ("unknown", None), ("2025-03-04", 2025),
        ("March 04, 2025", 2025), ("  2025 ", 2025), (None, None), ("20250304", 2025), ("2/29/23", 2023),
        ("n/a", None), ("Sept 9, 2024", 2024),
    ],
)
def test_year_of(text, year):
    assert year_of(text) == year


def test_reporting_year_column(spark):
    from servq.functions.dates import with_reporting_year

    rows = [("1/1/25",), ("13/01/25",), (None,), ("1850-01-01",), ("1/1/25",)]
    got = with_reporting_year(spark.createDataFrame(rows, "t string"), "t", "y").collect()
    assert sorted((r["t"] or "", r["y"] or 0) for r in got) == sorted(
        [("1/1/25", 2025), ("13/01/25", 2013), ("", 0), ("1850-01-01", 0), ("1/1/25", 2025)]
    )


def test_match_key_idempotent(spark):
    rows = [(" Office of the REGISTRAR ",), ("IT-Center!!",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    once = [r[0] for r in df.select(match_key("v")).collect()]
    twice = [r[0] for r in df.select(match_key(match_key("v"))).collect()]
    assert once == ["office_of_the_registrar", "it_center_", None] and once == twice


def test_final_services(spark):
    rows = [(["A", "Other/s"], "B; A, ,C"), (["Other/s"], ";"), (["A", "A"], "X"), (None, None)]
    df = spark.createDataFrame(rows, "services array<string>, service_other string")
    got = [r[0] for r in df.select(final_services()).collect()]
    assert got == [["A", "B", "C"], [], ["A"], []]
