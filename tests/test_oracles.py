"""Spark jobs against independent DuckDB statements over the sf0.01 tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from servq.plans import jobs, maintenance
from servq.plans.oracles import ORACLE_SQL

TABLES = (
    "survey_responses", "legacy_responses", "import_rows", "service_catalog",
    "office_grants", "coverage_settings", "survey_forms", "worksheet_edits",
)

JOBS = {
    "response_counts": jobs.response_counts,
    "count_submissions": jobs.count_submissions,
    "charter_awareness": jobs.charter_awareness,
    "charter_visibility": jobs.charter_visibility,
    "charter_helpfulness": jobs.charter_helpfulness,
    "overall_score": jobs.overall_score,
    "service_scores": jobs.service_scores,
    "count_outstanding": jobs.count_outstanding,
    "unlisted_services": jobs.unlisted_services,
    "reporting_year": jobs.reporting_year,
    "response_ids": jobs.response_ids,
    "clean_grants": jobs.clean_grants,
    "latest_settings": jobs.latest_settings,
    "duplicate_response_rows": maintenance.duplicate_response_rows,
    "office_directory": jobs.office_directory,
    "responded_services": jobs.responded_services,
    "rating_bands": jobs.rating_bands,
    "read_settings": jobs.read_settings,
    "match_keys": jobs.match_keys,
    "reject_invalid_forms": jobs.reject_invalid_forms,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 2)
    return v


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle(spark, con, folder, name):
    expected = con.sql(ORACLE_SQL[name])
    cols = expected.columns
    want = Counter(tuple(_norm(v) for v in row) for row in expected.fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in JOBS[name](spark, folder).select(*cols).collect())
    assert got == want, f"{name}: {list((got - want).items())[:3]} vs {list((want - got).items())[:3]}"
