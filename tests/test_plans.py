"""Plan shape: no nested-loop or cartesian joins, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from servq.operators import scoring
from servq.operators.demographics import one_row_per_submission
from servq.plans import insights, jobs

REPORTS = [
    jobs.response_counts, jobs.count_submissions, jobs.worksheet_totals, jobs.overall_score,
    jobs.service_scores, jobs.unlisted_services, jobs.resolve_offices, jobs.restrict_to_grants,
    jobs.coverage_worksheet, jobs.service_scorecard, jobs.summary_metrics, jobs.summary_all_slices,
    jobs.sampling_insights, jobs.demographic_report, jobs.scorecard_all_years, insights.remarks_feed,
    jobs.grant_scoped_summary, jobs.demographics_by_office_year, jobs.coverage_all_offices_years,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_nested_loops_or_row_udfs(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "NestedLoopJoin" not in text
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.count_submissions(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "remarks" not in text and "email" not in text


@pytest.mark.parametrize("job", [jobs.summary_all_slices, jobs.grant_scoped_summary], ids=lambda j: j.__name__)
def test_summaries_read_the_logs_once(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "survey_responses" not in text  # only the facts taken from it
    assert text.count("FileScan") <= 5


def test_scores_do_not_depend_on_partitioning(spark, data_dir):
    rows = jobs.listed_year_rows(spark, os.path.join(data_dir, "sf0.001"))
    a = scoring.service_scores(rows, ["dashboard_year"])
    b = scoring.service_scores(rows.repartition(7, F.rand(3)), ["dashboard_year"])
    assert set(map(tuple, a.collect())) == set(map(tuple, b.collect()))


def test_whole_rows_are_dealt_out_before_they_are_combined(spark):
    rows = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 3, None)], "dashboard_response_id string, row_seq long, remarks string")
    firsts = one_row_per_submission(rows)
    plan = plan_text(firsts)
    assert plan.rindex("Aggregate") < plan.index("Exchange")
    assert {tuple(r) for r in firsts.collect()} == {("a", 1, "y"), ("b", 3, None)}
