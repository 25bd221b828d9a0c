"""Reports without a single SQL statement, checked against brute-force versions."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from servq.functions.text import not_blank
from servq.operators import access
from servq.plans import insights, jobs
from servq.plans.slices import load_survey


def test_remarks_feed_equals_plain_window(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = insights.remarks_feed(spark, folder)
    survey = load_survey(spark, folder)
    from servq.operators.slicing import filter_listed

    rows = filter_listed(survey.conformed.where(F.col("dashboard_year").isNotNull()), survey.catalog)
    rows = rows.where(not_blank("remarks"))
    w = Window.partitionBy("dashboard_year", "office").orderBy(
        F.col("submitted_at").desc_nulls_last(), F.col("transaction_date").desc_nulls_last(), "row_seq"
    )
    want = rows.select("row_seq", "dashboard_year", "office", F.row_number().over(w).alias("ordinal"))
    cols = ["row_seq", "dashboard_year", "office", "ordinal"]
    assert set(map(tuple, got.select(*cols).collect())) == set(map(tuple, want.collect()))


def test_grant_restriction_equals_office_filter(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    survey = load_survey(spark, folder)
    resolved = access.resolve_grants(jobs.clean_grants(spark, folder), survey.catalog)
    grants = {r["username"]: r for r in resolved.where("valid").collect()}
    tagged = access.with_granted_users(survey.conformed, resolved)
    for user in sorted(grants)[:3]:
        scopes = [r["scope"] for r in resolved.where(F.col("valid") & (F.col("username") == user)).collect()]
        if "all" in scopes:
            want = {r["row_seq"] for r in survey.conformed.select("row_seq").collect()}
        else:
            cond = F.lit(False)
            for code in scopes:
                cond = cond | (F.col("office") == code) | (F.col("office_name") == code) | (F.col("office_display_name") == code)
            want = {r["row_seq"] for r in survey.conformed.where(cond).select("row_seq").collect()}
        got = {r["row_seq"] for r in access.restrict_to_grants(survey.conformed, resolved, user).select("row_seq").collect()}
        assert got == want
        assert {r["row_seq"] for r in tagged.where(F.col("username") == user).select("row_seq").collect()} == want


def test_approx_counts_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {(r[0], r[1]): r[2] for r in jobs.count_submissions(spark, folder).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_submission_counts(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_demographics_all_offices_not_sum_of_offices(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = jobs.demographics_by_office_year(spark, folder)
    keys = df.groupBy("dashboard_year", "selected_office").count().collect()
    assert all(r["count"] == 32 for r in keys)
    single = jobs.demographic_report(spark, folder, office="All", year=2025, scope="cc_listed_only")
    multi = df.where("selected_office = 'All' and dashboard_year = 2025").drop("dashboard_year", "selected_office")
    cols = ["ordinal", "section", "category", "external", "internal", "total"]
    assert set(map(tuple, single.select(*cols).collect())) == set(map(tuple, multi.select(*cols).collect()))
