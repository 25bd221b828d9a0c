"""Writing jobs run again into the same place, and reports over rows with missing keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from servq.plans import jobs, maintenance
from servq.sources import sinks


def test_ingesting_twice_adds_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = maintenance.ingest_survey_forms(spark, folder, scratch).count()
    again = maintenance.ingest_survey_forms(spark, folder, scratch)
    assert again.count() == first == again.select("row_seq").distinct().count()
    rejects = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert rejects.count() == rejects.dropDuplicates(["submission_key"]).count()


def test_a_form_delivered_again_later_adds_nothing(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    later = {"first": "submitted_at", "again": "submitted_at + interval 1 minute"}
    for name, time in later.items():
        spark.read.parquet(f"{source}/service_catalog.parquet").write.parquet(f"{scratch}/{name}/service_catalog.parquet")
        forms = spark.read.parquet(f"{source}/survey_forms.parquet").withColumn("submitted_at", F.expr(time))
        forms.write.parquet(f"{scratch}/{name}/survey_forms.parquet")
    counts = [maintenance.ingest_survey_forms(spark, f"{scratch}/{name}", f"{scratch}/out").count() for name in later]
    assert counts[0] == counts[1] > 0


def test_consolidating_adds_each_row_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    logs = ("survey_responses", "legacy_responses", "import_rows")
    copies = maintenance.duplicate_response_rows(spark, folder).count()
    want = sum(spark.read.parquet(f"{folder}/{name}.parquet").count() for name in logs) - copies
    for _ in range(2):
        log = maintenance.consolidate_response_log(spark, folder, scratch)
        assert log.count() == log.select("row_seq").distinct().count() == want
    imported = log.where("row_seq < 0 and office_name is not null")
    assert imported.where("office is not null").count() > 0
    codes = {r[0] for r in jobs.conform_catalog(spark, folder).select("office").collect()}
    assert {r[0] for r in imported.select("office").collect()} <= codes | {None}


def test_migrating_twice_adds_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = maintenance.migrate_legacy_log(spark, folder, scratch).count()
    assert maintenance.migrate_legacy_log(spark, folder, scratch).count() == first


def test_a_second_save_keeps_the_first(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    saved = maintenance.save_worksheet(spark, folder, 2026, "2027-01-01 00:00:00", scratch).where(F.col("saved_at") == "2027-01-01 00:00:00")
    count = saved.count()
    maintenance.save_worksheet(spark, folder, 2025, "2027-01-02 00:00:00", scratch)
    newest = sinks.read_latest_snapshot(spark, os.path.join(scratch, "settings"))
    assert newest.where(F.col("saved_at") == "2027-01-01 00:00:00").count() == count > 0


def test_insights_rate_services_as_the_scorecard(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    columns = ["office", "office_display_name", "type", "service_name", "score_pct", "rating"]
    insights, card = (job(spark, folder).select(*columns) for job in (jobs.sampling_insights, jobs.service_scorecard))
    assert insights.where("rating is null").isEmpty()
    assert insights.exceptAll(card).isEmpty() and card.exceptAll(insights).isEmpty()
