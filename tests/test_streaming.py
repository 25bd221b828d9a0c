"""Streams equal their batch form, also when stopped and restarted mid-way."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from servq.operators import intake, scoring
from servq.operators.slicing import filter_listed
from servq.plans import insights
from servq.plans.slices import load_catalog
from servq.sources import sinks
from servq.sources.responses import conform_response_log
from servq.streaming import jobs as streams


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_ingest_stream_restart_exactly_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    forms = spark.read.parquet(os.path.join(folder, "survey_forms.parquet"))
    catalog = load_catalog(spark, folder)
    source = os.path.join(scratch, "forms")
    first, second = forms.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(source, "part=1"))
    out = os.path.join(scratch, "out")
    responses, quarantine, checkpoint = (os.path.join(out, p) for p in ("responses", "quarantine", "checkpoint"))

    def run():
        stream = streams.read_stream(spark, source.rstrip("/") + "/*", max_files=1)
        streams.ingest_stream(stream.drop("part") if "part" in stream.columns else stream,
                              catalog, responses, quarantine, checkpoint)

    run()
    # Later files redeliver some already-ingested forms and bring the rest.
    second.unionByName(first.limit(20)).write.parquet(os.path.join(source, "part=2"))
    run()

    batch_rows, batch_rejected = intake.ingest_forms(forms, catalog)
    cols = ["submission_id", "submission_group_id", "office_code", "service_name", "sqd_0", "sqd_8", "remarks"]
    assert _rows(streams.read_batches(spark, responses), cols) == _rows(batch_rows, cols)
    assert _rows(streams.read_batches(spark, quarantine), ["submission_key", "reject_reason"]) == _rows(
        batch_rejected, ["submission_key", "reject_reason"]
    )


@pytest.mark.parametrize("batch_id", [8192, 2**25 - 1])
def test_late_batches_still_get_numbers(spark, data_dir, scratch, batch_id):
    folder = os.path.join(data_dir, "sf0.001")
    forms, catalog = spark.read.parquet(os.path.join(folder, "survey_forms.parquet")), load_catalog(spark, folder)
    streams.write_intake(forms, batch_id, catalog, f"{scratch}/rows", f"{scratch}/rejects")
    numbers = [r[0] for r in streams.read_batches(spark, f"{scratch}/rows").select("row_seq").collect()]
    assert len(set(numbers)) == len(numbers) > 0
    assert min(numbers) > batch_id << streams.ROW_BITS


def test_remarks_stream_equals_the_feed_after_restarts(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    log, catalog = spark.read.parquet(os.path.join(folder, "survey_responses.parquet")), load_catalog(spark, folder)
    source, sink = f"{scratch}/log", f"{scratch}/remarks"
    for part in (1, 0):
        # The older half arrives last.
        log.where(f"int(submitted_at > '2025-06') = {part}").repartition(3).write.mode("append").parquet(source)
        streams.remarks_stream(streams.listed_responses(streams.read_stream(spark, source, max_files=1), catalog), sink, f"{scratch}/checkpoint")
    got = insights.newest_first(spark.read.schema(streams.REMARK_SCHEMA).parquet(sink), "dashboard_year", "office")
    rows = filter_listed(conform_response_log(log).where("dashboard_year is not null"), catalog).where("trim(remarks) != ''")
    order = Window.partitionBy("dashboard_year", "office").orderBy(F.desc("submitted_at"), F.desc_nulls_last("transaction_date"), "row_seq")
    cols = ["row_seq", "dashboard_year", "office", "remarks", "ordinal"]
    assert _rows(got, cols) == _rows(rows.withColumn("ordinal", F.row_number().over(order)), cols)


def test_running_totals_keep_two_snapshots(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    log, catalog = spark.read.parquet(os.path.join(folder, "survey_responses.parquet")), load_catalog(spark, folder)
    log.repartition(5).write.parquet(f"{scratch}/log")
    listed = streams.listed_responses(streams.read_stream(spark, f"{scratch}/log", max_files=1), catalog)
    streams.running_scores(listed, f"{scratch}/scores", f"{scratch}/checkpoint")
    assert len([x for x in os.listdir(f"{scratch}/scores") if x.startswith("snapshot-")]) == 2
    total = sinks.read_latest_snapshot(spark, f"{scratch}/scores").agg(F.sum("response_count")).first()[0]
    assert total == filter_listed(conform_response_log(log).where("dashboard_year is not null"), catalog).count()


def test_running_scores_equal_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    got = streams.stream_running_scores(spark, folder, base=os.path.join(scratch, "scores"))
    catalog = load_catalog(spark, folder)
    log = conform_response_log(spark.read.parquet(os.path.join(folder, "survey_responses.parquet")))
    rows = filter_listed(log.where(F.col("dashboard_year").isNotNull()), catalog)
    want = scoring.service_scores(rows, ["dashboard_year"]).withColumnRenamed("score", "score_pct")
    cols = ["dashboard_year", "office", "office_display_name", "service_type", "service_name",
            "response_count", "favourable", "scorable", "score_pct"]
    assert _rows(got, cols) == _rows(want, cols)


def test_office_year_counts_equal_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    got = streams.stream_office_year_counts(spark, folder, base=os.path.join(scratch, "counts"))
    catalog = load_catalog(spark, folder)
    log = conform_response_log(spark.read.parquet(os.path.join(folder, "survey_responses.parquet")))
    rows = filter_listed(log.where(F.col("dashboard_year").isNotNull()), catalog)
    want = rows.groupBy("dashboard_year", "office").agg(
        F.count(F.lit(1)).alias("response_rows"), F.count_distinct("dashboard_response_id").alias("submissions")
    )
    cols = ["dashboard_year", "office", "response_rows", "submissions"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.fixture()
def many_files(spark, data_dir, scratch) -> str:
    """The smallest tables with forms and responses in five files each."""
    for name in ("survey_forms", "survey_responses", "service_catalog"):
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        table.repartition(1 if name == "service_catalog" else 5).write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


@pytest.mark.parametrize(
    ("job", "checkpoint"),
    [("stream_ingest_forms", ""), ("stream_office_year_counts", "rows"), ("stream_office_year_counts", "submissions"), ("stream_running_scores", "")],
)
def test_small_files_share_a_batch(spark, many_files, scratch, job, checkpoint):
    assert getattr(streams, job)(spark, many_files, base=f"{scratch}/out").count() > 0
    commits = os.listdir(os.path.join(scratch, "out", "checkpoint", checkpoint, "commits"))
    assert [x for x in commits if not x.startswith(".")] == ["0"]
