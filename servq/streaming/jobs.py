"""Streaming intake and running reports.

Each stream reads a table as it grows (a directory of Parquet files) and keeps
its progress and state in a checkpoint folder, so a restart with the same
checkpoint continues where the last run stopped. State lives on disk (RocksDB),
not in executor memory. Results are exactly once: rows go to a Parquet sink or
to a folder named for the batch id, which a replayed batch rewrites; running
totals are merged by key, which a replay leaves unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servq.config import RESPONSE_COLUMNS, SERVICE_KEY
from servq.functions.numbers import pct
from servq.functions.ratings import favourable_cells, rating, scorable_cells
from servq.functions.text import not_blank
from servq.operators import intake
from servq.operators.slicing import filter_listed
from servq.plans.insights import REMARK_COLUMNS, newest_first
from servq.plans.slices import load_catalog
from servq.session import run_folder
from servq.sources import sinks
from servq.sources.responses import conform_response_log
from servq.sources.tables import number_in_scan_order, table_path

BATCH_COLUMN = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Size of the files that a micro-batch takes.
BATCH_BYTES = 512 * 2**20
# Numbers kept free for the rows of each micro-batch.
ROW_BITS = 38
REMARK_SCHEMA = "row_seq long, office string, service_name string, submitted_at string, transaction_date string, remarks string, dashboard_year int"


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table read as a stream, with the schema of its current files.

    A micro-batch takes files up to `BATCH_BYTES`, or `max_files` of them. Each
    has fixed costs (its state, its commits), so many small files share one.
    """
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if os.path.isfile(path):
        # A table stored as one file: watch its folder for files of that name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(base, f"{BATCH_COLUMN}={batch_id:012d}"))


def _run(builder, checkpoint: str, available_now: bool = True):
    """Start a stream with its state on disk; with `available_now` it takes what is there and ends."""
    spark = SparkSession.active()
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        builder = builder.option("checkpointLocation", checkpoint)
        query = builder.trigger(availableNow=True).start() if available_now else builder.start()
        if available_now:
            query.awaitTermination()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)
    return query


def read_batches(spark: SparkSession, base: str, schema=None) -> DataFrame:
    """All rows a stream has written to its per-batch folders."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(base)


def keep_current(totals: DataFrame, keys: list[str], sink: str, checkpoint: str, available_now: bool = True):
    """Keep the newest totals of every key of a streaming aggregation in `sink`.

    A micro-batch brings only the keys whose totals changed. They replace those
    of the last snapshot, and the result is a new one. A run deletes its own
    snapshots but the last two, so storage does not grow with the batches.
    """
    values = [c for c in totals.columns if c not in keys]
    made: list[str] = []
    if not sinks.latest_snapshot(totals.sparkSession, sink):
        made.append(sinks.write_snapshot(totals.sparkSession.createDataFrame([], totals.schema), sink))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("_new", F.lit(True))
        rows = rows.unionByName(sinks.read_latest_snapshot(spark, sink, batch.schema).withColumn("_new", F.lit(False)))
        newest = rows.groupBy(*keys).agg(F.max(F.struct("_new", *values)).alias("_v")).select(*keys, *[f"_v.{c}" for c in values])
        made.append(sinks.write_snapshot(newest, sink))
        if len(made) > 2:
            sinks.drop_snapshot(spark, made.pop(0))

    return _run(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now)


# ---------------------------------------------------------------- intake


def write_intake(batch: DataFrame, batch_id: int, catalog: DataFrame, responses: str, quarantine: str) -> None:
    """Write the response rows and the rejects of one batch of new forms.

    The batch is kept while both are written, so it is computed once. Rows get
    consecutive numbers, in a range that belongs to the batch: there is room for
    33 million batches of 274 thousand million rows each.
    """
    forms = batch.persist()
    try:
        rows, rejected = intake.ingest_forms(forms, catalog)
        numbered = number_in_scan_order(rows, "_n").withColumn("row_seq", F.lit(batch_id << ROW_BITS) + F.col("_n"))
        _write_batch(numbered.select(*RESPONSE_COLUMNS, "row_seq", "dashboard_year"), responses, batch_id)
        _write_batch(rejected, quarantine, batch_id)
    finally:
        forms.unpersist()


def ingest_stream(
    forms: DataFrame, catalog: DataFrame, responses: str, quarantine: str, checkpoint: str,
    available_now: bool = True,
):
    """Continuously validate, expand and append arriving forms.

    Redelivered submission keys are dropped by a keyed de-duplication whose
    state lives in the checkpoint, so a key yields rows once across batches and
    restarts. Late forms are processed like any other (no watermark). The
    catalog is a static table joined to every micro-batch.
    """
    unique = forms.dropDuplicates(["submission_key"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_intake(batch, batch_id, catalog, responses, quarantine)

    return _run(unique.writeStream.foreachBatch(handle), checkpoint, available_now)


def stream_ingest_forms(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Form intake run as a stream over survey_forms; returns the ingested rows."""
    base = base or run_folder(spark, "stream_ingest_forms")
    responses, quarantine = os.path.join(base, "responses"), os.path.join(base, "quarantine")
    forms = read_stream(spark, table_path(folder, "survey_forms"))
    ingest_stream(forms, load_catalog(spark, folder), responses, quarantine, os.path.join(base, "checkpoint"))
    return read_batches(spark, responses).select(*RESPONSE_COLUMNS, "row_seq")


# ---------------------------------------------------------------- running reports


def listed_responses(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """The stream's listed rows with a reporting year, conformed."""
    return filter_listed(conform_response_log(responses).where(F.col("dashboard_year").isNotNull()), catalog)


def _response_stream(spark: SparkSession, folder: str) -> DataFrame:
    stream = read_stream(spark, table_path(folder, "survey_responses"))
    return listed_responses(stream, load_catalog(spark, folder))


def remarks_stream(listed: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append the remarks of arriving responses to a Parquet table, by reporting year.

    A new remark moves all older ones down, so places are not stored: reading
    the table through `newest_first` gives every remark its current place.
    """
    remarks = listed.where(not_blank("remarks")).select(*REMARK_COLUMNS)
    writer = remarks.writeStream.format("parquet").partitionBy("dashboard_year").option("path", sink)
    return _run(writer, checkpoint, available_now)


def stream_remarks_feed(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Non-blank remarks per year and office, newest first, from a stream; late rows take their place by time."""
    base = base or run_folder(spark, "stream_remarks_feed")
    sink = os.path.join(base, "remarks")
    remarks_stream(_response_stream(spark, folder), sink, os.path.join(base, "checkpoint"))
    return newest_first(spark.read.schema(REMARK_SCHEMA).parquet(sink), "dashboard_year", "office")


def running_scores(listed: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep row count, favourable and scorable cells per year and service current."""
    keys = ["dashboard_year", *SERVICE_KEY]
    totals = listed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("response_count"),
        F.sum(favourable_cells()).cast("long").alias("favourable"),
        F.sum(scorable_cells()).cast("long").alias("scorable"),
    )
    return keep_current(totals, keys, sink, checkpoint, available_now)


def stream_running_scores(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Running row counts, scores and ratings per year and listed service, from a stream."""
    base = base or run_folder(spark, "stream_running_scores")
    sink = os.path.join(base, "scores")
    running_scores(_response_stream(spark, folder), sink, os.path.join(base, "checkpoint"))
    score = F.when(F.col("scorable") > 0, pct("favourable", "scorable"))
    return sinks.read_latest_snapshot(spark, sink).withColumn("score_pct", score).withColumn("rating", rating("score_pct"))


def office_year_counts(listed: DataFrame, rows_sink: str, submissions_sink: str, checkpoint: str, available_now: bool = True):
    """Rows and exact distinct submissions per year and office, kept current.

    Two queries over the same stream: one counts rows; the other keeps one
    state entry per (year, office, submission) through keyed de-duplication
    and counts the survivors, which gives an exact distinct count even when a
    submission's rows arrive in different batches.
    """
    keys = ["dashboard_year", "office"]
    rows = listed.groupBy(*keys).agg(F.count(F.lit(1)).alias("response_rows"))
    unique = listed.select(*keys, "dashboard_response_id").dropDuplicates()
    submissions = unique.groupBy(*keys).agg(F.count(F.lit(1)).alias("submissions"))
    return [
        keep_current(totals, keys, sink, os.path.join(checkpoint, name), available_now)
        for name, totals, sink in (("rows", rows, rows_sink), ("submissions", submissions, submissions_sink))
    ]


def stream_office_year_counts(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Running rows and exact distinct submissions per year and office, from a stream."""
    base = base or run_folder(spark, "stream_office_year_counts")
    rows_sink, subs_sink = os.path.join(base, "rows"), os.path.join(base, "submissions")
    office_year_counts(_response_stream(spark, folder), rows_sink, subs_sink, os.path.join(base, "checkpoint"))
    counts = [sinks.read_latest_snapshot(spark, sink) for sink in (rows_sink, subs_sink)]
    return counts[0].join(counts[1], ["dashboard_year", "office"], "full")
