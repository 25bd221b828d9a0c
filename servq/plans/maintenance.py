"""Jobs that write: intake, log migration, settings saves and report bundles.

Each job writes below the session's work folder (`spark.checkpoint.dir`), in a
fresh folder per run unless a target is given, and returns what it wrote,
read back, so the result reflects the stored data.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servq.config import DEFAULT, SCOPE_LISTED
from servq.functions.dates import with_reporting_year
from servq.operators import edits as ed
from servq.operators import access, intake, quality
from servq.operators.demographics import recode_demographics
from servq.operators.privacy import withhold_small_groups
from servq.operators.slicing import filter_listed, filter_unlisted, with_listed_flag
from servq.plans import jobs
from servq.plans.slices import load_catalog, load_conformed, load_settings, load_survey, one_slice, single
from servq.session import broadcast_if_small, run_folder
from servq.sources import sinks
from servq.sources.responses import LOG_SCHEMA, RESPONSE_COLUMNS, load_import_template, to_current_layout
from servq.sources.responses import conform_response_log as conform_logs
from servq.sources.tables import exists, read_log, read_table, read_table_with_position, table_path


# ---------------------------------------------------------------- response log


def append_responses(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the legacy log to a copy of the current log, columns aligned by name.

    Legacy office/type/services stay separate columns; nothing is de-duplicated.
    """
    target = target or os.path.join(run_folder(spark, "append_responses"), "log")
    stored = read_table(spark, folder, "survey_responses")
    batch = read_table(spark, folder, "legacy_responses")
    sinks.append_responses(stored, target)
    sinks.append_responses(batch, target)
    return sinks.read_response_log(spark, target)


def conform_response_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the conformed log (both layouts) partitioned by reporting year."""
    target = target or os.path.join(run_folder(spark, "conform_response_log"), "conformed")
    conformed = load_conformed(spark, folder)
    sinks.write_by_year(conformed, target, "overwrite")
    return spark.read.schema(conformed.schema).parquet(target)


def migrate_legacy_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rewrite legacy and import-template rows in the current layout into the unified log.

    Each source has its own folder of snapshots, partitioned by reporting year,
    and readers take the newest: a rerun replaces its own rows, even where their
    year has changed since, and other sources are never touched.
    """
    target = target or os.path.join(run_folder(spark, "migrate_legacy_log"), "unified")
    legacy = to_current_layout(read_table(spark, folder, "legacy_responses"))
    imported = load_import_template(read_table_with_position(spark, folder, "import_rows"))
    rows = legacy.withColumn("source", F.lit("legacy")).unionByName(imported.withColumn("source", F.lit("import")))
    rows = with_reporting_year(rows, "transaction_date", "dashboard_year")
    sources = [os.path.join(target, name) for name in ("legacy", "import")]
    for base in sources:
        own = rows.where(F.col("source") == os.path.basename(base)).drop("source")
        sinks.write_snapshot(own, base, by_year=True)
    log = [sinks.read_latest_snapshot(spark, base, rows.drop("source").schema) for base in sources]
    return log[0].unionByName(log[1]).select(*RESPONSE_COLUMNS, "row_seq")


CONSOLIDATED_COLUMNS = (
    "row_seq", "submission_id", "dashboard_response_id", "dashboard_year", "transaction_date", "office", "office_name", "office_display_name",
    "service_type", "service_name", "age_group", "sex", "region", "client_type", "cc1", "cc2", "cc3", *DEFAULT.sqd_columns, "remarks",
)


def with_fingerprint(rows: DataFrame) -> DataFrame:
    """The consolidated log's columns and a hash of them; nulls count as a value."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in CONSOLIDATED_COLUMNS]
    return rows.select(*CONSOLIDATED_COLUMNS, F.xxhash64(*values).alias("fingerprint"))


def consolidate_response_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One log of the current and the older log and the imported rows, without retried copies, stored by reporting year.

    Every stored row keeps a fingerprint of its content. A later run adds only
    rows whose position and fingerprint are not stored yet, so that running it
    again adds nothing, and new rows of the inputs are added once. A log or
    import table that does not exist yet counts as empty.
    """
    target = target or os.path.join(run_folder(spark, "consolidate_response_log"), "log")
    parts = []
    for name in ("survey_responses", "legacy_responses"):
        log = read_log(spark, table_path(folder, name), LOG_SCHEMA)
        copies = quality.duplicate_rows(log, name).select("row_seq")
        parts.append(log.join(broadcast_if_small(copies), "row_seq", "left_anti"))
    rows = [with_fingerprint(conform_logs(*parts))]
    if exists(spark, table_path(folder, "import_rows")):
        imported = load_import_template(read_table_with_position(spark, folder, "import_rows"))
        rows.append(access.with_catalog_office(with_fingerprint(conform_logs(imported)), load_catalog(spark, folder)))
    merged = reduce(DataFrame.unionByName, rows)
    if sinks.exists(spark, target):
        merged = _not_stored(merged, spark.read.schema("row_seq long, fingerprint long").parquet(target), ["row_seq", "fingerprint"])
    sinks.write_by_year(merged, target)
    return spark.read.schema(merged.schema).parquet(target).select(*CONSOLIDATED_COLUMNS)


# ---------------------------------------------------------------- intake


def _not_stored(rows: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key, nulls included, is not in `stored` yet."""
    new, old = rows.alias("new"), stored.select(*key).distinct().alias("old")
    return new.join(old, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in key], "left_anti")


def _stored_settings(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """The newest saved settings under `base`, or the folder's own before the first save."""
    if sinks.latest_snapshot(spark, base):
        return sinks.read_latest_snapshot(spark, base)
    return load_settings(spark, folder).drop("_pos")


def ingest_survey_forms(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Ingest every submitted form once: response rows appended, rejects quarantined.

    The stored log keeps the submission key of each row. A form whose key is
    there already is skipped, whenever and however often it is delivered again.
    """
    base = target or run_folder(spark, "ingest_survey_forms")
    log_path, quarantine_path = os.path.join(base, "responses"), os.path.join(base, "quarantine")
    rows, rejected = intake.ingest_forms(read_table(spark, folder, "survey_forms"), load_catalog(spark, folder))
    first = 0
    if sinks.exists(spark, log_path):
        log = spark.read.schema("submission_key string, row_seq long").parquet(log_path)
        rows = _not_stored(rows, log, ["submission_key"])
        # Positions go on above the log's, so that the first row of a submission stays the first.
        first = (log.agg(F.max("row_seq")).first()[0] or 0) + 1
    if sinks.exists(spark, quarantine_path):
        rejected = _not_stored(rejected, spark.read.schema(rejected.schema).parquet(quarantine_path), ["submission_key"])
    rows = rows.withColumn("row_seq", F.lit(first) + F.monotonically_increasing_id())
    sinks.write_by_year(rows.select(*RESPONSE_COLUMNS, "row_seq", "submission_key", "dashboard_year"), log_path)
    rejected.write.mode("append").parquet(quarantine_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).select(*RESPONSE_COLUMNS, "row_seq")


# ---------------------------------------------------------------- settings


def _current_worksheet(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """The all-offices, listed-scope worksheet of one year."""
    return single(one_slice(load_survey(spark, folder), None, year, SCOPE_LISTED).worksheet())


def apply_worksheet_edits(
    spark: SparkSession, folder: str, year: int = jobs.EDIT_YEAR, saved_at: str = jobs.EDIT_SAVED_AT,
    rejects: str | None = None,
) -> DataFrame:
    """Settings rows to save for one year from the worksheet and the latest edits.

    Edits naming 'Other' without text are written to a rejects table with
    reason 'other_without_text'.
    """
    rejects = rejects or os.path.join(run_folder(spark, "apply_worksheet_edits"), "rejected_edits")
    edits = read_table_with_position(spark, folder, "worksheet_edits")
    rows, rejected = ed.apply_worksheet_edits(_current_worksheet(spark, folder, year), edits, year, saved_at)
    rejected.write.mode("errorifexists").parquet(rejects)
    return rows


def upsert_settings(
    spark: SparkSession, folder: str, year: int = jobs.EDIT_YEAR, saved_at: str = jobs.EDIT_SAVED_AT,
    target: str | None = None,
) -> DataFrame:
    """Merge one year's edited settings into the stored settings as a new snapshot."""
    base = target or os.path.join(run_folder(spark, "upsert_settings"), "settings")
    stored = _stored_settings(spark, folder, base)
    edits = read_table_with_position(spark, folder, "worksheet_edits")
    batch, _ = ed.apply_worksheet_edits(_current_worksheet(spark, folder, year), edits, year, saved_at)
    merged = ed.upsert_settings(stored, batch)
    sinks.write_settings_snapshot(merged, base)
    return sinks.read_latest_snapshot(spark, base)


def save_worksheet(
    spark: SparkSession, folder: str, year: int = jobs.EDIT_YEAR, saved_at: str = jobs.EDIT_SAVED_AT,
    target: str | None = None,
) -> DataFrame:
    """Apply a year's edits, merge them into the settings and snapshot the result."""
    base = target or run_folder(spark, "save_worksheet")
    apply_rows = apply_worksheet_edits(spark, folder, year, saved_at, sinks.new_snapshot_path(os.path.join(base, "rejected_edits")))
    merged = ed.upsert_settings(_stored_settings(spark, folder, os.path.join(base, "settings")), apply_rows)
    sinks.write_settings_snapshot(merged, os.path.join(base, "settings"))
    return sinks.read_latest_snapshot(spark, os.path.join(base, "settings"))


def compact_settings_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Keep only the newest save per key, written as a new snapshot."""
    from servq.operators.coverage import latest_settings

    base = target or os.path.join(run_folder(spark, "compact_settings_history"), "settings")
    sinks.write_settings_snapshot(latest_settings(load_settings(spark, folder)), base)
    return sinks.read_latest_snapshot(spark, base)


def write_settings_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The settings table written to its eight-column layout as a new snapshot."""
    base = target or os.path.join(run_folder(spark, "write_settings_snapshot"), "settings")
    sinks.write_settings_snapshot(load_settings(spark, folder).drop("_pos"), base)
    return sinks.read_latest_snapshot(spark, base)


# ---------------------------------------------------------------- quality reports


def duplicate_response_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended twice by retried saves, with the first copy's row_seq."""
    current = quality.duplicate_rows(read_table(spark, folder, "survey_responses"), "survey_responses")
    legacy = quality.duplicate_rows(read_table(spark, folder, "legacy_responses"), "legacy_responses")
    return current.unionByName(legacy)


def response_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of data problems in the response logs per reporting year."""
    survey = load_survey(spark, folder)
    return quality.response_quality_profile(with_listed_flag(survey.conformed, survey.catalog, survey.keys))


def write_in_catalog_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Write-in services ranked per office by how often respondents name them."""
    survey = load_survey(spark, folder)
    return quality.write_in_candidates(filter_unlisted(survey.conformed, survey.catalog, keys=survey.keys))


def anonymous_responses(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Survey answers to share: written without names, texts, times and ids, and never for fewer than five submissions."""
    target = target or os.path.join(run_folder(spark, "anonymous_responses"), "responses")
    log = read_log(spark, table_path(folder, "survey_responses"), LOG_SCHEMA), read_log(spark, table_path(folder, "legacy_responses"), LOG_SCHEMA)
    copies = [quality.duplicate_rows(part, "").select("row_seq") for part in log]
    once = [part.join(broadcast_if_small(own), "row_seq", "left_anti") for part, own in zip(log, copies, strict=True)]
    rows = filter_listed(conform_logs(*once).where(F.col("dashboard_year").isNotNull()), load_catalog(spark, folder))
    shared = withhold_small_groups(recode_demographics(rows))
    shared.write.mode("errorifexists").parquet(target)
    return spark.read.schema(shared.schema).parquet(target)


# ---------------------------------------------------------------- report bundle


def write_report_bundle(
    spark: SparkSession,
    folder: str,
    office: str = jobs.REPORT_OFFICE,
    year: int = jobs.REPORT_YEAR,
    scope: str = jobs.REPORT_SCOPE,
    target: str | None = None,
    today: _dt.date | None = None,
) -> DataFrame:
    """Write the five report tables of one slice under a dated name.

    Demographics, raw data, summary, scores and coverage share one persisted
    slice of rows, so the log is scanned once for all five. Returns a manifest
    of (table, path, rows).
    """
    base = target or run_folder(spark, "report_bundle")
    today = today or _dt.date.today()
    name = f"csm_report_{str(office).replace(' ', '_')}_{year}_{scope}_{today:%Y%m%d}"
    survey = load_survey(spark, folder)
    slices = one_slice(survey, office, year, scope)
    rows = slices.rows().persist()
    try:
        worksheet = slices.worksheet(rows)
        tables = {
            "demographics": single(slices.demographics(rows)).select(
                "ordinal", "section", "category", "external", "internal", "total"
            ),
            "raw_data": rows.drop("selected_office", "listed"),
            "summary": single(slices.summary(rows, worksheet)),
            "scores": single(slices.scorecard(worksheet, rows)).select(
                "office", "office_display_name", "type", "service_name", "score_text", "rating", "ordinal"
            ),
            "coverage": jobs.coverage_report_of(single(worksheet)),
        }
        paths = sinks.write_report_bundle(tables, base, name)
    finally:
        rows.unpersist()
    manifest = [(t, p, spark.read.parquet(p).count()) for t, p in paths.items()]
    return spark.createDataFrame(manifest, "table string, path string, rows long")
