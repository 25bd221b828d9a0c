"""Readers and writers: CSV logs with multi-line remarks, missing logs, snapshots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from servq.config import RESPONSE_COLUMNS
from servq.plans import maintenance
from servq.sources import sinks
from servq.sources.responses import conform_response_log
from servq.sources.settings import read_settings
from servq.sources.tables import read_first_existing, read_log, read_path, read_table_with_position


def test_csv_log_keeps_multiline_remarks(spark, scratch):
    # A made-up two-row log; the remark spans two lines and holds quotes.
    path = os.path.join(scratch, "log.csv")
    header = ",".join(RESPONSE_COLUMNS + ("row_seq",))
    values = ["G1-01", "G1", "2025-01-01 00:00:00", "1/15/25"] + [""] * 27 + ["1"]
    values[RESPONSE_COLUMNS.index("remarks")] = '"Slow line\nsecond line, with ""quotes"""'
    other = list(values)
    other[0], other[-1] = "G1-02", "2"
    other[RESPONSE_COLUMNS.index("remarks")] = "NA"
    with open(path, "w") as f:
        f.write(header + "\n" + ",".join(values) + "\n" + ",".join(other) + "\n")
    rows = {r["row_seq"]: r for r in conform_response_log(read_path(spark, path)).collect()}
    assert rows[1]["remarks"] == 'Slow line\nsecond line, with "quotes"'
    assert rows[2]["remarks"] is None
    assert rows[1]["dashboard_year"] == 2025


def test_missing_and_empty_logs_are_empty_tables(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField("submission_id", StringType())])
    assert read_log(spark, os.path.join(scratch, "absent.parquet"), schema).count() == 0
    empty = os.path.join(scratch, "empty.csv")
    open(empty, "w").close()
    assert read_log(spark, empty, schema).count() == 0


def test_first_existing_table(spark, scratch):
    path = os.path.join(scratch, "b.csv")
    with open(path, "w") as f:
        f.write("office_name,services\nRegistrar,Transcript\n")
    df = read_first_existing(spark, [os.path.join(scratch, "a.csv"), path])
    assert df.count() == 1


def test_settings_snapshot_round_trip(spark, scratch):
    raw = spark.createDataFrame(
        [("Office", "2025.0", "External", "S", None, " 40 ", None, "2025-01-01 00:00:00"),
         ("Office", "FY", "External", "S", "Yes", "1,250", "x", "")],
        "office_name string, dashboard_year string, service_type string, service_name string, "
        "csm_coverage string, total_transaction string, remarks string, saved_at string",
    )
    settings = read_settings(raw)
    base = os.path.join(scratch, "settings")
    first = sinks.write_settings_snapshot(settings, base)
    second = sinks.write_settings_snapshot(settings, base)
    assert sinks.latest_snapshot(spark, base).endswith(os.path.basename(second))
    assert first != second
    rows = {r["dashboard_year"]: r for r in sinks.read_latest_snapshot(spark, base).collect()}
    assert rows[2025]["total_transaction"] == 40.0 and rows[2025]["csm_coverage"] == ""
    assert rows[None]["total_transaction"] is None and rows[None]["remarks"] == "x"
    assert sinks.read_latest_snapshot(spark, base).columns == list(settings.columns)


def test_rows_of_several_csv_files_are_numbered_by_file(spark, scratch):
    folder = os.path.join(scratch, "log.csv")
    os.mkdir(folder)
    # Spark reads large files first, which is not their order here.
    wanted = []
    for k, size in enumerate([1, 40, 3, 0, 200]):
        rows = [f"{k}-{i}" for i in range(size)]
        with open(os.path.join(folder, f"part-{k}.csv"), "w") as f:
            f.write("value\n" + "".join(f"{r}\n" for r in rows))
        wanted += rows
    found = read_table_with_position(spark, "file://" + scratch, "log").orderBy("_pos").collect()
    assert [(r["_pos"], r["value"]) for r in found] == list(enumerate(wanted, 1))


@pytest.mark.parametrize("job", ["append_responses", "conform_response_log"])
def test_logs_are_written_by_year_without_sorting(spark, data_dir, scratch, monkeypatch, job):
    used, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **options):
        used.append(spark.conf.get(sinks.OPEN_FILES))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(sinks.OPEN_FILES)
    folder = os.path.join(data_dir, "sf0.001")
    rows = getattr(maintenance, job)(spark, folder, f"{scratch}/log").count()
    assert rows == sum(spark.read.parquet(f"{folder}/{name}.parquet").count() for name in ("survey_responses", "legacy_responses"))
    assert used and set(used) == {str(sinks.OPEN_YEARS)}
    assert spark.conf.get(sinks.OPEN_FILES) == before


def test_more_years_than_open_files(spark, scratch):
    rows = spark.range(0, 1000, 1, 2).selectExpr("id", "int(1950 + id % 40) AS dashboard_year")
    sinks.write_by_year(rows, f"{scratch}/log")
    stored = spark.read.parquet(f"{scratch}/log").select("id", "dashboard_year")
    assert stored.count() == 1000 and stored.exceptAll(rows).isEmpty()
