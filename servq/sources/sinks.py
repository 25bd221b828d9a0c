"""Writers: the partitioned response log, settings snapshots and report bundles.

Settings and other keyed tables are never rewritten in place: each save is a
new snapshot directory, and readers take the newest complete one (the one
with a `_SUCCESS` marker), so the previous snapshot stays readable until the
new one is finished.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from servq.config import SETTINGS_COLUMNS
from servq.functions.dates import with_reporting_year as add_reporting_year

SNAPSHOT_PREFIX = "snapshot-"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_YEARS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def with_reporting_year(df: DataFrame) -> DataFrame:
    """Adds `dashboard_year` from transaction_date, unless present."""
    if "dashboard_year" in df.columns:
        return df
    return add_reporting_year(df, "transaction_date", "dashboard_year")


def write_by_year(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write a log partitioned by reporting year, without sorting it.

    A task keeps the files of up to `OPEN_YEARS` years open side by side. Only
    rows of further years are sorted, which in a large log would go to disk.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES, None)
    conf.set(OPEN_FILES, OPEN_YEARS)
    try:
        df.write.mode(mode).partitionBy("dashboard_year").parquet(path)
    finally:
        conf.unset(OPEN_FILES) if before is None else conf.set(OPEN_FILES, before)


def append_responses(df: DataFrame, path: str) -> None:
    """Append rows to the response log, partitioned by reporting year.

    Columns align by name on read (Parquet schema merging), so a batch in
    another layout appends without disturbing stored rows.
    """
    write_by_year(with_reporting_year(df), path)


def read_response_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def new_snapshot_path(base: str) -> str:
    """A snapshot directory name that sorts after every earlier one."""
    return f"{base.rstrip('/')}/{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_snapshot(spark: SparkSession, base: str) -> str | None:
    """The newest complete snapshot under `base`, or None."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return None
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append(status.getPath().toString())
    return max(done, key=lambda p: p.rsplit("/", 1)[-1]) if done else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def write_snapshot(df: DataFrame, base: str, by_year: bool = False) -> str:
    """Write `df` as a new snapshot under `base`, partitioned by reporting year if asked, and return its path."""
    path = new_snapshot_path(base)
    if by_year:
        write_by_year(df, path, "errorifexists")
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def drop_snapshot(spark: SparkSession, path: str) -> None:
    """Delete a snapshot that this run wrote and has since replaced."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def settings_layout(df: DataFrame) -> DataFrame:
    """The fixed eight settings columns: null text as '', year int, total double."""
    text = {"office_name", "service_type", "service_name", "csm_coverage", "remarks", "saved_at"}
    return df.select(
        *[
            (F.coalesce(F.col(c).cast("string"), F.lit("")) if c in text else F.col(c)).alias(c)
            for c in SETTINGS_COLUMNS
        ]
    ).withColumn("dashboard_year", F.col("dashboard_year").cast("int")).withColumn(
        "total_transaction", F.col("total_transaction").cast("double")
    )


def write_settings_snapshot(df: DataFrame, base: str) -> str:
    return write_snapshot(settings_layout(df), base)


def read_latest_snapshot(spark: SparkSession, base: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete snapshot; with a schema, one without rows can be read too."""
    path = latest_snapshot(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {base}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_report_bundle(tables: dict[str, DataFrame], base: str, name: str) -> dict[str, str]:
    """Write each report table under `<base>/<name>/<table>` and return the paths."""
    paths = {}
    for table, df in tables.items():
        path = f"{base.rstrip('/')}/{name}/{table}"
        df.write.mode("errorifexists").parquet(path)
        paths[table] = path
    return paths
