"""Table access: locate a named table under a folder and read it.

Tables are stored one directory or file per name (`<folder>/<name>.parquet`,
`<folder>/<name>/`, or `<folder>/<name>.csv`). CSV is read with every column as
text, multi-line quoted values and the literal 'NA' as null, as the survey's
spreadsheets are written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(folder: str, name: str) -> str:
    """Path of table `name` under `folder`, local or remote, preferring Parquet."""
    spark = SparkSession.active()
    for candidate in (f"{name}.parquet", name, f"{name}.csv"):
        path = os.path.join(folder, candidate)
        if exists(spark, path):
            return path
    return os.path.join(folder, f"{name}.parquet")


def read_path(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return spark.read.options(**CSV_OPTIONS).csv(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_path(spark, table_path(folder, name))


def read_with_position(spark: SparkSession, path: str, name: str = "_pos") -> DataFrame:
    """Read a Parquet table and number its rows 1, 2, ... in file order.

    File order is the files' path order, then each row's index inside its file
    (Parquet's `_metadata.row_index`). Per-file row counts are the only thing
    aggregated and joined back, so numbering stays distributed and does not
    depend on how the scan is split. They are broadcast: one number for each file,
    less than what planning the scan keeps of it on the driver.
    """
    df = spark.read.parquet(path)
    data_cols = df.columns
    located = df.select(
        *data_cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        (
            F.sum("_n").over(
                Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("_n")
        ).alias("_offset"),
    )
    return (
        located.join(F.broadcast(offsets), "_file")
        .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("long"))
        .drop("_file", "_row", "_offset")
    )


def read_table_with_position(
    spark: SparkSession, folder: str, name: str, position: str = "_pos"
) -> DataFrame:
    path = table_path(folder, name)
    if path.endswith(".csv"):
        return number_in_scan_order(read_path(spark, path), position, F.col("_metadata.file_path"))
    return read_with_position(spark, path, position)


def number_in_scan_order(df: DataFrame, name: str = "_pos", part: Column | None = None) -> DataFrame:
    """Consecutive 1-based numbers: by `part`, then in the order in which the scan reads its rows.

    `part` is the partition unless another column is given, whose rows must lie
    next to each other in one partition. So do those of a multi-line CSV file,
    which is never split; the order of partitions says nothing about that of files.
    """
    tagged = df.withColumn("_part", F.spark_partition_id() if part is None else part).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    offsets = per_part.select(
        "_part",
        "_first",
        (
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("_n")
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_mid", "_first", "_offset")
    )


def read_first_existing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the first of `paths` that exists; an error names them all when none does."""
    for path in paths:
        if exists(spark, path):
            return read_path(spark, path)
    raise FileNotFoundError(f"none of these tables exists: {paths}")


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """A response log, or an empty table of `schema` when the path is missing or empty.

    A zero-byte file (a log created but never written) reads as no rows.
    """
    if not exists(spark, path) or _size(spark, path) == 0:
        return spark.createDataFrame([], schema)
    return read_path(spark, path)


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def _size(spark: SparkSession, path: str) -> int:
    fs, hpath = _status(spark, path)
    return int(fs.getContentSummary(hpath).getLength())
