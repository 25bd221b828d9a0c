"""Intermediate tables in the shared folder, and the columns operators need of a document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servq.session import run_folder

# What separates words: space, tab and the line separators.
BLANKS = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    Later steps start from the files: they are not computed twice, and a lost
    executor costs a re-read and not the whole lineage.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def shuffle_parts(spark: SparkSession) -> int:
    """How finely the session splits a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parts_for(rows: DataFrame, rows_each: int) -> int:
    """Parts of about `rows_each` rows, so that each fits into a task however many rows there are; small inputs still fill a shuffle."""
    return max(shuffle_parts(rows.sparkSession), -(-rows.count() // rows_each))


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
