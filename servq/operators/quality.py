"""Data-quality reports over the response logs, to guide cleaning before reporting."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import DEFAULT, Questionnaire
from servq.functions.text import not_blank
from servq.operators.ranking import number_in_order
from servq.session import broadcast_if_small, stored


def duplicate_rows(log: DataFrame, source: str) -> DataFrame:
    """(row_seq, first_row_seq, source) for each row that repeats an earlier row.

    Rows are copies when equal in every column but row_seq, nulls equal. Only
    fingerprints of all rows are shuffled. Rows whose fingerprint repeats are
    then compared in full: the first copy of each content is found by a partial
    aggregation and joined back, so that a huge group of copies is never sorted in one task.
    """
    content = [c for c in log.columns if c != "row_seq"]
    keyed = log.select(F.xxhash64(*content).alias("_print"), "*")
    repeated = stored(keyed.groupBy("_print").count().where("count > 1").select("_print"), "repeated-rows")
    rows = keyed.join(broadcast_if_small(repeated), "_print", "left_semi").select("_print", F.struct(*content).alias("_content"), "row_seq")
    firsts = rows.groupBy("_print", "_content").agg(F.min("row_seq").alias("first_row_seq"))
    return (
        rows.join(firsts, ["_print", "_content"])
        .where(F.col("row_seq") != F.col("first_row_seq"))
        .select("row_seq", "first_row_seq", F.lit(source).alias("source"))
    )


def response_quality_profile(flagged: DataFrame, q: Questionnaire = DEFAULT) -> DataFrame:
    """Per reporting year (null included): counts of each kind of problem.

    `flagged` is the conformed log with a `listed` flag.
    """
    odd_cells = reduce(
        add, [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*q.likert), 1).otherwise(0) for c in q.sqd_columns]
    )
    return flagged.groupBy("dashboard_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("service_name").isNull()).alias("blank_service"),
        F.count_if(F.col("office").isNull()).alias("null_office"),
        F.count_if(~F.col("listed")).alias("unlisted"),
        F.sum(odd_cells).cast("long").alias("odd_sqd_cells"),
        F.count_if(
            F.coalesce(F.col("cc1").startswith(q.unaware_prefix), F.lit(False)) & F.col("cc2").isNotNull()
        ).alias("unaware_with_cc2"),
        F.count_if(~F.coalesce(F.col("service_type").isin("External", "Internal"), F.lit(False))).alias("bad_type"),
    )


def write_in_candidates(unlisted: DataFrame) -> DataFrame:
    """Write-in services ranked per office by how often respondents name them."""
    named = unlisted.where(not_blank("service_name"))
    agg = named.groupBy("office", "office_display_name", "service_name").agg(
        F.count(F.lit(1)).alias("response_rows"),
        F.count_distinct("dashboard_response_id").alias("submissions"),
        F.min("dashboard_year").alias("first_year"),
        F.max("dashboard_year").alias("last_year"),
    )
    return number_in_order(agg, ["office", "office_display_name"], [F.col("response_rows").desc(), F.col("service_name").asc()], "rank")
