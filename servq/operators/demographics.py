"""Respondent profile cross-tabs: one row per submission, recoded, counted by bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import (
    DEFAULT,
    GOVERNMENT_LONG,
    UNDISCLOSED,
    UNDISCLOSED_AGE_SEX,
    UNDISCLOSED_REGION_CLIENT,
    Questionnaire,
)
from servq.functions.text import is_blank

PROFILE_COLUMNS = ("age_group", "sex", "region", "client_type")


def one_row_per_submission(rows: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """The first row (smallest row_seq) of every submission within each slice.

    A min over a struct. Of a few columns, each task first combines the rows it
    reads. Whole rows are dealt out by submission before that: combining them
    means sorting them, and wide rows of a large input file would go to disk.
    """
    if columns is None:
        rows = rows.repartition(*by, "dashboard_response_id")
    keep = [c for c in (columns or rows.columns) if c not in (*by, "dashboard_response_id", "row_seq")]
    first = F.min(F.struct(F.col("row_seq"), *[F.col(c) for c in keep]))
    return rows.groupBy(*by, "dashboard_response_id").agg(first.alias("_first")).select(
        *by, "dashboard_response_id", "_first.row_seq", *[f"_first.{c}" for c in keep]
    )


def _undisclosed(c: str, label: str):
    col = F.col(c)
    return F.when(is_blank(col) | (col == F.lit(UNDISCLOSED)), F.lit(label)).otherwise(col)


def recode_demographics(df: DataFrame) -> DataFrame:
    """Adds `service_bucket` and recodes the four profile columns for reporting."""
    client = _undisclosed("client_type", UNDISCLOSED_REGION_CLIENT)
    return (
        df.withColumn(
            "service_bucket",
            F.when(F.lower(F.col("service_type")).contains("internal"), F.lit("Internal")).otherwise(
                F.lit("External")
            ),
        )
        .withColumn("age_group", _undisclosed("age_group", UNDISCLOSED_AGE_SEX))
        .withColumn("sex", _undisclosed("sex", UNDISCLOSED_AGE_SEX))
        .withColumn("region", _undisclosed("region", UNDISCLOSED_REGION_CLIENT))
        .withColumn(
            "client_type", F.when(client == F.lit(GOVERNMENT_LONG), F.lit("Government")).otherwise(client)
        )
    )


def _domain(q: Questionnaire, variables: Sequence[str] | None = None):
    """(ordinal, section, variable, category, position in its section) for each report row."""
    out, ordinal = [], 0
    for section, variable, categories in q.demographic_sections:
        for i, category in enumerate(categories, start=1):
            ordinal += 1
            if variables is None or variable in variables:
                out.append((ordinal, section, variable, category, i))
    return out


def _domain_array(q: Questionnaire, variables: Sequence[str] | None = None):
    return F.array(
        *[
            F.struct(
                F.lit(o).alias("ordinal"),
                F.lit(s).alias("section"),
                F.lit(v).alias("variable"),
                F.lit(c).alias("category"),
                F.lit(i).alias("position"),
            )
            for o, s, v, c, i in _domain(q, variables)
        ]
    )


def demographic_counts(
    submissions: DataFrame,
    by: Sequence[str] = (),
    variables: Sequence[str] = PROFILE_COLUMNS,
    q: Questionnaire = DEFAULT,
) -> DataFrame:
    """Zero-filled External/Internal/Total counts per profile category and slice.

    `submissions` holds one recoded row per submission. The profile columns are
    unpivoted into (variable, category) so a single aggregation counts every
    variable; the fixed domain is then attached per slice from a literal array
    (no join of the fact side), keeping questionnaire order and dropping values
    outside the domain.
    """
    stacked = submissions.select(
        *by,
        "service_bucket",
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("category")) for v in variables])
        ).alias("_p"),
    ).select(*by, "service_bucket", "_p.variable", "_p.category")
    counts = stacked.groupBy(*by, "variable", "category").agg(
        F.count_if(F.col("service_bucket") == "External").alias("external"),
        F.count_if(F.col("service_bucket") == "Internal").alias("internal"),
    )
    slices = submissions.select(*by).distinct()
    grid = slices.select(*by, F.explode(_domain_array(q, variables)).alias("_d")).select(
        *by, "_d.ordinal", "_d.section", "_d.variable", "_d.category", "_d.position"
    )
    joined = grid.join(counts, [*by, "variable", "category"], "left")
    return joined.select(
        *by,
        "ordinal",
        "section",
        "variable",
        "category",
        "position",
        F.coalesce("external", F.lit(0)).cast("long").alias("external"),
        F.coalesce("internal", F.lit(0)).cast("long").alias("internal"),
    ).withColumn("total", F.col("external") + F.col("internal"))
