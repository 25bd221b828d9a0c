"""Satisfaction scores, rating bands and the per-slice row aggregates behind the summary.

Every operator takes `by`, the grouping columns that name a slice (for example
`["dashboard_year", "selected_office"]`), so one pass reports on every office
and year; an empty `by` is a single slice. Aggregations are partial
(map-side) first, so a hot office costs no more than its share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import DEFAULT, OUTSTANDING_MIN, SERVICE_KEY, Questionnaire
from servq.functions.numbers import pct
from servq.functions.ratings import favourable_cells, rating, rating_ordinal, scorable_cells
from servq.functions.text import not_blank


def with_cell_counts(df: DataFrame, q: Questionnaire = DEFAULT) -> DataFrame:
    """Adds the row's favourable and scorable answer counts."""
    return df.withColumn("favourable", favourable_cells(q)).withColumn("scorable", scorable_cells(q))


def service_scores(rows: DataFrame, by: Sequence[str] = (), q: Questionnaire = DEFAULT) -> DataFrame:
    """Pooled score per service key: pct(favourable, scorable) cells, null with nothing scorable.

    Also carries `response_count`, the number of rows. Null key parts form
    their own groups.
    """
    keys = [*by, *SERVICE_KEY]
    agg = with_cell_counts(rows, q).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("response_count"),
        F.sum("favourable").alias("favourable"),
        F.sum("scorable").alias("scorable"),
    )
    return agg.withColumn(
        "score", F.when(F.col("scorable") > 0, pct("favourable", "scorable"))
    )


def rating_bands(scores: DataFrame, score: str = "score") -> DataFrame:
    """Adds `rating` (band of the rounded score, 'NA' without one) and `rating_ordinal`."""
    return scores.withColumn("rating", rating(score)).withColumn(
        "rating_ordinal", rating_ordinal("rating")
    )


def overall_score(rows: DataFrame, by: Sequence[str] = (), q: Questionnaire = DEFAULT) -> DataFrame:
    """Pooled score over every item cell of the slice; 0 when nothing is scorable."""
    agg = with_cell_counts(rows, q).groupBy(*by).agg(
        F.coalesce(F.sum("favourable"), F.lit(0)).cast("long").alias("favourable"),
        F.coalesce(F.sum("scorable"), F.lit(0)).cast("long").alias("scorable"),
    )
    return agg.withColumn("score", pct("favourable", "scorable"))


def count_outstanding(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of service keys whose rounded score is at least 95 per slice."""
    return scores.groupBy(*by).agg(
        F.count_if(F.col("score") >= F.lit(OUTSTANDING_MIN)).cast("long").alias("outstanding")
    )


# What `with_answer_counts` adds to a row; each adds up over rows.
ANSWER_COUNTS = ("aware", "cc2_favourable", "cc2_answered", "cc3_favourable", "cc3_answered", "favourable", "scorable")


def with_answer_counts(rows: DataFrame, q: Questionnaire = DEFAULT) -> DataFrame:
    """Adds the row's favourable and scorable answers, and 1 or 0 for each charter answer.

    aware: cc1 is one of the first three options; cc2 and cc3: answered, and
    answered favourably (easy to see, helped very much).
    """
    tests = {
        "aware": F.col("cc1").isin(*q.aware_options),
        "cc2_favourable": F.col("cc2") == F.lit(q.visible_option),
        "cc2_answered": not_blank("cc2"),
        "cc3_favourable": F.col("cc3") == F.lit(q.helpful_option),
        "cc3_answered": not_blank("cc3"),
    }
    return with_cell_counts(rows, q).withColumns({c: F.when(test, 1).otherwise(0).cast("long") for c, test in tests.items()})


def slice_aggregates(rows: DataFrame, by: Sequence[str] = (), q: Questionnaire = DEFAULT) -> DataFrame:
    """Rows, distinct submissions and the sums of ANSWER_COUNTS, in one aggregation."""
    return with_answer_counts(rows, q).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("dashboard_response_id").alias("submissions"),
        *[F.sum(c).alias(c) for c in ANSWER_COUNTS],
    )


def charter_metrics(aggregates: DataFrame) -> DataFrame:
    """Awareness (rows over submissions, may exceed 100), visibility and helpfulness."""
    return (
        aggregates.withColumn("awareness", pct("aware", "submissions"))
        .withColumn("visibility", pct("cc2_favourable", "cc2_answered"))
        .withColumn("helpfulness", pct("cc3_favourable", "cc3_answered"))
    )
