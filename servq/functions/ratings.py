"""Service-quality scoring: favourable and scorable answer counts, bands and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from servq.config import (
    DEFAULT,
    NOT_YET_RATED,
    RATING_BANDS,
    UNRATED,
    UNRATED_ORDINAL,
    Questionnaire,
)
from servq.functions.text import col_of


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def favourable_cells(q: Questionnaire = DEFAULT) -> Column:
    """Number of the row's items answered exactly 'Strongly Agree' or 'Agree'."""
    fav = _sql_list(q.favourable)
    terms = [f"CASE WHEN {c} IN ({fav}) THEN 1 ELSE 0 END" for c in q.sqd_columns]
    return F.expr("CAST(" + " + ".join(terms) + " AS BIGINT)")


def scorable_cells(q: Questionnaire = DEFAULT) -> Column:
    """Number of the row's items that are answered and not 'Not applicable'."""
    na = _sql_list([q.not_applicable])
    terms = [
        f"CASE WHEN {c} IS NOT NULL AND trim(LEADING ' \t\r\n' FROM {c}) <> '' AND {c} <> {na} THEN 1 ELSE 0 END"
        for c in q.sqd_columns
    ]
    return F.expr("CAST(" + " + ".join(terms) + " AS BIGINT)")


def rating(score: Column | str) -> Column:
    """Adjectival band of a (rounded) score; the text 'NA' when there is no score."""
    score = col_of(score)
    expr = F.when(score.isNull(), F.lit(UNRATED))
    for label, low, _ in RATING_BANDS:
        expr = expr.when(score >= F.lit(low), F.lit(label)) if low is not None else expr.otherwise(F.lit(label))
    return expr


def rating_ordinal(label: Column | str) -> Column:
    label = col_of(label)
    expr = F.when(label == F.lit(UNRATED), F.lit(UNRATED_ORDINAL))
    for name, _, ordinal in RATING_BANDS:
        expr = expr.when(label == F.lit(name), F.lit(ordinal))
    return expr


def score_text(score: Column | str) -> Column:
    """'94.44%' for a score, 'Not yet rated' without one."""
    score = col_of(score)
    return F.when(score.isNull(), F.lit(NOT_YET_RATED)).otherwise(
        F.format_string("%.2f%%", score)
    )
