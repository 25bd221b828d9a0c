"""Saved coverage-worksheet settings: eight typed columns, last save wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import SETTINGS_COLUMNS
from servq.functions.text import trim_ws

TEXT_COLUMNS = ("office_name", "service_type", "service_name", "csm_coverage", "remarks", "saved_at")


def read_settings(raw: DataFrame) -> DataFrame:
    """Conform saved settings to the fixed eight columns.

    Text columns are copied with null (or absent) as ''. The year is the trimmed
    text read as a number and truncated ('2025.0' gives 2025); the total is the
    trimmed text read as a double ('1,250' and blanks give null). Extra columns
    such as a position pass through at the end.
    """
    present = set(raw.columns)

    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("")) if c in present else F.lit("")

    def number(c: str):
        if c not in present:
            return F.lit(None).cast("double")
        return trim_ws(F.col(c).cast("string")).try_cast("double")

    year = number("dashboard_year")
    year = F.when(year.between(-2147483648.0, 2147483647.0), year.cast("int"))
    cols = {
        "office_name": text("office_name"),
        "dashboard_year": year,
        "service_type": text("service_type"),
        "service_name": text("service_name"),
        "csm_coverage": text("csm_coverage"),
        "total_transaction": number("total_transaction"),
        "remarks": text("remarks"),
        "saved_at": text("saved_at"),
    }
    extra = [c for c in raw.columns if c not in SETTINGS_COLUMNS]
    return raw.select(*[cols[c].alias(c) for c in SETTINGS_COLUMNS], *extra)
