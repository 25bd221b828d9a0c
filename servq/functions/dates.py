"""Reporting year of a free-form transaction date.

Clerks and older exports wrote dates in many shapes ('1/1/25', '2025-03-04',
'31/12/2025', 'March 04, 2025'). The year is found by trying, in order,
month-day-year, year-month-day and day-month-year readings of the date's numeric
fields (each must be a real calendar date), then a standalone 19xx/20xx, then
two trailing digits. Two-digit years 00-68 are 20xx, 69-99 are 19xx. The first
success wins and is range-checked once: outside 1900-2100 gives null.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from servq.functions.text import WHITESPACE, col_of

# English month names and abbreviations, with their month numbers.
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8,
    "sep": 9, "sept": 9, "oct": 10, "nov": 11, "dec": 12,
}
PIVOT_YEAR = 68
FIRST_YEAR, LAST_YEAR = 1900, 2100

_MONTH_RE = re.compile(r"\b(" + "|".join(sorted(MONTHS, key=len, reverse=True)) + r")\b", re.IGNORECASE)
_FIELD_RE = re.compile(r"[0-9]+")
_STANDALONE_RE = re.compile(r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])")
_TRAILING_RE = re.compile(r"(?:^|[/.\-])([0-9]{2})$")
_MONTH_DAYS = (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def _two_digit(yy: int) -> int:
    return 2000 + yy if yy <= PIVOT_YEAR else 1900 + yy


def _year_field(text: str) -> int | None:
    if len(text) == 4:
        return int(text)
    if len(text) == 2:
        return _two_digit(int(text))
    return None


def _valid(y: str, m: str, d: str) -> int | None:
    """The year of (y, m, d) when it is a real calendar date."""
    year = _year_field(y)
    if year is None or not (1 <= len(m) <= 2 and 1 <= len(d) <= 2):
        return None
    month, day = int(m), int(d)
    if not 1 <= month <= 12 or not 1 <= day <= _MONTH_DAYS[month - 1]:
        return None
    leap = (year % 4 == 0 and year % 100 != 0) or year % 400 == 0
    if month == 2 and day == 29 and not leap:
        return None
    return year


def _readings(fields: list[str]):
    """(y, m, d) texts in month-day-year, year-month-day, day-month-year order."""
    if len(fields) == 3:
        a, b, c = fields
        return ((c, a, b), (a, b, c), (c, b, a))
    if len(fields) == 1 and len(fields[0]) == 8:
        f = fields[0]
        return ((f[4:], f[:2], f[2:4]), (f[:4], f[4:6], f[6:]), (f[4:], f[2:4], f[:2]))
    if len(fields) == 1 and len(fields[0]) == 6:
        f = fields[0]
        return ((f[4:], f[:2], f[2:4]), (f[:2], f[2:4], f[4:]), (f[4:], f[2:4], f[:2]))
    return ()


def year_of(text: str | None) -> int | None:
    """Reporting year of one date text, or None."""
    if text is None:
        return None
    text = text.strip(WHITESPACE)
    if not text:
        return None
    numeric = _MONTH_RE.sub(lambda m: str(MONTHS[m.group(1).lower()]), text)
    year = None
    for y, m, d in _readings(_FIELD_RE.findall(numeric)):
        year = _valid(y, m, d)
        if year is not None:
            break
    if year is None:
        found = _STANDALONE_RE.search(text)
        if found:
            year = int(found.group(1))
    if year is None:
        found = _TRAILING_RE.search(text)
        if found:
            year = _two_digit(int(found.group(1)))
    if year is None or not FIRST_YEAR <= year <= LAST_YEAR:
        return None
    return year


# Ship this module's parser to Python workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(IntegerType())
def _year_udf(texts: pd.Series) -> pd.Series:
    # Dates repeat, so each is read once.
    return texts.map({text: year_of(text) for text in texts.dropna().unique()}).astype("Int32")


def reporting_year(date_text: Column | str) -> Column:
    """Integer reporting year of a free-form date text (null when none can be read).

    A vectorised (Arrow-batched) helper; `with_reporting_year` applies it to
    distinct texts only.
    """
    return _year_udf(col_of(date_text))


def with_reporting_year(df: DataFrame, source: str = "transaction_date", target: str = "dashboard_year") -> DataFrame:
    """Adds integer `target`, the reporting year of the date text in `source`.

    Date texts repeat endlessly (a few thousand distinct values cover years of
    responses), so the parse runs once per distinct text and the years are
    joined back: a partial aggregation, a small size-checked broadcast, and no
    per-row parsing of the fact table. Streams parse row by row.
    """
    if df.isStreaming:
        return df.withColumn(target, reporting_year(source))
    from servq.session import small_table

    texts = df.select(F.col(source).alias("_ry_text")).where(F.col("_ry_text").isNotNull()).distinct()
    years = small_table(texts.select("_ry_text", reporting_year("_ry_text").alias("_ry_year")))
    joined = df.join(years, df[source] == years["_ry_text"], "left")
    return joined.drop("_ry_text").withColumnRenamed("_ry_year", target)
