"""Text cleaning expressions shared by every reader and report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as outer white space (spaces, tabs, carriage returns, newlines).
WHITESPACE = " \t\r\n"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim spaces, tabs and line breaks from both ends (Spark's trim keeps tabs)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def _has_text(c: Column) -> Column:
    """Whether other characters than white space remain; the end is left alone, since trimming it reads the whole text."""
    return F.ltrim(c, F.lit(WHITESPACE)) != ""


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = col_of(c)
    return c.isNull() | ~_has_text(c)


def not_blank(c: Column | str) -> Column:
    c = col_of(c)
    return c.isNotNull() & _has_text(c)


def blank_to_null(c: Column | str) -> Column:
    """Null for empty or white-space-only values; every other value kept byte for byte."""
    c = col_of(c)
    return F.when(_has_text(c), c)


def match_key(c: Column | str) -> Column:
    """Lower-cased, trimmed key with each run of non-alphanumerics folded to '_'."""
    return F.regexp_replace(F.lower(trim_ws(c)), "[^a-z0-9]+", "_")


def clean_header(name: str) -> str:
    """Spreadsheet header to column name: lower-case, then non-alphanumeric runs to '_'."""
    import re

    return re.sub(r"[^a-z0-9]+", "_", name.lower())


def distinct_words(column: str) -> Column:
    """The different words of a text in lower case: runs of letters, combining marks and digits of any script."""
    return F.array_distinct(F.transform(F.regexp_extract_all(column, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower))
