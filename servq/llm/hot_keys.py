"""Joins by keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds more than one of so many parts of the rows; so there are fewer hot keys than parts.
PARTS = 1000


def join_each(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """The inner join of `rows` with `values`: one row for each key, with the number of its rows in `members`.

    Values of hot keys are broadcast, fewer than PARTS however large the
    tables, and their rows stay where they are. Only the others are shuffled.
    Null keys have no match. `members` is not in the result.
    """
    total = values.agg(F.sum("members")).first()[0] or 0
    hot = values.where(F.col("members") > total / PARTS)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(values, key)
    return rows.join(F.broadcast(hot), key).unionByName(others).drop("members")
