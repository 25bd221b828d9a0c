"""Places in an ordered group that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servq.session import broadcast_if_small, stored


def number_in_order(rows: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Adds each row's 1-based place within its group, in the given order, which must leave no ties.

    Rows are dealt out by ranges of (group, order) and sorted inside each range,
    so a large group is sorted by many tasks. A row's place is its place in the
    range plus the rows of its group in earlier ranges. Nulls in `group` are a
    group like others. Finding the ranges takes a pass over the rows of its own,
    and so does counting them: both read what was written once.
    """
    keys = [F.col(c) for c in group] + list(order)
    ranges = stored(rows, "rows-to-order").repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(ranges.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")), "ordered-ranges")
    parts = placed.groupBy("_range", *group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # How far a row's number lies above its place in the group.
    shifts = parts.select("_range", *group, (F.col("_first") - 1 - F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_shift"))
    r, s = placed.alias("r"), broadcast_if_small(shifts).alias("s")
    on = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("_range", *group)]
    return r.join(s, on).select(*[f"r.{c}" for c in rows.columns], (F.col("r._at") - F.col("s._shift")).cast("int").alias(name))
