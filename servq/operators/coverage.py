"""Saved worksheet settings, the service universe and the coverage worksheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import COVERED, NO_CLIENT, SETTINGS_COLUMNS, SETTINGS_KEY
from servq.functions.numbers import pct, sample_size
from servq.functions.text import not_blank

SAVED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _newest(df: DataFrame, keys: Sequence[str], order: Sequence, values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row greatest in `order` (a partial max over a struct)."""
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(v) for v in values]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{v}").alias(v) for v in values]
    )


def latest_settings(settings: DataFrame, position: str = "_pos") -> DataFrame:
    """Newest saved row per (office, year, type, service), nulls as values.

    Order: saved_at read as a timestamp (unparseable last), then saved_at text,
    then the later input row.
    """
    parsed = F.try_to_timestamp(F.col("saved_at"), F.lit(SAVED_AT_FORMAT))
    values = [c for c in SETTINGS_COLUMNS if c not in SETTINGS_KEY]
    return _newest(
        settings,
        SETTINGS_KEY,
        [parsed.isNotNull(), parsed, F.col("saved_at"), F.col(position)],
        values,
    ).select(*SETTINGS_COLUMNS)


def settings_by_year(settings: DataFrame, position: str = "_pos", earlier_row: bool = False) -> DataFrame:
    """Current settings per (year, display name, type, service), keyed like the worksheet.

    The newest save by saved_at text (blank last), then the later input row; the
    worksheet takes the earlier one.
    """
    values = ["csm_coverage", "total_transaction", "remarks", "saved_at"]
    newest = _newest(
        settings.where(F.col("dashboard_year").isNotNull()),
        ["dashboard_year", "office_name", "service_type", "service_name"],
        [not_blank("saved_at"), F.col("saved_at"), -F.col(position) if earlier_row else F.col(position)],
        values,
    )
    return newest.select(
        "dashboard_year",
        F.col("office_name").alias("office_display_name"),
        F.col("service_type").alias("type"),
        "service_name",
        *values,
    )


def settings_for_year(settings: DataFrame, year: int, position: str = "_pos") -> DataFrame:
    """Current settings of one reporting year, keyed like the worksheet."""
    return settings_by_year(settings.where(F.col("dashboard_year") == F.lit(int(year))), position).drop(
        "dashboard_year"
    )


def write_in_universe(unlisted_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct write-in services of a slice's unlisted rows, keyed like the worksheet."""
    return unlisted_rows.select(
        *by, "office", "office_display_name", F.col("service_type").alias("type"), "service_name"
    ).distinct()


def coverage_worksheet(
    universe: DataFrame,
    settings: DataFrame,
    counts: DataFrame,
    by: Sequence[str] = (),
    settings_by: Sequence[str] = (),
) -> DataFrame:
    """Each universe service with saved coverage, transactions, responses and sample size.

    `universe` is keyed by `by` + (office, display name, type, service);
    `settings` by `settings_by` + (display name, type, service); `counts` by
    `by` + (display name, service type, service) with `response_count`. Joins
    are null-safe and ignore the office code, so two universe rows differing
    only in code share counts and totals.
    """
    u = universe.alias("u")
    s = settings.alias("s")
    on_settings = [F.col(f"u.{k}").eqNullSafe(F.col(f"s.{k}")) for k in settings_by]
    on_settings += [
        F.col("u.office_display_name").eqNullSafe(F.col("s.office_display_name")),
        F.col("u.type").eqNullSafe(F.col("s.type")),
        F.col("u.service_name").eqNullSafe(F.col("s.service_name")),
    ]
    with_settings = u.join(s, on_settings, "left").select(
        *[F.col(f"u.{k}") for k in by],
        "u.office",
        "u.office_display_name",
        "u.type",
        "u.service_name",
        "s.csm_coverage",
        "s.total_transaction",
        "s.remarks",
        "s.saved_at",
    )
    w = with_settings.alias("w")
    c = counts.alias("c")
    on_counts = [F.col(f"w.{k}").eqNullSafe(F.col(f"c.{k}")) for k in by]
    on_counts += [
        F.col("w.office_display_name").eqNullSafe(F.col("c.office_display_name")),
        F.col("w.type").eqNullSafe(F.col("c.service_type")),
        F.col("w.service_name").eqNullSafe(F.col("c.service_name")),
    ]
    joined = w.join(c, on_counts, "left").select(
        *[F.col(f"w.{k}") for k in by],
        "w.office",
        "w.office_display_name",
        "w.type",
        "w.service_name",
        "w.csm_coverage",
        "w.total_transaction",
        "w.remarks",
        "w.saved_at",
        F.coalesce(F.col("c.response_count"), F.lit(0)).cast("long").alias("response_count"),
    )
    return with_coverage_status(joined).withColumn("sample_size", sample_size("total_transaction"))


def with_coverage_status(df: DataFrame) -> DataFrame:
    """Null totals become 0 and null text ''; coverage 'Yes' with any response,
    else the saved value when non-blank (as stored), else 'No Client'.
    `saved_coverage` keeps what was saved, '' without a save."""
    return (
        df.withColumn("saved_coverage", F.coalesce(F.col("csm_coverage"), F.lit("")))
        .withColumn("total_transaction", F.coalesce(F.col("total_transaction"), F.lit(0.0)))
        .withColumn("remarks", F.coalesce(F.col("remarks"), F.lit("")))
        .withColumn("saved_at", F.coalesce(F.col("saved_at"), F.lit("")))
        .withColumn(
            "csm_coverage",
            F.when(F.col("response_count") > 0, F.lit(COVERED))
            .when(not_blank("csm_coverage"), F.col("csm_coverage"))
            .otherwise(F.lit(NO_CLIENT)),
        )
    )


def response_rate(count: str, transactions: str):
    """Insights rate: pct(rows, transactions), 0 without transactions, uncapped."""
    return F.when(F.col(transactions) <= 0, F.lit(0.0)).otherwise(pct(count, transactions))


def sample_gap(count: str, transactions: str, sample: str):
    """Distance of the responses from the required sample, in percent of the sample."""
    return F.when(
        (F.col(transactions) <= 0) | (F.col(sample) <= 0), F.lit(0.0)
    ).otherwise(pct(f"{count} - {sample}", sample))


def estimated_rate(count: str, transactions: str):
    """Export rate: rows over transactions, null without transactions or above 100%."""
    return F.when(
        (F.col(transactions) <= 0) | (F.col(count) > F.col(transactions)), F.lit(None).cast("double")
    ).otherwise(pct(count, transactions))


def worksheet_totals(worksheet: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of transactions and number of distinct service keys (nulls count as values)."""
    key = F.struct("office", "office_display_name", "type", "service_name")
    return worksheet.groupBy(*by).agg(
        F.coalesce(F.sum("total_transaction"), F.lit(0.0)).alias("total_transactions"),
        F.count_distinct(key).alias("total_services"),
    )


def worksheet_status(worksheet: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count and latest non-empty save time, else 'Not available'."""
    return worksheet.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(
            F.max(F.when(F.col("saved_at") != "", F.col("saved_at"))), F.lit("Not available")
        ).alias("last_saved"),
    )

