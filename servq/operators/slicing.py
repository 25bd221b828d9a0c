"""Slicing the conformed log by office, year and scope (listed services or all)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.config import ALL_OFFICES
from servq.functions.text import trim_ws
from servq.session import broadcast_if_small


def selects_everything(office: str | None) -> bool:
    return office is None or office.strip() == "" or office == ALL_OFFICES


def filter_office(df: DataFrame, office: str | None) -> DataFrame:
    """Rows whose office code, name or display name equals `office` exactly.

    Null, blank or 'All' keeps every row. Works on the conformed log and on the
    conformed catalog alike.
    """
    if selects_everything(office):
        return df
    value = F.lit(office)
    return df.where(
        (F.col("office") == value)
        | (F.col("office_name") == value)
        | (F.col("office_display_name") == value)
    )


def filter_year(df: DataFrame, year: int | None) -> DataFrame:
    """Rows of one reporting year (null years dropped); no year keeps all rows."""
    if year is None:
        return df
    return df.where(F.col("dashboard_year") == F.lit(int(year)))


def listed_keys(catalog: DataFrame, match_type: bool = False, name_fallback: bool = False) -> DataFrame:
    """Distinct (office, trimmed service[, type]) pairs a response must match to be listed.

    Only catalog rows with a type count. `match_type` adds the service type to
    the key; `name_fallback` also lets rows without a code match on office name.
    """
    cols = [F.col("office").alias("_office"), trim_ws("services").alias("_service")]
    if match_type:
        cols.append(F.col("type").alias("_type"))
    base = catalog.where(F.col("type").isNotNull())
    keys = base.select(*cols).where(F.col("_office").isNotNull() & F.col("_service").isNotNull())
    if name_fallback:
        by_name = base.select(
            F.col("office_name").alias("_office"),
            trim_ws("services").alias("_service"),
            *([F.col("type").alias("_type")] if match_type else []),
        ).where(F.col("_office").isNotNull())
        keys = keys.unionByName(by_name)
    return keys.distinct()


def _listed_condition(df: DataFrame, keys: DataFrame, match_type: bool, name_fallback: bool):
    service = trim_ws("service_name")
    office = F.col("office")
    if name_fallback:
        office = F.coalesce(F.col("office"), F.col("office_name"))
    cond = [office == keys["_office"], service == keys["_service"]]
    if match_type:
        cond.append(F.col("service_type") == keys["_type"])
    return cond


def _keys(catalog: DataFrame, match_type: bool, name_fallback: bool, keys: DataFrame | None) -> DataFrame:
    """The listed-key table: given (already size-checked) or derived and checked here."""
    if keys is not None and not match_type and not name_fallback:
        return keys
    return broadcast_if_small(listed_keys(catalog, match_type, name_fallback))


def filter_listed(
    df: DataFrame,
    catalog: DataFrame,
    match_type: bool = False,
    name_fallback: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Rows whose service is listed in the catalog for the row's office.

    A row is listed when a catalog row with a non-null type has the same office
    code and the same trimmed service. Null services and null codes are never
    listed. A left-semi join against the catalog's key table, broadcast after
    its size is checked, so the fact side is never shuffled for it. `keys` may
    pass a key table computed once for several jobs.
    """
    k = _keys(catalog, match_type, name_fallback, keys)
    return df.join(k, _listed_condition(df, k, match_type, name_fallback), "left_semi")


def filter_unlisted(
    df: DataFrame,
    catalog: DataFrame,
    match_type: bool = False,
    name_fallback: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """The complement of `filter_listed`: together they partition the input."""
    k = _keys(catalog, match_type, name_fallback, keys)
    return df.join(k, _listed_condition(df, k, match_type, name_fallback), "left_anti")


def with_listed_flag(
    df: DataFrame,
    catalog: DataFrame,
    keys: DataFrame | None = None,
    match_type: bool = False,
    name_fallback: bool = False,
) -> DataFrame:
    """Adds boolean `listed` with one pass over the rows (left join to distinct keys).

    `keys` may pass a size-checked key table built with the same options.
    """
    base = keys if keys is not None else listed_keys(catalog, match_type, name_fallback)
    hits = base.withColumn("_hit", F.lit(True))
    k = hits if keys is not None else broadcast_if_small(hits)
    joined = df.join(k, _listed_condition(df, k, match_type, name_fallback), "left")
    drop = ["_office", "_service", "_hit"] + (["_type"] if match_type else [])
    return joined.withColumn("listed", F.coalesce(F.col("_hit"), F.lit(False))).drop(*drop)
