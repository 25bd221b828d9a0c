"""The office-service catalog: spreadsheet headers conformed to seven columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.functions.text import clean_header, is_blank, trim_ws

# Accepted spreadsheet headers for each standard column, first present wins.
CATALOG_ALIASES = {
    "seq_office": ("seq_office", "office_seq", "office_no", "seq"),
    "seq_services": ("seq_services", "service_seq", "seq_service", "service_no"),
    "office": ("office", "office_code", "group", "office_short"),
    "office_name": ("office_name", "officename", "name_of_office", "office_full_name", "office"),
    "office_display_name": (
        "office_display_name",
        "office_full_name",
        "full_office_name",
        "name_of_office",
        "office_name",
        "officename",
    ),
    "type": ("type", "type_service", "service_type", "transaction_type"),
    "services": ("services", "service", "service_name", "name_of_service"),
}
DEFAULT_TYPE = "External"
CATALOG_COLUMNS = tuple(CATALOG_ALIASES)


class CatalogError(ValueError):
    """The catalog lacks a column every report needs."""


def conform_catalog(raw: DataFrame, position: str = "_pos") -> DataFrame:
    """Catalog with `catalog_pos` and the seven standard columns, then pass-through columns.

    Headers are lower-cased and non-alphanumeric runs become '_'. Each standard
    column comes from its first present alias; a missing type is 'External', a
    missing code or sequence is null, and a missing office name or service
    column is an error. Display names that are blank or shorter than the office
    name (after trimming) are replaced by the office name.
    """
    cleaned = {c: clean_header(c) for c in raw.columns if c != position}
    df = raw.select(
        *[F.col(f"`{c}`").cast("string").alias(n) for c, n in cleaned.items()],
        F.col(position).cast("long").alias("catalog_pos"),
    )
    present = set(df.columns)

    def pick(target: str) -> str | None:
        return next((a for a in CATALOG_ALIASES[target] if a in present), None)

    picked = {t: pick(t) for t in CATALOG_COLUMNS}
    if picked["office_name"] is None:
        raise CatalogError("the catalog needs an office column such as 'office_name' or 'office'")
    if picked["services"] is None:
        raise CatalogError("the catalog needs a service column such as 'services' or 'service'")
    if picked["office_display_name"] is None:
        picked["office_display_name"] = picked["office_name"]

    def source(target: str):
        name = picked[target]
        if name is None:
            return F.lit(DEFAULT_TYPE) if target == "type" else F.lit(None).cast("string")
        return F.col(name)

    name = source("office_name")
    display = source("office_display_name")
    repaired = F.when(
        is_blank(display) | (F.length(trim_ws(display)) < F.length(trim_ws(name))), name
    ).otherwise(display)
    standard = [
        source("seq_office").alias("seq_office"),
        source("seq_services").alias("seq_services"),
        source("office").alias("office"),
        name.alias("office_name"),
        repaired.alias("office_display_name"),
        source("type").alias("type"),
        source("services").alias("services"),
    ]
    used = {v for v in picked.values() if v is not None} | set(CATALOG_COLUMNS)
    rest = [F.col(c) for c in df.columns if c not in used and c != "catalog_pos"]
    return df.select(F.col("catalog_pos"), *standard, *rest)
