"""Office grants of dashboard users (passwords never leave the reader)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.functions.text import trim_ws

REQUIRED = ("username", "office_code")


def clean_grants(raw: DataFrame) -> DataFrame:
    """(username, office_code) pairs: trimmed, blank rows dropped, distinct, no password."""
    lowered = {c: c.lower() for c in raw.columns}
    missing = [c for c in REQUIRED if c not in lowered.values()]
    if missing:
        raise ValueError(f"the grants table lacks required columns: {missing}")
    df = raw.select(*[F.col(f"`{c}`").alias(n) for c, n in lowered.items()])
    trimmed = df.select(
        trim_ws(F.col("username").cast("string")).alias("username"),
        trim_ws(F.col("office_code").cast("string")).alias("office_code"),
    )
    return trimmed.where(
        F.col("username").isNotNull()
        & (F.col("username") != "")
        & F.col("office_code").isNotNull()
        & (F.col("office_code") != "")
    ).distinct()
