"""Percentages and sample sizes with the rounding the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from servq.config import SAMPLE_N0
from servq.functions.text import col_of

# Counts are longs, so whole numbers stay far below this.
_WHOLE_LIMIT = 1e23


def pct_sql(n: str, d: str) -> str:
    """SQL text of `pct` for two SQL expressions (see `pct`)."""
    n, d = f"CAST(({n}) AS DOUBLE)", f"CAST(({d}) AS DOUBLE)"
    a = f"(CAST(abs({n}) AS DECIMAL(24, 0)) * 10000)"
    b = f"CAST(greatest(abs({d}), 1D) AS DECIMAL(24, 0))"
    r = f"({a} % {b})"
    q = f"CAST(({a} - {r}) / {b} AS DECIMAL(30, 0))"
    bump = f"CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    exact = f"signum({n}) * signum({d}) * CAST({q} + {bump} AS DOUBLE) / 100D"
    whole = f"{n} = floor({n}) AND {d} = floor({d}) AND abs({n}) < {_WHOLE_LIMIT}D AND abs({d}) < {_WHOLE_LIMIT}D"
    return (
        f"CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN 0.0 "
        f"WHEN {whole} THEN {exact} + 0.0 "
        f"ELSE bround(100.0 * {n} / {d}, 2) END"
    )


def pct(n: str, d: str) -> Column:
    """100 * n / d rounded to 2 decimals, exact ties to even; 0 when d is null or 0.

    `n` and `d` are SQL expressions, usually column names. Whole numbers are
    rounded exactly in decimal arithmetic, so 1/32 gives 3.12 and 3/32 gives
    9.38 as the exact decimal rule demands, for counts of any size. Fractions
    take Spark's half-even rounding of the double quotient.
    """
    return F.expr(pct_sql(n, d))


def round2(x: Column | str) -> Column:
    return F.bround(col_of(x).cast("double"), 2)


def sample_size(n: Column | str) -> Column:
    """Required sample for a population of n: round(n * n0 / (n - 1 + n0)), half to even.

    Computed in doubles (309 gives 171, since 171.5 is just missed), 0 when n is
    null or not positive. Never above n for whole n >= 1 and never above 384.
    """
    n = col_of(n).cast("double")
    value = F.bround(n * F.lit(SAMPLE_N0) / (n - F.lit(1.0) + F.lit(SAMPLE_N0)), 0)
    return F.when(n.isNull() | (n <= 0), F.lit(0.0)).otherwise(value)
