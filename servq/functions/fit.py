"""Linear fits from sums of products, solved exactly."""

from __future__ import annotations

import sys
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def least_squares(sums: list[int], size: int = 10) -> list[float] | None:
    """Coefficients of a linear fit of the first variable on the others, from the sums of all products.

    `sums` is the upper triangle, by rows, of the products of 1 and the
    variables. None if they do not determine every coefficient.
    """
    cells = iter(sums)
    upper = {(i, j): next(cells) for i in range(size) for j in range(i, size)}
    spread = {(i, j): Fraction(upper[0, 0] * upper[min(i, j), max(i, j)] - upper[0, i] * upper[0, j]) for i in range(1, size) for j in range(1, size)}
    rows = [[spread[i, j] for j in range(2, size)] + [spread[i, 1]] for i in range(2, size)]
    for k in range(len(rows)):
        pivot = next((r for r in range(k, len(rows)) if rows[r][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        rows = [row if r == k else [x - row[k] * y for x, y in zip(row, rows[k], strict=True)] for r, row in enumerate(rows)]
    return [float(row[-1]) for row in rows]


# Executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(ArrayType(DoubleType()))
def fitted_effects(sums: pd.Series) -> pd.Series:
    """`least_squares` of each row's list of sums."""
    return sums.map(lambda x: least_squares([int(v) for v in x]))
