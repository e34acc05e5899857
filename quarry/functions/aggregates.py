"""Aggregate expressions.

All of these are partial-aggregation friendly: Spark combines them on the
map side before the shuffle, so a hot group costs one small row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(condition: Column) -> Column:
    """Number of rows where the condition is true (0 when none; NULL is false)."""
    return F.count_if(condition)


def count_each(col: Column, values: Sequence[str], names: Sequence[str]) -> list[Column]:
    """One count column per value: rows where ``col`` equals it exactly."""
    return [count_where(col == F.lit(v)).alias(n) for v, n in zip(values, names)]


def safe_corr(y: Column, x: Column) -> Column:
    """Pearson correlation that is NULL instead of an error.

    Over rows where both are non-NULL. With fewer than two such rows, or a
    constant column, the denominator is zero and the result is NULL (the
    plain ``corr`` raises a division-by-zero error in ANSI mode).
    """
    return F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )
