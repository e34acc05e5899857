"""Exact grouped median."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _value_range(value: Column) -> Column:
    """A whole number that never falls when ``value`` rises; a range is about one percent wide."""
    size = F.floor(F.least(F.log2(F.abs(value)), F.lit(1025.0)) * 64) + 70_000
    return F.when(F.isnan(value), 1_000_000).otherwise(
        F.coalesce(F.when(value < 0, -size).when(value > 0, size), F.lit(0))
    )


def _same_group(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    """Equal keys, NULL included; ``b`` has them under the prefix ``__k_``."""
    return reduce(and_, [a[k].eqNullSafe(b[f"__k_{k}"]) for k in keys])


def _in_the_middle(count: Column, last: Column) -> list[Column]:
    """Whether each of the two middle ranks of a group of ``__n`` values is among the ``count`` up to ``last``."""
    middle = [F.floor((F.col("__n") + 1) / 2), F.floor(F.col("__n") / 2) + 1]
    return [(rank > last - count) & (rank <= last) for rank in middle]


def _middle_ranges(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The values of the one or two ranges that hold the middle of each group.

    ``__n`` is the number of values in the group and ``__below`` that of values
    in lower ranges.
    """
    by_group = Window.partitionBy(*keys)
    up_to = by_group.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower, upper = _in_the_middle(F.col("__in_range"), F.col("__up_to"))
    ranges = (
        counted.groupBy(*keys, "__range")
        .agg(F.sum("__c").alias("__in_range"))
        .withColumn("__up_to", F.sum("__in_range").over(up_to))
        .withColumn("__n", F.sum("__in_range").over(by_group))
        .where(lower | upper)
        .select(
            *[F.col(k).alias(f"__k_{k}") for k in keys],
            F.col("__range").alias("__k___range"),
            (F.col("__up_to") - F.col("__in_range")).alias("__below"),
            "__n",
        )
    )
    same = _same_group(counted, ranges, [*keys, "__range"])
    return counted.join(ranges, same).select(*keys, "__range", "__v", "__c", "__below", "__n")


def grouped_median(
    df: DataFrame, keys: Sequence[str], value: Column | str, alias: str, large_groups: bool = False
) -> DataFrame:
    """Exact median of ``value`` per group: the middle non-NULL value, or the
    mean of the two middle values when their number is even.

    Rows are first reduced to (group, value, count) with map-side combining
    and a shuffle on the group *and* the value, so a hot group is spread over
    many tasks and repeated values collapse before anything is sorted. Ranks
    then come from a running sum over each group's distinct values.

    With ``large_groups`` only values near the middle are ranked: values fall
    into ranges that keep their order, the counts per range tell which range
    holds the middle, and the rest of the group is never sorted. That costs one
    more join, which many small groups would not repay. Groups whose values are
    all NULL are absent; callers left-join the result.
    """
    v = F.col(value) if isinstance(value, str) else value
    counted = (
        df.where(v.isNotNull())
        .groupBy(*keys, v.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    if large_groups:
        counted = _middle_ranges(counted.withColumn("__range", _value_range(F.col("__v"))), keys)
        ranked_in = Window.partitionBy(*keys, "__range")
    else:
        ranked_in = Window.partitionBy(*keys)
        counted = counted.withColumn("__n", F.sum("__c").over(ranked_in)).withColumn("__below", F.lit(0))
    running = ranked_in.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("__up_to", F.col("__below") + F.sum("__c").over(running))
    lower, upper = _in_the_middle(F.col("__c"), F.col("__up_to"))
    both = F.sum(F.when(lower, F.col("__v"))) + F.sum(F.when(upper, F.col("__v")))
    return ranked.where(lower | upper).groupBy(*keys).agg((both / 2.0).alias(alias))


def attach_medians(
    stats: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    columns: dict[str, Column | str],
    large_groups: bool = False,
) -> DataFrame:
    """Replace columns of a per-group result with exact medians over ``rows``.

    ``columns`` maps each column of ``stats`` to replace to the value whose
    median it receives; column positions are kept. Several measures share one
    pass: rows are stacked as (measure, value) pairs and the measure becomes
    part of the group. Group keys may be NULL, so the join is NULL-safe.
    """
    names = list(columns)
    stacked = rows.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("__m"),
                        (F.col(v) if isinstance(v, str) else v).cast("double").alias("__x"),
                    )
                    for i, v in enumerate(columns.values())
                ]
            )
        ),
    )
    med = grouped_median(stacked, [*keys, "__m"], "__x", "__median", large_groups)
    renamed = [F.col(k).alias(f"__k_{k}") for k in keys]
    if len(names) == 1:
        wide = med.select(*renamed, F.col("__median").alias("__med_0"))
    else:
        wide = med.groupBy(*renamed).agg(
            *[
                F.max(F.when(F.col("__m") == i, F.col("__median"))).alias(f"__med_{i}")
                for i in range(len(names))
            ]
        )
    joined = stats.join(wide, _same_group(stats, wide, keys), "left")
    replaced = {name: F.col(f"__med_{i}").alias(name) for i, name in enumerate(names)}
    return joined.select(*[replaced.get(c, stats[c]) for c in stats.columns])


def attach_median(
    stats: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    column: str,
    large_groups: bool = False,
) -> DataFrame:
    """Replace one column of a per-group result with an exact median."""
    return attach_medians(stats, rows, keys, {column: value}, large_groups)
