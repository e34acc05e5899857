"""Joins to large tables with unique keys that no frequent or missing key slows down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that get their own way around the shuffle. A key outside the list has
# less than 1/200 of the rows, so it cannot fill one task.
FREQUENT_KEYS = 200


def attach_by_key(rows: DataFrame, dimension: DataFrame, key: str, frequent_keys: int = FREQUENT_KEYS) -> DataFrame:
    """Left join ``rows`` to ``dimension`` on the column ``key`` that both have.

    ``key`` is unique in ``dimension``. Rows with a NULL key or one of the most
    frequent keys stay where they are: at most ``frequent_keys`` rows of the
    dimension are sent to them. Only the others are shuffled. ``rows`` is read
    twice and counted by key first, so it should be a table or a narrow
    projection of one.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    frequent = [r[key] for r in counts.orderBy(F.desc("__rows"), key).limit(frequent_keys).collect()]
    is_frequent = F.col(key).isin(frequent)
    staying = rows.where(F.col(key).isNull() | is_frequent)
    moving = rows.where(F.col(key).isNotNull() & ~is_frequent)
    return staying.join(F.broadcast(dimension.where(is_frequent)), key, "left").unionByName(
        moving.join(dimension, key, "left")
    )
