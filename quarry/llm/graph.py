"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import stored


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node points at one root and no root points anywhere."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).unionAll(
        edges.select("dst", F.lit(0), F.lit(1))
    )
    odd = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return odd.where("out > 1 or (out = 1 and in = 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge table can reach.

    ``edges`` has the columns ``src`` and ``dst``; direction does not matter.
    Returns ``node`` and ``component`` for every node but the smallest of each
    component. Alternates the large-star and small-star steps, which hang
    every node onto smaller ones until each component is one star; the number
    of steps grows with the logarithm of the longest path. Hot nodes are safe:
    minima combine before the shuffle and the joins can be split.
    """
    edges = stored(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where("src <> dst")
        .distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        both = edges.unionAll(edges.select("dst", "src"))
        least = both.groupBy("src").agg(F.min("dst").alias("low"))
        large = (
            both.join(least, "src")
            .where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
            .distinct()
        )
        least = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (
            large.join(least, "src")
            .select(F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst")).alias("src"), F.col("low").alias("dst"))
            .distinct()
        )
        edges = stored(small, "edges")
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
