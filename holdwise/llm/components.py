"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Return ``(id, component_id)`` for every id that has a link.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do
    not matter.  The component id is the smallest id reachable.  Every step
    re-points each node's neighbours at the smallest of them, so a chain
    shrinks geometrically and a group never meets in one task: minima are
    partial aggregates and the joins carry one row per link.
    """
    pairs = work.keep(_ordered(links.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    while not _all_stars(pairs):
        pairs = work.keep(_small_star(_large_star(pairs)))
    centers = pairs.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(centers)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at its smallest neighbour."""
    both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    moved = pairs.join(lowest, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest.select("u", F.col("low").alias("v"))).distinct()


def _all_stars(pairs: DataFrame) -> bool:
    """True if every node has one smaller neighbour and that one has none."""
    one, none = F.lit(1), F.lit(0)
    ends = pairs.select(F.col("u").alias("id"), one.alias("up"), none.alias("down")).union(
        pairs.select("v", none, one)
    )
    roles = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.filter("up > 1 or (up = 1 and down = 1)").isEmpty()
