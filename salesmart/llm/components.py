"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored


def _lowest(pairs: DataFrame, node: str, other: str) -> DataFrame:
    """Per node the lowest of its neighbours and itself; stored, so that a join can split hot nodes."""
    lowest = pairs.groupBy(F.col(node).alias("at")).agg(F.min(other).alias("low"))
    return stored(lowest.select("at", F.least("at", "low").alias("low")), "component-lows")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one lower neighbour at most, and none that has a lower one itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    sums = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return sums.filter("below + above > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node of its component, for the ends of ``edges`` (a, b).

    Links are turned into stars around ever lower nodes, alternately over a node's higher and
    its lower neighbours, which takes a number of passes logarithmic in a component's length.
    The number of links never grows.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = (both.join(_lowest(both, "a", "b"), F.col("a") == F.col("at")).filter("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        higher = stored(higher, "component-links")
        lower = higher.join(_lowest(higher, "a", "b"), F.col("a") == F.col("at"))
        links = stored(lower.select("a", F.col("low").alias("b")).unionByName(
            lower.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(),
            "component-links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
