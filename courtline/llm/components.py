"""Connected components of a large set of links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``, integers).

    ``component`` is the smallest node reachable. Each pass hangs the neighbours of a node on
    the smallest of them, so chains shorten by a factor a pass. Nodes with many links are
    combined before they are shuffled, and their smallest neighbours written first: Spark can then
    split the join of such a node over several tasks. Links of a node to itself are ignored.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        links = stored(_shorten(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _shorten(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
    links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")), "lowest")
    return links.join(lowest, "a").where("b != low").select("b", "low").union(lowest).toDF("a", "b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node that has none itself."""
    ends = links.select("a", "b", F.lit(False).alias("centre")).union(
        links.select("b", F.lit(None), F.lit(True)))
    nodes = ends.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.max("centre").alias("centre"))
    return nodes.where("low != high or (low is not null and centre)").isEmpty()
