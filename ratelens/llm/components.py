"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: ``node, component``, the smallest node reachable from it.

    ``links`` has columns ``a`` and ``b``, in either order and with repeats. Each pass points
    every node's neighbours at the smallest node around it, first the larger neighbours, then
    the smaller ones, until all of a component point at its smallest node, which is when no node
    has two targets. Links that already do so need no pass. The passes work on
    edges, never on whole groups, and their number grows with the logarithm of the longest
    chain. Nodes without links to others are left out.
    """
    edges = keep(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while True:
        ends = edges.union(edges.select("b", "b"))
        targets = ends.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        if not targets.where("low < high").count():
            return ends.select(F.col("a").alias("node"), F.col("b").alias("component")).distinct()
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = keep(smaller.union(smallest).distinct(), "links")
