"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges (a, b)``: ``node``, ``component`` (its smallest node).

    Each round hangs all neighbours of a node onto the smallest of them, until
    every node hangs on the root of its component. Edges never grow in number, and
    no node's neighbours are gathered in one place.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(joined.select("a", F.col("low").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
        if links.select("a").intersect(links.select("b")).isEmpty() and links.groupBy("a").count().where("count > 1").isEmpty():
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
