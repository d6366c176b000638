"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.joins import kept


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the edges (a, b) but the roots;
    a root is the smallest node of its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each
    only ever needs the smallest neighbour of a node, so a node with a million
    neighbours is summed up before it is shuffled.
    """
    now = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    state = None
    while (found := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = found
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        now = kept(
            small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct()
        )
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
