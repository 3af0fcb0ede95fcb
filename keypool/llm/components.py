"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keypool.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for ``edges`` (a, b).

    Alternates two steps that keep the components and shrink their diameter:
    every node hands its larger neighbours to its smallest one, then its
    smaller ones.  It ends when each node points straight at the smallest.
    The work is joins and minima by node; no component is gathered.
    """

    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()

    links = saved(ordered(edges), "component-links")
    while not links.groupBy("b").count().where("count > 1").isEmpty() or not links.join(links.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
        both = links.union(links.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least-neighbours")
        large = saved(both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").where("a < b").distinct(), "large-star")
        least = saved(large.groupBy("b").agg(F.min("a").alias("m")), "least-neighbours")
        small = large.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b")).union(least.select("m", "b"))
        links = saved(ordered(small), "component-links")
    nodes = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.union(links.select("a", "a").distinct())
