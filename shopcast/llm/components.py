"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b; longs, no nulls).

    ``root`` is the smallest node reachable. Each pass points the larger neighbours
    of every node, then its smaller ones, at its smallest neighbour, until nothing
    changes; that takes about log(n) passes, and the links never leave the cluster.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        """Pairs (u, v) with the smallest of u and its v."""
        low = pairs.groupBy("u").agg(F.min("v").alias("low"))
        return pairs.join(low.select("u", F.least("u", "low").alias("low")), "u")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    pairs = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                               F.least("a", "b").alias("v")).distinct(), "links")
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = smallest(large)
        pairs = saved(small.select(F.explode(F.array(F.struct("v", "low"), F.struct(F.col("u").alias("v"), "low")))
                                   .alias("p")).select(F.col("p.v").alias("u"), F.col("p.low").alias("v"))
                      .where("u <> v").distinct(), "links")
        before, now = now, state(pairs)
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct())
