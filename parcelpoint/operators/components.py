"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpoint.operators.util import stored


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("low"))
    moved = down.join(low, "u").where("v != low").select(F.col("v").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select(F.col("u").alias("a"), F.col("low").alias("b"))).distinct()


def _lift_larger(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node around it."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: `node`, `component`.

    `links` has bigint columns `a` and `b`; order and repeats don't matter, a
    null or self link is ignored. Each round shortens every path to the
    component's smallest node, so the number of rounds grows with the logarithm
    of the longest path. Only minima are gathered per node, never its
    neighbours. Nodes without links are not returned.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    mark = None
    while True:
        links = stored(_hang_on_smallest(_lift_larger(links)), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    top = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(top.select("node", "node"))
