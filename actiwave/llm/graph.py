"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiwave.llm.common import saved


def _lowest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge table reaches.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats and
    loops don't matter.  The result has ``node`` and ``component``, one row
    for each node that has an edge to another node.

    Each round links all larger neighbours of a node to its smallest one, then
    all smaller neighbours likewise, until every component is a star around
    its smallest node; the number of rounds grows with the logarithm of the
    longest path.  A round only takes minima (which combine before the
    shuffle) and joins them back, so adaptive execution can split a node with
    many edges, and no neighbour list is ever gathered.
    """
    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    larger_first = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = saved(larger_first.distinct(), "components")
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = saved(large, "components")
        small = large.join(_lowest(large), "a")
        linked = small.select("a", F.col("low").alias("b")).unionAll(
            small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        pairs = saved(linked.distinct(), "components")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
