"""Choice of documents so that sources meet target weights of a domain-language-source tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actiwave.llm.common import saved

LEVELS = ("domain", "lang", "source")
#: Documents that are put in order together.
ROWS_PER_BUCKET = 4096


def _shares(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Deal each parent's ``budget`` to its nodes by ``weight``; what a full node can't take goes to its siblings.

    Nodes are full up to a common level of budget for each unit of weight.  In
    the order of capacity for each unit, a node is full if the budget still
    covers it when all later ones get as much.
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = nodes.withColumn("full", (F.col("weight") > 0) & (
        F.coalesce(F.sum("capacity").over(before), F.lit(0)) + F.col("capacity") / F.col("weight") * F.sum("weight").over(later) <= F.col("budget")))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    return full.withColumn("share", F.when(F.col("full"), F.col("capacity").cast("double")).when(
        F.col("weight") > 0, left * F.col("weight") / open_weight).otherwise(0.0))


def leaf_budgets(leaves: DataFrame, total: int, epochs: int, weights: dict[tuple[str, ...], float] | None = None) -> DataFrame:
    """The token budget of each leaf.

    ``leaves`` has the three levels and ``tokens``.  ``weights`` gives the
    weight of a node, named by its path from the root, among its siblings; it
    is 1 where none is given.  A leaf can take its tokens ``epochs`` times.
    Budgets go down level by level, so a shortage is made up by siblings
    first, and only what a whole branch can't take goes to other branches.
    """
    spark = leaves.sparkSession
    given = spark.createDataFrame([("\x1f".join(path), float(w)) for path, w in (weights or {}).items()], "node string, given double")
    named = leaves.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LEVELS], "tokens")
    budgets = named.groupBy(F.lit(0).alias("root")).agg(F.lit(float(total)).alias("budget"))
    parent = ["root"]
    for depth in range(1, len(LEVELS) + 1):
        path = list(LEVELS[:depth])
        nodes = (named.withColumn("root", F.lit(0)).groupBy("root", *path).agg((F.sum("tokens") * epochs).alias("capacity"))
                 .join(budgets, parent).withColumn("node", F.concat_ws("\x1f", *path)).join(given, "node", "left")
                 .withColumn("weight", F.coalesce("given", F.lit(1.0))))
        parent_of, parent = parent, ["root", *path]
        budgets = _shares(nodes, parent_of).select(*parent, F.col("share").alias("budget"))
    return budgets.select(*LEVELS, F.floor(F.col("budget") + 1e-6).alias("budget"))


def mix(docs: DataFrame, share: float = 1.0, epochs: int = 4, seed: int = 0,
        weights: dict[tuple[str, ...], float] | None = None, id_col: str = "doc_id") -> DataFrame:
    """How often each document is to be used so that its source meets its budget.

    ``docs`` has ``doc_id``, the levels ``domain``, ``lang`` and ``source``,
    and ``tokens``.  The budget is ``share`` of all tokens, dealt out by
    ``leaf_budgets``.  A source is used whole for as many epochs as its budget
    holds; the rest is a prefix of the next epoch, whose order is drawn from
    the seed.  Returns these columns and ``copies``, 0 for documents left out.

    An epoch's order is cut into buckets by its random keys, so the prefix
    needs sums of buckets and an order within each, but never a whole source
    in one task.  Null levels count as "", null tokens as 0; rows of one id
    share a key.  An empty table gives an empty result.
    """
    slim = saved(docs.select(F.col(id_col).cast("long").alias("doc_id"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LEVELS],
                             F.coalesce(F.col("tokens").cast("long"), F.lit(0)).alias("tokens")), "mixing")
    leaves = slim.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    leaves = saved(leaves, "mixing")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plans = leaves.join(leaf_budgets(leaves, int(total * share), epochs, weights), list(LEVELS)).select(
        *LEVELS, F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).alias("whole"),
        F.when(F.col("tokens") > 0, F.col("budget") % F.col("tokens")).otherwise(0).alias("rest"),
        F.ceil(F.col("rows") / ROWS_PER_BUCKET).alias("buckets"))
    key = F.xxhash64(F.lit(seed), "whole", "doc_id")
    dealt = slim.join(saved(plans, "mixing"), list(LEVELS)).withColumn("key", key).withColumn(
        "bucket", F.least(F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * F.col("buckets")), F.col("buckets") - 1))
    leaf_bucket = [*LEVELS, "bucket"]
    sums = dealt.groupBy(*leaf_bucket).agg(F.sum("tokens").alias("in_bucket"))
    before = Window.partitionBy(*LEVELS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*leaf_bucket, F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*leaf_bucket).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("earlier") + F.col("inside")
    return (dealt.withColumn("inside", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(offsets, leaf_bucket)
            .select("doc_id", *LEVELS, "tokens", (F.col("whole") + (at < F.col("rest")).cast("long")).alias("copies")))
