"""Order-dependent work inside a recording without putting a recording in one task.

A recording may hold a large share of all rows, so ``Window.partitionBy(recording)``
would sort it in a single task.  These helpers cut each recording into blocks
of consecutive order values, work per block (bounded size), and stitch blocks
together through a small per-block table of running offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actiwave.operators.joins import join_small
from actiwave.session import ensure_checkpoint_dir

DEFAULT_BLOCK = 1 << 16


def with_block(df: DataFrame, order_col: str, block_size: int = DEFAULT_BLOCK, out: str = "_blk") -> DataFrame:
    return df.withColumn(out, F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))


def block_offsets(blocked: DataFrame, part_cols: list[str], blk: str = "_blk", order_col: str = "",
                  beside: tuple[str, ...] = ()) -> DataFrame:
    """Per (partition, block): rows in earlier blocks (``_off``), in the block (``_cnt``) and in the partition (``_n``).

    For each column of ``beside`` also its last value in the block before
    (``_prev_<column>``) and its first in the block after (``_next_<column>``).
    """
    edges = [f(F.struct(c), order_col).alias(f"{end}_{c}") for c in beside for f, end in ((F.min_by, "_first"), (F.max_by, "_last"))]
    counts = blocked.groupBy(*part_cols, blk).agg(F.count(F.lit(1)).alias("_cnt"), *edges)
    order = Window.partitionBy(*part_cols).orderBy(blk)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part_cols)
    return counts.select(
        *part_cols, blk, "_cnt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("long").alias("_off"),
        F.sum("_cnt").over(whole).cast("long").alias("_n"),
        *[F.lag(f"_last_{c}").over(order)[c].alias(f"_prev_{c}") for c in beside],
        *[F.lead(f"_first_{c}").over(order)[c].alias(f"_next_{c}") for c in beside],
    )


def ordered_position(df: DataFrame, part_cols: list[str], order_col: str, out: str = "pos",
                     total: str = "n_total", block_size: int = DEFAULT_BLOCK, distinct: bool = False,
                     beside: tuple[str, ...] = (), keep_blocks: bool = False) -> DataFrame:
    """0-based rank of ``order_col`` within ``part_cols`` and the total count.

    The block table has one row per ``block_size`` rows, so its running sum is
    cheap; the per-row rank runs per block, never per whole partition.  With
    ``distinct``, rows repeating an order value are copies and one is kept;
    that happens inside the same shuffle, since copies share a block.

    For each column of ``beside`` the rows also get its value in the row before
    and after (``prev_<column>``, ``next_<column>``; null at the ends).  With
    ``keep_blocks`` they keep their ``block`` and the positions it spans
    (``block_start``, ``block_end``, the end excluded): groups that include
    the block need no further shuffle.
    """
    blocked = with_block(df, order_col, block_size).repartition(*part_cols, "_blk")
    if distinct:
        copies = Window.partitionBy(*part_cols, "_blk", order_col).orderBy(order_col)
        blocked = blocked.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")
    offsets = block_offsets(blocked, part_cols, order_col=order_col, beside=beside)
    in_block = Window.partitionBy(*part_cols, "_blk").orderBy(order_col)
    placed = blocked.withColumn("_k", F.row_number().over(in_block)).select(
        "*", *[F.lag(c).over(in_block).alias(f"_lag_{c}") for c in beside],
        *[F.lead(c).over(in_block).alias(f"_lead_{c}") for c in beside],
    ).join(offsets, [*part_cols, "_blk"], "inner")
    spans = [F.col("_blk").alias("block"), F.col("_off").alias("block_start"), (F.col("_off") + F.col("_cnt")).alias("block_end")]
    return placed.select(
        *df.columns, (F.col("_off") + F.col("_k") - 1).alias(out), F.col("_n").alias(total),
        *[F.when(F.col("_k") == 1, F.col(f"_prev_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in beside],
        *[F.when(F.col("_k") == F.col("_cnt"), F.col(f"_next_{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}") for c in beside],
        *(spans if keep_blocks else []))


def tag_ranges(ranged: DataFrame) -> DataFrame:
    """Number each range of a range-partitioned frame and materialise it once.

    The range number is the partition id, which is only meaningful for one
    evaluation of the plan: adaptive execution may coalesce partitions
    differently each time the frame is read.  A reliable checkpoint (in the
    session's checkpoint folder) fixes the numbering for every later use.
    """
    ensure_checkpoint_dir(ranged.sparkSession)
    return ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def materialise(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder, so later reads do not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def distributed_rank(df: DataFrame, order_cols: list, out: str = "rank", part_cols: list[str] | None = None,
                     n_ranges: int | None = None) -> DataFrame:
    """1-based row number over ``order_cols`` (within ``part_cols``) without a single-task window.

    Rows are range-partitioned on the order; each range is numbered on its
    own and shifted by the row counts of the ranges before it, taken from a
    table with one row per (key, range) pair.  That table has at most one row
    per key plus one per range; it is broadcast after its rows are counted
    and found few, and joined by key otherwise.
    """
    part_cols = part_cols or []
    spark = df.sparkSession
    n_ranges = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = tag_ranges(df.repartitionByRange(n_ranges, *[F.col(c) for c in part_cols], *order_cols))
    counts = ranged.groupBy(*part_cols, "_range").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*part_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part_cols, "_range",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    in_range = Window.partitionBy(*part_cols, "_range").orderBy(*order_cols)
    return (
        join_small(ranged, offsets, [*part_cols, "_range"], "inner")
        .withColumn(out, (F.col("_off") + F.row_number().over(in_range)).cast("long"))
        .drop("_range", "_off")
    )


def top_k_per_group(df: DataFrame, keys: list[str], order: list, k: int, out: str = "rank",
                    salt_col: str | None = None, buckets: int = 64) -> DataFrame:
    """Exact top-k rows per group without ranking a whole group in one task.

    Rows are first ranked inside (group, bucket) sub-groups, where the bucket is
    a hash of ``salt_col``; only each sub-group's first k survive, so the final
    ranking per group sees at most ``buckets * k`` rows.  Ties follow ``order``;
    include a unique column in it for a deterministic result.
    """
    if salt_col is None:
        salted = df.withColumn("_bucket", F.lit(0))
    else:
        salted = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets)))
    first = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*keys).orderBy(*order)
    return (
        survivors.withColumn(out, F.row_number().over(final).cast("int"))
        .where(F.col(out) <= k)
        .drop("_bucket", "_r")
    )


def running_sums(df: DataFrame, part_cols: list[str], order_col: str, sum_cols: list[str],
                 prefix: str = "cum_", n_ranges: int | None = None) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` along ``order_col`` (distinct per partition key).

    The same range scheme as :func:`distributed_rank`: each range of the
    order is summed on its own and shifted by the totals of earlier ranges,
    so no key's rows are ever sorted in a single task.
    """
    spark = df.sparkSession
    n_ranges = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = tag_ranges(df.repartitionByRange(n_ranges, *[F.col(c) for c in part_cols], F.col(order_col)))
    totals = ranged.groupBy(*part_cols, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*part_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part_cols, "_range", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols
    ])
    in_range = Window.partitionBy(*part_cols, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0)
    out = join_small(ranged, offsets, [*part_cols, "_range"], "inner")
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(in_range))
    return out.drop("_range", *[f"_o_{c}" for c in sum_cols])


def running_max_before(df: DataFrame, part_cols: list[str], order_col: str, value_col: str,
                       out: str = "max_before", n_ranges: int | None = None) -> DataFrame:
    """Greatest ``value_col`` among rows strictly earlier along ``order_col`` (distinct per key).

    Range scheme as in :func:`running_sums`: the maximum of earlier rows in
    the same range, combined with the maximum of every earlier range (a
    table with one row per range); null where there is no earlier row.
    """
    earlier = Window.unboundedPreceding
    n_ranges = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = tag_ranges(df.repartitionByRange(n_ranges, *[F.col(c) for c in part_cols], F.col(order_col)))
    tops = ranged.groupBy(*part_cols, "_range").agg(F.max(value_col).alias("_top"))
    before = Window.partitionBy(*part_cols).orderBy("_range").rowsBetween(earlier, -1)
    offsets = tops.select(*part_cols, "_range", F.max("_top").over(before).alias("_prev"))
    in_range = Window.partitionBy(*part_cols, "_range").orderBy(order_col).rowsBetween(earlier, -1)
    out_df = join_small(ranged, offsets, [*part_cols, "_range"], "inner")
    return out_df.withColumn(out, F.greatest(F.col("_prev"), F.max(value_col).over(in_range))).drop(
        "_range", "_prev")
