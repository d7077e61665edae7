"""The range-partitioned ordering helpers equal plain windows, on skewed made-up data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from actiwave.operators import ordering as O
from actiwave.operators import windows as W


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up rows: one key holds most rows; values repeat."""
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        key = "hot" if i % 4 else rnd.choice(["a", "b", "c"])
        rows.append((key, i, rnd.randint(0, 50), float(rnd.randint(-5, 5))))
    return spark.createDataFrame(rows, "k string, id long, v long, x double")


def test_distributed_rank(spark, skewed):
    got = O.distributed_rank(skewed, [F.col("v"), F.col("id")], "r", part_cols=["k"], n_ranges=7)
    want = skewed.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_running_sums(spark, skewed):
    got = O.running_sums(skewed, ["k"], "id", ["v"], n_ranges=5)
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = skewed.withColumn("cum_v", F.sum("v").over(w))
    assert sorted(got.select("id", "cum_v").collect()) == sorted(want.select("id", "cum_v").collect())


def test_running_max_before(spark, skewed):
    got = O.running_max_before(skewed, ["k"], "id", "x", "m", n_ranges=6)
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = skewed.withColumn("m", F.max("x").over(w))
    assert sorted(got.select("id", "m").collect(), key=str) == sorted(want.select("id", "m").collect(), key=str)


def test_ordered_position_drops_copies(spark):
    # Made-up samples: recording 1 has 70 000 positions over two blocks, with repeated copies.
    rows = [(1, i) for i in range(70_000)] + [(1, i) for i in range(0, 70_000, 997)] + [(2, 5), (2, 5), (2, 9)]
    df = spark.createDataFrame(rows, "rec long, idx long")
    got = O.ordered_position(df, ["rec"], "idx", distinct=True)
    assert got.count() == 70_002
    bad = got.where((F.col("rec") == 1) & (F.col("pos") != F.col("idx"))).count()
    assert bad == 0
    assert sorted(tuple(r) for r in got.where("rec = 2").select("idx", "pos", "n_total").collect()) == [
        (5, 0, 2), (9, 1, 2)]


def test_neighbours_across_blocks(spark, skewed):
    got = O.ordered_position(skewed.where("k = 'hot'"), ["k"], "id", block_size=100, beside=("x",))
    w = Window.partitionBy("k").orderBy("id")
    want = skewed.where("k = 'hot'").select("id", F.lag("x").over(w), F.lead("x").over(w))
    assert sorted(got.select("id", "prev_x", "next_x").collect(), key=str) == sorted(want.collect(), key=str)


def test_windows_across_blocks_are_whole(spark):
    # Made-up recording of 20 000 samples over three blocks; its last samples don't fill a window.
    samples = spark.range(20_000).select(
        F.lit(1).alias("file_id"), F.lit(2).alias("subject_id"), F.lit(0).alias("data_id"), F.col("id").alias("sample_idx"))
    got = sorted((r.t_index, r.first_sample_idx, r.last_sample_idx, r.n_samples) for r in W.count_windows(samples, 151).collect())
    assert got == [(t, 151 * t, 151 * t + 150, 151) for t in range(132)]
