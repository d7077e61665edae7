"""How often late samples made the stream emit its windows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.operators.ordering import distributed_rank, running_max_before, running_sums
from actiwave.plans.streaming_jobs import VALID_SQL, decoded_records
from actiwave.streaming import signals as SIG

REC = spec.RECORDING_KEY


def arrived_samples(records: DataFrame) -> DataFrame:
    """Valid samples with ``place``, their order in the recording from 0, and ``arrival``, the order of the invocation that first brought them."""
    first = SIG.valid(records).groupBy("shard_id", "sequence_number").agg(
        F.min(F.struct("arrival_ts", "invocation_id")).alias("by"), *[F.first(c).alias(c) for c in (*REC, "time")])
    invocations = distributed_rank(first.select("by.arrival_ts", "by.invocation_id").distinct(), ["arrival_ts", "invocation_id"], "arrival")
    timed = first.select(*REC, "time", "sequence_number", "by.arrival_ts", "by.invocation_id").join(invocations, ["arrival_ts", "invocation_id"])
    ranked = distributed_rank(timed, ["time", SIG.sequence_order(F.col("sequence_number"))], "place", part_cols=REC)
    return ranked.select(*REC, "arrival", (F.col("place") - 1).alias("place"))


def earlier_before(samples: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each wanted sample, ``ahead``: how many samples of its recording come before it and had arrived earlier.

    Places are compared bit by bit.  Two samples whose places agree down to
    some bit are in one node there, and the one with a 0 comes first.  So for
    every bit that is 1 in a sample's place, the samples with a 0 in that node
    that arrived earlier are counted, by a running sum over the arrivals of
    each node.  That takes one row for each sample and bit, whatever the number
    of pairs, and no recording is ordered in one task.
    """
    last = samples.agg(F.max("place")).first()[0] or 0
    bits = F.sequence(F.lit(0), F.lit(max(int(last).bit_length() - 1, 0)))

    def nodes(df: DataFrame) -> DataFrame:
        return df.withColumn("bit", F.explode(bits)).select(
            *REC, "arrival", "place", "bit", F.expr("shiftright(place, bit + 1)").alias("node"), F.expr("shiftright(place, bit) & 1").alias("one"))

    node = [*REC, "bit", "node"]
    counts = nodes(samples).groupBy(*node, "arrival").agg(F.sum(1 - F.col("one")).alias("zeros"))
    before = running_sums(counts, node, "arrival", ["zeros"]).select(*node, "arrival", (F.col("cum_zeros") - F.col("zeros")).alias("earlier"))
    ones = nodes(wanted).where("one = 1").join(before, [*node, "arrival"]).groupBy(*REC, "place").agg(F.sum("earlier").alias("ahead"))
    return wanted.join(ones, [*REC, "place"], "left").fillna(0, ["ahead"])


def window_revisions(records: DataFrame, n: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Per recording: full windows, those emitted again, all repeated emissions, and samples that came too late.

    A sample that sorts before others that arrived earlier shifts every window
    from its place on.  So each invocation emits one range of the windows that
    were full before it again, from the place of its first such sample; the
    counts follow from these ranges, and no invocation is replayed.
    """
    samples = arrived_samples(records).checkpoint(eager=True)
    by_arrival = samples.groupBy(*REC, "arrival").agg(F.count("*").alias("n"), F.max("place").alias("last"))
    seen = running_sums(by_arrival, REC, "arrival", ["n"]).select(*REC, "arrival", "last", (F.col("cum_n") - F.col("n")).alias("n_before"))
    known = running_max_before(seen, REC, "arrival", "last", "last_before").select(
        *REC, "arrival", "last_before", F.floor(F.col("n_before") / n).alias("full")).where("full > 0")
    overtaken = samples.join(known, [*REC, "arrival"]).where("place < last_before").select(*REC, "arrival", "place", "full")
    late = earlier_before(samples.join(overtaken.select(*REC).distinct(), REC, "left_semi"), overtaken).where(F.col("ahead") < F.col("full") * n)
    ranges = late.groupBy(*REC, "arrival", "full").agg(F.floor(F.min("ahead") / n).alias("first"), F.count("*").alias("n_late")).withColumn(
        "by_first", F.struct("first", "arrival"))
    joined = running_max_before(ranges, REC, "by_first", "full", "reached")
    revised = joined.groupBy(*REC).agg(
        F.sum(F.greatest(F.lit(0), F.col("full") - F.greatest("first", F.coalesce("reached", F.lit(0))))).alias("n_revised"),
        F.sum(F.col("full") - F.col("first")).alias("n_revisions"), F.sum("n_late").alias("n_late_samples"))
    totals = samples.groupBy(*REC).agg(F.floor(F.count("*") / n).cast("long").alias("n_windows"))
    return totals.join(revised, REC, "left").fillna(0).select(*REC, "n_windows", *[F.col(c).cast("long") for c in ("n_revised", "n_revisions", "n_late_samples")])


def stream_window_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Windows of the signal stream that late samples changed after they were emitted."""
    return window_revisions(decoded_records(spark, root))


STREAM_WINDOW_REVISIONS_SQL = f"""
WITH s AS (SELECT file_id, subject_id, data_id, (arrival_ts, invocation_id) AS a, (time, length(sequence_number), sequence_number) AS k FROM {VALID_SQL}),
b AS (SELECT file_id, subject_id, data_id, a, k,
        (SELECT count(*) FROM s o WHERE o.file_id = s.file_id AND o.subject_id = s.subject_id AND o.data_id = s.data_id AND o.a < s.a) // 151 AS full_before,
        (SELECT count(*) FROM s o WHERE o.file_id = s.file_id AND o.subject_id = s.subject_id AND o.data_id = s.data_id AND o.a < s.a AND o.k < s.k) AS ahead
      FROM s),
r AS (SELECT file_id, subject_id, data_id, a, full_before, min(ahead) // 151 AS first, count(*) AS late
      FROM b WHERE ahead < full_before * 151 GROUP BY ALL),
w AS (SELECT file_id, subject_id, data_id, unnest(range(first, full_before)) AS window_idx FROM r),
c AS (SELECT file_id, subject_id, data_id, count(*) AS revisions, count(DISTINCT window_idx) AS revised FROM w GROUP BY ALL),
l AS (SELECT file_id, subject_id, data_id, sum(late) AS late FROM r GROUP BY ALL)
SELECT file_id, subject_id, data_id, (count(*) // 151)::BIGINT AS n_windows, coalesce(any_value(revised), 0)::BIGINT AS n_revised,
  coalesce(any_value(revisions), 0)::BIGINT AS n_revisions, coalesce(any_value(late), 0)::BIGINT AS n_late_samples
FROM s LEFT JOIN c USING (file_id, subject_id, data_id) LEFT JOIN l USING (file_id, subject_id, data_id) GROUP BY ALL
"""
