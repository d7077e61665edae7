"""Jobs over stored samples and annotations: labels, taxonomy, slices and coverage.

Each job takes a session and the folder holding the tables and returns a
DataFrame; the ``*_SQL`` constants state the same results in DuckDB SQL over
tables registered under their own names, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.operators import labels as L
from actiwave.sources.tables import read_table

REC = spec.RECORDING_KEY


def interval_label(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sample with the label of the latest annotation covering its time."""
    samples = read_table(spark, root, "sensor_samples").select(*REC, "sample_idx", "time")
    intervals = read_table(spark, root, "activity_intervals")
    return L.label_samples(samples, intervals).select(*REC, "sample_idx", "time", "label")


INTERVAL_LABEL_SQL = """
WITH s AS (
  SELECT DISTINCT ON (file_id, sample_idx) file_id, subject_id, data_id, sample_idx, time
  FROM sensor_samples),
t AS (SELECT file_id, subject_id, data_id, max(time) AS tmax FROM s GROUP BY ALL),
iv AS (SELECT DISTINCT ON (file_id, interval_idx) * FROM activity_intervals)
SELECT s.file_id, s.subject_id, s.data_id, s.sample_idx, s.time,
  (SELECT arg_max_null(iv.label, iv.interval_idx) FROM iv
    WHERE iv.file_id = s.file_id AND iv.subject_id = s.subject_id AND iv.data_id = s.data_id
      AND greatest(iv.t_start, 0) <= s.time AND s.time <= least(iv.t_end, t.tmax)) AS label
FROM s JOIN t USING (file_id, subject_id, data_id)
"""


def label_group_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct annotation labels with their curated group (null if unlisted) and interval count."""
    intervals = read_table(spark, root, "activity_intervals")
    groups = read_table(spark, root, "activity_groups")
    return L.label_group_counts(intervals, groups)


LABEL_GROUP_LOOKUP_SQL = """
WITH tax AS (
  SELECT label, arg_max(label_group, group_idx) AS label_group
  FROM (SELECT DISTINCT label_group, group_idx, unnest(labels) AS label FROM activity_groups)
  WHERE label IS NOT NULL GROUP BY label)
SELECT i.label, tax.label_group, count(*) AS n_intervals
FROM activity_intervals i LEFT JOIN tax ON i.label = tax.label
WHERE i.label IS NOT NULL
GROUP BY i.label, tax.label_group
"""


def taxonomy_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct annotation label with the group given by the preset list and substring rules."""
    return L.taxonomy_rules(read_table(spark, root, "activity_intervals"))


TAXONOMY_RULES_SQL = """
SELECT label, CASE
  WHEN label IN ('Non-Exercise', 'Device on Table', 'Rest') THEN 'Non-exercise'
  WHEN label IN ('Elliptical machine', 'Rowing machine', 'Cycling') THEN 'Machines'
  WHEN label IN ('Arm Band Adjustment', 'Arm straight up') THEN 'Junk'
  WHEN contains(label, 'left') THEN 'Left-hand repetitive exercise'
  WHEN contains(label, 'right') THEN 'Right-hand repetitive exercise'
  WHEN contains(label, 'Running') THEN 'Run'
  WHEN contains(label, 'tretch') THEN 'Stretching'
  WHEN contains(label, 'Walk') AND NOT contains(label, 'lunge') THEN 'Walk'
  WHEN contains(label, 'Plank') OR contains(label, 'Boat') OR label = 'Wall Squat' THEN 'Static exercise'
  WHEN contains(lower(label), 'lunge') THEN 'Repetitive non-arm exercise'
  WHEN contains(label, 'Unl') OR contains(label, 'Tap') OR contains(label, 'Act')
       OR contains(label, 'Inv') OR label = 'Note' THEN 'Junk'
  ELSE 'Repetitive exercise' END AS label_group
FROM (SELECT DISTINCT label FROM activity_intervals WHERE label IS NOT NULL)
"""


def taxonomy_invert(spark: SparkSession, root: str) -> DataFrame:
    """Label -> group lookup from the curated lists; the later group wins a shared label."""
    return L.taxonomy_lookup(read_table(spark, root, "activity_groups")).select(
        "label", "label_group", "n_groups"
    )


TAXONOMY_INVERT_SQL = """
SELECT label, arg_max(label_group, group_idx) AS label_group, count(*) AS n_groups
FROM (SELECT DISTINCT label_group, group_idx, unnest(list_distinct(labels)) AS label FROM activity_groups)
WHERE label IS NOT NULL
GROUP BY label
"""


def slice_recording(samples: DataFrame, t_lo: float | None = None, t_hi: float | None = None) -> DataFrame:
    """Samples inside optional closed time bounds, copies once."""
    cond = F.lit(True)
    if t_lo is not None:
        cond = cond & (F.col("time") >= F.lit(float(t_lo)))
    if t_hi is not None:
        cond = cond & (F.col("time") <= F.lit(float(t_hi)))
    return L.dedupe_samples(samples.where(cond))


def time_slice(spark: SparkSession, root: str, file_id: int | None = None,
               t_lo: float | None = 1.0, t_hi: float | None = 10.0) -> DataFrame:
    """Samples of recording ``file_id`` (default: the smallest file_id) between t_lo and t_hi seconds."""
    samples = read_table(spark, root, "sensor_samples")
    if file_id is None:
        first = samples.agg(F.min("file_id").alias("file_id"))
        samples = samples.join(F.broadcast(first), "file_id", "left_semi")
    else:
        samples = samples.where(F.col("file_id") == F.lit(int(file_id)))
    return slice_recording(samples, t_lo, t_hi).select(*REC, "sample_idx", "time", *spec.CHANNELS)


TIME_SLICE_SQL = """
SELECT DISTINCT ON (file_id, sample_idx) file_id, subject_id, data_id, sample_idx, time,
  accel_x, accel_y, accel_z, gyro_x, gyro_y, gyro_z
FROM sensor_samples
WHERE file_id = (SELECT min(file_id) FROM sensor_samples) AND time >= 1.0 AND time <= 10.0
"""


def channels_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct sample and channel, tagged with sensor and axis."""
    samples = L.dedupe_samples(read_table(spark, root, "sensor_samples"))
    long = samples.unpivot(["file_id", "sample_idx", "time"], spec.CHANNELS, "channel", "value")
    return long.select(
        "file_id", "sample_idx", "time",
        F.split_part(F.col("channel"), F.lit("_"), F.lit(1)).alias("sensor"),
        F.split_part(F.col("channel"), F.lit("_"), F.lit(2)).alias("axis"),
        "value",
    )


CHANNELS_LONG_SQL = """
WITH s AS (SELECT DISTINCT ON (file_id, sample_idx) * FROM sensor_samples)
SELECT file_id, sample_idx, time, split_part(channel, '_', 1) AS sensor,
       split_part(channel, '_', 2) AS axis, value
FROM s UNPIVOT INCLUDE NULLS (value FOR channel IN (accel_x, accel_y, accel_z, gyro_x, gyro_y, gyro_z))
"""


def sample_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per recording: stored rows, distinct samples, repeats, null-gyro samples, all-zero gyro."""
    samples = read_table(spark, root, "sensor_samples")
    gyro_null = F.col("gyro_x").isNull() | F.col("gyro_y").isNull() | F.col("gyro_z").isNull()
    per_sample = samples.groupBy(*REC, "sample_idx").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("time").alias("_time"),
        F.max(gyro_null.cast("int")).alias("_gnull"),
        F.max(F.greatest(F.abs("gyro_x"), F.abs("gyro_y"), F.abs("gyro_z"))).alias("_gabs"),
    )
    return per_sample.groupBy(*REC).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_repeats"),
        F.max("_time").alias("t_max"),
        F.sum("_gnull").cast("long").alias("gyro_null_samples"),
        (F.coalesce(F.max("_gabs"), F.lit(1.0)) == 0).alias("gyro_all_zero"),
    )


SAMPLE_COVERAGE_SQL = """
WITH per AS (
  SELECT file_id, subject_id, data_id, sample_idx, count(*) AS copies, max(time) AS t,
    max(CASE WHEN gyro_x IS NULL OR gyro_y IS NULL OR gyro_z IS NULL THEN 1 ELSE 0 END) AS gnull
  FROM sensor_samples GROUP BY ALL),
g AS (
  SELECT file_id, subject_id, data_id,
    count(*) FILTER (WHERE v IS NOT NULL) AS n_nonnull,
    count(*) FILTER (WHERE v IS NOT NULL AND v <> 0) AS n_nonzero
  FROM (SELECT file_id, subject_id, data_id, unnest([gyro_x, gyro_y, gyro_z]) AS v FROM sensor_samples)
  GROUP BY ALL)
SELECT per.file_id, per.subject_id, per.data_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_samples,
  (sum(copies) - count(*))::BIGINT AS n_repeats, max(t) AS t_max, sum(gnull)::BIGINT AS gyro_null_samples,
  any_value(g.n_nonnull > 0 AND g.n_nonzero = 0) AS gyro_all_zero
FROM per JOIN g USING (file_id, subject_id, data_id)
GROUP BY per.file_id, per.subject_id, per.data_id
"""


def interval_audit(spark: SparkSession, root: str) -> DataFrame:
    """Annotation quality per recording, from its intervals clamped to the recorded span [0, T].

    n_intervals counts distinct intervals (exact repeats once), n_unlabelled
    those without a label, n_overlapping those starting before an earlier
    interval (by start, then index) has ended, n_before_start / n_past_end
    those reaching outside the recording, covered_s the time covered by at
    least one clamped interval and uncovered_s the rest of the span.  Overlap
    and coverage come from a running maximum of earlier ends, not from pairs.
    """
    from actiwave.operators.ordering import running_max_before

    samples = read_table(spark, root, "sensor_samples")
    span = samples.groupBy(*REC).agg(F.max("time").alias("t_max"))
    iv = read_table(spark, root, "activity_intervals").dropDuplicates(["file_id", "interval_idx"])
    iv = iv.join(span, REC, "inner").select(
        *REC, "interval_idx", "label", "t_start", "t_end", "t_max",
        F.greatest(F.col("t_start"), F.lit(0.0)).alias("lo"), F.least(F.col("t_end"), F.col("t_max")).alias("hi"))
    ordered = iv.withColumn("_o", F.struct("lo", "interval_idx"))
    seen = running_max_before(ordered, REC, "_o", "hi", "_reach")
    # Coverage: each interval adds the part of [lo, hi] beyond everything that started before it.
    gain = F.greatest(F.col("hi") - F.greatest(F.col("lo"), F.coalesce(F.col("_reach"), F.col("lo"))), F.lit(0.0))
    per = seen.groupBy(*REC).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(F.col("label").isNull()).alias("n_unlabelled"),
        F.count_if(F.col("_reach").isNotNull() & (F.col("lo") <= F.col("_reach"))).alias("n_overlapping"),
        F.count_if(F.col("t_start") < 0).alias("n_before_start"),
        F.count_if(F.col("t_end") > F.col("t_max")).alias("n_past_end"),
        F.sum(F.when(F.col("hi") >= F.col("lo"), gain).otherwise(F.lit(0.0))).alias("covered_s"),
        F.max("t_max").alias("t_max"),
    )
    return per.select(*REC, *[F.col(c).cast("long").alias(c) for c in
                              ("n_intervals", "n_unlabelled", "n_overlapping", "n_before_start", "n_past_end")],
                      "covered_s", (F.col("t_max") - F.col("covered_s")).alias("uncovered_s"))


INTERVAL_AUDIT_SQL = """
WITH span AS (SELECT file_id, subject_id, data_id, max(time) AS t_max FROM sensor_samples GROUP BY ALL),
iv AS (SELECT i.*, s.t_max, greatest(i.t_start, 0) AS lo, least(i.t_end, s.t_max) AS hi
       FROM (SELECT DISTINCT ON (file_id, interval_idx) * FROM activity_intervals) i
       JOIN span s USING (file_id, subject_id, data_id)),
r AS (SELECT *, max(hi) OVER (PARTITION BY file_id, subject_id, data_id ORDER BY lo, interval_idx
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM iv)
SELECT file_id, subject_id, data_id, count(*)::BIGINT AS n_intervals,
  count(*) FILTER (WHERE label IS NULL)::BIGINT AS n_unlabelled,
  count(*) FILTER (WHERE reach IS NOT NULL AND lo <= reach)::BIGINT AS n_overlapping,
  count(*) FILTER (WHERE t_start < 0)::BIGINT AS n_before_start,
  count(*) FILTER (WHERE t_end > t_max)::BIGINT AS n_past_end,
  sum(CASE WHEN hi >= lo THEN greatest(hi - greatest(lo, coalesce(reach, lo)), 0) ELSE 0 END) AS covered_s,
  max(t_max) - sum(CASE WHEN hi >= lo THEN greatest(hi - greatest(lo, coalesce(reach, lo)), 0) ELSE 0 END)
    AS uncovered_s
FROM r GROUP BY ALL
"""
