"""Raw subject uploads: validation, sensor alignment, flattening to labelled samples, and audit.

An upload row holds one subject's recordings, each with accelerometer and
gyroscope entries and its annotation intervals.  Flattening explodes the
nested arrays into one row per sample (the input keeps a subject's uploads in
one row, so reading that row is one task; its recordings are then hashed
across tasks before their samples are exploded).  Labels come from the recording's own interval list,
so no join is needed; groups come from the curated taxonomy (a fixed, small
broadcast table).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from actiwave import spec
from actiwave.operators import labels as L
from actiwave.plans.windowing import TAXONOMY_SQL
from actiwave.session import fresh_dir
from actiwave.sources.store import path_exists
from actiwave.sources.tables import read_table

REC = spec.RECORDING_KEY

_READING = ArrayType(StructType([StructField(n, DoubleType()) for n in ("time", "x", "y", "z")]))
UPLOAD_SCHEMA = StructType([
    StructField("subject_id", LongType()),
    StructField("recordings", ArrayType(StructType([
        StructField("file_id", LongType()),
        StructField("accel", _READING),
        StructField("gyro", _READING),
        StructField("intervals", ArrayType(StructType([
            StructField("label", StringType()), StructField("t_start", DoubleType()),
            StructField("t_end", DoubleType()),
        ]))),
    ]))),
])

SAMPLE_COLUMNS = [
    "subject_id", "file_id", "data_id", "sample_idx", "time", *spec.CHANNELS, "label", "label_group",
]


def _shape(dt) -> str:
    return dt.simpleString()


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Check the nested schema (names and types, nullability aside) and return the uploads."""
    want = {f.name: _shape(f.dataType) for f in UPLOAD_SCHEMA.fields}
    got = {f.name: _shape(f.dataType) for f in uploads.schema.fields}
    wrong = [n for n in want if got.get(n) != want[n]]
    if wrong:
        raise ValueError(f"upload schema mismatch in {wrong}: expected {[want[n] for n in wrong]}, "
                         f"found {[got.get(n) for n in wrong]}")
    return uploads


def recordings(uploads: DataFrame) -> DataFrame:
    """One row per recording: subject, file, its 0-based position in the subject, arrays and count."""
    return uploads.select(
        "subject_id", F.size("recordings").cast("long").alias("files_in_subject"),
        F.posexplode("recordings").alias("data_id", "r"),
    ).select(
        "subject_id", F.col("r.file_id").alias("file_id"), F.col("data_id").cast("long").alias("data_id"),
        "files_in_subject", F.col("r.accel").alias("accel"), F.col("r.gyro").alias("gyro"),
        F.col("r.intervals").alias("intervals"),
    )


def spread(recs: DataFrame) -> DataFrame:
    """Recordings hashed across tasks, so each recording's samples are exploded and labelled apart
    from the rest of its subject's upload."""
    return recs.repartition(*REC)


def sensor_align(recs: DataFrame) -> DataFrame:
    """Accelerometer and gyroscope entries paired by position; the longer array decides the length."""
    pairs = spread(recs).select(*REC, F.posexplode(F.arrays_zip(F.coalesce("accel", F.array()).alias("a"),
                                                        F.coalesce("gyro", F.array()).alias("g")))
                        .alias("sample_idx", "z"))
    a, g = F.col("z.a"), F.col("z.g")
    return pairs.select(
        *REC, F.col("sample_idx").cast("long").alias("sample_idx"),
        F.coalesce(a["time"], g["time"]).alias("time"),
        a["x"].alias("accel_x"), a["y"].alias("accel_y"), a["z"].alias("accel_z"),
        g["x"].alias("gyro_x"), g["y"].alias("gyro_y"), g["z"].alias("gyro_z"),
        (g["time"] - a["time"]).alias("gyro_time_offset"),
    )


def _covering(intervals: Column, t: Column, t_last: Column) -> Column:
    """Label of the last interval (array order) whose clamped closed range holds t."""
    hits = F.filter(intervals, lambda iv: (F.greatest(iv["t_start"], F.lit(0.0)) <= t)
                    & (t <= F.least(iv["t_end"], t_last)))
    return F.try_element_at(hits, F.lit(-1))["label"]


def flatten(recs: DataFrame) -> DataFrame:
    """One labelled row per accelerometer entry; gyroscope entries at the same position, surplus dropped."""
    rows = spread(recs).select(
        "subject_id", "file_id", "data_id", "intervals",
        F.element_at("accel", -1)["time"].alias("_t_last"),
        F.posexplode(F.arrays_zip(F.col("accel").alias("a"), F.slice(
            F.coalesce("gyro", F.array()), 1, F.greatest(F.size("accel"), F.lit(1))).alias("g")))
        .alias("sample_idx", "z"),
    ).where(F.col("z.a").isNotNull())
    a, g = F.col("z.a"), F.col("z.g")
    return rows.select(
        "subject_id", "file_id", "data_id", F.col("sample_idx").cast("long").alias("sample_idx"),
        a["time"].alias("time"), a["x"].alias("accel_x"), a["y"].alias("accel_y"), a["z"].alias("accel_z"),
        g["x"].alias("gyro_x"), g["y"].alias("gyro_y"), g["z"].alias("gyro_z"),
        _covering(F.col("intervals"), a["time"], F.col("_t_last")).alias("label"),
    )


def store_samples(samples: DataFrame, out: str, overwrite: bool = False) -> None:
    """Store each recording in its own partition; recordings already stored are kept unless ``overwrite``."""
    spark = samples.sparkSession
    if overwrite:
        samples.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*REC).parquet(out)
        return
    stored = stored_recordings(spark, out)
    if stored is not None:
        samples = samples.join(stored, REC, "left_anti")
    samples.write.mode("append").partitionBy(*REC).parquet(out)


def stored_recordings(spark: SparkSession, out: str) -> DataFrame | None:
    """Recording keys already stored under ``out``, or None when nothing is stored yet."""
    if not path_exists(spark, out):
        return None
    try:
        return spark.read.parquet(out).select(*REC).distinct()
    except AnalysisException:
        return None


def build_interim_samples(spark: SparkSession, root: str, out: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Flatten the uploads into labelled samples, store them by recording, and return the stored rows."""
    uploads = validate_uploads(read_table(spark, root, "subject_recordings"))
    recs = recordings(uploads)
    samples = L.attach_groups(flatten(recs), read_table(spark, root, "activity_groups"))
    out = out or fresh_dir(spark, "interim-samples")
    store_samples(samples.select(*SAMPLE_COLUMNS), out, overwrite)
    keys = recs.select(*REC)
    stored = spark.read.parquet(out).join(keys, REC, "left_semi")
    # Partition columns are read back with the narrowest type that fits.
    return stored.select(*[F.col(c).cast("long") if c in REC else c for c in SAMPLE_COLUMNS])


_RECS_SQL = """(
  SELECT subject_id, len(recordings)::BIGINT AS files_in_subject, r.file_id, (pos - 1)::BIGINT AS data_id,
    r.accel, r.gyro, r.intervals
  FROM (SELECT subject_id, recordings, unnest(recordings) AS r, generate_subscripts(recordings, 1) AS pos
        FROM subject_recordings))"""

BUILD_INTERIM_SAMPLES_SQL = f"""
WITH r AS {_RECS_SQL},
s AS (SELECT subject_id, file_id, data_id, p AS sample_idx, accel[p + 1] AS a, gyro[p + 1] AS g, intervals,
        accel[-1].time AS t_last
      FROM r, (SELECT unnest(range(len(accel))) AS p)),
l AS (SELECT *, list_filter(intervals, lambda iv: greatest(iv.t_start, 0) <= a.time
                                                   AND a.time <= least(iv.t_end, t_last))[-1].label AS label FROM s)
SELECT l.subject_id, l.file_id, l.data_id, l.sample_idx::BIGINT AS sample_idx, a.time AS time,
  a.x AS accel_x, a.y AS accel_y, a.z AS accel_z, g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z,
  l.label, tax.label_group
FROM l LEFT JOIN ({TAXONOMY_SQL}) tax ON tax.label = l.label
"""


def sensor_align_job(spark: SparkSession, root: str) -> DataFrame:
    """Six-channel samples of every raw recording, paired by position, with the gyroscope clock offset."""
    recs = recordings(validate_uploads(read_table(spark, root, "subject_recordings")))
    return sensor_align(recs).select("file_id", "sample_idx", "time", *spec.CHANNELS, "gyro_time_offset")


SENSOR_ALIGN_SQL = f"""
WITH r AS {_RECS_SQL},
s AS (SELECT file_id, p AS sample_idx, accel[p + 1] AS a, gyro[p + 1] AS g
      FROM r, (SELECT unnest(range(greatest(len(coalesce(accel, [])), len(coalesce(gyro, []))))) AS p))
SELECT file_id, sample_idx::BIGINT AS sample_idx, coalesce(a.time, g.time) AS time,
  a.x AS accel_x, a.y AS accel_y, a.z AS accel_z, g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z,
  g.time - a.time AS gyro_time_offset
FROM s
"""


def recording_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw recording: lengths, accelerometer time span, intervals and whether the two clocks agree."""
    recs = recordings(validate_uploads(read_table(spark, root, "subject_recordings")))
    accel_t = F.transform(F.coalesce("accel", F.array()), lambda e: e["time"])
    gyro_t = F.transform(F.coalesce("gyro", F.array()), lambda e: e["time"])
    same = (F.size(accel_t) == F.size(gyro_t)) & F.forall(
        F.arrays_zip(accel_t.alias("a"), gyro_t.alias("g")), lambda z: z["a"].eqNullSafe(z["g"]))
    ivs = F.coalesce("intervals", F.array())
    return recs.select(
        "subject_id", "file_id", "data_id",
        F.size(accel_t).cast("long").alias("n_accel"), F.size(gyro_t).cast("long").alias("n_gyro"),
        F.array_min(accel_t).alias("accel_t_min"), F.array_max(accel_t).alias("accel_t_max"),
        F.size(ivs).cast("long").alias("n_intervals"),
        F.size(F.filter(ivs, lambda iv: iv["label"].isNull())).cast("long").alias("n_unlabelled_intervals"),
        same.alias("clocks_equal"), "files_in_subject",
    )


RECORDING_AUDIT_SQL = f"""
WITH r AS {_RECS_SQL}
SELECT subject_id, file_id, data_id, len(coalesce(accel, []))::BIGINT AS n_accel,
  len(coalesce(gyro, []))::BIGINT AS n_gyro,
  list_min(list_transform(accel, lambda e: e.time)) AS accel_t_min,
  list_max(list_transform(accel, lambda e: e.time)) AS accel_t_max,
  len(coalesce(intervals, []))::BIGINT AS n_intervals,
  len(list_filter(coalesce(intervals, []), lambda iv: iv.label IS NULL))::BIGINT AS n_unlabelled_intervals,
  (len(coalesce(accel, [])) = len(coalesce(gyro, []))
   AND list_transform(coalesce(accel, []), lambda e: e.time) IS NOT DISTINCT FROM
       list_transform(coalesce(gyro, []), lambda e: e.time)) AS clocks_equal,
  files_in_subject
FROM r
"""
