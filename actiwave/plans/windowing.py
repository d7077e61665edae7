"""Jobs that cut recordings into count windows and compute their spectra and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.functions.spectrum import half_spectrum
from actiwave.operators import labels as L
from actiwave.operators import windows as W
from actiwave.plans.labelling import INTERVAL_LABEL_SQL
from actiwave.sources.tables import read_table

REC = spec.RECORDING_KEY


def labelled_samples(spark: SparkSession, root: str, with_channels: bool = True,
                     dedupe: bool = False) -> DataFrame:
    """Samples with interval label and curated group; copies are kept unless ``dedupe``.

    The windowing jobs drop copies when they position the samples, in the
    same shuffle, so by default they are not removed here.
    """
    cols = [*REC, "sample_idx", "time", *(spec.CHANNELS if with_channels else [])]
    samples = read_table(spark, root, "sensor_samples").select(*cols)
    intervals = read_table(spark, root, "activity_intervals")
    groups = read_table(spark, root, "activity_groups")
    return L.attach_groups(L.label_samples(samples, intervals, dedupe=dedupe), groups)


def count_windows(spark: SparkSession, root: str, n: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Non-overlapping windows of n samples per recording; the tail and an exactly full last window drop."""
    samples = read_table(spark, root, "sensor_samples").select(*REC, "sample_idx")
    return W.count_windows(samples, n).select(
        *REC, "t_index", "first_sample_idx", "last_sample_idx", "n_samples"
    )


def _positions_sql(source: str = "sensor_samples") -> str:
    return f"""
p AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY sample_idx) - 1 AS q,
         count(*) OVER (PARTITION BY file_id) AS n_total
  FROM {source})"""


COUNT_WINDOWS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (file_id, sample_idx) file_id, subject_id, data_id, sample_idx FROM sensor_samples),
{_positions_sql("s")}
SELECT file_id, subject_id, data_id, (q // 151)::INT AS t_index, min(sample_idx) AS first_sample_idx,
       max(sample_idx) AS last_sample_idx, count(*)::INT AS n_samples
FROM p WHERE (q // 151 + 1) * 151 <= n_total - 1
GROUP BY ALL
"""


def window_labels(spark: SparkSession, root: str, n: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Label and group of every window: Transition if mixed, else the first sample's value."""
    tagged = W.assign_windows(W.positioned(labelled_samples(spark, root, False)), [n])
    return W.per_window(
        tagged,
        W.window_value("label").alias("label"),
        W.window_value("label_group").alias("label_group"),
    ).select("file_id", "t_index", "label", "label_group")


TAXONOMY_SQL = """
SELECT label, arg_max(label_group, group_idx) AS label_group
FROM (SELECT DISTINCT label_group, group_idx, unnest(labels) AS label FROM activity_groups)
WHERE label IS NOT NULL GROUP BY label
"""

LABELLED_SAMPLES_SQL = f"""
SELECT lab.*, tax.label_group FROM ({INTERVAL_LABEL_SQL}) lab LEFT JOIN ({TAXONOMY_SQL}) tax USING (label)
"""

WINDOW_LABELS_SQL = f"""
WITH s AS ({LABELLED_SAMPLES_SQL}),
{_positions_sql("s")}
SELECT file_id, (q // 151)::INT AS t_index,
  CASE WHEN count(DISTINCT label) > 1 THEN 'Transition' ELSE arg_min_null(label, q) END AS label,
  CASE WHEN count(DISTINCT label_group) > 1 THEN 'Transition' ELSE arg_min_null(label_group, q) END AS label_group
FROM p WHERE (q // 151 + 1) * 151 <= n_total - 1
GROUP BY ALL
"""


def window_spectrum(spark: SparkSession, root: str, n: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Normalised half spectrum of every window (labelled or not) and channel."""
    samples = read_table(spark, root, "sensor_samples").select(*REC, "sample_idx", *spec.CHANNELS)
    frames = W.window_frames(W.positioned(samples), [n], with_labels=False)
    spectra = frames.select(
        "file_id", "t_index", *[half_spectrum(F.col(c)).alias(c) for c in spec.CHANNELS]
    )
    return spectra.unpivot(["file_id", "t_index"], spec.CHANNELS, "channel", "spectrum")


WINDOW_SPECTRUM_SQL = f"""
WITH s AS (SELECT DISTINCT ON (file_id, sample_idx) * FROM sensor_samples),
{_positions_sql("s")},
w AS (
  SELECT file_id, (q // 151)::INT AS t_index, (q % 151) AS i, channel, x
  FROM (SELECT * FROM p WHERE (q // 151 + 1) * 151 <= n_total - 1)
       UNPIVOT INCLUDE NULLS (x FOR channel IN (accel_x, accel_y, accel_z, gyro_x, gyro_y, gyro_z))),
ks AS (SELECT unnest(range(76)) AS k),
m AS (
  SELECT file_id, t_index, channel, k,
    sqrt(pow(sum((0.5 - 0.5 * cos(2 * pi() * i / 150)) * x * cos(2 * pi() * k * i / 151)), 2)
       + pow(sum((0.5 - 0.5 * cos(2 * pi() * i / 150)) * x * sin(2 * pi() * k * i / 151)), 2)) AS mag,
    count(x) AS n_valid
  FROM w, ks GROUP BY ALL)
SELECT file_id, t_index, channel,
  CASE WHEN min(n_valid) < 151 OR max(mag) = 0 THEN NULL
       ELSE list(mag / peak ORDER BY k) END AS spectrum
FROM (SELECT *, max(mag) OVER (PARTITION BY file_id, t_index, channel) AS peak FROM m) mm
GROUP BY ALL
"""


def band_bins(spark: SparkSession, root: str) -> DataFrame:
    """Nearest shifted-axis bin of every spec frequency at each stored window size."""
    sizes = (
        read_table(spark, root, "window_features").select("window_size")
        .where(F.col("window_size").isNotNull()).distinct()
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("channel"), F.lit(f).alias("freq_hz")) for c, f in spec.spec_entries()
    ])
    rows = sizes.select("window_size", F.explode(entries).alias("e")).select(
        "window_size", "e.channel", "e.freq_hz"
    )
    n = F.col("window_size")
    pos = rows.withColumn("p", F.explode(F.sequence(F.lit(0), n - 1)))
    label = F.lit(spec.SAMPLE_RATE_HZ / 2) * (F.lit(-1.0) + F.lit(2.0) * F.col("p") / (n - 1))
    pos = pos.withColumn("label_hz", label)
    best = pos.groupBy("channel", "freq_hz", "window_size").agg(
        F.min_by(F.struct("p", "label_hz"), F.struct(F.abs(F.col("label_hz") - F.col("freq_hz")), F.col("p"))).alias("b")
    )
    return best.select(
        "channel", "freq_hz", F.col("window_size").cast("int").alias("window_size"),
        (F.col("b.p") - F.floor(F.col("window_size") / 2)).cast("int").alias("bin"),
        F.col("b.label_hz").alias("bin_label_hz"),
        F.concat_ws("_", F.col("channel"), F.col("freq_hz").cast("int").cast("string")).alias("feature_name"),
    )


SPEC_VALUES_SQL = ", ".join(f"('{c}', {f})" for c, f in spec.spec_entries())

BAND_BINS_SQL = f"""
WITH sizes AS (SELECT DISTINCT window_size FROM window_features WHERE window_size IS NOT NULL),
sp(channel, freq_hz) AS (VALUES {SPEC_VALUES_SQL}),
pos AS (
  SELECT channel, freq_hz::DOUBLE AS freq_hz, window_size, p,
         25.0 * (-1 + 2.0 * p / (window_size - 1)) AS label_hz
  FROM sizes, sp, (SELECT unnest(range(400)) AS p) r WHERE p < window_size)
SELECT channel, freq_hz, window_size::INT AS window_size,
  (arg_min(p, (abs(label_hz - freq_hz), p)) - window_size // 2)::INT AS bin,
  arg_min(label_hz, (abs(label_hz - freq_hz), p)) AS bin_label_hz,
  channel || '_' || CAST(trunc(freq_hz) AS BIGINT) AS feature_name
FROM pos GROUP BY channel, freq_hz, window_size
"""


def featurize_sweep(spark: SparkSession, root: str, sizes: list[int] | None = None) -> DataFrame:
    """Labelled feature windows at every sweep size, in one pass over the samples."""
    sizes = spec.SWEEP_WINDOWS if sizes is None else sizes
    feats = W.featurize(labelled_samples(spark, root), sizes)
    return feats.select("file_id", "window_size", "t_index", "label", "label_group", "features")


def featurized_windows(spark: SparkSession, root: str, n: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Labelled windows of n samples with their 65 spec features."""
    return W.featurize(labelled_samples(spark, root), [n])
