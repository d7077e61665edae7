"""Frequency selection: labelled segments, their decibel spectra and peaks, and the feature spec.

Segments are maximal runs of one non-null label.  Each segment's whole
spectrum is computed once; peaks for every threshold come from one pass over
its local maxima.  Peaks at -5 dB, rounded to whole hertz, then decide which
frequencies each channel keeps: labels with at least three distinct peaks
("rich") contribute their two most discriminating peaks, labels with fewer
("sparse") contribute all of theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.operators import labels as L
from actiwave.operators import segments as SG
from actiwave.operators.ordering import top_k_per_group
from actiwave.plans.labelling import INTERVAL_LABEL_SQL
from actiwave.plans.windowing import TAXONOMY_SQL
from actiwave.session import ensure_checkpoint_dir, fresh_dir
from actiwave.sources.tables import read_table, split_samples

REC = spec.RECORDING_KEY
SELECTION_THRESHOLD = -5


def positioned_labels(spark: SparkSession, root: str, channels: bool = False) -> DataFrame:
    cols = [*REC, "sample_idx", "time", *(spec.CHANNELS if channels else [])]
    samples = read_table(spark, root, "sensor_samples").select(*cols)
    labelled = L.label_samples(samples, read_table(spark, root, "activity_intervals"), dedupe=False)
    return SG.positioned_labels(labelled)


def segment_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Samples where a run of one non-null label starts or ends."""
    return SG.bounds(positioned_labels(spark, root)).select("file_id", "sample_idx", "time", "label", "bound")


_POSITIONED_SQL = f"""(SELECT *, row_number() OVER (PARTITION BY file_id, subject_id, data_id ORDER BY sample_idx) - 1 AS pos,
  count(*) OVER (PARTITION BY file_id, subject_id, data_id) AS n_total,
  lag(label) OVER (PARTITION BY file_id, subject_id, data_id ORDER BY sample_idx) AS prev_label,
  lead(label) OVER (PARTITION BY file_id, subject_id, data_id ORDER BY sample_idx) AS next_label
  FROM ({INTERVAL_LABEL_SQL}))"""

_BOUNDS_SQL = f"""(
  SELECT file_id, subject_id, data_id, pos, sample_idx, time, label, 'start' AS bound FROM {_POSITIONED_SQL}
  WHERE label IS NOT NULL AND (pos = 0 OR prev_label IS DISTINCT FROM label)
  UNION ALL
  SELECT file_id, subject_id, data_id, pos, sample_idx, time, label, 'end' FROM {_POSITIONED_SQL}
  WHERE label IS NOT NULL AND (pos = n_total - 1 OR next_label IS DISTINCT FROM label))"""

SEGMENT_BOUNDS_SQL = f"SELECT file_id, sample_idx, time, label, bound FROM {_BOUNDS_SQL}"


def segment_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pos = positioned_labels(spark, root, channels=True)
    return pos, SG.segments(SG.bounds(pos))


def segments(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of one non-null label per recording with their extent."""
    _, segs = segment_table(spark, root)
    return segs.select("file_id", "segment_idx", "label", "start_idx", "end_idx", "t_start", "t_end", "n_samples")


_SEGMENTS_SQL = f"""(
  WITH b AS {_BOUNDS_SQL},
  s AS (SELECT *, row_number() OVER (PARTITION BY file_id, subject_id, data_id ORDER BY pos) AS k FROM b WHERE bound = 'start'),
  e AS (SELECT *, row_number() OVER (PARTITION BY file_id, subject_id, data_id ORDER BY pos) AS k FROM b WHERE bound = 'end')
  SELECT s.file_id, s.subject_id, s.data_id, (s.k - 1)::INT AS segment_idx, s.label, s.pos AS start_pos, e.pos AS end_pos,
    s.sample_idx AS start_idx, e.sample_idx AS end_idx, s.time AS t_start, e.time AS t_end,
    (e.pos - s.pos + 1)::BIGINT AS n_samples
  FROM s JOIN e USING (file_id, subject_id, data_id, k))"""

SEGMENTS_SQL = f"""
SELECT file_id, segment_idx, label, start_idx, end_idx, t_start, t_end, n_samples FROM {_SEGMENTS_SQL}
"""


def spectra(spark: SparkSession, root: str) -> DataFrame:
    """Decibel spectrum array of every segment and channel (segments of at least 3 samples)."""
    pos, segs = segment_table(spark, root)
    return SG.segment_db_spectra(SG.segment_samples(pos, segs))


def segment_spectrum_db(spark: SparkSession, root: str) -> DataFrame:
    """One row per segment, channel and shifted spectrum position with its labelled frequency and dB."""
    sp = spectra(spark, root)
    rows = sp.select("file_id", "segment_idx", "channel", "n", F.posexplode("db").alias("position", "db"))
    return rows.select("file_id", "segment_idx", "channel", F.col("position").cast("int").alias("position"),
                       SG.position_hz(F.col("position"), F.col("n")).alias("freq_hz"), "db")


_CHANNEL_LIST_SQL = ", ".join(spec.CHANNELS)

_SPECTRUM_SQL = f"""(
  WITH seg AS {_SEGMENTS_SQL},
  x AS (SELECT g.file_id, g.subject_id, g.data_id, g.segment_idx, g.n_samples AS n, p.pos - g.start_pos AS i, channel, v
        FROM seg g JOIN {_POSITIONED_SQL} p
          ON p.file_id = g.file_id AND p.subject_id = g.subject_id AND p.data_id = g.data_id
         AND p.pos BETWEEN g.start_pos AND g.end_pos
        JOIN (SELECT DISTINCT ON (file_id, sample_idx) * FROM sensor_samples) s
          ON s.file_id = p.file_id AND s.sample_idx = p.sample_idx
        CROSS JOIN LATERAL (SELECT unnest(['{"', '".join(spec.CHANNELS)}']) AS channel,
                                   unnest([{_CHANNEL_LIST_SQL}]) AS v)
        WHERE g.n_samples >= 3),
  ok AS (SELECT file_id, subject_id, data_id, segment_idx, channel FROM x GROUP BY ALL HAVING count(v) = count(*)),
  xs AS (SELECT x.* FROM x SEMI JOIN ok USING (file_id, subject_id, data_id, segment_idx, channel)),
  ps AS (SELECT DISTINCT file_id, subject_id, data_id, segment_idx, channel, n, unnest(range(n)) AS position FROM xs),
  m AS (SELECT ps.file_id, ps.subject_id, ps.data_id, ps.segment_idx, ps.channel, ps.n, ps.position,
          sqrt(pow(sum((0.5 - 0.5 * cos(2 * pi() * xs.i / (ps.n - 1))) * xs.v
                       * cos(2 * pi() * (ps.position - ps.n // 2) * xs.i / ps.n)), 2)
             + pow(sum((0.5 - 0.5 * cos(2 * pi() * xs.i / (ps.n - 1))) * xs.v
                       * sin(2 * pi() * (ps.position - ps.n // 2) * xs.i / ps.n)), 2)) AS mag
        FROM ps JOIN xs USING (file_id, subject_id, data_id, segment_idx, channel) GROUP BY ALL),
  mm AS (SELECT *, max(mag) OVER (PARTITION BY file_id, subject_id, data_id, segment_idx, channel) AS peak FROM m)
  SELECT file_id, subject_id, data_id, segment_idx, channel, n, position::INT AS position,
    25.0 * (-1 + 2.0 * position / (n - 1)) AS freq_hz,
    CASE WHEN mag = 0 THEN '-inf'::DOUBLE ELSE 20 * log10(mag / peak) END AS db
  FROM mm WHERE peak > 0)"""

SEGMENT_SPECTRUM_DB_SQL = f"SELECT file_id, segment_idx, channel, position, freq_hz, db FROM {_SPECTRUM_SQL}"


def extrema(spark: SparkSession, root: str) -> DataFrame:
    return SG.extrema(spectra(spark, root))


def spectral_extrema(spark: SparkSession, root: str) -> DataFrame:
    """Local maxima and minima of every segment spectrum."""
    return extrema(spark, root).select("file_id", "segment_idx", "channel", "position", "freq_hz", "db", "kind")


_EXTREMA_SQL = f"""(
  WITH s AS (SELECT *, lag(db) OVER w AS db_prev, lead(db) OVER w AS db_next
             FROM {_SPECTRUM_SQL} WINDOW w AS (PARTITION BY file_id, subject_id, data_id, segment_idx, channel ORDER BY position)),
  g AS (SELECT *, CASE WHEN db_next > db THEN 1 WHEN db_next < db THEN -1 ELSE 0 END AS up,
               CASE WHEN db > db_prev THEN 1 WHEN db < db_prev THEN -1 ELSE 0 END AS down
        FROM s WHERE db_prev IS NOT NULL AND db_next IS NOT NULL)
  SELECT *, CASE WHEN up < down THEN 'max' ELSE 'min' END AS kind FROM g WHERE up <> down)"""

SPECTRAL_EXTREMA_SQL = f"SELECT file_id, segment_idx, channel, position, freq_hz, db, kind FROM {_EXTREMA_SQL}"


def peak_rows(spark: SparkSession, root: str, thresholds: list[int] | None = None) -> DataFrame:
    """Spectral peaks per threshold with the segment's label and curated group."""
    p = SG.peaks(extrema(spark, root), thresholds)
    grouped = L.attach_groups(p, read_table(spark, root, "activity_groups"))
    return grouped.select("file_id", "segment_idx", "channel", F.col("threshold").cast("int").alias("threshold"),
                          "label", "label_group", F.col("freq_hz").alias("peak_fs"))


def spectral_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Positive-frequency maxima above -5, -10, -15 and -20 dB per segment and channel."""
    return peak_rows(spark, root)


_SEG_LABELS_SQL = f"(SELECT file_id, subject_id, data_id, segment_idx, label FROM {_SEGMENTS_SQL})"

_PEAKS_SQL = f"""(
  SELECT e.file_id, e.segment_idx, e.channel, t.threshold::INT AS threshold, sl.label, tax.label_group, e.freq_hz AS peak_fs
  FROM {_EXTREMA_SQL} e
  JOIN {_SEG_LABELS_SQL} sl USING (file_id, subject_id, data_id, segment_idx)
  CROSS JOIN (VALUES (-5), (-10), (-15), (-20)) t(threshold)
  LEFT JOIN ({TAXONOMY_SQL}) tax ON tax.label = sl.label
  WHERE e.kind = 'max' AND e.freq_hz > 0 AND e.db > t.threshold)"""

SPECTRAL_PEAKS_SQL = f"SELECT * FROM {_PEAKS_SQL}"


def rounded_peaks(spark: SparkSession, root: str, resolution: int = 1) -> DataFrame:
    """Every peak row with its rounded frequency, checkpointed: the selection steps reuse it."""
    ensure_checkpoint_dir(spark)
    return SG.rounded(peak_rows(spark, root), resolution).checkpoint()


def peak_rounding(spark: SparkSession, root: str, resolution: int = 1) -> DataFrame:
    """Distinct rounded peaks per threshold, channel and label (r = 1, 2 or 4 steps per hertz)."""
    if resolution not in (1, 2, 4):
        raise ValueError("resolution must be 1, 2 or 4")
    r = SG.rounded(peak_rows(spark, root), resolution)
    return r.select("threshold", "channel", "label", "peak_hz").distinct()


_ROUNDED_SQL = f"(SELECT *, round_even(peak_fs * 1, 0) / 1 AS peak_hz FROM {_PEAKS_SQL})"

PEAK_ROUNDING_SQL = f"SELECT DISTINCT threshold, channel, label, peak_hz FROM {_ROUNDED_SQL}"


def counts_of(rounded_rows: DataFrame) -> DataFrame:
    distinct = rounded_rows.select("threshold", "channel", "label", "peak_hz").distinct()
    return distinct.groupBy("threshold", "channel", "label").agg(
        F.count(F.lit(1)).alias("n_peaks"), F.min("peak_hz").alias("min_peak"))


def peak_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rounded peaks and the lowest one per threshold, channel and label."""
    return counts_of(SG.rounded(peak_rows(spark, root))).select(
        "threshold", "channel", "label", F.col("n_peaks").cast("long"), "min_peak")


PEAK_COUNTS_SQL = f"""
SELECT threshold, channel, label, count(DISTINCT peak_hz)::BIGINT AS n_peaks, min(peak_hz) AS min_peak
FROM {_ROUNDED_SQL} GROUP BY ALL
"""


def peak_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per channel at -5 dB: labels with 1, 2 or 3+ peaks and the peaks of single-peak labels."""
    c = counts_of(SG.rounded(peak_rows(spark, root, [SELECTION_THRESHOLD])))
    return c.groupBy("channel").agg(
        F.count_if(F.col("n_peaks") == 1).alias("labels_1"),
        F.count_if(F.col("n_peaks") == 2).alias("labels_2"),
        F.count_if(F.col("n_peaks") >= 3).alias("labels_3plus"),
        F.array_sort(F.collect_set(F.when(F.col("n_peaks") == 1, F.col("min_peak")))).alias("single_peaks"),
    )


PEAK_PROFILE_SQL = f"""
SELECT channel, count(*) FILTER (WHERE n_peaks = 1) AS labels_1, count(*) FILTER (WHERE n_peaks = 2) AS labels_2,
  count(*) FILTER (WHERE n_peaks >= 3) AS labels_3plus,
  coalesce(list_sort(list_distinct(list(min_peak) FILTER (WHERE n_peaks = 1))), []::DOUBLE[]) AS single_peaks
FROM ({PEAK_COUNTS_SQL}) WHERE threshold = -5 GROUP BY channel
"""


def classes_of(rounded_rows: DataFrame) -> DataFrame:
    """Rich and sparse (label, channel) pairs at the selection threshold with per-peak row counts."""
    at = rounded_rows.where(F.col("threshold") == SELECTION_THRESHOLD)
    per_peak = at.groupBy("label", "channel", "peak_hz").agg(F.count(F.lit(1)).alias("peak_count"))
    n_distinct = per_peak.groupBy("label", "channel").agg(F.count(F.lit(1)).alias("_d"))
    tagged = per_peak.join(n_distinct, ["label", "channel"]).withColumn("rich", F.col("_d") >= 3)
    return tagged.where(~(F.col("rich") & (F.col("peak_hz") == 0))).select(
        "label", "channel", "peak_hz", F.col("peak_count").cast("long").alias("peak_count"), "rich")


def peak_classes(spark: SparkSession, root: str) -> DataFrame:
    """(label, channel, peak) at -5 dB with its row count; rich pairs (3+ peaks) drop 0 Hz."""
    return classes_of(SG.rounded(peak_rows(spark, root, [SELECTION_THRESHOLD])))


_CLASSES_SQL = f"""(
  WITH pp AS (SELECT label, channel, peak_hz, count(*) AS peak_count FROM {_ROUNDED_SQL} WHERE threshold = -5 GROUP BY ALL),
  t AS (SELECT *, count(*) OVER (PARTITION BY label, channel) >= 3 AS rich FROM pp)
  SELECT label, channel, peak_hz, peak_count::BIGINT AS peak_count, rich FROM t WHERE NOT (rich AND peak_hz = 0))"""

PEAK_CLASSES_SQL = f"SELECT * FROM {_CLASSES_SQL}"


def peak_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: share of labels whose peak set holds 1 Hz, share equal to {1 Hz}, distinct maxima."""
    r = SG.rounded(peak_rows(spark, root, [SELECTION_THRESHOLD]))
    sets = r.groupBy("label", "channel").agg(F.array_sort(F.collect_set("peak_hz")).alias("s"))
    return sets.groupBy("channel").agg(
        F.avg(F.array_contains("s", 1.0).cast("double")).alias("share_with_1hz"),
        F.avg((F.col("s") == F.array(F.lit(1.0))).cast("double")).alias("share_only_1hz"),
        F.array_sort(F.collect_set(F.array_max("s"))).alias("max_peaks"),
    )


PEAK_SETS_SQL = f"""
WITH s AS (SELECT label, channel, list_sort(list_distinct(list(peak_hz))) AS s FROM {_ROUNDED_SQL}
           WHERE threshold = -5 GROUP BY ALL)
SELECT channel, avg(CASE WHEN list_contains(s, 1.0) THEN 1.0 ELSE 0.0 END) AS share_with_1hz,
  avg(CASE WHEN s = [1.0] THEN 1.0 ELSE 0.0 END) AS share_only_1hz,
  list_sort(list_distinct(list(list_max(s)))) AS max_peaks
FROM s GROUP BY channel
"""


def contrast_of(classes: DataFrame) -> DataFrame:
    """Rich peaks with the number of other rich labels of the channel that lack the frequency."""
    rich = classes.where(F.col("rich"))
    n_labels = rich.select("channel", "label").distinct().groupBy("channel").agg(F.count(F.lit(1)).alias("_n"))
    having = rich.groupBy("channel", "peak_hz").agg(F.count_distinct("label").alias("_h"))
    out = rich.join(n_labels, "channel").join(having, ["channel", "peak_hz"])
    return out.select("label", "channel", "peak_hz", "peak_count",
                      (F.col("_n") - F.col("_h")).cast("long").alias("diff_count")).where(F.col("diff_count") > 0)


def peak_contrast(spark: SparkSession, root: str) -> DataFrame:
    """For each rich label's peak, the count of other rich labels of the channel without it."""
    return contrast_of(classes_of(rounded_peaks(spark, root)))


_CONTRAST_SQL = f"""(
  WITH r AS (SELECT * FROM {_CLASSES_SQL} WHERE rich),
  n AS (SELECT channel, count(DISTINCT label) AS n FROM r GROUP BY channel),
  h AS (SELECT channel, peak_hz, count(DISTINCT label) AS h FROM r GROUP BY ALL)
  SELECT r.label, r.channel, r.peak_hz, r.peak_count, (n.n - h.h)::BIGINT AS diff_count
  FROM r JOIN n USING (channel) JOIN h USING (channel, peak_hz) WHERE n.n - h.h > 0)"""

PEAK_CONTRAST_SQL = f"SELECT * FROM {_CONTRAST_SQL}"


def scores_of(contrast: DataFrame) -> DataFrame:
    freq = contrast.groupBy("channel", "peak_hz").agg(F.count(F.lit(1)).alias("freq_count"))
    nf = contrast.groupBy("label", "channel").agg(F.count(F.lit(1)).alias("n_freqs"))
    out = contrast.join(freq, ["channel", "peak_hz"]).join(nf, ["label", "channel"])
    return out.where((F.col("peak_hz") != 1) & (F.col("n_freqs") > 2)).select(
        "label", "channel", "peak_hz", "peak_count", "diff_count",
        F.col("freq_count").cast("long"), F.col("n_freqs").cast("long"),
        (F.col("diff_count") * F.col("peak_count")).cast("long").alias("score"))


def peak_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rich peaks scored by contrast and count, after the 1 Hz and few-frequency filters."""
    return scores_of(contrast_of(classes_of(rounded_peaks(spark, root))))


_SCORES_SQL = f"""(
  WITH c AS {_CONTRAST_SQL},
  s AS (SELECT *, count(*) OVER (PARTITION BY channel, peak_hz) AS freq_count,
               count(*) OVER (PARTITION BY label, channel) AS n_freqs FROM c)
  SELECT label, channel, peak_hz, peak_count, diff_count, freq_count::BIGINT AS freq_count, n_freqs::BIGINT AS n_freqs,
    (diff_count * peak_count)::BIGINT AS score
  FROM s WHERE peak_hz <> 1 AND n_freqs > 2)"""

PEAK_SCORES_SQL = f"SELECT * FROM {_SCORES_SQL}"


def top_of(scores: DataFrame, k: int = 2) -> DataFrame:
    order = [F.col("score").desc(), F.col("diff_count").desc(), F.col("peak_count").desc(),
             F.col("freq_count").asc(), F.col("peak_hz").asc()]
    return top_k_per_group(scores, ["label", "channel"], order, k, salt_col="peak_hz").select(
        "label", "channel", "rank", "peak_hz")


def top_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The two most discriminating frequencies of each rich (label, channel)."""
    return top_of(scores_of(contrast_of(classes_of(rounded_peaks(spark, root)))))


_TOP_SQL = f"""(
  SELECT label, channel, rank::INT AS rank, peak_hz FROM (
    SELECT *, row_number() OVER (PARTITION BY label, channel
      ORDER BY score DESC, diff_count DESC, peak_count DESC, freq_count ASC, peak_hz ASC) AS rank FROM {_SCORES_SQL})
  WHERE rank <= 2)"""

TOP_FREQUENCIES_SQL = f"SELECT * FROM {_TOP_SQL}"


def spec_of(classes: DataFrame, top: DataFrame) -> DataFrame:
    """Per channel: the sorted distinct selected frequencies and their count."""
    chosen = top.select("channel", "peak_hz").unionByName(
        classes.where(~F.col("rich")).select("channel", "peak_hz"))
    return chosen.groupBy("channel").agg(F.array_sort(F.collect_set("peak_hz")).alias("freqs")).select(
        "channel", "freqs", F.size("freqs").cast("int").alias("n_freqs"))


def save_spec(spec_rows: DataFrame, path: str) -> None:
    """Write the spec as one JSON document mapping each channel to its frequencies."""
    doc = spec_rows.agg(F.map_from_entries(F.collect_list(F.struct("channel", "freqs"))).alias("spec"))
    doc.select(F.to_json("spec").alias("value")).coalesce(1).write.mode("overwrite").text(path)


def feature_spec(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The selected frequencies of every channel, saved as a channel-to-frequencies document."""
    classes = classes_of(rounded_peaks(spark, root))
    result = spec_of(classes, top_of(scores_of(contrast_of(classes)))).checkpoint()
    save_spec(result, out or fresh_dir(spark, "feature-spec"))
    return result


FEATURE_SPEC_SQL = f"""
SELECT channel, list_sort(list_distinct(list(peak_hz))) AS freqs, len(list_distinct(list(peak_hz)))::INT AS n_freqs
FROM (SELECT channel, peak_hz FROM {_TOP_SQL} UNION ALL SELECT channel, peak_hz FROM {_CLASSES_SQL} WHERE NOT rich)
GROUP BY channel
"""


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rich (label, channel) pairs with peaks at -5 dB that contribute no frequency."""
    classes = classes_of(rounded_peaks(spark, root))
    top = top_of(scores_of(contrast_of(classes)))
    rich = classes.where(F.col("rich")).select("label", "channel").distinct()
    sparse = classes.where(~F.col("rich")).select("label", "channel").distinct()
    return rich.join(top.select("label", "channel"), ["label", "channel"], "left_anti").join(
        sparse, ["label", "channel"], "left_anti")


LABEL_COVERAGE_SQL = f"""
SELECT DISTINCT label, channel FROM {_CLASSES_SQL} c
WHERE rich AND NOT EXISTS (SELECT 1 FROM {_TOP_SQL} t WHERE t.label = c.label AND t.channel = c.channel)
"""


def stored_split(spark: SparkSession, root: str) -> DataFrame:
    """Recording key and split of every file of the latest featurization run in the feature store."""
    from actiwave.operators.splits import RECORDING_FILE_PATTERN
    from actiwave.plans.features import latest_run, of_run

    wf = read_table(spark, root, "window_features")
    files = of_run(wf, latest_run(wf)).select("file", "dataset_group").distinct()
    return files.select(
        *[F.regexp_extract("file", RECORDING_FILE_PATTERN, i + 1).try_cast("long").alias(c)
          for i, c in enumerate(REC)],
        "dataset_group",
    ).where(F.col("file_id").isNotNull())


def select_frequencies(spark: SparkSession, root: str, manifest: DataFrame | None = None,
                       out: str | None = None) -> DataFrame:
    """Choose the feature spec from the training recordings' segments and save it.

    Only recordings that ``manifest`` assigns to train take part (by default,
    the train files of the latest featurization run), so the spec is chosen
    without looking at validation, test or simulate data.  The result lists
    each channel's frequencies with the feature names they produce.
    """
    manifest = stored_split(spark, root) if manifest is None else manifest
    samples = read_table(spark, root, "sensor_samples").select(*REC, "sample_idx", "time", *spec.CHANNELS)
    samples = split_samples(samples, manifest, "train", REC)
    labelled = L.label_samples(samples, read_table(spark, root, "activity_intervals"), dedupe=False)
    pos = SG.positioned_labels(labelled)
    sp = SG.segment_db_spectra(SG.segment_samples(pos, SG.segments(SG.bounds(pos))))
    p = SG.peaks(SG.extrema(sp), [SELECTION_THRESHOLD]).select(
        "channel", "label", F.col("threshold").cast("int").alias("threshold"), F.col("freq_hz").alias("peak_fs"))
    ensure_checkpoint_dir(spark)
    classes = classes_of(SG.rounded(p).checkpoint())
    result = spec_of(classes, top_of(scores_of(contrast_of(classes)))).checkpoint()
    save_spec(result, out or fresh_dir(spark, "feature-spec"))
    names = F.transform("freqs", lambda f: F.concat_ws("_", F.col("channel"), f.cast("long").cast("string")))
    return result.select("channel", "freqs", "n_freqs", names.alias("feature_names"))


def select_frequencies_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Choose the feature spec and say which recordings it was chosen from.

    One row for each recording that has samples, with the splits that the
    latest featurization run recorded for its file; those with ``train`` among
    them are ``selected``.
    """
    from actiwave.plans.features import latest_run, of_run, recording_file_name

    wf = read_table(spark, root, "window_features")
    splits = of_run(wf, latest_run(wf)).groupBy("file").agg(F.sort_array(F.collect_set("dataset_group")).alias("splits"))
    recordings = read_table(spark, root, "sensor_samples").select(*REC).distinct().withColumn(
        "file", recording_file_name(*map(F.col, REC)))
    ensure_checkpoint_dir(spark)
    manifest = recordings.join(splits, "file", "left").select(
        *REC, "file", F.coalesce("splits", F.array().cast("array<string>")).alias("splits"),
        F.coalesce(F.array_contains("splits", "train"), F.lit(False)).alias("selected")).checkpoint()
    select_frequencies(spark, root, manifest.where("selected").withColumn("dataset_group", F.lit("train")), out)
    return manifest


SELECT_FREQUENCIES_MANIFEST_SQL = """
WITH run AS (SELECT arg_max(featurize_id, (added_datetime, featurize_id)) AS id FROM window_features WHERE window_size = 151),
recordings AS (
  SELECT DISTINCT file_id, subject_id, data_id,
    'fileID' || file_id || '_subjID' || subject_id || '_dataID' || data_id || '.parquet' AS file FROM sensor_samples),
stored AS (
  SELECT file, list_sort(list(DISTINCT dataset_group)) AS splits FROM window_features
  WHERE featurize_id = (SELECT id FROM run) GROUP BY file)
SELECT file_id, subject_id, data_id, file, coalesce(splits, []::VARCHAR[]) AS splits,
  coalesce(list_contains(splits, 'train'), false) AS selected
FROM recordings LEFT JOIN stored USING (file)
"""
