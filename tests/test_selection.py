"""Segment, spectrum, peak and frequency-selection jobs against their DuckDB statements."""

import numpy as np
import pyarrow as pa
import pytest

from actiwave.functions import spectrum
from actiwave.plans import selection as S
from tests.oracle import assert_same, duck, sf_dir

CASES = [
    (S.segment_bounds, S.SEGMENT_BOUNDS_SQL),
    (S.segments, S.SEGMENTS_SQL),
    (S.segment_spectrum_db, S.SEGMENT_SPECTRUM_DB_SQL),
    (S.spectral_extrema, S.SPECTRAL_EXTREMA_SQL),
    (S.spectral_peaks, S.SPECTRAL_PEAKS_SQL),
    (S.peak_rounding, S.PEAK_ROUNDING_SQL),
    (S.peak_counts, S.PEAK_COUNTS_SQL),
    (S.peak_profile, S.PEAK_PROFILE_SQL),
    (S.peak_classes, S.PEAK_CLASSES_SQL),
    (S.peak_sets, S.PEAK_SETS_SQL),
    (S.peak_contrast, S.PEAK_CONTRAST_SQL),
    (S.peak_scores, S.PEAK_SCORES_SQL),
    (S.top_frequencies, S.TOP_FREQUENCIES_SQL),
    (S.feature_spec, S.FEATURE_SPEC_SQL),
    (S.label_coverage, S.LABEL_COVERAGE_SQL),
    (S.select_frequencies_manifest, S.SELECT_FREQUENCIES_MANIFEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same(job(spark, root), duck(root), sql, digits=5)


def test_long_signals_are_answered_in_small_parts(monkeypatch):
    monkeypatch.setattr(spectrum, "VALUES_AT_ONCE", 100)
    draw = np.random.RandomState(0)
    signals = [draw.normal(size=n) for n in (40, 60, 30, 250, 5, 7)] + [None, [1.0, None, 2.0, 3.0]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(signals, type=pa.list_(pa.float64()))], names=["id", "x"])
    parts = list(spectrum.replace_by_db_spectra(iter([batch])))
    assert [p.column("id").to_pylist() for p in parts] == [[0, 1], [2], [3], [4, 5, 6, 7]]
    found = [x for p in parts for x in p.column("db").to_pylist()]
    assert found[6:] == [None, None]
    for signal, db in zip(signals[:6], found):
        magnitude = np.fft.fftshift(np.abs(np.fft.fft(signal * spectrum.hann_taper(len(signal)))))
        np.testing.assert_allclose(10 ** (np.array(db) / 20), magnitude / magnitude.max(), atol=1e-12)


def test_signals_are_gathered_one_at_a_time():
    lengths = [4, 3, 1, 12, 2]
    segment = np.repeat(np.arange(5), lengths)
    x = np.arange(len(segment), dtype=float)
    samples = pa.table({"segment_idx": segment, "x": x, "y": [None, *(-x[1:])]})
    taken = []
    batches = (taken.append(i) or batch for i, batch in enumerate(samples.to_batches(max_chunksize=5)))
    for i, found in enumerate(spectrum.gathered_signals(batches, ["segment_idx"], ["x", "y"])):
        own = samples.filter(segment == i)
        assert found.to_pydict() == {"segment_idx": [i, i], "n": [lengths[i]] * 2, "channel": ["x", "y"],
                                     "x": [own["x"].to_pylist(), own["y"].to_pylist()]}
        assert len(taken) <= sum(lengths[:i + 1]) // 5 + 1
    assert i == 4


def test_planted_tone_is_selected(spark, tmp_path):
    """Made-up tables: one recording whose annotated stretch is a pure 5 Hz tone on accel_x."""
    n = 500
    t = np.arange(n) / 50.0
    x = np.sin(2 * np.pi * 5.0 * t)
    rows = [(7, 70, 0, i, float(t[i]), float(x[i]), 0.1 * float(np.sin(i)), 1.0, 0.0, 0.0, 0.0) for i in range(n)]
    rows += rows[:5]  # repeated uploads of the first samples
    spark.createDataFrame(rows, "file_id long, subject_id long, data_id long, sample_idx long, time double, "
                                "accel_x double, accel_y double, accel_z double, gyro_x double, gyro_y double, "
                                "gyro_z double").write.parquet(str(tmp_path / "sensor_samples.parquet"))
    spark.createDataFrame([(7, 70, 0, 0, "Curl", 0.5, 8.5, None, None)],
                          "file_id long, subject_id long, data_id long, interval_idx int, label string, "
                          "t_start double, t_end double, repetitions int, notes string").write.parquet(
        str(tmp_path / "activity_intervals.parquet"))
    spark.createDataFrame([("Repetitive exercise", 0, ["Curl"])],
                          "label_group string, group_idx int, labels array<string>").write.parquet(
        str(tmp_path / "activity_groups.parquet"))
    spec_rows = {r.channel: r.freqs for r in S.feature_spec(spark, str(tmp_path)).collect()}
    assert 5.0 in spec_rows["accel_x"]
    peaks = S.spectral_peaks(spark, str(tmp_path)).where("channel = 'accel_x' AND threshold = -5").collect()
    assert {round(r.peak_fs) for r in peaks} == {5}


def test_selection_over_all_recordings_equals_feature_spec(spark):
    from pyspark.sql import functions as F
    root = sf_dir("sf0.01")
    everything = spark.read.parquet(f"{root}/sensor_samples.parquet").select(
        "file_id", "subject_id", "data_id").distinct().withColumn("dataset_group", F.lit("train"))
    chosen = {r.channel: list(r.freqs) for r in S.select_frequencies(spark, root, everything).collect()}
    spec = {r.channel: list(r.freqs) for r in S.feature_spec(spark, root).collect()}
    assert chosen == spec and chosen
