"""Featurization runs against independent statements of the spectrum and the window labels."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.functions.spectrum import feature_bin, hann_taper
from actiwave.plans import features, windowing
from tests.oracle import duck, sf_dir


@pytest.fixture(scope="module")
def built(spark):
    root = sf_dir("sf0.01")
    store = tempfile.mkdtemp(prefix="feature-store-")
    return root, store, features.build_features(spark, root, store).collect()


def test_features_equal_spectrum_bins_and_labels(built):
    root, _, rows = built
    con = duck(root)
    spectra = {(f, t, c): s for f, t, c, s in con.execute(windowing.WINDOW_SPECTRUM_SQL).fetchall()}
    labels = {(f, t): (lab, grp) for f, t, lab, grp in con.execute(windowing.WINDOW_LABELS_SQL).fetchall()}
    expected_windows = {k for k, v in labels.items() if v[0] is not None}
    got_windows = set()
    bins = [feature_bin(151, f) for _, f in spec.spec_entries()]
    for r in rows:
        file_id = int(r.file.split("_")[0].removeprefix("fileID"))
        key = (file_id, r.t_index)
        got_windows.add(key)
        assert (r.label, r.label_group) == labels[key]
        for j, ((channel, _), k) in enumerate(zip(spec.spec_entries(), bins)):
            s = spectra[(file_id, r.t_index, channel)]
            if s is None:
                assert r.features[j] is None
            else:
                assert r.features[j] == pytest.approx(s[k], abs=1e-9)
    assert got_windows == expected_windows


def test_run_is_skipped_then_overwritten(spark, built):
    root, store, rows = built
    run_ids = {r.featurize_id for r in rows}
    assert len(run_ids) == 1 and len(run_ids.pop()) == 64
    again = features.build_features(spark, root, store).collect()
    assert {r.added_datetime for r in again} == {r.added_datetime for r in rows}
    replaced = features.build_features(spark, root, store, overwrite=True).collect()
    assert len(replaced) == len(rows)
    assert {r.added_datetime for r in replaced} != {r.added_datetime for r in rows}


def test_sweep_matches_direct_transform(spark):
    root = sf_dir("sf0.01")
    sweep = windowing.featurize_sweep(spark, root, [51, 151])
    by151 = {(r.file_id, r.t_index): r.features for r in sweep.where("window_size = 151").collect()}
    flagship = {(r.file_id, r.t_index): r.features for r in windowing.featurized_windows(spark, root).collect()}
    assert by151 == flagship
    samples = spark.read.parquet(f"{root}/sensor_samples.parquet").dropDuplicates(["file_id", "sample_idx"])
    some = sweep.where("window_size = 51").orderBy("file_id", "t_index").limit(3).collect()
    assert some
    for r in some:
        rec = samples.where(F.col("file_id") == r.file_id).orderBy("sample_idx").collect()
        part = rec[r.t_index * 51:(r.t_index + 1) * 51]
        for j, (channel, f) in enumerate(spec.spec_entries()):
            x = np.array([getattr(p, channel) for p in part], dtype=float)
            if np.isnan(x).any() or len(x) != 51:
                continue
            mags = np.abs(np.fft.rfft(x * hann_taper(51)))
            if mags.max() == 0:
                continue
            assert r.features[j] == pytest.approx(mags[feature_bin(51, f)] / mags.max(), abs=1e-9)


def test_run_id_follows_contents_not_order_or_copies(spark):
    rows = [(i, f"label {i % 3}", None if i % 2 else "note") for i in range(20)]
    make = lambda r: spark.createDataFrame(r, "interval_idx int, label string, notes string")
    id_of = lambda r: features.run_fingerprint([make(r)], 151, 50.0)
    assert id_of(rows) == id_of(rows[::-1] + rows[:5])
    assert len({id_of(rows), id_of(rows[1:]), id_of([(0, "other", "note"), *rows[1:]]), id_of([(0, None, "label 0"), *rows[1:]])}) == 4
