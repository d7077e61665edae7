"""Upkeep of stored tables, and the comparison of served versions, against SQL and plain Python."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from actiwave.plans import erasure, upkeep
from actiwave.sources.tables import read_table
from tests.oracle import assert_same, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deduplication_matches_sql(spark, folder):
    root = sf_dir(folder)
    assert_same(upkeep.deduplicate_features(spark, root), duck(root), upkeep.DEDUPLICATE_FEATURES_SQL)


def test_a_second_deduplication_changes_nothing(spark, tmp_path):
    root, out = sf_dir("sf0.001"), str(tmp_path / "out")
    first = upkeep.deduplicate_features(spark, root, out).agg(F.sum("n_removed"), F.sum("n_kept")).first()
    kept = erasure.current_tables(spark, out)
    assert first[0] > 0 and read_table(spark, kept, "window_features").count() == first[1]

    def answers(folder):
        rows = read_table(spark, folder, "monitor_requests").join(read_table(spark, folder, "window_features"), "feature_id")
        return Counter(tuple(r) for r in rows.select("request_id", "label", "accel_x_1", "gyro_z_18").collect())

    assert answers(kept) == answers(root)
    assert upkeep.deduplicate_features(spark, kept).agg(F.sum("n_removed"), F.sum("n_requests_changed")).first()[:] == (0, 0)


def test_mistyped_labels_find_their_taxonomy_label(spark):
    groups = spark.createDataFrame([("Run", 0, ["Running", "Jog"]), ("Arms", 1, ["Développé", "curl", "Curl"])], "label_group string, group_idx int, labels array<string>")
    typed = ["Running", " running ", "RUNNING", "Developpe", "CURL", "curl", "Swim", None, "running ", ""]  # made-up typing errors
    rows = spark.createDataFrame([(1, i, t) for i, t in enumerate([*typed, "Running"])] + [(1, 0, "Running")], "file_id long, interval_idx int, label string")
    got = {r.label: tuple(r)[1:] for r in upkeep.label_repairs(rows, groups).collect()}
    fixed = ("Running", "repaired", "Run", 1)
    assert got == {
        "Running": ("Running", "exact", "Run", 2), " running ": fixed, "RUNNING": fixed, "running ": fixed,
        "Developpe": ("Développé", "repaired", "Arms", 1), "CURL": (None, "ambiguous", None, 1), "curl": ("curl", "exact", "Arms", 1),
        "Swim": (None, "unknown", None, 1), "": (None, "unknown", None, 1)}


def test_repaired_annotations_keep_their_typed_text(spark, tmp_path):
    root = sf_dir("odd")
    upkeep.repair_labels(spark, root, str(tmp_path))
    before, after = (read_table(spark, folder, "activity_intervals") for folder in (root, str(tmp_path)))
    assert Counter(r.label for r in before.collect()) == Counter(r.typed_label for r in after.collect())
