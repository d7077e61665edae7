"""Searches, feature importance and tests on unseen subjects, by their laws on the stored tables and on made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.ml import models as M
from actiwave.plans import evaluation, training

SMALL = {"n_estimators": 8}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up windows of nine subjects: the group shows in two features, one feature never changes, rows are in odd order."""
    draw, rows = random.Random(5), []
    for i in range(540):
        group = ["Rest", "Walk", "Curl"][i % 3]
        values = [draw.random() for _ in spec.FEATURE_NAMES]
        values[3], values[10], values[20] = ("Rest Walk Curl".split().index(group) + draw.random()) / 3, float(group == "Walk"), 0.5
        split = "test" if i % 9 == 8 else "validation" if i % 9 in (6, 7) else "train"
        name = f"/x/fileID{i % 9}_subjID{(i % 9) * 7}_dataID0.parquet" if i % 9 != 5 or i < 500 else "stray.txt"
        rows.append((i, "run", name, split, 151, None if i % 50 == 49 else group, group, *(values if i % 60 != 59 else [None, *values[1:]])))
    schema = "feature_id long, featurize_id string, file string, dataset_group string, window_size int, label_group string, label string, "
    df = spark.createDataFrame(rows, schema + ", ".join(f"{c} double" for c in spec.FEATURE_NAMES)).withColumn(
        "added_datetime", F.lit("2024-01-01").cast("timestamp"))
    root = str(tmp_path_factory.mktemp("windows"))
    df.repartition(3).write.parquet(f"{root}/window_features.parquet")
    return root


def test_importance_finds_the_features_that_matter(spark, tables):
    rows = evaluation.feature_importance(spark, tables, SMALL).collect()
    found = {row["feature"]: row for row in rows}
    assert set(found) == set(spec.FEATURE_NAMES) and len({row["base_accuracy"] for row in rows}) == 1
    assert {row["feature"] for row in rows if row["rank"] <= 2} == {spec.FEATURE_NAMES[3], spec.FEATURE_NAMES[10]}
    assert found[spec.FEATURE_NAMES[20]]["accuracy_drop"] == 0
    drops = [row["accuracy_drop"] for row in rows]
    for row in rows:
        assert row["accuracy_drop"] == row["base_accuracy"] - row["permuted_accuracy"]
        assert row["rank"] == 1 + sum(drop > row["accuracy_drop"] for drop in drops)


def test_shuffles_are_permutations_whatever_the_row_order(spark):
    ids = [(i * 37,) for i in range(200)]
    results = []
    for parts in (1, 7):
        found = evaluation.shuffled_partners(spark.createDataFrame(ids, "id long").repartition(parts), "id", 3, 42).collect()
        results.append(sorted(map(tuple, found)))
    assert results[0] == results[1]
    for shuffle in (1, 2, 3):
        own = [row for row in results[0] if row[0] == shuffle]
        assert sorted(row[1] for row in own) == sorted(row[2] for row in own) == [i for i, in ids]
        assert sum(row[1] == row[2] for row in own) < 10


def test_a_single_subject_cant_be_validated(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/window_features.parquet").where("file like '%subjID7_%'").write.parquet(f"{tmp_path}/window_features.parquet")
    assert evaluation.subject_cross_validation(spark, str(tmp_path), SMALL).count() == 0


def test_adaptive_search_learns_after_its_blind_trials(spark, tables, monkeypatch, tmp_path):
    fits = []

    def scored(train, family, params, target):
        fits.append(params)
        return params

    monkeypatch.setattr(M, "fit", scored)
    monkeypatch.setattr(M, "predict", lambda params, rows: params)
    monkeypatch.setattr(training, "accuracy_of", lambda params, target: 1 - abs(params["max_depth"] - 9) / 10 - abs(params["max_samples"] - 0.9) / 5)
    start = [{"n_estimators": 100, "max_depth": 4, "max_samples": 0.5}]
    rows = training.tune_adaptive(spark, tables, starting_points=start, max_trials=40, patience=40, log_dir=str(tmp_path / "log")).collect()
    assert [row["trial_no"] for row in rows] == list(range(1, 41)) and [row["informed"] for row in rows] == [False] * 20 + [True] * 20
    assert M.parse_params(rows[0]["params"]) == start[0]
    assert [row["best_so_far"] for row in rows] == list(np.maximum.accumulate([row["val_accuracy"] for row in rows]))
    blind, informed = ([row["val_accuracy"] for row in rows if row["informed"] is x] for x in (False, True))
    assert sum(informed) / 20 > sum(blind) / 20 + 0.1
    n_fits = len(fits)
    again = training.tune_adaptive(spark, tables, starting_points=start, max_trials=40, patience=40, log_dir=str(tmp_path / "log")).collect()
    assert again == rows and len(fits) == n_fits


def test_stored_windows_give_results_for_every_feature_and_subject(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert evaluation.feature_importance(spark, root, SMALL).count() == len(spec.FEATURE_NAMES)
    assert evaluation.subject_cross_validation(spark, root, SMALL).count() > 1
