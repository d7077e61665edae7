"""Batch scoring and the search-refit-register flow on the stored tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from actiwave.ml import models as M
from actiwave.plans import registry, training
from tests.oracle import sf_dir


def test_select_register_follows_the_staging_rule(spark):
    root = sf_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="select-")
    out = training.train_select_register(spark, root, max_trials=1, work=work, starting_points={
        "gradient_boosting": [{"n_estimators": 2, "max_depth": 2}], "random_forest": [{"n_estimators": 5}],
        "extra_trees": [{"n_estimators": 5}]}).first()
    cur = registry.current_stages(spark.read.parquet(f"{root}/model_versions.parquet")).where(
        (F.col("model_name") == registry.MODEL_NAME) & F.col("stage").isin("Production", "Staging"))
    best = cur.agg(F.max("test_accuracy")).first()[0]
    staged = best is None or out.test_accuracy > best
    assert out.stage == ("Staging" if staged else "None")
    trials = spark.read.parquet(f"{work}/trials")
    assert trials.select("search_id").distinct().count() == 3 and trials.count() == 3
    log = spark.read.parquet(f"{work}/model_versions")
    added = log.count() - spark.read.parquet(f"{root}/model_versions.parquet").count()
    had_staging = cur.where(F.col("stage") == "Staging").count() > 0
    assert added == ((2 if had_staging else 1) if staged else 0)
