"""Classifier families on small made-up feature rows: they learn a planted rule and survive save and load."""

import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.ml import models as M
from actiwave.plans import training
from tests.oracle import sf_dir


def _rows(spark, n=90, seed=3):
    """Made-up feature rows: the class is decided by which of three features is large."""
    rnd = random.Random(seed)
    labels = ["Rest", "Walk", "Curl"]
    out = []
    for i in range(n):
        k = i % 3
        feats = [rnd.random() * 0.2 for _ in spec.FEATURE_NAMES]
        feats[k * 7] = 0.8 + rnd.random() * 0.2
        out.append((i, labels[k], *feats))
    schema = "feature_id long, label string, " + ", ".join(f"{c} double" for c in spec.FEATURE_NAMES)
    return spark.createDataFrame(out, schema)


@pytest.mark.parametrize("family,params", [
    ("random_forest", {"n_estimators": 20}),
    ("extra_trees", {"n_estimators": 20}),
    ("gradient_boosting", {"n_estimators": 10, "max_depth": 2}),
])
def test_family_learns_and_reloads(spark, family, params):
    rows = _rows(spark)
    model = M.fit(rows, family, params)
    pred = M.predict(model, rows).select("feature_id", "label", "predicted_label").collect()
    acc = sum(r.label == r.predicted_label for r in pred) / len(pred)
    assert acc > 0.9
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.write().overwrite().save(path)
    again = M.predict(PipelineModel.load(path), rows).select("feature_id", "predicted_label").collect()
    assert sorted(tuple(r) for r in again) == sorted((r.feature_id, r.predicted_label) for r in pred)


@pytest.mark.parametrize("n_rows,parts", [(90, 1), (M.ROWS_PER_PARTITION + 1, 2)])
def test_boosted_classes_share_few_partitions(spark, monkeypatch, n_rows, parts):
    seen = []
    monkeypatch.setattr(M, "_boosted_one_vs_rest", lambda rows, *_: seen.append(rows.rdd.getNumPartitions()))
    M.fit(_rows(spark, 3).drop("feature_id").crossJoin(spark.range(n_rows // 3 + (n_rows % 3 > 0)).withColumnRenamed("id", "feature_id")),
          "gradient_boosting")
    assert seen == [parts]


def test_many_cut_points_are_one_exact_constant(spark):
    draw = random.Random(5)
    cuts = [draw.uniform(-1, 1) * 10 ** draw.randint(-12, 12) for _ in range(2000)]
    found = spark.range(1).select(M.constant_array(cuts, "double").alias("cuts"), M.constant_array([3, 0], "int").alias("positions"))
    assert "from_json" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first() == (cuts, [3, 0])


def test_unsupported_parameter_is_rejected():
    with pytest.raises(ValueError):
        M.estimator("random_forest", {"ccp_alpha": 0.1})
    with pytest.raises(ValueError):
        M.estimator("random_forest", {"learning_rate": 0.1})


@pytest.mark.parametrize("family", M.FAMILIES)
def test_class_weights_change_the_fit(spark, family):
    """Two classes that the features can't tell apart: the heavier one is predicted."""
    rows = _rows(spark, n=60).withColumns({c: F.lit(0.5) for c in spec.FEATURE_NAMES}).withColumn(
        "label_group", F.when(F.col("feature_id") % 4 == 0, "rare").otherwise("common")).drop("label")

    def predicted(weights):
        model = M.fit(rows, family, {"n_estimators": 3, "class_weight": weights}, target="label_group")
        assert M.target_of(model) == "label_group"
        return {r.predicted_label for r in M.predict(model, rows.drop("label_group")).select("predicted_label").collect()}

    assert predicted(None) == {"common"}
    assert predicted({"rare": 20.0}) == {"rare"}


def test_balanced_group_forest(spark):
    out = tempfile.mkdtemp(prefix="group-model-")
    root = sf_dir("sf0.01")
    found = training.train_group_balanced(spark, root, out).collect()
    rows = training.run_splits(spark, root).where("label_group is not null")
    train = Counter(r[0] for r in training.split(rows, "train").select("label_group").collect())
    assert len(found) == training.split(rows, "test").count() > 0
    recalls = defaultdict(list)
    for row in found:
        assert row.predicted_group in train and row.correct == (row.predicted_group == row.label_group)
        weight = train.total() / (len(train) * train[row.label_group]) if row.label_group in train else None
        assert row.group_weight == pytest.approx(weight)
        recalls[row.label_group].append(row.correct)
    if train.total() >= 100:
        assert sum(sum(hits) / len(hits) for hits in recalls.values()) / len(recalls) >= 1 / len(recalls)
    assert M.target_of(PipelineModel.load(out + "/group-forest")) == "label_group"


def test_grid_search_ranks_every_candidate(spark):
    from actiwave.plans import training as T
    rows = _rows(spark, n=60)
    grid = {"n_estimators": [5, 10], "max_depth": [2, 3]}
    results = T.cross_validated_search(rows, "random_forest", grid, folds=3)
    assert len(results) == 4 and all(len(accs) == 3 and None not in accs for _, _, accs in results)
    assert {tuple(sorted(p.items())) for _, p, _ in results} == {
        (("max_depth", d), ("n_estimators", n)) for d in (2, 3) for n in (5, 10)}
    with pytest.raises(ValueError):
        T.cross_validated_search(rows, "gradient_boosting", {"min_samples_split": [2, 3]})


def test_holdout_search_resumes_from_its_log(spark):
    import tempfile
    from actiwave.plans import training as T
    rows = _rows(spark, n=60)
    train, valid = rows.where("feature_id % 3 <> 0"), rows.where("feature_id % 3 = 0")
    log = tempfile.mkdtemp(prefix="trials-")
    first = T.holdout_search(spark, train, valid, "extra_trees", max_trials=3, patience=5, log_dir=log)
    logged = spark.read.parquet(log).count()
    again = T.holdout_search(spark, train, valid, "extra_trees", max_trials=3, patience=5, log_dir=log)
    assert [(n, a) for n, _, a in again] == [(n, a) for n, _, a in first]
    assert spark.read.parquet(log).count() == logged == 3
