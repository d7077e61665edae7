"""Training, search, selection and registration of activity classifiers.

Every fit is a distributed MLlib fit on the feature store's rows; searches
draw their parameters on the driver (a handful of numbers per trial), run
trials concurrently in small batches and log every trial as a row.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from actiwave.ml import adaptive
from actiwave.ml import models as M
from actiwave.plans.features import latest_run, of_run
from actiwave.plans.registry import MODEL_NAME, gate, stage_changes
from actiwave.session import fresh_dir
from actiwave.sources.store import path_exists
from actiwave.sources.tables import read_table

TRIAL_SCHEMA = StructType([
    StructField("search_id", StringType()), StructField("trial_no", IntegerType()),
    StructField("model_family", StringType()), StructField("params", StringType()),
    StructField("val_accuracy", DoubleType()),
])

MAX_TRIALS = 50
PATIENCE = 15


def run_splits(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Complete rows of the run (default: latest run of 151-sample windows)."""
    wf = read_table(spark, root, "window_features")
    rows = of_run(wf, latest_run(wf)) if run is None else wf.where(F.col("featurize_id") == run)
    return M.complete_rows(rows)


def split(rows: DataFrame, group: str) -> DataFrame:
    return rows.where(F.col("dataset_group") == group)


def accuracy_of(predictions: DataFrame, target: str = "label") -> float | None:
    """Exact share of rows whose prediction equals the target."""
    row = predictions.agg(F.avg((F.col("predicted_label") == F.col(target)).cast("double")).alias("a")).first()
    return None if row is None or row["a"] is None else float(row["a"])


def train_family(spark: SparkSession, root: str, family: str, params: dict | None = None) -> DataFrame:
    """Fit one family on the train split of the latest run and predict every test row."""
    rows = run_splits(spark, root)
    model = M.fit(split(rows, "train"), family, params)
    return M.predict(model, split(rows, "test")).select("feature_id", "label", "predicted_label")


def train_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Multiclass gradient-boosted trees (100 rounds, depth 3, step 0.1, seed 42) predicting the test split."""
    return train_family(spark, root, "gradient_boosting")


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest (100 bootstrapped trees, seed 42) predicting the test split."""
    return train_family(spark, root, "random_forest")


def train_extra_trees(spark: SparkSession, root: str) -> DataFrame:
    """Forest of 100 trees without bootstrap on random feature subsets (seed 42) predicting the test split."""
    return train_family(spark, root, "extra_trees")


def train_group_balanced(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Random forest of the activity group with balanced class weights, predicting the test split.

    Rare groups count as much as common ones.  The fitted model is saved in
    ``out`` with its target and weights, and the predictions are the saved
    model's.  ``group_weight`` is null for groups that the train split lacks.
    """
    rows = run_splits(spark, root).where(F.col("label_group").isNotNull())
    path = (out or fresh_dir(spark, "models")).rstrip("/") + "/group-forest"
    M.fit(split(rows, "train"), "random_forest", {"class_weight": "balanced"}, target="label_group").write().save(path)
    return M.predict(PipelineModel.load(path), split(rows, "test")).select(
        "feature_id", "label_group", F.col("predicted_label").alias("predicted_group"),
        (F.col("predicted_label") == F.col("label_group")).alias("correct"), F.col("class_weight").alias("group_weight"))


def log_trials(spark: SparkSession, rows: list[tuple], log_dir: str) -> None:
    spark.createDataFrame(rows, TRIAL_SCHEMA).write.mode("append").parquet(log_dir)


def logged_trials(spark: SparkSession, log_dir: str, search_id: str) -> dict[int, tuple]:
    if not path_exists(spark, log_dir):
        return {}
    found = spark.read.schema(TRIAL_SCHEMA).parquet(log_dir).where(F.col("search_id") == search_id)
    return {r.trial_no: tuple(r) for r in found.collect()}


def compare_models(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """Fit the three families with default settings on train, rank them by validation accuracy."""
    rows = run_splits(spark, root).cache()
    train, valid = split(rows, "train"), split(rows, "validation")
    log_dir = log_dir or fresh_dir(spark, "trials")
    search_id = f"compare-{uuid.uuid4().hex[:8]}"

    def one(family):
        model = M.fit(train, family)
        return family, accuracy_of(M.predict(model, valid))

    with ThreadPoolExecutor(max_workers=3) as pool:
        results = list(pool.map(one, M.FAMILIES))
    log_trials(spark, [(search_id, i + 1, f, M.params_text(M.default_params(f)), a)
                       for i, (f, a) in enumerate(results)], log_dir)
    rows.unpersist()
    out = spark.createDataFrame([(f, a) for f, a in results], "model_family string, val_accuracy double")
    return out.select("model_family", "val_accuracy",
                      F.rank().over(Window.orderBy(F.col("val_accuracy").desc_nulls_last())).cast("int").alias("rank"))


# ------------------------------------------------------------------ search


def draw_params(family: str, rng: np.random.RandomState) -> dict:
    """One draw from the family's search space."""
    p = {
        "n_estimators": int(rng.randint(1, 21) * 100),
        "max_depth": int(rng.randint(4, 11)),
        "max_features": ["sqrt", "log2", "all"][rng.randint(0, 3)],
        "min_samples_leaf": int(rng.randint(1, 6)),
    }
    if family == "gradient_boosting":
        p["learning_rate"] = float(math.exp(rng.uniform(-3.0, 0.0)))
        p["subsample"] = float(rng.uniform(0.5, 1.0))
    else:
        p["max_samples"] = float(rng.uniform(0.5, 1.0))
    return p


def search_plan(family: str, seed: int, n: int, starting_points: list[dict] | None = None) -> list[dict]:
    """The parameter sequence of a seeded search: starting points first, then draws."""
    rng = np.random.RandomState(seed)
    plan = [dict(p) for p in (starting_points or [])][:n]
    while len(plan) < n:
        plan.append(draw_params(family, rng))
    return plan


def rows_hash(*tables: DataFrame) -> str:
    """A short hash of the rows of some tables, whatever their order."""
    parts = [t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in tables]
    return hashlib.sha256(repr([tuple(map(str, p)) for p in parts]).encode()).hexdigest()[:16]


def holdout_search(spark: SparkSession, train: DataFrame, valid: DataFrame, family: str,
                   seed: int = M.SEED, max_trials: int = MAX_TRIALS, patience: int = PATIENCE,
                   starting_points: list[dict] | None = None, log_dir: str | None = None,
                   search_id: str | None = None, concurrency: int = 4, target: str = "label",
                   plan: list[dict] | None = None, learn: Callable[[list[tuple[int, dict, float | None]]], dict] | None = None,
                   ) -> list[tuple[int, dict, float | None]]:
    """Seeded search minimising minus validation accuracy, stopping after ``patience`` trials without gain.

    ``plan`` gives the parameters to try, by default those of :func:`search_plan`.
    After them, ``learn`` chooses each further trial's from all results so far.

    Trials run ``concurrency`` at a time; the stopping rule is applied in trial
    order afterwards, so the result equals a one-at-a-time search.  After a
    restart, a logged trial is reused if its family, parameters and number are
    the same and the search id is; by default that names the seed and the
    exact train and validation rows.
    """
    plan = list(plan or search_plan(family, seed, max_trials, starting_points))
    log_dir = log_dir or fresh_dir(spark, "trials")
    search_id = f"{search_id or family}-{seed}-{rows_hash(train, valid)}"
    logged = logged_trials(spark, log_dir, search_id)
    train, valid = train.cache(), valid.cache()

    def is_done(i):
        return i + 1 in logged and logged[i + 1][2:4] == (family, M.params_text(plan[i]))

    def run(i):
        if is_done(i):
            return i, logged[i + 1][4]
        model = M.fit(train, family, plan[i], target=target)
        return i, accuracy_of(M.predict(model, valid), target)

    results: list[tuple[int, dict, float | None]] = []
    best, since = None, 0
    i = 0
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        while i < max_trials and since < patience:
            if i == len(plan):
                if learn is None:
                    break
                plan.append(learn(results))
            batch = list(range(i, min(i + concurrency, len(plan))))
            scored = list(pool.map(run, batch))
            new_rows = [(search_id, j + 1, family, M.params_text(plan[j]), a) for j, a in scored if not is_done(j)]
            if new_rows:
                log_trials(spark, new_rows, log_dir)
            for j, a in scored:
                if since >= patience:
                    break
                results.append((j + 1, plan[j], a))
                if a is not None and (best is None or a > best):
                    best, since = a, 0
                else:
                    since += 1
            i = batch[-1] + 1
    train.unpersist()
    valid.unpersist()
    return results


def tune_holdout(spark: SparkSession, root: str, family: str = "random_forest", seed: int = M.SEED,
                 starting_points: list[dict] | None = None, log_dir: str | None = None,
                 search_id: str | None = None) -> DataFrame:
    """Trials of a seeded search on the fixed validation split, with the running best accuracy."""
    rows = run_splits(spark, root)
    results = holdout_search(spark, split(rows, "train"), split(rows, "validation"), family, seed,
                             starting_points=starting_points, log_dir=log_dir, search_id=search_id)
    out = spark.createDataFrame([(n, M.params_text(p), a) for n, p, a in results],
                                "trial_no int, params string, val_accuracy double")
    running = Window.orderBy("trial_no").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("best_so_far", F.max("val_accuracy").over(running))


BLIND_TRIALS = 20


def tune_adaptive(spark: SparkSession, root: str, family: str = "random_forest", seed: int = M.SEED,
                  starting_points: list[dict] | None = None, max_trials: int = MAX_TRIALS, patience: int = PATIENCE,
                  log_dir: str | None = None) -> DataFrame:
    """Search for the activity group's best parameters that learns where to look from its earlier trials.

    The first ``BLIND_TRIALS`` trials take the starting points, then draws
    that depend on the seed alone.  Every further one is chosen by
    :func:`adaptive.next_params` from all earlier accuracies, so these trials
    run one after the other.  Trials are logged; a restarted search resumes.
    """
    rows = run_splits(spark, root).where(F.col("label_group").isNotNull())
    rng = np.random.RandomState(seed)
    weighted = family != "gradient_boosting"
    plan = [dict(p) for p in starting_points or []][:max_trials]
    while len(plan) < min(BLIND_TRIALS, max_trials):
        params = draw_params(family, rng)
        plan.append({**params, "class_weight": adaptive.CHOICES["class_weight"][rng.randint(0, 2)]} if weighted else params)
    names = sorted({"n_estimators", "max_depth", "max_features", "min_samples_leaf"}
                   | ({"max_samples", "class_weight"} if weighted else {"learning_rate", "subsample"}))

    def learn(results: list[tuple[int, dict, float | None]]) -> dict:
        scored = [(params, accuracy) for _, params, accuracy in results if accuracy is not None]
        return adaptive.next_params(scored, names, np.random.RandomState([seed, len(results)]))

    results = holdout_search(spark, split(rows, "train"), split(rows, "validation"), family, seed, max_trials, patience,
                             log_dir=log_dir, search_id=f"adaptive-{family}", target="label_group", plan=plan, learn=learn)
    out = spark.createDataFrame([(n, M.params_text(p), n > max(BLIND_TRIALS, len(starting_points or [])), a) for n, p, a in results],
                                "trial_no int, params string, informed boolean, val_accuracy double")
    running = Window.orderBy("trial_no").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("best_so_far", F.max("val_accuracy").over(running))


# ------------------------------------------------------------ refit and register


def best_trial(trials: DataFrame, search_id: str | None = None) -> DataFrame:
    """One row: the best trial of a search (default: the search holding the best trial overall)."""
    scored = trials.where(F.col("val_accuracy").isNotNull())
    if search_id is not None:
        scored = scored.where(F.col("search_id") == search_id)
    key = F.struct(F.col("val_accuracy"), (-F.col("started_at").cast("double")).alias("t"),
                   (-F.col("trial_id")).alias("i"))
    return scored.agg(F.max_by(F.struct("trial_id", "model_family", "params"), key).alias("b")).select("b.*")


def save_model(model, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def refit_best(spark: SparkSession, root: str, search_id: str | None = None,
               model_dir: str | None = None) -> DataFrame:
    """Refit the best trial's family and parameters on train only and report its test accuracy."""
    trial = best_trial(read_table(spark, root, "model_trials"), search_id).first()
    if trial is None or trial["trial_id"] is None:
        raise ValueError("no scored trial to refit")
    rows = run_splits(spark, root)
    model = M.fit(split(rows, "train"), trial["model_family"], M.parse_params(trial["params"]))
    acc = accuracy_of(M.predict(model, split(rows, "test")))
    save_model(model, f"{model_dir or fresh_dir(spark, 'models')}/trial-{trial['trial_id']}")
    return spark.createDataFrame(
        [(int(trial["trial_id"]), trial["model_family"], trial["params"], acc)],
        "trial_id long, model_family string, params string, test_accuracy double")


def train_select_register(spark: SparkSession, root: str, max_trials: int = MAX_TRIALS,
                          patience: int = PATIENCE, work: str | None = None,
                          starting_points: dict[str, list[dict]] | None = None) -> DataFrame:
    """Search every family, refit the winner on train, test it and stage it if it beats the live versions.

    ``starting_points`` gives parameters by family that are tried before any drawn ones.
    """
    work = work or fresh_dir(spark, "train-select")
    rows = run_splits(spark, root).cache()
    train, valid, test = split(rows, "train"), split(rows, "validation"), split(rows, "test")
    best = None
    for family in M.FAMILIES:
        for _, params, acc in holdout_search(spark, train, valid, family, max_trials=max_trials,
                                             patience=patience, log_dir=f"{work}/trials",
                                             starting_points=(starting_points or {}).get(family),
                                             search_id=f"select-{family}"):
            if acc is not None and (best is None or acc > best[2]):
                best = (family, params, acc)
    if best is None:
        raise ValueError("no trial produced a validation accuracy")
    family, params, val_acc = best
    model = M.fit(train, family, params)
    test_acc = accuracy_of(M.predict(model, test))
    run_id = uuid.uuid4().hex
    save_model(model, f"{work}/models/{run_id}")
    versions = read_table(spark, root, "model_versions")
    decision = gate(versions, MODEL_NAME, test_acc if test_acc is not None else float("-inf"))
    versions.unionByName(stage_changes(versions, decision, run_id)).write.mode("overwrite").parquet(
        f"{work}/model_versions")
    rows.unpersist()
    return decision.select(
        F.lit(MODEL_NAME).alias("model_name"), F.lit(family).alias("model_family"),
        F.lit(M.params_text(params)).alias("params"), F.lit(val_acc).cast("double").alias("val_accuracy"),
        F.lit(test_acc).cast("double").alias("test_accuracy"),
        F.when(F.col("staged"), F.lit("Staging")).otherwise(F.lit("None")).alias("stage"),
    )


# ------------------------------------------------------------------ cross-validated grid search

# Boosting grid searched by cross-validation, three values per parameter.  min_samples_split, the
# sixth axis of the original grid, has no MLlib equivalent and is left out; passing it is rejected.
BOOSTING_GRID = {
    "learning_rate": [0.01, 0.1, 0.25],
    "n_estimators": [100, 200, 500],
    "subsample": [0.8, 0.9, 1.0],
    "min_samples_leaf": [1, 2, 3],
    "max_depth": [3, 4, 5],
}


def grid_candidates(grid: dict[str, list]) -> list[dict]:
    """Every combination of the grid's values, in a fixed order."""
    out = [{}]
    for name in sorted(grid):
        out = [{**c, name: v} for c in out for v in grid[name]]
    return out


def cross_validated_search(rows: DataFrame, family: str, grid: dict[str, list], folds: int = 5,
                           concurrency: int = 4) -> list[tuple[int, dict, list[float | None]]]:
    """Fold accuracies of every grid candidate; folds are a hash of the row id, so they are stable."""
    bad = set(grid) - M.SHARED_PARAMS - M.OWN_PARAMS[family]
    if bad:
        raise ValueError(f"grid parameters without an MLlib equivalent: {sorted(bad)}")
    tagged = rows.withColumn("_fold", F.pmod(F.xxhash64("feature_id"), F.lit(folds))).cache()
    candidates = grid_candidates(grid)

    def run(job):
        i, f = job
        model = M.fit(tagged.where(F.col("_fold") != f), family, candidates[i])
        return i, f, accuracy_of(M.predict(model, tagged.where(F.col("_fold") == f)))

    jobs = [(i, f) for i in range(len(candidates)) for f in range(folds)]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        results = list(pool.map(run, jobs))
    tagged.unpersist()
    per: dict[int, list] = {i: [None] * folds for i in range(len(candidates))}
    for i, f, a in results:
        per[i][f] = a
    return [(i, candidates[i], per[i]) for i in range(len(candidates))]


def tune_grid_cv(spark: SparkSession, root: str, grid: dict[str, list] | None = None, folds: int = 5,
                 family: str = "gradient_boosting") -> DataFrame:
    """Cross-validated grid search on the latest run's train split, candidates ranked by mean fold accuracy."""
    rows = split(run_splits(spark, root), "train")
    results = cross_validated_search(rows, family, BOOSTING_GRID if grid is None else grid, folds)
    out = spark.createDataFrame(
        [(i + 1, M.params_text(p), [float(a) if a is not None else None for a in accs]) for i, p, accs in results],
        "candidate int, params string, fold_accuracy array<double>")
    mean = F.aggregate("fold_accuracy", F.lit(0.0), lambda acc, a: acc + F.coalesce(a, F.lit(0.0))) / F.size(
        "fold_accuracy")
    scored = out.withColumn("mean_accuracy", mean)
    return scored.withColumn("rank", F.rank().over(Window.orderBy(F.col("mean_accuracy").desc())).cast("int"))
