"""What a classifier needs and how well it carries over: feature importance and tests on unseen people."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.ml import models as M
from actiwave.operators.joins import join_small
from actiwave.operators.ordering import distributed_rank
from actiwave.plans.training import run_splits, split
from actiwave.sources.tables import feature_array

TARGET = "label_group"
SHUFFLES = 5
FOLDS = 5


def grouped_rows(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The run's complete rows that have an activity group."""
    return run_splits(spark, root, run).where(F.col(TARGET).isNotNull())


def _wide(features: Column) -> list[Column]:
    return [F.get(features, i).alias(name) for i, name in enumerate(spec.FEATURE_NAMES)]


def shuffled_partners(rows: DataFrame, key: str, shuffles: int, seed: int) -> DataFrame:
    """Each row's partner in each of several random shuffles: ``shuffle``, ``key`` and ``partner``.

    A shuffle gives the k-th row by id the k-th row by a keyed hash of the id,
    so it depends on the seed and the ids but not on how rows are stored.
    Ranks are taken over ranges of the order, never in one task.
    """
    orders = rows.select(key, F.explode(F.sequence(F.lit(0), F.lit(shuffles))).alias("shuffle"))
    drawn = F.when(F.col("shuffle") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(seed), "shuffle", key))
    ranked = distributed_rank(orders.withColumn("drawn", drawn), ["drawn", key], "place", part_cols=["shuffle"])
    fixed = ranked.where("shuffle = 0").select(key, "place")
    return ranked.where("shuffle > 0").select("shuffle", "place", F.col(key).alias("partner")).join(fixed, "place").select("shuffle", key, "partner")


def permutation_importance(model, rows: DataFrame, target: str = TARGET, shuffles: int = SHUFFLES, seed: int = M.SEED) -> DataFrame:
    """How much of a fitted model's accuracy on ``rows`` each feature carries.

    For every shuffle and feature, each row is scored with that feature's
    value from its partner and all others of its own.  All copies are scored
    in one pass over rows of (row, shuffle, feature).
    """
    known = rows.select("feature_id", F.col(target).alias("truth"), feature_array().alias("own"))
    hits = M.predict(model, rows).agg(F.count("*").alias("n"), F.sum((F.col("predicted_label") == F.col(target)).cast("long")).alias("hits")).first()
    names = F.array(*map(F.lit, spec.FEATURE_NAMES))
    paired = shuffled_partners(rows.select("feature_id"), "feature_id", shuffles, seed).join(known, "feature_id").join(
        known.select(F.col("feature_id").alias("partner"), F.col("own").alias("other")), "partner")
    copies = paired.select("truth", "own", "other", F.posexplode(names).alias("at", "feature")).select(
        "truth", "feature", F.transform("own", lambda x, i: F.when(i == F.col("at"), F.get("other", i)).otherwise(x)).alias("mixed"))
    scored = M.predict(model, copies.select("truth", "feature", *_wide(F.col("mixed"))))
    base = F.lit(hits["hits"] / hits["n"] if hits["n"] else None).cast("double")
    per_feature = scored.groupBy("feature").agg(F.avg((F.col("predicted_label") == F.col("truth")).cast("double")).alias("permuted_accuracy"))
    out = per_feature.select("feature", base.alias("base_accuracy"), "permuted_accuracy", (base - F.col("permuted_accuracy")).alias("accuracy_drop"))
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.desc("accuracy_drop"))).cast("int"))


def feature_importance(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Accuracy that the activity-group forest loses on validation rows when one feature is shuffled, for each of the 65."""
    rows = grouped_rows(spark, root)
    model = M.fit(split(rows, "train"), "random_forest", params, target=TARGET)
    return permutation_importance(model, split(rows, "validation"))


def subject_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``subject_id`` and ``fold``: subjects are numbered by id and dealt to the folds in turn."""
    subjects = distributed_rank(rows.select("subject_id").distinct(), ["subject_id"], "number")
    n_folds = F.lit(min(folds, max(subjects.count(), 1)))
    return subjects.select("subject_id", ((F.col("number") - 1) % n_folds).cast("int").alias("fold"))


def subject_cross_validation(spark: SparkSession, root: str, params: dict | None = None, folds: int = FOLDS) -> DataFrame:
    """Accuracy on each subject by a forest that never saw the subject.

    Rows are read, completed and dealt to folds once; one model for each fold
    is fitted on all other folds.  A single subject gives no row.
    """
    rows = grouped_rows(spark, root).where(F.col("dataset_group").isin("train", "validation")).withColumn(
        "subject_id", F.expr("try_cast(nullif(regexp_extract(file, 'subjID([0-9]+)', 1), '') as long)")).where("subject_id is not null")
    dealt = join_small(rows, subject_folds(rows, folds), "subject_id", "inner").select(
        "feature_id", "subject_id", "fold", TARGET, *spec.FEATURE_NAMES).cache()
    used = sorted(row["fold"] for row in dealt.select("fold").distinct().collect())

    def predicted(fold: int) -> DataFrame:
        model = M.fit(dealt.where(F.col("fold") != fold), "random_forest", params, target=TARGET)
        return M.predict(model, dealt.where(F.col("fold") == fold)).select(
            "subject_id", "fold", (F.col("predicted_label") == F.col(TARGET)).cast("long").alias("correct"))

    schema = "subject_id long, fold int, correct long"
    out = spark.createDataFrame([], schema)
    if len(used) > 1:
        with ThreadPoolExecutor(max_workers=len(used)) as pool:
            for part in pool.map(predicted, used):
                out = out.unionByName(part)
    return out.groupBy("subject_id", "fold").agg(F.count("*").alias("n_rows"), F.sum("correct").alias("n_correct")).withColumn(
        "accuracy", F.col("n_correct") / F.col("n_rows"))
