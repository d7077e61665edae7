"""Feature store jobs: build a featurization run, and read, trim and analyse stored runs."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.operators import splits as S
from actiwave.operators import windows as W
from actiwave.operators.joins import join_small
from actiwave.operators.ordering import materialise
from actiwave.plans import splits as split_plans
from actiwave.plans.windowing import labelled_samples
from actiwave.session import fresh_dir
from actiwave.sources import store
from actiwave.sources.tables import feature_array, read_table

REC = spec.RECORDING_KEY
FEATURE_ROW_COLUMNS = [
    "feature_id", "featurize_id", "file", "dataset_group", "added_datetime",
    "window_size", "t_index", "label", "label_group",
]


def recording_file_name(file_id: Column, subject_id: Column, data_id: Column) -> Column:
    return F.format_string("fileID%d_subjID%d_dataID%d.parquet", file_id, subject_id, data_id)


def manifest_from_samples(samples: DataFrame) -> DataFrame:
    """Split manifest of the recordings present in the samples, by the default split rules."""
    files = samples.select(*REC).distinct().select(
        recording_file_name(F.col("file_id"), F.col("subject_id"), F.col("data_id")).alias("file"), *REC
    )
    subj = S.subjects(files)
    held = S.holdout(subj, split_plans.TEST_SINGLE, split_plans.TEST_DOUBLE, split_plans.SIMULATE_SUBJECTS)
    valid = S.validation(subj, held, split_plans.VALIDATION_QUOTAS, split_plans.VALIDATION_FILES,
                         split_plans.VALIDATION_SUBJECTS, split_plans.VALIDATION_TOL)
    return S.assign(files, held, valid)


def contents_hash(table: DataFrame) -> DataFrame:
    """One row that depends on a table's distinct rows, but not on their order or copies."""
    values = [F.col(c) for c in table.columns]
    rows = table.select(F.xxhash64(*values, *[v.isNull() for v in values]).alias("_h")).distinct()
    return rows.agg(F.concat_ws(":", F.count("_h"), F.sum(F.col("_h").cast("decimal(38,0)")), F.bit_xor("_h")).alias("_part"))


def run_fingerprint(tables: list[DataFrame], n: int, fs: float, spec_map: dict | None = None) -> str:
    """The 64-hex run id of everything a run is made from: the contents of its tables and the featurization parameters."""
    spec_map = spec.DEFAULT_SPEC if spec_map is None else spec_map
    params = f"n={n};fs={fs};spec=" + ";".join(f"{c}:{','.join(str(float(f)) for f in spec_map.get(c, []))}"
                                                  for c in spec.CHANNELS)
    parts = [contents_hash(table).withColumn("_i", F.lit(i)) for i, table in enumerate(tables)]
    found = sorted((row["_i"], row["_part"]) for row in reduce(DataFrame.unionAll, [p.select("_i", "_part") for p in parts]).collect())
    return hashlib.sha256(";".join([*[part for _, part in found], params]).encode()).hexdigest()


def feature_rows(spark: SparkSession, root: str, run_id: str, manifest: DataFrame,
                 n: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Feature rows of every labelled window of every split, tagged with the run."""
    feats = W.featurize(labelled_samples(spark, root), [n])
    splits = manifest.select(*REC, "file", "dataset_group")
    # One manifest row per recording: bounded by the distinct recordings of the samples.
    tagged = join_small(feats, splits, REC, "inner")
    return tagged.select(
        F.xxhash64(F.lit(run_id), F.col("file"), F.col("window_size"), F.col("t_index")).alias("feature_id"),
        F.lit(run_id).alias("featurize_id"), "file", "dataset_group",
        F.current_timestamp().alias("added_datetime"),
        F.col("window_size").cast("int").alias("window_size"), "t_index", "label", "label_group", "features",
    )


def build_features(spark: SparkSession, root: str, store_path: str | None = None,
                   overwrite: bool = False, n: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Featurize every split of the recordings as one run and store it by run and split.

    The run id is computed first; an existing run is skipped unless
    ``overwrite``, which replaces that run as a whole.
    """
    store_path = store_path or fresh_dir(spark, "feature-store")
    samples = read_table(spark, root, "sensor_samples")
    # One row per recording, read twice (run id and row tags): written once to the checkpoint folder.
    manifest = materialise(manifest_from_samples(samples))
    inputs = [manifest, samples, read_table(spark, root, "activity_intervals"), read_table(spark, root, "activity_groups")]
    run_id = run_fingerprint(inputs, n, spec.SAMPLE_RATE_HZ)
    rows = feature_rows(spark, root, run_id, manifest, n)
    if overwrite or not store.run_exists(spark, store_path, run_id):
        store.write_run(rows, store_path, run_id)
    stored = store.read_run(spark, store_path, run_id, rows.schema)
    return stored.select("featurize_id", "file", "dataset_group", "added_datetime", "window_size",
                         "t_index", "label", "label_group", "features")


# ---------------------------------------------------------------- stored runs


def store_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored feature table with its 65 feature columns as one spec-ordered array."""
    wf = read_table(spark, root, "window_features")
    return wf.select(*FEATURE_ROW_COLUMNS, feature_array().alias("features"))


def latest_run(wf: DataFrame, window_size: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """One row: the run of the latest added_datetime among rows of the given window size."""
    return wf.where(F.col("window_size") == window_size).agg(
        F.max_by("featurize_id", F.struct("added_datetime", "featurize_id")).alias("featurize_id")
    )


def widest_run(wf: DataFrame) -> DataFrame:
    """One row: the run with the most distinct window sizes (ties: the greatest id)."""
    per = wf.groupBy("featurize_id").agg(F.count_distinct("window_size").alias("_sizes"))
    return per.agg(F.max_by("featurize_id", F.struct("_sizes", "featurize_id")).alias("featurize_id"))


def of_run(df: DataFrame, run: DataFrame) -> DataFrame:
    """Rows of the run given as a one-row frame (a broadcast semi join, no driver round trip)."""
    picked = F.broadcast(run.select(F.col("featurize_id").alias("_run")))
    return df.join(picked, F.col("featurize_id") == F.col("_run"), "left_semi")


def feature_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs with their size, window sizes and first and last write time."""
    wf = read_table(spark, root, "window_features")
    return wf.groupBy("featurize_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("window_size")).alias("window_sizes"),
        F.min("added_datetime").alias("first_added"),
        F.max("added_datetime").alias("last_added"),
    )


FEATURE_RUNS_SQL = """
SELECT featurize_id, count(*) AS n_rows, list_sort(list_distinct(list(window_size))) AS window_sizes,
  min(added_datetime) AS first_added, max(added_datetime) AS last_added
FROM window_features GROUP BY featurize_id
"""


def run_exists(spark: SparkSession, root: str, run: str) -> bool:
    """Whether the stored table holds any row of ``run``."""
    wf = read_table(spark, root, "window_features")
    return not wf.where(F.col("featurize_id") == run).limit(1).isEmpty()


def features_load(spark: SparkSession, root: str, run: str | None = None, group: str = "train",
                  limit: int | None = None) -> DataFrame:
    """One run and split of the store (default: latest run, train), optionally its first rows by id."""
    rows = store_rows(spark, root)
    if run is None:
        rows = of_run(rows, latest_run(read_table(spark, root, "window_features")))
    else:
        rows = rows.where(F.col("featurize_id") == run)
    rows = rows.where(F.col("dataset_group") == group)
    if limit is not None:
        rows = rows.orderBy("feature_id").limit(int(limit))
    return rows


FEATURE_COLUMNS_SQL_LIST = ", ".join(spec.FEATURE_NAMES)

LATEST_RUN_SQL = """
(SELECT arg_max(featurize_id, (added_datetime, featurize_id)) FROM window_features WHERE window_size = 151)
"""

FEATURES_LOAD_SQL = f"""
SELECT feature_id, featurize_id, file, dataset_group, added_datetime, window_size, t_index, label, label_group,
  [{FEATURE_COLUMNS_SQL_LIST}]::DOUBLE[] AS features
FROM window_features WHERE featurize_id = {LATEST_RUN_SQL} AND dataset_group = 'train'
"""


def features_delete_run(spark: SparkSession, root: str, run: str | None = None,
                        out: str | None = None) -> DataFrame:
    """The store without one run (default: the run written first), committed as a new version."""
    wf = read_table(spark, root, "window_features")
    rows = store_rows(spark, root)
    if run is None:
        oldest = wf.agg(F.min_by("featurize_id", F.struct("added_datetime", "featurize_id")).alias("featurize_id"))
        remaining = rows.join(F.broadcast(oldest), "featurize_id", "left_anti")
    else:
        remaining = rows.where(F.col("featurize_id") != run)
    table = store.VersionedTable(spark, out or fresh_dir(spark, "feature-store-versions"))
    table.commit(remaining.select(*FEATURE_ROW_COLUMNS, "features"))
    return table.read().select(*FEATURE_ROW_COLUMNS, "features")


FEATURES_DELETE_RUN_SQL = f"""
SELECT feature_id, featurize_id, file, dataset_group, added_datetime, window_size, t_index, label, label_group,
  [{FEATURE_COLUMNS_SQL_LIST}]::DOUBLE[] AS features
FROM window_features
WHERE featurize_id <> (SELECT arg_min(featurize_id, (added_datetime, featurize_id)) FROM window_features)
"""


def feature_columns(spark: SparkSession, root: str, run: str | None = None, group: str = "train",
                    target: str = "label", drop: list[str] | None = None) -> DataFrame:
    """Training input: id, target and the spec-ordered feature array without the dropped features."""
    drop = set(drop or [])
    unknown = drop - set(spec.FEATURE_NAMES)
    if unknown:
        raise ValueError(f"unknown features to drop: {sorted(unknown)}")
    if target not in ("label", "label_group"):
        raise ValueError("target must be label or label_group")
    wf = read_table(spark, root, "window_features")
    rows = of_run(wf, latest_run(wf)) if run is None else wf.where(F.col("featurize_id") == run)
    kept = [n for n in spec.FEATURE_NAMES if n not in drop]
    return rows.where((F.col("dataset_group") == group) & F.col(target).isNotNull()).select(
        "feature_id", F.col(target).alias("target"), feature_array(kept).alias("features")
    )


FEATURE_COLUMNS_SQL = f"""
SELECT feature_id, label AS target, [{FEATURE_COLUMNS_SQL_LIST}]::DOUBLE[] AS features
FROM window_features
WHERE featurize_id = {LATEST_RUN_SQL} AND dataset_group = 'train' AND label IS NOT NULL
"""


def export_monitor_reference(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Simulate rows of the latest run that have a group: written as the drift baseline and a target CSV."""
    out = out or fresh_dir(spark, "monitor-reference")
    rows = reference_rows(spark, root)
    rows.write.mode("overwrite").parquet(f"{out}/baseline")
    spark.read.parquet(f"{out}/baseline").select("feature_id", "label_group").write.mode("overwrite").option(
        "header", True).csv(f"{out}/targets")
    return spark.read.parquet(f"{out}/baseline")


def reference_rows(spark: SparkSession, root: str) -> DataFrame:
    """The monitoring baseline: simulate rows of the latest run with a non-null group."""
    wf = read_table(spark, root, "window_features")
    rows = of_run(wf, latest_run(wf)).where(
        (F.col("dataset_group") == "simulate") & F.col("label_group").isNotNull())
    return rows.select("feature_id", "label", "label_group", feature_array().alias("features"))


EXPORT_MONITOR_REFERENCE_SQL = f"""
SELECT feature_id, label, label_group, [{FEATURE_COLUMNS_SQL_LIST}]::DOUBLE[] AS features
FROM window_features
WHERE featurize_id = {LATEST_RUN_SQL} AND dataset_group = 'simulate' AND label_group IS NOT NULL
"""


# ------------------------------------------------------------ window-size analysis


def long_features(wf: DataFrame, keep: list[str]) -> DataFrame:
    """One row per stored row and feature: ``feature`` name and ``value``."""
    return wf.unpivot(keep, spec.FEATURE_NAMES, "feature", "value")


def feature_stats_of(wf: DataFrame) -> DataFrame:
    """Mean, sample std and count of every feature per file, size, grouping kind and key."""
    long = long_features(wf, ["file", "window_size", "label", "label_group"])
    keyed = long.select(
        "file", "window_size", "feature", "value",
        F.explode(F.array(
            F.struct(F.lit("label").alias("kind"), F.col("label").alias("key")),
            F.struct(F.lit("label_group").alias("kind"), F.col("label_group").alias("key")),
        )).alias("k"),
    ).select("file", "window_size", "k.kind", "k.key", "feature", "value").where(F.col("key").isNotNull())
    return keyed.groupBy("file", "window_size", "kind", "key", "feature").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.count("value").alias("n"),
    )


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-file feature statistics by label and by group, for the run with most window sizes."""
    wf = read_table(spark, root, "window_features")
    return feature_stats_of(of_run(wf, widest_run(wf)))


WIDEST_RUN_SQL = """
(SELECT arg_max(featurize_id, (n, featurize_id)) FROM
  (SELECT featurize_id, count(DISTINCT window_size) AS n FROM window_features GROUP BY featurize_id))
"""

FEATURE_STATS_SQL = f"""
WITH r AS (SELECT * FROM window_features WHERE featurize_id = {WIDEST_RUN_SQL}),
long AS (SELECT file, window_size, label, label_group, feature, value
         FROM r UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_COLUMNS_SQL_LIST}))),
keyed AS (SELECT file, window_size, 'label' AS kind, label AS key, feature, value FROM long WHERE label IS NOT NULL
          UNION ALL
          SELECT file, window_size, 'label_group', label_group, feature, value FROM long WHERE label_group IS NOT NULL)
SELECT file, window_size, kind, key, feature, avg(value) AS mean, stddev_samp(value) AS std, count(value) AS n
FROM keyed GROUP BY ALL
"""


def window_yield(spark: SparkSession, root: str) -> DataFrame:
    """Labelled windows, labels and files available at each window size of the widest run."""
    wf = read_table(spark, root, "window_features")
    rows = of_run(wf, widest_run(wf))
    return rows.groupBy("window_size").agg(
        F.count_distinct("file", "t_index").alias("n_windows"),
        F.count_distinct("label").alias("n_labels"),
        F.count_distinct("file").alias("n_files"),
    )


WINDOW_YIELD_SQL = f"""
SELECT window_size, count(DISTINCT (file, t_index)) AS n_windows, count(DISTINCT label) AS n_labels,
  count(DISTINCT file) AS n_files
FROM window_features WHERE featurize_id = {WIDEST_RUN_SQL} GROUP BY window_size
"""


def _label_stats(spark: SparkSession, root: str) -> DataFrame:
    return feature_stats(spark, root).where(F.col("kind") == "label")


def window_stability(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Features whose label-level grand mean varies across window sizes by more than ``threshold``."""
    grand = _label_stats(spark, root).groupBy("window_size", "feature").agg(F.avg("mean").alias("g"))
    spread = grand.where(F.col("g").isNotNull()).groupBy("feature").agg(F.stddev_samp("g").alias("sd"))
    return spread.agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_if(F.col("sd") > threshold).alias("n_unstable"),
    )


_LABEL_STATS_SQL = f"SELECT * FROM ({FEATURE_STATS_SQL}) WHERE kind = 'label'"

WINDOW_STABILITY_SQL = f"""
WITH g AS (SELECT window_size, feature, avg(mean) AS g FROM ({_LABEL_STATS_SQL}) GROUP BY ALL),
sd AS (SELECT feature, stddev_samp(g) AS sd FROM g WHERE g IS NOT NULL GROUP BY feature)
SELECT count(*) AS n_features, count(*) FILTER (WHERE sd > 0.1) AS n_unstable FROM sd
"""


def choose_window_size(spark: SparkSession, root: str) -> DataFrame:
    """Votes of every feature for the window size with least label-mean spread and least noise."""
    stats = _label_stats(spark, root)
    per_label = stats.groupBy("window_size", "feature", "key").agg(
        F.avg("mean").alias("m"), F.avg("std").alias("s"))
    per_size = per_label.groupBy("window_size", "feature").agg(
        F.stddev_samp("m").alias("spread"), F.avg("s").alias("noise"))
    # A size without a defined score cannot win: its ordering key is null, which min_by skips.
    def score_key(c):
        return F.when(F.col(c).isNotNull(), F.struct(c, "window_size"))

    votes = per_size.groupBy("feature").agg(
        F.min_by("window_size", score_key("spread")).alias("by_spread"),
        F.min_by("window_size", score_key("noise")).alias("by_noise"),
    )
    sizes = stats.select("window_size").distinct()
    spread_votes = votes.groupBy(F.col("by_spread").alias("window_size")).agg(F.count(F.lit(1)).alias("votes_spread"))
    noise_votes = votes.groupBy(F.col("by_noise").alias("window_size")).agg(F.count(F.lit(1)).alias("votes_noise"))
    out = sizes.join(spread_votes, "window_size", "left").join(noise_votes, "window_size", "left")
    return out.select(
        F.col("window_size").cast("int").alias("window_size"),
        F.coalesce("votes_spread", F.lit(0)).alias("votes_spread"),
        F.coalesce("votes_noise", F.lit(0)).alias("votes_noise"),
        (F.coalesce("votes_spread", F.lit(0)) + F.coalesce("votes_noise", F.lit(0))).alias("total"),
    )


CHOOSE_WINDOW_SIZE_SQL = f"""
WITH pl AS (SELECT window_size, feature, key, avg(mean) AS m, avg(std) AS s FROM ({_LABEL_STATS_SQL}) GROUP BY ALL),
ps AS (SELECT window_size, feature, stddev_samp(m) AS spread, avg(s) AS noise FROM pl GROUP BY ALL),
v AS (SELECT feature,
        arg_min(window_size, (spread, window_size)) FILTER (WHERE spread IS NOT NULL) AS by_spread,
        arg_min(window_size, (noise, window_size)) FILTER (WHERE noise IS NOT NULL) AS by_noise
      FROM ps GROUP BY feature),
sizes AS (SELECT DISTINCT window_size FROM ({_LABEL_STATS_SQL}))
SELECT window_size, votes_spread, votes_noise, votes_spread + votes_noise AS total FROM (
  SELECT sizes.window_size::INT AS window_size,
    (SELECT count(*) FROM v WHERE v.by_spread = sizes.window_size) AS votes_spread,
    (SELECT count(*) FROM v WHERE v.by_noise = sizes.window_size) AS votes_noise
  FROM sizes)
"""


def vectorize(spark: SparkSession, root: str, run: str | None = None, group: str = "test") -> DataFrame:
    """Complete rows of one run and split with a spec-ordered array and the train-indexed target."""
    from actiwave.ml.models import label_indexer

    wf = read_table(spark, root, "window_features")
    rows = of_run(wf, latest_run(wf)) if run is None else wf.where(F.col("featurize_id") == run)
    complete = rows.where(_all_present())
    # Label numbers come from every train row of the run, complete or not.
    indexer = label_indexer(rows.where(F.col("dataset_group") == "train"))
    picked = complete.where(F.col("dataset_group") == group).select(
        "feature_id", "label", feature_array().alias("features"))
    return indexer.transform(picked).select(
        "feature_id", "label",
        F.when(F.col("_label_idx") < F.lit(len(indexer.labels)), F.col("_label_idx").cast("int")).alias("label_index"),
        "features",
    )


def _all_present() -> Column:
    cond = F.lit(True)
    for n in spec.FEATURE_NAMES:
        cond = cond & F.col(n).isNotNull()
    return cond


ALL_PRESENT_SQL = " AND ".join(f"{n} IS NOT NULL" for n in spec.FEATURE_NAMES)

VECTORIZE_SQL = f"""
WITH run AS (SELECT * FROM window_features WHERE featurize_id = {LATEST_RUN_SQL}),
r AS (SELECT * FROM run WHERE {ALL_PRESENT_SQL}),
idx AS (SELECT label, (row_number() OVER (ORDER BY n DESC, label) - 1)::INT AS label_index
        FROM (SELECT label, count(*) AS n FROM run WHERE dataset_group = 'train' AND label IS NOT NULL GROUP BY label))
SELECT feature_id, r.label, idx.label_index, [{FEATURE_COLUMNS_SQL_LIST}]::DOUBLE[] AS features
FROM r LEFT JOIN idx USING (label) WHERE dataset_group = 'test'
"""




def split_label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Label mix of every split of the latest run: windows per label, their share of the split,
    and how many files of the split hold the label.

    Subject-disjoint splits can leave a class missing or starved in validation
    or test; this shows it before any model is trained.
    """
    wf = read_table(spark, root, "window_features")
    rows = of_run(wf, latest_run(wf))
    per = rows.groupBy("dataset_group", "label").agg(
        F.count(F.lit(1)).alias("n_windows"), F.count_distinct("file").alias("n_files"))
    totals = rows.groupBy("dataset_group").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(F.broadcast(totals), "dataset_group").select(
        "dataset_group", "label", F.col("n_windows").cast("long"), F.col("n_files").cast("long"),
        (F.col("n_windows") / F.col("_total")).alias("share"))


SPLIT_LABEL_BALANCE_SQL = f"""
WITH r AS (SELECT * FROM window_features WHERE featurize_id = {LATEST_RUN_SQL})
SELECT dataset_group, label, count(*)::BIGINT AS n_windows, count(DISTINCT file)::BIGINT AS n_files,
  count(*) / any_value(t.total) AS share
FROM r JOIN (SELECT dataset_group, count(*) AS total FROM r GROUP BY dataset_group) t USING (dataset_group)
GROUP BY dataset_group, label
"""
