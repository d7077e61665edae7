"""Monitoring jobs: drift of logged rows against the reference snapshot, and prediction quality.

The reference snapshot is the simulate split of the latest featurization run
(rows with a label group).  The current rows are the logged prediction
requests, one per request id, joined to the feature row each one scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.operators import monitor as MO
from actiwave.operators.ordering import materialise
from actiwave.plans.features import FEATURE_COLUMNS_SQL_LIST, LATEST_RUN_SQL, latest_run, of_run
from actiwave.session import fresh_dir
from actiwave.sources.tables import read_table

DATASET = "signals"
LAST_N = 6
PERIOD_S = 3.0


def reference_rows(spark: SparkSession, root: str) -> DataFrame:
    """Wide reference rows: simulate split of the latest run with a non-null label group."""
    wf = read_table(spark, root, "window_features")
    rows = of_run(wf, latest_run(wf)).where(
        (F.col("dataset_group") == "simulate") & F.col("label_group").isNotNull())
    return rows.select("feature_id", "label", "label_group", *spec.FEATURE_NAMES)


def logged_requests(spark: SparkSession, root: str) -> DataFrame:
    """Prediction requests, one per request id (retried copies are identical)."""
    return read_table(spark, root, "monitor_requests").dropDuplicates(["request_id"])


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Logged requests joined to the feature rows they scored; a feature posted twice counts twice."""
    wf = read_table(spark, root, "window_features").select(
        "feature_id", "label", "label_group", *spec.FEATURE_NAMES)
    return logged_requests(spark, root).select(
        "request_id", "dataset_name", "received_at", "feature_id", "prediction", "model_version"
    ).join(wf, "feature_id", "inner")


_REFERENCE_SQL = f"""(SELECT * FROM window_features
  WHERE featurize_id = {LATEST_RUN_SQL} AND dataset_group = 'simulate' AND label_group IS NOT NULL)"""
_CURRENT_SQL = """(SELECT r.request_id, r.dataset_name, r.received_at, r.prediction, w.*
  FROM (SELECT DISTINCT ON (request_id) * FROM monitor_requests) r JOIN window_features w USING (feature_id))"""


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Exact two-sample KS drift of every feature, reference snapshot against logged rows."""
    return MO.ks_drift(reference_rows(spark, root), current_rows(spark, root)).select(
        "feature", "n_ref", "n_cur", "ks_stat", "p_value", "drifted")


def _ks_p_sql(lam: str) -> str:
    return f"""(CASE WHEN {lam} IS NULL THEN NULL WHEN {lam} <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0,
  CASE WHEN {lam} < 1 THEN 1 - sqrt(2 * pi()) / {lam} *
         list_sum(list_transform(range(1, 101), lambda k: exp(-pow(2 * k - 1, 2) * pi() * pi() / (8 * {lam} * {lam}))))
       ELSE 2 * list_sum(list_transform(range(1, 101), lambda k: pow(-1, k - 1) * exp(-2 * k * k * {lam} * {lam})))
  END)) END)"""


_FEATURES_VALUES_SQL = ", ".join(f"('{n}')" for n in spec.FEATURE_NAMES)

FEATURE_DRIFT_SQL = f"""
WITH vals AS (
  SELECT 0 AS side, feature, value FROM {_REFERENCE_SQL}
    UNPIVOT (value FOR feature IN ({FEATURE_COLUMNS_SQL_LIST}))
  UNION ALL
  SELECT 1 AS side, feature, value FROM {_CURRENT_SQL}
    UNPIVOT (value FOR feature IN ({FEATURE_COLUMNS_SQL_LIST}))),
c AS (SELECT feature, value, count(*) FILTER (WHERE side = 0) AS c_ref, count(*) FILTER (WHERE side = 1) AS c_cur
      FROM vals WHERE value IS NOT NULL GROUP BY ALL),
cum AS (SELECT feature, sum(c_ref) OVER w AS cr, sum(c_cur) OVER w AS cc,
               sum(c_ref) OVER (PARTITION BY feature) AS n, sum(c_cur) OVER (PARTITION BY feature) AS m
        FROM c WINDOW w AS (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING)),
d AS (SELECT feature, any_value(n) AS n, any_value(m) AS m,
             max(abs(CASE WHEN n > 0 THEN cr / n END - CASE WHEN m > 0 THEN cc / m END)) AS ks
      FROM cum GROUP BY feature),
f(feature) AS (VALUES {_FEATURES_VALUES_SQL}),
s AS (SELECT f.feature, coalesce(n, 0)::BIGINT AS n_ref, coalesce(m, 0)::BIGINT AS n_cur,
             CASE WHEN coalesce(n, 0) = 0 OR coalesce(m, 0) = 0 THEN NULL ELSE ks END AS ks_stat
      FROM f LEFT JOIN d USING (feature)),
p AS (SELECT *, {_ks_p_sql("(ks_stat * sqrt(n_ref::DOUBLE * n_cur / (n_ref + n_cur)))")} AS p_value FROM s)
SELECT feature, n_ref, n_cur, ks_stat, p_value, p_value < 0.05 AS drifted FROM p
"""


def feature_drift_sketch(spark: SparkSession, root: str) -> DataFrame:
    """KS statistic of every feature from mergeable quantile summaries (within 0.01 of exact)."""
    return MO.ks_drift_sketch(reference_rows(spark, root), current_rows(spark, root)).select(
        "feature", "n_ref", "n_cur", "ks_stat", "p_value")


def dataset_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drifted features counted over the 65, their share and the overall flag."""
    return MO.dataset_drift(feature_drift(spark, root))


DATASET_DRIFT_SQL = f"""
SELECT 65::BIGINT AS n_features, count(*) FILTER (WHERE drifted)::BIGINT AS n_drifted,
  (count(*) FILTER (WHERE drifted)) / 65.0 AS share_drifted,
  (count(*) FILTER (WHERE drifted)) / 65.0 >= 0.5 AS dataset_drift
FROM ({FEATURE_DRIFT_SQL})
"""


def target_drift(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of the label distribution, reference snapshot against logged rows."""
    return MO.target_drift(reference_rows(spark, root), current_rows(spark, root))


def _chi2_sf_sql(x: str, df: str) -> str:
    y, a = f"({x} / 2.0)", f"({df} / 2.0)"
    n_terms = f"CAST(ceil({y} + 12 * sqrt({y}) + 60) AS BIGINT)"
    return f"""(CASE WHEN {x} IS NULL OR {df} IS NULL OR {df} < 1 THEN NULL WHEN {x} <= 0 THEN 1.0
  ELSE least(1.0, greatest(0.0, 1 - list_sum(list_transform(range(0, {n_terms} + 1),
       lambda n: exp(-{y} + ({a} + n) * ln({y}) - lgamma({a} + n + 1)))))) END)"""


TARGET_DRIFT_SQL = f"""
WITH c AS (
  SELECT label AS cls, count(*) FILTER (WHERE side = 0) AS o_ref, count(*) FILTER (WHERE side = 1) AS o_cur
  FROM (SELECT 0 AS side, label FROM {_REFERENCE_SQL} UNION ALL SELECT 1, label FROM {_CURRENT_SQL})
  WHERE label IS NOT NULL GROUP BY label),
t AS (SELECT sum(o_ref) AS n_ref, sum(o_cur) AS n_cur, count(*) AS k FROM c),
s AS (SELECT t.n_ref, t.n_cur, t.k,
        sum(coalesce(pow(o_ref - t.n_ref * (o_ref + o_cur) / (t.n_ref + t.n_cur), 2)
                     / nullif(t.n_ref * (o_ref + o_cur) / (t.n_ref + t.n_cur), 0), 0)
          + coalesce(pow(o_cur - t.n_cur * (o_ref + o_cur) / (t.n_ref + t.n_cur), 2)
                     / nullif(t.n_cur * (o_ref + o_cur) / (t.n_ref + t.n_cur), 0), 0)) AS statistic
      FROM c, t GROUP BY ALL)
SELECT coalesce(t.n_ref, 0)::BIGINT AS n_ref, coalesce(t.n_cur, 0)::BIGINT AS n_cur, t.k::BIGINT AS n_classes,
  s.statistic, (t.k - 1)::BIGINT AS df, {_chi2_sf_sql("s.statistic", "(t.k - 1)")} AS p_value,
  {_chi2_sf_sql("s.statistic", "(t.k - 1)")} < 0.05 AS drifted
FROM t LEFT JOIN s ON true
"""


def class_representation(spark: SparkSession, root: str) -> DataFrame:
    """Per class: appearances as target and as prediction among logged, predicted rows."""
    return MO.class_representation(current_rows(spark, root))


_SCORED_SQL = f"(SELECT label AS target, prediction FROM {_CURRENT_SQL} WHERE prediction IS NOT NULL)"

CLASS_REPRESENTATION_SQL = f"""
SELECT class, count(*) FILTER (WHERE t = 1)::BIGINT AS n_target, count(*) FILTER (WHERE t = 0)::BIGINT AS n_prediction
FROM (SELECT target AS class, 1 AS t FROM {_SCORED_SQL} UNION ALL SELECT prediction, 0 FROM {_SCORED_SQL})
WHERE class IS NOT NULL GROUP BY class
"""


def class_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Per class: true and false positives and negatives of the logged predictions."""
    return MO.class_confusion(current_rows(spark, root))


CLASS_CONFUSION_SQL = f"""
WITH s AS {_SCORED_SQL},
cls AS (SELECT DISTINCT class FROM (SELECT target AS class FROM s UNION ALL SELECT prediction FROM s)
        WHERE class IS NOT NULL)
SELECT class,
  (SELECT count(*) FROM s WHERE target = class AND prediction = class)::BIGINT AS tp,
  (SELECT count(*) FROM s WHERE prediction = class AND target IS DISTINCT FROM class)::BIGINT AS fp,
  (SELECT count(*) FROM s WHERE target = class AND prediction IS DISTINCT FROM class)::BIGINT AS fn,
  (SELECT count(*) FROM s WHERE target IS DISTINCT FROM class AND prediction IS DISTINCT FROM class)::BIGINT AS tn
FROM cls
"""


def class_quality(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of each class."""
    return MO.class_quality(MO.class_confusion(current_rows(spark, root)))


CLASS_QUALITY_SQL = f"""
WITH q AS (SELECT class, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM ({CLASS_CONFUSION_SQL}))
SELECT class, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM q
"""


def _n_scored(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root).where(F.col("prediction").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_rows"))


def model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 of the logged predictions."""
    confusion = MO.class_confusion(current_rows(spark, root))
    return MO.model_quality(confusion, MO.class_quality(confusion), _n_scored(spark, root))


MODEL_QUALITY_SQL = f"""
WITH c AS ({CLASS_CONFUSION_SQL}), q AS ({CLASS_QUALITY_SQL}), n AS (SELECT count(*) AS n_rows FROM {_SCORED_SQL}),
a AS (SELECT sum(tp) AS tp, avg(coalesce(precision, 0)) AS pm, avg(coalesce(recall, 0)) AS rm,
             avg(coalesce(f1, 0)) AS fm FROM c JOIN q USING (class))
SELECT n.n_rows::BIGINT AS n_rows, CASE WHEN n.n_rows > 0 THEN coalesce(a.tp, 0) / n.n_rows END AS accuracy,
  a.pm AS precision_macro, a.rm AS recall_macro, a.fm AS f1_macro
FROM n, a
"""


def metric_rows(spark: SparkSession, root: str, dataset: str = DATASET) -> DataFrame:
    """Every monitoring value as (dataset_name, name, subject, value); null values left out."""
    cur, ref = current_rows(spark, root), reference_rows(spark, root)
    drift = MO.ks_drift(ref, cur)
    confusion = MO.class_confusion(cur)
    quality = MO.class_quality(confusion)
    overall = MO.model_quality(confusion, quality, _n_scored(spark, root))
    ds = MO.dataset_drift(drift)
    td = MO.target_drift(ref, cur)
    rep = MO.class_representation(cur)

    def metric(df, name, value, subject=None):
        return df.select(F.lit(name).alias("name"),
                         (F.lit("") if subject is None else F.col(subject).cast("string")).alias("subject"),
                         F.col(value).cast("double").alias("value"))

    parts = [
        metric(drift, "ks_p_value", "p_value", "feature"),
        metric(ds, "share_drifted", "share_drifted"),
        metric(ds.withColumn("_d", F.col("dataset_drift").cast("double")), "dataset_drift", "_d"),
        metric(td, "target_drift_p_value", "p_value"),
        metric(overall, "accuracy", "accuracy"),
        metric(overall, "precision_macro", "precision_macro"),
        metric(overall, "recall_macro", "recall_macro"),
        metric(overall, "f1_macro", "f1_macro"),
        metric(rep, "n_target", "n_target", "class"),
        metric(rep, "n_prediction", "n_prediction", "class"),
        metric(quality, "precision", "precision", "class"),
        metric(quality, "recall", "recall", "class"),
        metric(quality, "f1", "f1", "class"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).select(F.lit(dataset).alias("dataset_name"), "*")


def publish_metrics(metrics: DataFrame, table: str) -> None:
    """Append one evaluation's metric rows, stamped with its time and id, to the metrics table."""
    evaluation = fresh_dir(metrics.sparkSession, "evaluation").rsplit("/", 1)[-1]
    metrics.select("*", F.current_timestamp().alias("evaluated_at"), F.lit(evaluation).alias("evaluation")) \
        .write.mode("append").partitionBy("dataset_name").parquet(table)


def latest_metrics(spark: SparkSession, table: str) -> DataFrame:
    """The dashboard's view of the metrics table: the latest evaluation's value of every metric."""
    log = spark.read.parquet(table)
    return log.groupBy("dataset_name", "name", "subject").agg(
        F.max_by("value", F.struct("evaluated_at", "evaluation")).alias("value"))


def monitor_metrics(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Compute all metrics, publish them to the metrics table and return the latest values."""
    table = table or fresh_dir(spark, "monitor-metrics")
    publish_metrics(metric_rows(spark, root), table)
    return latest_metrics(spark, table).select("dataset_name", "name", "subject", "value")


MONITOR_METRICS_SQL = f"""
WITH fd AS ({FEATURE_DRIFT_SQL}), dd AS ({DATASET_DRIFT_SQL}), td AS ({TARGET_DRIFT_SQL}),
mq AS ({MODEL_QUALITY_SQL}), cr AS ({CLASS_REPRESENTATION_SQL}), cq AS ({CLASS_QUALITY_SQL}),
m AS (
  SELECT 'ks_p_value' AS name, feature AS subject, p_value AS value FROM fd
  UNION ALL SELECT 'share_drifted', '', share_drifted FROM dd
  UNION ALL SELECT 'dataset_drift', '', CASE WHEN dataset_drift THEN 1.0 ELSE 0.0 END FROM dd
  UNION ALL SELECT 'target_drift_p_value', '', p_value FROM td
  UNION ALL SELECT 'accuracy', '', accuracy FROM mq
  UNION ALL SELECT 'precision_macro', '', precision_macro FROM mq
  UNION ALL SELECT 'recall_macro', '', recall_macro FROM mq
  UNION ALL SELECT 'f1_macro', '', f1_macro FROM mq
  UNION ALL SELECT 'n_target', class, n_target FROM cr
  UNION ALL SELECT 'n_prediction', class, n_prediction FROM cr
  UNION ALL SELECT 'precision', class, precision FROM cq
  UNION ALL SELECT 'recall', class, recall FROM cq
  UNION ALL SELECT 'f1', class, f1 FROM cq)
SELECT '{DATASET}' AS dataset_name, name, subject, value::DOUBLE AS value FROM m WHERE value IS NOT NULL
"""


# ------------------------------------------------------------------ last-N windows and throttle


def positioned_requests(spark: SparkSession, root: str) -> DataFrame:
    return MO.request_positions(logged_requests(spark, root).select(
        "dataset_name", "request_id", "received_at", "feature_id", "prediction"))


def monitor_last_n(spark: SparkSession, root: str, n: int = LAST_N) -> DataFrame:
    """The last n requests of each dataset at every request from the n-th on."""
    return MO.last_n_windows(positioned_requests(spark, root), n).select(
        "dataset_name", "end_request_id", F.col("position").cast("long").alias("position"),
        "window_request_ids")


_POSITIONS_SQL = """(SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY received_at, request_id) AS position
  FROM (SELECT DISTINCT ON (request_id) * FROM monitor_requests))"""

MONITOR_LAST_N_SQL = f"""
WITH p AS {_POSITIONS_SQL},
w AS (SELECT dataset_name, request_id AS end_request_id, position,
        list(request_id) OVER (PARTITION BY dataset_name ORDER BY position ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ids
      FROM p)
SELECT dataset_name, end_request_id, position::BIGINT AS position, ids AS window_request_ids FROM w WHERE position >= 6
"""


def evaluations(positioned: DataFrame, n: int = LAST_N, period_s: float = PERIOD_S) -> DataFrame:
    """Throttled evaluations: (dataset_name, eval_no, end_request_id, eval_time, position)."""
    windows = positioned.where(F.col("position") >= n).select(
        "dataset_name", "position", F.col("request_id").alias("end_request_id"), F.col("received_at").alias("t"))
    return MO.throttled_evaluations(windows, period_s)


def evaluated_requests(spark: SparkSession, root: str, n: int = LAST_N, period_s: float = PERIOD_S) -> DataFrame:
    """The n requests of every throttled evaluation: (dataset_name, eval_no, eval_time, request_id, feature_id, prediction).

    Requests are put in order once, for the evaluations and for their members.
    """
    positioned = materialise(positioned_requests(spark, root))
    members = evaluations(positioned, n, period_s).select(
        "dataset_name", "eval_no", "eval_time", F.explode(F.sequence(F.col("position") - (n - 1), F.col("position"))).alias("position"))
    return members.join(positioned.drop("received_at"), ["dataset_name", "position"]).drop("position")


def monitor_throttle(spark: SparkSession, root: str) -> DataFrame:
    """Times at which the monitor evaluates: at most once per period while the window is full and moving."""
    return evaluations(materialise(positioned_requests(spark, root))).select("dataset_name", "eval_no", "end_request_id", "eval_time")


MONITOR_THROTTLE_SQL = f"""
WITH RECURSIVE p AS (SELECT * FROM {_POSITIONS_SQL} WHERE position >= 6),
chain(dataset_name, eval_no, position, eval_time) AS (
  SELECT dataset_name, 1, min(position), min(received_at) FROM p GROUP BY dataset_name
  UNION ALL
  SELECT c.dataset_name, c.eval_no + 1, nx.position, nx.received_at
  FROM chain c JOIN LATERAL (
    SELECT position, received_at FROM p
    WHERE p.dataset_name = c.dataset_name AND p.received_at >= c.eval_time + INTERVAL 3 SECOND
    ORDER BY position LIMIT 1) nx ON true)
SELECT c.dataset_name, c.eval_no::BIGINT AS eval_no, p.request_id AS end_request_id, c.eval_time
FROM chain c JOIN p USING (dataset_name, position)
"""


def quality_per_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the six-row window at each throttled evaluation."""
    labels = read_table(spark, root, "window_features").select("feature_id", "label", F.lit(True).alias("stored"))
    answered = F.when(F.col("stored"), F.col("prediction")).alias("prediction")
    scored = evaluated_requests(spark, root).join(labels, "feature_id", "left").select(
        "dataset_name", "eval_no", "eval_time", answered, "label")
    out = scored.groupBy("dataset_name", "eval_no", "eval_time").agg(
        F.count("prediction").alias("n_scored"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
    return out.select("dataset_name", "eval_no", "eval_time", F.col("n_scored").cast("long"),
                      F.col("n_correct").cast("long"),
                      F.try_divide(F.col("n_correct").cast("double"), F.col("n_scored")).alias("accuracy"))


QUALITY_PER_EVALUATION_SQL = f"""
WITH e AS ({MONITOR_THROTTLE_SQL}), w AS ({MONITOR_LAST_N_SQL}),
m AS (SELECT e.dataset_name, e.eval_no, e.eval_time, unnest(w.window_request_ids) AS request_id
      FROM e JOIN w USING (dataset_name, end_request_id)),
r AS (SELECT r.request_id, r.prediction, f.label FROM (SELECT DISTINCT ON (request_id) * FROM monitor_requests) r
      JOIN window_features f USING (feature_id) WHERE r.prediction IS NOT NULL)
SELECT dataset_name, eval_no, eval_time, count(r.prediction)::BIGINT AS n_scored,
  count(*) FILTER (WHERE r.prediction = r.label)::BIGINT AS n_correct,
  CASE WHEN count(r.prediction) > 0 THEN (count(*) FILTER (WHERE r.prediction = r.label)) / count(r.prediction) END
    AS accuracy
FROM m LEFT JOIN r USING (request_id) GROUP BY ALL
"""


EVALUATION = ["dataset_name", "eval_no", "eval_time"]


def with_features(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Requests with the label and features of the rows they scored; those without such a row are left out."""
    return requests.join(read_table(spark, root, "window_features").select("feature_id", "label", *spec.FEATURE_NAMES), "feature_id")


def drifted_features(reference: DataFrame, rows: DataFrame) -> DataFrame:
    """How many features of each evaluation's rows drifted from the reference, and their share."""
    values = rows.select(*EVALUATION, F.col("request_id").alias("row_id"), *spec.FEATURE_NAMES).unpivot(
        [*EVALUATION, "row_id"], spec.FEATURE_NAMES, "feature", "value")
    counts = MO.ks_against_reference(reference, values, EVALUATION).groupBy(*EVALUATION).agg(
        F.count_if(F.col("drifted")).cast("double").alias("n_drifted"))
    return counts.withColumn("share_drifted", F.col("n_drifted") / F.lit(float(len(spec.FEATURE_NAMES))))


def monitor_drift_per_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the six-row window from the reference snapshot at each throttled evaluation.

    Shows when the signals began to differ, which a single comparison of all
    logged rows can't.  Every evaluation has a row, even if none of its
    requests has a stored feature row.
    """
    requests = materialise(evaluated_requests(spark, root))
    rows, ref = materialise(with_features(spark, root, requests)), reference_rows(spark, root)
    target = MO.target_drift_against_reference(ref, rows, EVALUATION).select(
        *EVALUATION, F.when((F.col("n_classes") == 1) & (F.col("n_ref") > 0), 1.0).otherwise(F.col("p_value")).alias("target_p_value"))
    counts = rows.groupBy(*EVALUATION).agg(F.count("*").alias("n_current"))
    out = requests.select(*EVALUATION).distinct()
    for part in (counts, drifted_features(ref, rows), target):
        out = out.join(part, EVALUATION, "left")
    return out.select(
        *EVALUATION, F.coalesce("n_current", F.lit(0)).alias("n_current"), F.coalesce("n_drifted", F.lit(0)).cast("long").alias("n_drifted"),
        F.coalesce("share_drifted", F.lit(0.0)).alias("share_drifted"), "target_p_value")


def monitor_service(spark: SparkSession, root: str, n: int = LAST_N, period_s: float = PERIOD_S,
                    table: str | None = None) -> DataFrame:
    """The monitor's evaluations: for each throttled evaluation of the last-n window, quality and drift.

    Per evaluation and dataset: rows scored, accuracy, the KS drift share of
    the 65 features against the reference snapshot (with the count and the
    overall flag), and the chi-square p-value of the window's labels.  The
    rows are published to the metrics table, stamped with the evaluation
    time, so a dashboard's latest view is the latest evaluation.
    """
    rows = materialise(with_features(spark, root, evaluated_requests(spark, root, n, period_s)))
    keys = EVALUATION

    quality = rows.groupBy(*keys).agg(
        F.count("prediction").cast("double").alias("n_scored"),
        F.try_divide(F.count_if(F.col("prediction") == F.col("label")).cast("double"),
                     F.count("prediction")).alias("accuracy"))
    ref = reference_rows(spark, root)
    drift = drifted_features(ref, rows)
    drift = drift.withColumn("dataset_drift", (F.col("share_drifted") >= 0.5).cast("double"))
    target = MO.target_drift_against_reference(ref, rows, keys).select(
        *keys, F.col("p_value").alias("target_drift_p_value"))
    wide = quality.join(drift, keys, "left").join(target, keys, "left")
    names = ["n_scored", "accuracy", "n_drifted", "share_drifted", "dataset_drift", "target_drift_p_value"]
    out = wide.unpivot(keys, names, "name", "value").where(F.col("value").isNotNull())
    out = out.select("dataset_name", F.col("eval_no").cast("long"), "eval_time", "name", "value")
    table = table or fresh_dir(spark, "monitor-evaluations")
    out.write.mode("append").partitionBy("dataset_name").parquet(table)
    return spark.read.parquet(table).select("dataset_name", "eval_no", "eval_time", "name", "value")
