"""Jobs over the search log and the model registry's append-only stage log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave.operators.ordering import top_k_per_group
from actiwave.session import fresh_dir
from actiwave.sources.tables import read_table

MODEL_NAME = "activity-classifier"
LIVE_STAGES = ("Production", "Staging")


def best_trials_of(trials: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("val_accuracy").desc(), F.col("started_at").asc(), F.col("trial_id").asc()]
    ranked = top_k_per_group(trials.where(F.col("val_accuracy").isNotNull()), ["search_id"], order, k,
                             salt_col="trial_id")
    return ranked.select("search_id", "rank", "trial_id", "model_family", "params", "val_accuracy")


def best_trials(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k best trials of every search by validation accuracy (earlier start, then smaller id, on ties)."""
    return best_trials_of(read_table(spark, root, "model_trials"), k)


BEST_TRIALS_SQL = """
SELECT search_id, rank::INT AS rank, trial_id, model_family, params, val_accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY val_accuracy DESC, started_at, trial_id) AS rank
  FROM model_trials WHERE val_accuracy IS NOT NULL) WHERE rank <= 5
"""


def current_stages(versions: DataFrame) -> DataFrame:
    """Latest stage-log row (by change time, then event id) of every model version."""
    return _latest(versions).select("model_name", "version", "r.run_id", "r.stage", "r.test_accuracy",
                                    "r.changed_at")


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("model_name", "version").agg(
        F.max_by(F.struct("run_id", "stage", "test_accuracy", "changed_at"),
                 F.struct("changed_at", "event_id")).alias("r"),
        F.max("event_id").alias("_max_event"))


def model_stage_current(spark: SparkSession, root: str) -> DataFrame:
    """Current registry stage of every model version."""
    return current_stages(read_table(spark, root, "model_versions"))


MODEL_STAGE_CURRENT_SQL = """
SELECT model_name, version, arg_max_null(run_id, (changed_at, event_id)) AS run_id,
  arg_max_null(stage, (changed_at, event_id)) AS stage,
  arg_max_null(test_accuracy, (changed_at, event_id)) AS test_accuracy,
  max(changed_at) AS changed_at
FROM model_versions GROUP BY model_name, version
"""


def gate(versions: DataFrame, model_name: str, challenger_accuracy: float) -> DataFrame:
    """One row: the best live incumbent, whether the challenger is staged, and the staged version it replaces.

    Hidden columns ``_next_event`` and ``_next_version`` carry what a stage-log
    append needs.
    """
    mine = F.col("model_name") == F.lit(model_name)
    live = mine & F.col("r.stage").isin(*LIVE_STAGES)
    summary = _latest(versions).agg(
        F.max(F.when(live, F.col("r.test_accuracy"))).alias("incumbent_best"),
        F.max(F.when(mine & (F.col("r.stage") == "Staging"), F.col("version"))).alias("_staging"),
        F.coalesce(F.max(F.when(mine, F.col("version"))), F.lit(0)).alias("_max_version"),
        F.coalesce(F.max("_max_event"), F.lit(0)).alias("_max_event"),
    )
    a = F.lit(float(challenger_accuracy))
    staged = F.col("incumbent_best").isNull() | (a > F.col("incumbent_best"))
    return summary.select(
        F.lit(model_name).alias("model_name"), a.alias("challenger_accuracy"), "incumbent_best",
        staged.alias("staged"),
        F.when(staged, F.col("_staging")).cast("int").alias("archived_version"),
        (F.col("_max_event") + 1).alias("_next_event"),
        (F.col("_max_version") + 1).cast("int").alias("_next_version"),
    )


def stage_changes(versions: DataFrame, decision: DataFrame, run_id: str) -> DataFrame:
    """Stage-log rows to append for a decision: Staging for the challenger, Archived for the replaced version."""
    staged = decision.where(F.col("staged"))
    challenger = staged.select(
        F.col("_next_event").alias("event_id"), "model_name", F.col("_next_version").alias("version"),
        F.lit(run_id).alias("run_id"), F.lit("Staging").alias("stage"),
        F.col("challenger_accuracy").alias("test_accuracy"), F.current_timestamp().alias("changed_at"))
    replaced = staged.select("model_name", F.col("archived_version").alias("version"), "_next_event")
    archived = current_stages(versions).join(F.broadcast(replaced), ["model_name", "version"]).select(
        (F.col("_next_event") + 1).alias("event_id"), "model_name", F.col("version").cast("int"), "run_id",
        F.lit("Archived").alias("stage"), "test_accuracy", F.current_timestamp().alias("changed_at"))
    return challenger.unionByName(archived)


def promotion_gate(spark: SparkSession, root: str, model_name: str = MODEL_NAME,
                   challenger_accuracy: float = 0.9, run_id: str = "challenger",
                   log_dir: str | None = None) -> DataFrame:
    """Decide whether a challenger is staged and append the stage changes to a copy of the log."""
    versions = read_table(spark, root, "model_versions")
    decision = gate(versions, model_name, challenger_accuracy)
    log_dir = log_dir or fresh_dir(spark, "model-versions")
    versions.unionByName(stage_changes(versions, decision, run_id)).write.mode("overwrite").parquet(log_dir)
    return decision.drop("_next_event", "_next_version")


PROMOTION_GATE_SQL = f"""
WITH cur AS ({MODEL_STAGE_CURRENT_SQL}),
m AS (SELECT max(test_accuracy) FILTER (WHERE stage IN ('Production', 'Staging')) AS incumbent_best,
             max(version) FILTER (WHERE stage = 'Staging') AS staging
      FROM cur WHERE model_name = '{MODEL_NAME}')
SELECT '{MODEL_NAME}' AS model_name, 0.9::DOUBLE AS challenger_accuracy, incumbent_best,
  (incumbent_best IS NULL OR 0.9 > incumbent_best) AS staged,
  (CASE WHEN incumbent_best IS NULL OR 0.9 > incumbent_best THEN staging END)::INT AS archived_version
FROM m
"""
