"""What the signal stream tells once its windows are complete: activity sessions, and rows for retraining."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.ml import models as M
from actiwave.operators.ordering import running_sums
from actiwave.plans.registry import MODEL_NAME
from actiwave.plans.streaming_jobs import TABLE
from actiwave.plans.training import run_splits, split
from actiwave.session import fresh_dir
from actiwave.sources import store
from actiwave.sources.tables import stream_source
from actiwave.streaming import jobs as J
from actiwave.streaming.windows import latest_by_window

REC = spec.RECORDING_KEY


def sessions(windows: DataFrame) -> DataFrame:
    """Runs of consecutive windows with one activity, numbered from 0 in each recording.

    ``windows`` has the recording key, ``window_idx`` without gaps,
    ``first_time``, ``last_time`` and ``activity``; null is an activity like
    others.  A window begins a session if the one before it, found by a join on
    its number, differs.  Sessions are numbered by a running sum over ranges of
    windows, so a long recording isn't ordered in one task.
    """
    before = windows.select(*REC, (F.col("window_idx") + 1).alias("window_idx"), F.struct("activity").alias("before"))
    begins = F.col("before").isNull() | ~F.col("before.activity").eqNullSafe(F.col("activity"))
    marked = windows.join(before, [*REC, "window_idx"], "left").select(
        *REC, "window_idx", "first_time", "last_time", "activity", begins.cast("int").alias("begins"))
    numbered = running_sums(marked, REC, "window_idx", ["begins"], prefix="session_")
    return numbered.groupBy(*REC, (F.col("session_begins") - 1).cast("int").alias("session_no")).agg(
        F.first("activity").alias("activity"), F.min("first_time").alias("start_time"), F.max("last_time").alias("end_time"),
        F.count("*").alias("n_windows"))


def activity_log(spark: SparkSession, root: str, out: str | None = None, params: dict | None = None) -> DataFrame:
    """Each subject's activities with their start and end, from the signal stream.

    A forest of the activity group is fitted on the latest run's train rows
    and kept in ``out``, so that a restarted log goes on with the same model.
    Windows with a silent channel have no activity.
    """
    out = out or fresh_dir(spark, "activity-log")
    if not store.path_exists(spark, f"{out}/model/metadata/_SUCCESS"):
        train = split(run_splits(spark, root), "train")
        M.fit(train, "random_forest", params, target="label_group").write().overwrite().save(f"{out}/model")
    source, files = stream_source(spark, root, TABLE)
    J.run_windows(spark, source, out, files, model=PipelineModel.load(f"{out}/model"), model_name=MODEL_NAME)
    found = latest_by_window(spark.read.parquet(f"{out}/predictions")).withColumn("activity", F.when(~F.col("silent"), F.col("predicted_label")))
    return sessions(found).select("subject_id", "file_id", "data_id", "session_no", "activity", "start_time", "end_time", "n_windows")


FEATURE_ROWS = ["file", "window_size", "t_index", "label", "label_group", "features"]


def stream_build_features(spark: SparkSession, root: str, out: str | None = None, n: int = spec.DEFAULT_WINDOW) -> DataFrame:
    """Add the labelled windows of the signal stream to the feature store in ``out`` as a run of their own.

    The stream keeps the latest version of every window, since a late sample
    can change a stored window or take its label away.  The run is then
    replaced as a whole by what these say, under an id that follows from the
    window size and features, so a repeated or restarted job stores no window
    twice and leaves none behind.
    """
    out = (out or fresh_dir(spark, "streamed-features")).rstrip("/")
    source, files = stream_source(spark, root, TABLE)
    J.run_windows(spark, source, f"{out}/stream", files, n, with_features=True)
    latest = latest_by_window(spark.read.parquet(f"{out}/stream/features")).where("label is not null")
    name = F.format_string("fileID%d_subjID%d_dataID%d.parquet", *[F.col(c) for c in ("file_id", "subject_id", "data_id")])
    run = hashlib.sha256(f"stream {n} {spec.FEATURE_NAMES}".encode()).hexdigest()
    rows = latest.select(name.alias("file"), F.lit(n).alias("window_size"), F.col("window_idx").alias("t_index"), "label", "label_group", "features",
                         F.lit("stream").alias(store.SPLIT_COL))
    store.write_run(rows, out, run)
    return store.read_run(spark, out, run, rows.schema).select(*FEATURE_ROWS)
