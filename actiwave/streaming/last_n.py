"""The monitor's last-N window and its throttled evaluations over a stream of logged requests.

Per dataset, requests are ordered by (receive time, request id) and every
request from the N-th on closes a window of the N latest.  Requests can be
logged late; a late request takes its place by receive time, so every window
and evaluation from its time on may change.  Requests are therefore stored as
they arrive, and each batch recuts what it may change from the stored ones
with the ranking of the batch jobs.  Readers take the latest version of each
row; late or repeated requests of any age then give the same result as one
batch over everything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave.operators.monitor import last_n_windows, request_positions, throttled_evaluations
from actiwave.streaming.jobs import run, write_batch

INPUT_COLUMNS = ["dataset_name", "request_id", "received_at"]


def read_requests(spark: SparkSession, source_dir: str, schema, file_pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run_recut(spark: SparkSession, requests: DataFrame, out: str, name: str,
               recut: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Store each batch in ``out/requests`` and write what ``recut`` makes of it to ``out/name``.

    ``recut`` gets the positioned requests so far of the datasets that the
    batch belongs to, and per dataset the earliest time in the batch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        write_batch(new, f"{out}/requests", batch_id)
        if not new.isEmpty():
            since = new.groupBy("dataset_name").agg(F.min("received_at").alias("_since"))
            stored = spark.read.parquet(f"{out}/requests").where(F.col("batch_id") <= batch_id).select(*INPUT_COLUMNS)
            touched = stored.join(since, "dataset_name", "left_semi").dropDuplicates(["request_id"])
            write_batch(recut(request_positions(touched), since), f"{out}/{name}", batch_id)
        new.unpersist()

    run(requests.select(*INPUT_COLUMNS).writeStream.foreachBatch(sink), f"{out}/_checkpoint")


def _timed_windows(positioned: DataFrame, n: int) -> DataFrame:
    """The last-n windows with the receive time ``t`` of the request that closes each."""
    ends = positioned.select("dataset_name", F.col("request_id").alias("end_request_id"), F.col("received_at").alias("t"))
    return last_n_windows(positioned, n).join(ends, ["dataset_name", "end_request_id"])


def run_last_n(spark: SparkSession, source_dir: str, out: str, schema, n: int = 6, file_pattern: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> None:
    """Maintain the last-n windows of a request stream in ``out/windows`` (one partition per batch)."""

    def recut(positioned: DataFrame, since: DataFrame) -> DataFrame:
        return _timed_windows(positioned, n).join(since, "dataset_name").where("t >= _since").select(
            "dataset_name", "end_request_id", F.col("position").cast("long").alias("position"), "window_request_ids")

    _run_recut(spark, read_requests(spark, source_dir, schema, file_pattern, max_files_per_trigger), out, "windows", recut)


def latest_windows(spark: SparkSession, out: str) -> DataFrame:
    """The latest emitted version of every (dataset, position)."""
    log = spark.read.parquet(f"{out}/windows")
    latest = log.groupBy("dataset_name", "position").agg(
        F.max_by(F.struct("end_request_id", "window_request_ids"), F.col("batch_id")).alias("_v"))
    return latest.select("dataset_name", "_v.end_request_id", "position", "_v.window_request_ids")


def run_throttle(spark: SparkSession, source_dir: str, out: str, schema, n: int = 6, period_s: float = 3.0,
                 file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Maintain the throttled evaluations of a request stream in ``out/evaluations``.

    Evaluations come with their dataset's total count, so that a late request
    that leaves fewer of them is reflected.
    """

    def recut(positioned: DataFrame, since: DataFrame) -> DataFrame:
        evals = throttled_evaluations(_timed_windows(positioned, n), period_s)
        counts = evals.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("n_evals"))
        return evals.join(since, "dataset_name").where("eval_time >= _since").join(counts, "dataset_name").select(
            "dataset_name", "eval_no", "end_request_id", F.unix_micros("eval_time").alias("eval_us"), "n_evals")

    _run_recut(spark, read_requests(spark, source_dir, schema, file_pattern, max_files_per_trigger), out, "evaluations", recut)


def latest_evaluations(spark: SparkSession, out: str) -> DataFrame:
    """Evaluations as of the latest batch of each dataset: its count bounds the evaluation numbers."""
    log = spark.read.parquet(f"{out}/evaluations")
    counts = log.groupBy("dataset_name").agg(F.max_by("n_evals", "batch_id").alias("_n"))
    latest = log.groupBy("dataset_name", "eval_no").agg(
        F.max_by(F.struct("end_request_id", "eval_us"), F.col("batch_id")).alias("_v"))
    return latest.join(counts, "dataset_name").where(F.col("eval_no") <= F.col("_n")).select(
        "dataset_name", "eval_no", "_v.end_request_id", F.timestamp_micros("_v.eval_us").alias("eval_time"))
