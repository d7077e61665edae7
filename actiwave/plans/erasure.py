"""Removal of a person from every stored table, in one step for all readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave.session import fresh_dir
from actiwave.sources.store import latest_version, new_version
from actiwave.sources.tables import read_table, table_path

TABLES = ["sensor_samples", "activity_intervals", "file_listing", "subject_recordings", "signal_records", "window_features", "monitor_requests"]


def most_streamed_subject(spark: SparkSession, root: str) -> int | None:
    """The recorded subject with most stream records, the smallest id on ties."""
    known = read_table(spark, root, "sensor_samples").select("subject_id").distinct()
    sent = read_table(spark, root, "signal_records").select(F.explode("Records.kinesis.partitionKey").alias("key")).groupBy("key").count()
    row = known.join(sent, F.col("subject_id").cast("string") == F.col("key"), "left").agg(
        F.max_by("subject_id", F.struct(F.coalesce("count", F.lit(0)), -F.col("subject_id"))).alias("subject_id")).first()
    return row["subject_id"]


def _names_subject(path: str, subject: int) -> Column:
    """Whether a file's name holds the subject's number, and not a longer one."""
    return F.coalesce(F.substring_index(F.col(path), "/", -1).rlike(f"subjID{subject}(?![0-9])"), F.lit(False))


def without_subject(spark: SparkSession, root: str, subject: int) -> dict[str, DataFrame]:
    """Every table without the subject's rows; stream deliveries stay, without the subject's records."""
    tables = {name: read_table(spark, root, name) for name in TABLES}
    for name in ("sensor_samples", "activity_intervals", "subject_recordings"):
        tables[name] = tables[name].where(~F.col("subject_id").eqNullSafe(F.lit(subject)))
    tables["file_listing"] = tables["file_listing"].where(~_names_subject("path", subject))
    windows = tables["window_features"]
    tables["window_features"] = windows.where(~_names_subject("file", subject))
    tables["monitor_requests"] = tables["monitor_requests"].join(windows.where(_names_subject("file", subject)).select("feature_id"), "feature_id", "left_anti").select(
        *tables["monitor_requests"].columns)
    tables["signal_records"] = tables["signal_records"].withColumn(
        "Records", F.filter("Records", lambda r: ~r["kinesis"]["partitionKey"].eqNullSafe(F.lit(str(subject)))))
    return tables


def _stored(name: str, table: DataFrame) -> int:
    """Stored rows of a table; for deliveries, the records in them."""
    if name == "signal_records":
        return table.agg(F.coalesce(F.sum(F.size("Records")), F.lit(0))).first()[0]
    return table.count()


def current_tables(spark: SparkSession, out: str) -> str:
    """The folder that holds the latest complete set of tables."""
    version = latest_version(spark, f"{out}/commits")
    if version is None:
        raise FileNotFoundError(f"no complete set of tables under {out}")
    return f"{out}/tables/{version}"


def erase_subject(spark: SparkSession, root: str, subject: int | None = None, out: str | None = None) -> DataFrame:
    """Write all tables without one subject and account for what was removed.

    Default is :func:`most_streamed_subject`.  The new tables are written
    under a version of their own.  The account, one row for each table, is
    written last and commits them all: readers go through
    :func:`current_tables` and see every table before the removal or every one
    after it.  A failed run leaves the earlier version in force, and a second
    run for the same subject removes nothing.
    """
    out = (out or fresh_dir(spark, "erasure")).rstrip("/")
    subject = most_streamed_subject(spark, root) if subject is None else subject
    version, account = new_version(), []
    kept = {name: read_table(spark, root, name) for name in TABLES} if subject is None else without_subject(spark, root, subject)
    for name, table in kept.items():
        path = table_path(f"{out}/tables/{version}", name)
        table.write.parquet(path)
        before, after = _stored(name, read_table(spark, root, name)), _stored(name, spark.read.schema(table.schema).parquet(path))
        account.append((name, before, before - after, after))
    spark.createDataFrame(account, "table_name string, n_before long, n_removed long, n_kept long").coalesce(1).write.parquet(f"{out}/commits/{version}")
    return spark.read.parquet(f"{out}/commits/{version}")


ERASE_SUBJECT_SQL = """
WITH sent AS (SELECT unnest(Records).kinesis.partitionKey AS key FROM signal_records),
s AS (SELECT subject_id AS id FROM (SELECT DISTINCT subject_id FROM sensor_samples)
      LEFT JOIN (SELECT key, count(*) AS n FROM sent GROUP BY key) ON key = subject_id::VARCHAR ORDER BY coalesce(n, 0) DESC, subject_id LIMIT 1),
gone AS (SELECT feature_id FROM window_features, s WHERE regexp_matches(split_part(file, '/', -1), 'subjID' || id || '([^0-9]|$)')),
t AS (
  SELECT 'sensor_samples' AS table_name, count(*) AS n, count(*) FILTER (subject_id = id) AS r FROM sensor_samples, s
  UNION ALL SELECT 'activity_intervals', count(*), count(*) FILTER (subject_id = id) FROM activity_intervals, s
  UNION ALL SELECT 'subject_recordings', count(*), count(*) FILTER (subject_id = id) FROM subject_recordings, s
  UNION ALL SELECT 'file_listing', count(*), count(*) FILTER (regexp_matches(split_part(path, '/', -1), 'subjID' || id || '([^0-9]|$)')) FROM file_listing, s
  UNION ALL SELECT 'signal_records', count(*), count(*) FILTER (key = id::VARCHAR) FROM sent, s
  UNION ALL SELECT 'window_features', count(*), count(*) FILTER (feature_id IN (SELECT feature_id FROM gone)) FROM window_features
  UNION ALL SELECT 'monitor_requests', count(*), count(*) FILTER (feature_id IN (SELECT feature_id FROM gone)) FROM monitor_requests)
SELECT table_name, n::BIGINT AS n_before, r::BIGINT AS n_removed, (n - r)::BIGINT AS n_kept FROM t
"""
