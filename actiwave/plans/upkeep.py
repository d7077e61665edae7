"""Upkeep of stored tables: windows that were stored twice, and labels that were mistyped."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from actiwave import spec
from actiwave.operators import labels as L
from actiwave.operators.joins import join_small
from actiwave.operators.ordering import materialise
from actiwave.session import fresh_dir
from actiwave.sources.store import new_version
from actiwave.sources.tables import read_table, table_path

RUN = ["featurize_id", "dataset_group"]
WINDOW = ["file", "window_size", "t_index"]


def _content(rows: DataFrame):
    """A digest of everything in a stored window but its id and the time it was added; nulls and NaN count as values."""
    values = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c)  # adding 0 makes -0 and 0 alike
              for c, kind in rows.dtypes if c not in ("feature_id", "added_datetime")]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def deduplicate_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove windows that were stored more than once, and account for each run and split.

    Of equal windows the one with the smallest id stays, and requests for the
    others are pointed to it, so that training and monitoring count a window
    once.  Both tables are written under one version, and the account is
    written last: readers who take the latest version under ``out/commits``
    (:func:`actiwave.plans.erasure.current_tables`) never see a request
    without its window.
    """
    out, version = (out or fresh_dir(spark, "deduplicated")).rstrip("/"), new_version()
    windows, requests = read_table(spark, root, "window_features"), read_table(spark, root, "monitor_requests")
    keys = materialise(windows.select("feature_id", *RUN, *WINDOW, _content(windows).alias("content")))
    # Copies are counted before they meet in one place, so a window may be stored any number of times.
    kept = materialise(keys.groupBy(*RUN, *WINDOW, "content").agg(F.min("feature_id").alias("kept_id"), F.count("*").alias("copies")))
    moved = keys.join(kept.where("copies > 1").select("content", "kept_id"), "content").where("feature_id <> kept_id").select(
        "feature_id", "kept_id", *RUN).distinct()
    moved = materialise(moved)

    path = f"{out}/tables/{version}"
    unique = windows.join(kept.select(F.col("kept_id").alias("feature_id")), "feature_id", "left_semi").dropDuplicates(["feature_id"])
    unique.write.parquet(table_path(path, "window_features"))
    pointed = requests.join(moved.select("feature_id", "kept_id"), "feature_id", "left").withColumn(
        "feature_id", F.coalesce("kept_id", "feature_id"))
    pointed.select(*requests.columns).write.parquet(table_path(path, "monitor_requests"))

    places = kept.groupBy(*RUN, *WINDOW).agg(F.sum("copies").alias("copies"), F.count("*").alias("kept"))
    account = places.groupBy(*RUN).agg(
        F.sum("copies").alias("n_before"), F.sum(F.col("copies") - F.col("kept")).alias("n_removed"), F.sum("kept").alias("n_kept"),
        F.sum(F.when(F.col("kept") > 1, F.col("kept")).otherwise(0)).alias("n_conflicting"))
    changed = requests.join(moved, "feature_id").groupBy(*[F.col(c).alias(f"_{c}") for c in RUN]).agg(F.count("*").alias("n_requests_changed"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RUN]
    account.join(changed, same[0] & same[1], "left").select(
        *account.columns, F.coalesce("n_requests_changed", F.lit(0)).alias("n_requests_changed")).coalesce(1).write.parquet(f"{out}/commits/{version}")
    return spark.read.parquet(f"{out}/commits/{version}")


_SAME_WINDOW = ", ".join([*RUN, *WINDOW, "label", "label_group", *[f'"{c}"' for c in spec.FEATURE_NAMES]])

DEDUPLICATE_FEATURES_SQL = f"""
WITH w AS (SELECT *, min(feature_id) OVER same AS kept_id, row_number() OVER (PARTITION BY {_SAME_WINDOW} ORDER BY feature_id) AS copy
           FROM window_features WINDOW same AS (PARTITION BY {_SAME_WINDOW})),
k AS (SELECT *, count(*) FILTER (copy = 1) OVER (PARTITION BY featurize_id, dataset_group, file, window_size, t_index) AS beside FROM w),
r AS (SELECT featurize_id, dataset_group, count(*) AS n FROM monitor_requests
      JOIN (SELECT DISTINCT feature_id, featurize_id, dataset_group FROM w WHERE feature_id <> kept_id) USING (feature_id) GROUP BY ALL)
SELECT k.featurize_id, k.dataset_group, count(*)::BIGINT AS n_before, count(*) FILTER (copy > 1)::BIGINT AS n_removed,
  count(*) FILTER (copy = 1)::BIGINT AS n_kept, count(*) FILTER (copy = 1 AND beside > 1)::BIGINT AS n_conflicting,
  coalesce(any_value(r.n), 0)::BIGINT AS n_requests_changed
FROM k LEFT JOIN r ON r.featurize_id IS NOT DISTINCT FROM k.featurize_id AND r.dataset_group IS NOT DISTINCT FROM k.dataset_group
GROUP BY k.featurize_id, k.dataset_group
"""


def plain_text(text: str) -> str:
    """A label without accents, capitals and stray blanks."""
    letters = (c for c in unicodedata.normalize("NFKD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text, na_action="ignore")


def label_repairs(intervals: DataFrame, groups: DataFrame) -> DataFrame:
    """Each typed label with the taxonomy label that it means, if exactly one differs only in accents, capitals or blanks."""
    known = materialise(L.taxonomy_lookup(groups).select(F.col("label").alias("known"), "label_group"))
    alike = known.groupBy(_plain("known").alias("plain")).agg(F.min("known").alias("only"), F.count("*").alias("n_alike"))
    typed = intervals.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count_distinct(F.struct("file_id", "interval_idx")).alias("n_intervals"))
    exact = join_small(typed.withColumn("plain", _plain("label")), known.select("known"), F.col("label") == F.col("known"))
    found = join_small(exact, alike, "plain").withColumn("status", F.when(F.col("known").isNotNull(), "exact").when(
        F.col("n_alike") == 1, "repaired").when(F.col("n_alike") > 1, "ambiguous").otherwise("unknown"))
    meant = F.when(F.col("status") == "exact", F.col("label")).when(F.col("status") == "repaired", F.col("only"))
    repaired = found.select("label", meant.alias("repaired_label"), "status", "n_intervals")
    return join_small(repaired, known, F.col("repaired_label") == F.col("known")).select(
        "label", "repaired_label", "status", "label_group", "n_intervals")


def repair_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Find what each hand-typed label meant, and store the annotations with repaired labels.

    A mistyped label has no activity group, so its samples are lost for
    training.  Labels without a single counterpart stay as typed; the typed
    text is kept in ``typed_label``.
    """
    intervals = read_table(spark, root, "activity_intervals")
    repairs = materialise(label_repairs(intervals, read_table(spark, root, "activity_groups")))
    typed = intervals.withColumnRenamed("label", "typed_label")
    mended = join_small(typed, repairs.select(F.col("label").alias("typed_label"), "repaired_label"), "typed_label")
    mended.withColumn("label", F.coalesce("repaired_label", "typed_label")).select(*intervals.columns, "typed_label").write.parquet(
        table_path(out or fresh_dir(spark, "repaired-labels"), "activity_intervals"))
    return repairs
