"""Reading the stored tables and reshaping the wide feature store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave.sources.store import is_folder
from actiwave.spec import FEATURE_NAMES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern by which a file stream finds one stored table.

    A table is a folder of files or a single file among those of other tables.
    """
    path = table_path(root, name)
    return (path, "*") if is_folder(spark, path) else (root, f"{name}.parquet")


def feature_array(names: list[str] | None = None) -> Column:
    """The wide feature columns as one array in spec order, nulls kept."""
    names = FEATURE_NAMES if names is None else names
    return F.array(*[F.col(n).cast("double") for n in names])


def split_samples(samples: DataFrame, manifest: DataFrame, group: str,
                  key: list[str] | None = None) -> DataFrame:
    """Samples of the recordings that the manifest assigns to ``group`` (a semi join on the recording key).

    The manifest has one row per recording, so the filtered key set is small
    next to the samples; the semi join keeps the sample columns untouched and
    lets the scan prune to the columns the caller selects.
    """
    key = ["file_id", "subject_id", "data_id"] if key is None else key
    chosen = manifest.where(F.col("dataset_group") == group).select(*key).distinct()
    return samples.join(chosen, key, "left_semi")
