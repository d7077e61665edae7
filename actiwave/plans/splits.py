"""Jobs that list recording files, split subjects and audit stored splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiwave.operators import splits as S
from actiwave.session import fresh_dir
from actiwave.sources.tables import read_table

# Parameters of the default split: held-out subject counts and the validation plan.
TEST_SINGLE = 13
TEST_DOUBLE = 6
SIMULATE_SUBJECTS = 1
VALIDATION_QUOTAS = {4: 1, 3: 1, 2: 1}
VALIDATION_FILES = 20
VALIDATION_SUBJECTS = 15
VALIDATION_TOL = 1


def recording_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Recording files of the listing with parsed ids, files per subject and the subject's first rank."""
    return S.manifest(S.recording_files(read_table(spark, root, "file_listing")))


_FILES_SQL = r"""
f AS (SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS file FROM file_listing),
g AS (
  SELECT file,
    CAST(regexp_extract(file, '^fileID([0-9]+)_subjID([0-9]+)_dataID([0-9]+)\.parquet$', 1) AS BIGINT) AS file_id,
    CAST(regexp_extract(file, '^fileID([0-9]+)_subjID([0-9]+)_dataID([0-9]+)\.parquet$', 2) AS BIGINT) AS subject_id,
    CAST(regexp_extract(file, '^fileID([0-9]+)_subjID([0-9]+)_dataID([0-9]+)\.parquet$', 3) AS BIGINT) AS data_id
  FROM f WHERE regexp_matches(file, '^fileID([0-9]+)_subjID([0-9]+)_dataID([0-9]+)\.parquet$')),
r AS (
  SELECT subject_id, n AS files_in_subject, row_number() OVER (ORDER BY first_file) AS first_rank
  FROM (SELECT subject_id, count(*) AS n, min(file) AS first_file FROM g GROUP BY subject_id))"""

RECORDING_MANIFEST_SQL = f"""
WITH {_FILES_SQL}
SELECT file, file_id, subject_id, data_id, files_in_subject, first_rank FROM g JOIN r USING (subject_id)
"""


def _subjects(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    files = S.recording_files(read_table(spark, root, "file_listing"))
    return files, S.subjects(files)


def split_holdout(spark: SparkSession, root: str, n_single: int = TEST_SINGLE, n_double: int = TEST_DOUBLE,
                  n_simulate: int = SIMULATE_SUBJECTS) -> DataFrame:
    """Held-out subjects: the first one- and two-recording subjects, the last of them to simulate."""
    _, subj = _subjects(spark, root)
    return S.holdout(subj, n_single, n_double, n_simulate)


SPLIT_HOLDOUT_SQL = f"""
WITH {_FILES_SQL},
c AS (SELECT *, row_number() OVER (PARTITION BY files_in_subject ORDER BY first_rank) AS cr
      FROM r WHERE files_in_subject IN (1, 2)),
h AS (SELECT * FROM c WHERE (files_in_subject = 1 AND cr <= {TEST_SINGLE}) OR (files_in_subject = 2 AND cr <= {TEST_DOUBLE}))
SELECT subject_id, files_in_subject, first_rank,
  CASE WHEN row_number() OVER (ORDER BY first_rank DESC) <= {SIMULATE_SUBJECTS} THEN 'simulate' ELSE 'test' END AS dataset_group
FROM h
"""


def split_validation(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Validation subjects picked from the subjects that are not held out, with the step that picked each."""
    _, subj = _subjects(spark, root)
    held = S.holdout(subj, TEST_SINGLE, TEST_DOUBLE, SIMULATE_SUBJECTS)
    return S.validation(subj, held, VALIDATION_QUOTAS, VALIDATION_FILES, VALIDATION_SUBJECTS,
                        VALIDATION_TOL, strict)


def split_manifest(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every recording file of the listing with its split; no subject spans two splits."""
    files, subj = _subjects(spark, root)
    held = S.holdout(subj, TEST_SINGLE, TEST_DOUBLE, SIMULATE_SUBJECTS)
    valid = S.validation(subj, held, VALIDATION_QUOTAS, VALIDATION_FILES, VALIDATION_SUBJECTS,
                         VALIDATION_TOL, strict)
    return S.assign(files, held, valid)


def write_manifest(manifest: DataFrame, path: str, overwrite: bool = False) -> None:
    """Store the manifest; an existing one is kept unless ``overwrite``."""
    manifest.write.mode("overwrite" if overwrite else "ignore").parquet(path)


def build_split_manifest(spark: SparkSession, root: str, out: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Compute the four-way split, store it and return the stored manifest."""
    out = out or fresh_dir(spark, "split-manifest")
    write_manifest(split_manifest(spark, root), out, overwrite)
    return spark.read.parquet(out)


def split_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run and split of the feature store: files, subjects, rows, shared subjects, duplicate windows."""
    wf = read_table(spark, root, "window_features").select(
        "featurize_id", "dataset_group", "file", "window_size", "t_index",
        F.regexp_extract("file", r"subjID([0-9]+)", 1).try_cast("long").alias("subject"),
    )
    keys = ["featurize_id", "dataset_group"]
    sizes = wf.groupBy(*keys).agg(
        F.count_distinct("file").alias("n_files"),
        F.count_distinct("subject").alias("n_subjects"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    subj_groups = wf.select(*keys, "subject").where(F.col("subject").isNotNull()).distinct()
    multi = subj_groups.groupBy("featurize_id", "subject").agg(F.count(F.lit(1)).alias("_g")).where("_g > 1")
    shared = subj_groups.join(multi, ["featurize_id", "subject"], "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shared_subjects"))
    dups = wf.groupBy(*keys, "file", "window_size", "t_index").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1")
    dups = dups.groupBy(*keys).agg(F.count(F.lit(1)).alias("dup_windows"))
    out = sizes.join(shared, keys, "left").join(dups, keys, "left")
    return out.select(
        *keys, "n_files", "n_subjects", "n_rows",
        F.coalesce("shared_subjects", F.lit(0)).alias("shared_subjects"),
        F.coalesce("dup_windows", F.lit(0)).alias("dup_windows"),
    )


SPLIT_AUDIT_SQL = r"""
WITH wf AS (SELECT featurize_id, dataset_group, file, window_size, t_index,
                   TRY_CAST(regexp_extract(file, 'subjID([0-9]+)', 1) AS BIGINT) AS subject FROM window_features),
sg AS (SELECT DISTINCT featurize_id, dataset_group, subject FROM wf WHERE subject IS NOT NULL),
multi AS (SELECT featurize_id, subject FROM sg GROUP BY ALL HAVING count(*) > 1),
shared AS (SELECT featurize_id, dataset_group, count(*) AS n FROM sg SEMI JOIN multi USING (featurize_id, subject) GROUP BY ALL),
dups AS (SELECT featurize_id, dataset_group, count(*) AS n FROM
          (SELECT featurize_id, dataset_group, file, window_size, t_index FROM wf GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL)
SELECT featurize_id, dataset_group, count(DISTINCT file) AS n_files, count(DISTINCT subject) AS n_subjects,
  count(*) AS n_rows, coalesce(any_value(shared.n), 0) AS shared_subjects, coalesce(any_value(dups.n), 0) AS dup_windows
FROM wf LEFT JOIN shared USING (featurize_id, dataset_group) LEFT JOIN dups USING (featurize_id, dataset_group)
GROUP BY featurize_id, dataset_group
"""
