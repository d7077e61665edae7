"""Subject-disjoint train / validation / test / simulate splits of recording files.

Subjects are ordered by the first appearance of their files in the sorted
directory listing.  Test and simulate hold out the first one- and
two-recording subjects; validation takes per-count quotas from the front of
the remaining subjects (sorted by recording count, descending), then fills a
file budget from the back and adjusts to a subject target.  Every step that
needs a global order works on a candidate set bounded by the parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actiwave.operators.ordering import distributed_rank

RECORDING_FILE_PATTERN = r"^fileID([0-9]+)_subjID([0-9]+)_dataID([0-9]+)\.parquet\z"


def recording_files(listing: DataFrame) -> DataFrame:
    """Distinct recording file names of a listing with their parsed ids; other files are ignored."""
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    files = listing.select(name.alias("file")).where(F.col("file").rlike(RECORDING_FILE_PATTERN)).distinct()
    return files.select(
        "file",
        F.regexp_extract("file", RECORDING_FILE_PATTERN, 1).cast("long").alias("file_id"),
        F.regexp_extract("file", RECORDING_FILE_PATTERN, 2).cast("long").alias("subject_id"),
        F.regexp_extract("file", RECORDING_FILE_PATTERN, 3).cast("long").alias("data_id"),
    )


def subjects(files: DataFrame) -> DataFrame:
    """One row per subject: recording count, smallest file name and its rank among subjects."""
    per = files.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("files_in_subject"), F.min("file").alias("first_file")
    )
    return distributed_rank(per, [F.col("first_file")], "first_rank")


def manifest(files: DataFrame) -> DataFrame:
    """Recording files with their subject's recording count and first rank."""
    subj = subjects(files).select("subject_id", "files_in_subject", "first_rank")
    return files.join(subj, "subject_id").select(
        "file", "file_id", "subject_id", "data_id", "files_in_subject", "first_rank"
    )


def holdout(subj: DataFrame, n_single: int = 13, n_double: int = 6, n_simulate: int = 1) -> DataFrame:
    """First ``n_single`` one-recording and ``n_double`` two-recording subjects; the last ``n_simulate`` simulate."""
    quota = F.when(F.col("files_in_subject") == 1, F.lit(n_single)).when(
        F.col("files_in_subject") == 2, F.lit(n_double)).otherwise(F.lit(0))
    cand = subj.where(F.col("files_in_subject").isin(1, 2))
    ranked = distributed_rank(cand, [F.col("first_rank")], "_class_rank", part_cols=["files_in_subject"])
    held = ranked.where(F.col("_class_rank") <= quota)
    # At most n_single + n_double rows remain, so one ordered window is bounded.
    last = Window.orderBy(F.col("first_rank").desc())
    return held.select(
        "subject_id", "files_in_subject", "first_rank",
        F.when(F.row_number().over(last) <= n_simulate, F.lit("simulate")).otherwise(F.lit("test")).alias("dataset_group"),
    )


def validation(subj: DataFrame, held: DataFrame, quotas: dict[int, int] | None = None,
               desired_files: int = 20, desired_subjects: int = 15, tol: int = 1,
               strict: bool = False) -> DataFrame:
    """Validation subjects chosen from those not held out.

    Steps: ``quota`` takes, for each recording count c, the first quotas[c]
    subjects having exactly c recordings (fails when short); ``fill`` takes
    subjects from the back of the count-sorted list until the file budget is
    met; ``adjust`` adds more from the back (or drops the latest fill picks)
    until the subject target is met and at least ``tol`` files moved.  With
    ``strict`` the job fails when a quota is short or the target is
    overshot; otherwise it keeps what the listing allows.
    """
    quotas = {4: 1, 3: 1, 2: 1} if quotas is None else quotas
    rest = subj.join(held.select("subject_id"), "subject_id", "left_anti")
    # Front of the list: count descending, then first appearance.
    ordered = distributed_rank(rest, [F.col("files_in_subject").desc(), F.col("first_rank")], "list_pos")

    quota_col = F.lit(0)
    for c, q in quotas.items():
        quota_col = F.when(F.col("files_in_subject") == c, F.lit(q)).otherwise(quota_col)
    by_count = distributed_rank(ordered, [F.col("list_pos")], "_count_rank", part_cols=["files_in_subject"])
    quota_rows = by_count.where(F.col("_count_rank") <= quota_col).drop("_count_rank")
    wanted = sum(quotas.values())

    remaining_list = ordered.join(quota_rows.select("subject_id"), "subject_id", "left_anti")
    # Only the back of the list can be picked: each subject has at least one file, so the
    # fill and the adjustment together take fewer than desired_files + desired_subjects + tol.
    bound = desired_files + desired_subjects + tol + 1
    back = distributed_rank(remaining_list, [F.col("list_pos").desc()], "back_pos").where(F.col("back_pos") <= bound)

    # One bounded frame of quota rows and back candidates; windows over it stay small.
    cand = quota_rows.select(
        "subject_id", "files_in_subject", "first_rank", "list_pos",
        F.lit(None).cast("long").alias("back_pos"), F.lit(True).alias("is_quota"),
    ).unionByName(back.select(
        "subject_id", "files_in_subject", "first_rank", "list_pos", "back_pos", F.lit(False).alias("is_quota"),
    ))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("back_pos").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.col("back_pos").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    not_quota_files = F.when(~F.col("is_quota"), F.col("files_in_subject")).otherwise(F.lit(0))
    cand = cand.select(
        "*",
        F.sum(F.col("is_quota").cast("long")).over(everything).alias("q_subjects"),
        F.sum(F.when(F.col("is_quota"), F.col("files_in_subject")).otherwise(0)).over(everything).alias("q_files"),
        F.coalesce(F.sum(not_quota_files).over(before), F.lit(0)).alias("_files_before"),
    )
    budget = F.lit(desired_files) - F.col("q_files")
    cand = cand.withColumn("_in_fill", ~F.col("is_quota") & (F.col("_files_before") < budget))
    cand = cand.withColumn("n_fill", F.sum(F.col("_in_fill").cast("long")).over(everything))
    n_after_fill = F.col("q_subjects") + F.col("n_fill")
    extra = ~F.col("is_quota") & ~F.col("_in_fill")

    # Up: keep adding from the back while files moved < tol or subjects < target.
    added_before = F.coalesce(F.sum(F.when(extra, F.col("files_in_subject"))).over(before), F.lit(0))
    n_added_before = F.coalesce(F.sum(F.when(extra, F.lit(1))).over(before), F.lit(0))
    up = (F.lit(tol) - added_before > 0) | (n_after_fill + n_added_before < F.lit(desired_subjects))
    # Down: drop the latest fill picks while files moved < tol or subjects > target.
    removed_after = F.coalesce(F.sum(F.when(F.col("_in_fill"), F.col("files_in_subject"))).over(later), F.lit(0))
    n_removed_after = F.coalesce(F.sum(F.when(F.col("_in_fill"), F.lit(1))).over(later), F.lit(0))
    down = (F.lit(tol) - removed_after > 0) | (n_after_fill - n_removed_after > F.lit(desired_subjects))

    step = (
        F.when(F.col("is_quota"), F.lit("quota"))
        .when(n_after_fill < desired_subjects,
              F.when(F.col("_in_fill"), F.lit("fill")).when(up, F.lit("adjust")))
        .when(n_after_fill > desired_subjects, F.when(F.col("_in_fill") & ~down, F.lit("fill")))
        .otherwise(F.when(F.col("_in_fill"), F.lit("fill")))
    )
    chosen = cand.withColumn("step", step).where(F.col("step").isNotNull())
    chosen = chosen.select(
        "subject_id", "files_in_subject", "first_rank", "list_pos", "step",
        F.count(F.lit(1)).over(everything).alias("_n"),
        F.sum(F.when(F.col("step") == "quota", 1).otherwise(0)).over(everything).alias("_nq"),
    )
    group = F.lit("validation")
    if strict:
        group = (
            F.when(F.col("_nq") < F.lit(wanted),
                   F.raise_error(F.lit("not enough subjects for the validation quotas")))
            .when(F.col("_n") > F.lit(desired_subjects),
                  F.raise_error(F.lit("validation subject target cannot be met within the file tolerance")))
            .otherwise(group)
        )
    return chosen.select("subject_id", "files_in_subject", "first_rank", "list_pos", "step",
                         group.alias("dataset_group"))


def assign(files: DataFrame, held: DataFrame, valid: DataFrame) -> DataFrame:
    """Every recording file with its split; subjects not held out or validated train."""
    groups = held.select("subject_id", "dataset_group").unionByName(valid.select("subject_id", "dataset_group"))
    return files.join(F.broadcast(groups), "subject_id", "left").select(
        "file", "file_id", "subject_id", "data_id",
        F.coalesce(F.col("dataset_group"), F.lit("train")).alias("dataset_group"),
    )
