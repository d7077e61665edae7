"""Activity labels: interval labelling of samples and the label taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.operators.joins import join_small

REC = spec.RECORDING_KEY


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """Copies of one (file_id, sample_idx) are identical re-uploads; keep one."""
    return samples.dropDuplicates(["file_id", "sample_idx"])


def recording_intervals(samples: DataFrame, intervals: DataFrame) -> DataFrame:
    """One row per recording with its intervals clamped to [0, T], sorted by interval_idx.

    T is the recording's greatest sample time.  The array is small (one entry
    per annotation), so it can ride along a join to every sample.
    """
    t_max = samples.groupBy(*REC).agg(F.max("time").alias("_t_max"))
    iv = intervals.dropDuplicates(["file_id", "interval_idx"]).join(t_max, REC, "inner")
    entry = F.struct(
        F.col("interval_idx").alias("idx"),
        F.greatest(F.col("t_start"), F.lit(0.0)).alias("lo"),
        F.least(F.col("t_end"), F.col("_t_max")).alias("hi"),
        F.col("label").alias("label"),
    )
    return iv.groupBy(*REC).agg(F.array_sort(F.collect_list(entry)).alias("_intervals"))


def covering_label(time_col: str = "time"):
    """Label of the last interval (by interval_idx) whose closed range holds the time."""
    covering = F.filter(
        F.col("_intervals"),
        lambda iv: (iv["lo"] <= F.col(time_col)) & (F.col(time_col) <= iv["hi"]),
    )
    return F.try_element_at(covering, F.lit(-1))["label"]


def label_samples(samples: DataFrame, intervals: DataFrame, max_broadcast_rows: int = 200_000,
                  dedupe: bool = True) -> DataFrame:
    """Attach ``label`` to deduplicated samples from the activity intervals.

    A later annotation wins overlaps and shared boundaries; gaps stay null.
    Without ``dedupe`` copies are labelled alike and kept, for callers that
    drop them in a later shuffle.
    The per-recording interval arrays are broadcast when their row count is
    checked to be small, otherwise joined by recording key (AQE splits a hot
    recording on the sample side).
    """
    # Copies of a sample are identical, so the recording's end time needs no deduplication.
    ivs = recording_intervals(samples, intervals)
    if dedupe:
        samples = dedupe_samples(samples)
    # One interval array per recording: never more rows than the interval table.
    joined = join_small(samples, ivs, REC, "left", max_broadcast_rows, bound_by=intervals)
    return joined.withColumn("label", covering_label()).drop("_intervals")


def taxonomy_lookup(groups: DataFrame) -> DataFrame:
    """(label, label_group, n_groups): the curated group lists inverted; the later group wins."""
    exploded = groups.select(
        "label_group", "group_idx", F.explode(F.array_distinct("labels")).alias("label")
    ).where(F.col("label").isNotNull())
    return exploded.groupBy("label").agg(
        F.max_by("label_group", "group_idx").alias("label_group"),
        F.count("*").alias("n_groups"),
    )


def attach_groups(df: DataFrame, groups: DataFrame, label_col: str = "label",
                  out_col: str = "label_group") -> DataFrame:
    """Left lookup of the taxonomy group; unknown and null labels get null.

    The taxonomy is a fixed curated list (a dozen groups), so it is broadcast.
    """
    lookup = taxonomy_lookup(groups).select(
        F.col("label").alias("_tax_label"), F.col("label_group").alias(out_col)
    )
    return df.join(F.broadcast(lookup), F.col(label_col) == F.col("_tax_label"), "left").drop("_tax_label")


def rule_group(label_col: str = "label"):
    """Group of a label text from the preset list, then ordered case-sensitive substring rules."""
    lab = F.col(label_col)
    preset = None
    for text, group in spec.PRESET_GROUPS.items():
        cond = lab == F.lit(text)
        preset = F.when(cond, F.lit(group)) if preset is None else preset.when(cond, F.lit(group))
    junk = F.lit(False)
    for s in spec.JUNK_SUBSTRINGS:
        junk = junk | lab.contains(s)
    junk = junk | (lab == F.lit(spec.JUNK_EXACT))
    return (
        preset.when(lab.contains("left"), F.lit(spec.LEFT_HAND))
        .when(lab.contains("right"), F.lit(spec.RIGHT_HAND))
        .when(lab.contains("Running"), F.lit(spec.RUN))
        .when(lab.contains("tretch"), F.lit(spec.STRETCHING))
        .when(lab.contains("Walk") & ~lab.contains("lunge"), F.lit(spec.WALK))
        .when(lab.contains("Plank") | lab.contains("Boat") | (lab == F.lit("Wall Squat")), F.lit(spec.STATIC))
        .when(F.lower(lab).contains("lunge"), F.lit(spec.NON_ARM))
        .when(junk, F.lit(spec.JUNK))
        .otherwise(F.lit(spec.REPETITIVE))
    )


def taxonomy_rules(intervals: DataFrame) -> DataFrame:
    """One row per distinct non-null label text with its rule-derived group."""
    labels = intervals.select("label").where(F.col("label").isNotNull()).distinct()
    return labels.select("label", rule_group("label").alias("label_group"))


def label_group_counts(intervals: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct annotation labels with their curated group and interval count."""
    counts = intervals.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count("*").alias("n_intervals")
    )
    return attach_groups(counts, groups).select("label", "label_group", "n_intervals")
