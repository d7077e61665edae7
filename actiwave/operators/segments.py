"""Labelled segments of recordings and their spectral peaks.

A segment is a maximal run of one non-null label in sample order.  Neighbour
labels come with the positions: from the rows beside a sample in its block, and
at a block's edges from a small table of blocks, so no recording is ever sorted
in one task and samples aren't copied.  Segment numbers come from a
range-partitioned rank of the segment starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from actiwave import spec
from actiwave.functions.spectrum import gathered_signals, replace_by_db_spectra
from actiwave.operators.ordering import distributed_rank, materialise, ordered_position

REC = spec.RECORDING_KEY
BUCKET = 4096


def positioned_labels(labelled: DataFrame) -> DataFrame:
    """Labelled samples, copies once, with their 0-based position in the recording (by sample_idx) and the labels beside them."""
    return ordered_position(labelled, REC, "sample_idx", "pos", "n_total", distinct=True, beside=("label",))


def bounds(positioned: DataFrame) -> DataFrame:
    """Starts and ends of runs of one non-null label: (REC, pos, sample_idx, time, label, bound)."""
    start, end = (~F.col(c).eqNullSafe(F.col("label")) for c in ("prev_label", "next_label"))
    return positioned.where(F.col("label").isNotNull() & (start | end)).select(
        *REC, "pos", "sample_idx", "time", "label",
        F.explode(F.array_compact(F.array(F.when(start, F.lit("start")), F.when(end, F.lit("end"))))).alias("bound"))


def segments(bound_rows: DataFrame) -> DataFrame:
    """One row per segment: the k-th start paired with the k-th end of its recording."""
    bound_rows = materialise(bound_rows)

    def numbered(kind: str, prefix: str) -> DataFrame:
        rows = bound_rows.where(F.col("bound") == kind)
        ranked = distributed_rank(rows, [F.col("pos")], "_k", part_cols=REC)
        return ranked.select(*REC, "_k", *[F.col(c).alias(f"{prefix}{c}") for c in
                                            ("pos", "sample_idx", "time", "label")])

    pairs = numbered("start", "s_").join(numbered("end", "e_"), [*REC, "_k"], "inner")
    return pairs.select(
        *REC, (F.col("_k") - 1).cast("int").alias("segment_idx"), F.col("s_label").alias("label"),
        F.col("s_pos").alias("start_pos"), F.col("e_pos").alias("end_pos"),
        F.col("s_sample_idx").alias("start_idx"), F.col("e_sample_idx").alias("end_idx"),
        F.col("s_time").alias("t_start"), F.col("e_time").alias("t_end"),
        (F.col("e_pos") - F.col("s_pos") + 1).alias("n_samples"),
    )


def segment_samples(positioned: DataFrame, segs: DataFrame, channels: list[str] | None = None,
                    bucket: int = BUCKET) -> DataFrame:
    """Every segment's samples: the segment's key and label, ``pos`` and the channels.

    Samples meet their segment through a bucketed range join: a segment is
    copied into every position bucket it spans, so the join is an equi-join
    on (recording, bucket) plus a range check.
    """
    channels = spec.CHANNELS if channels is None else channels
    seg_b = segs.select(*REC, "segment_idx", "label", "start_pos", "end_pos", F.explode(F.sequence(
        F.floor(F.col("start_pos") / bucket), F.floor(F.col("end_pos") / bucket))).alias("_b"))
    samp_b = positioned.where(F.col("label").isNotNull()).select(
        *REC, "pos", *channels, F.floor(F.col("pos") / bucket).alias("_b"))
    return samp_b.join(seg_b, [*REC, "_b"], "inner").where(
        F.col("pos").between(F.col("start_pos"), F.col("end_pos"))).select(*REC, "segment_idx", "label", "pos", *channels)


def segment_db_spectra(samples: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """(REC, segment_idx, label, n, channel, db array) for every segment of at least 3 samples and usable channel.

    Samples are sorted by segment and reach Python as plain rows, so a worker
    holds one segment at a time and not a batch of thousands of signals.
    """
    channels = spec.CHANNELS if channels is None else channels
    keys = [*REC, "segment_idx", "label"]
    schema = StructType([*samples.select(*keys).schema.fields, StructField("n", IntegerType()),
                         StructField("channel", StringType()), StructField("db", ArrayType(DoubleType()))])
    ordered = samples.repartition(*REC, "segment_idx").sortWithinPartitions(*REC, "segment_idx", "pos")
    return ordered.mapInArrow(lambda batches: replace_by_db_spectra(gathered_signals(batches, keys, channels)), schema).where(
        F.col("db").isNotNull())


def position_hz(p: Column, n: Column, fs: float = spec.SAMPLE_RATE_HZ) -> Column:
    """Label of shifted position p: fs/2 * (-1 + 2p/(n-1))."""
    return F.lit(fs / 2.0) * (F.lit(-1.0) + F.lit(2.0) * p / (n - 1))


def _sign(a: Column, b: Column) -> Column:
    """Sign of a - b by comparison, so -infinity is below every number and equal to itself."""
    return F.when(a > b, F.lit(1)).when(a < b, F.lit(-1)).otherwise(F.lit(0))


def extrema(spectra: DataFrame, fs: float = spec.SAMPLE_RATE_HZ) -> DataFrame:
    """Interior local maxima and minima of each spectrum, plateau edges included."""
    db = F.col("db")
    found = spectra.select(*REC, "segment_idx", "label", "n", "channel", F.filter(F.transform(
        F.sequence(F.lit(1), F.col("n") - 2),
        lambda p: F.struct(
            p.alias("position"),
            F.element_at(db, p + 1).alias("db"),
            _sign(F.element_at(db, p + 2), F.element_at(db, p + 1)).alias("up"),
            _sign(F.element_at(db, p + 1), F.element_at(db, p)).alias("down"),
        )), lambda e: e["up"] != e["down"]).alias("_e"))
    ex = found.select(*REC, "segment_idx", "label", "n", "channel", F.explode("_e").alias("e"))
    return ex.select(
        *REC, "segment_idx", "label", "channel", F.col("e.position").cast("int").alias("position"),
        position_hz(F.col("e.position"), F.col("n"), fs).alias("freq_hz"), F.col("e.db").alias("db"),
        F.when(F.col("e.up") < F.col("e.down"), F.lit("max")).otherwise(F.lit("min")).alias("kind"),
    )


def peaks(ext: DataFrame, thresholds: list[int] | None = None) -> DataFrame:
    """Maxima strictly above each threshold at a positive labelled frequency."""
    thresholds = spec.PEAK_THRESHOLDS_DB if thresholds is None else thresholds
    maxima = ext.where((F.col("kind") == "max") & (F.col("freq_hz") > 0))
    return maxima.select("*", F.explode(F.array(*[F.lit(int(t)) for t in thresholds])).alias("threshold")) \
        .where(F.col("db") > F.col("threshold"))


def rounded(peak_rows: DataFrame, resolution: int = 1) -> DataFrame:
    """Peaks with peak_hz = half-to-even round(peak_fs * r) / r."""
    return peak_rows.withColumn(
        "peak_hz", F.bround(F.col("peak_fs") * F.lit(float(resolution)), 0) / F.lit(float(resolution)))
