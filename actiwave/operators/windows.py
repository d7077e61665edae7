"""Count windows over recordings, their labels, spectra and spec features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actiwave import spec
from actiwave.functions.spectrum import half_spectrum, spec_bins
from actiwave.operators.ordering import ordered_position

REC = spec.RECORDING_KEY
#: Sample numbers in a block of a recording: small enough to spread one recording's spectra over many tasks.
BLOCK = 1 << 13


def positioned(samples: DataFrame, dedupe: bool = True) -> DataFrame:
    """Samples with ``pos`` (0-based rank of sample_idx in the recording) and ``n_total``.

    With ``dedupe`` (the default) copies of one sample count once; they are
    dropped in the shuffle that positions the samples.  Samples keep their
    block, so that :func:`per_window` can group most windows where they are.
    """
    return ordered_position(samples, REC, "sample_idx", "pos", "n_total", BLOCK, dedupe, keep_blocks=True)


def window_kept(t: Column, n: Column, total: Column, drop_full_last: bool = True) -> Column:
    """Whether window t of length n exists in a recording of ``total`` samples.

    The batch rule keeps window t only if (t+1)*n <= N-1, so an exactly full
    last window is dropped; ``drop_full_last=False`` keeps every full window.
    """
    limit = total - 1 if drop_full_last else total
    return (t + 1) * n <= limit


def assign_windows(pos_samples: DataFrame, sizes: list[int], drop_full_last: bool = True) -> DataFrame:
    """Tag each positioned sample with (window_size, t_index) for every size, full windows only."""
    sized = pos_samples.withColumn("window_size", F.explode(F.array(*[F.lit(int(n)) for n in sizes])))
    sized = sized.withColumn("t_index", F.floor(F.col("pos") / F.col("window_size")).cast("int"))
    return sized.where(window_kept(F.col("t_index"), F.col("window_size"), F.col("n_total"), drop_full_last))


def _inside_block() -> Column:
    """Whether a sample's window lies within the sample's block."""
    first = F.col("t_index").cast("long") * F.col("window_size")
    return (first >= F.col("block_start")) & (first + F.col("window_size") <= F.col("block_end"))


def per_window(tagged: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the samples of each window (recording, window_size, t_index).

    A window inside one block of its recording is grouped in the partition that
    holds the block.  Only windows that cross an edge between blocks are
    shuffled: at most one for each size and edge.
    """
    keys = [*REC, "window_size", "t_index"]
    inside = _inside_block()
    whole = tagged.where(inside).groupBy(*keys, "block").agg(*aggregates).drop("block")
    return whole.unionByName(tagged.where(~inside).groupBy(*keys).agg(*aggregates))


def count_windows(samples: DataFrame, n: int = spec.DEFAULT_WINDOW, drop_full_last: bool = True) -> DataFrame:
    """One row per window: recording key, t_index, first/last sample_idx, n_samples."""
    tagged = assign_windows(positioned(samples), [n], drop_full_last)
    return per_window(
        tagged,
        F.min("sample_idx").alias("first_sample_idx"),
        F.max("sample_idx").alias("last_sample_idx"),
        F.count(F.lit(1)).cast("int").alias("n_samples"),
    ).drop("window_size")


def window_value(col: str) -> Column:
    """Transition if the window holds more than one distinct non-null value, else its first row's value."""
    # More than one distinct non-null value exactly when the smallest and largest differ;
    # unlike a distinct count this needs no extra aggregation pass.
    mixed = F.coalesce(F.min(F.col(col)) != F.max(F.col(col)), F.lit(False))
    return F.when(mixed, F.lit(spec.TRANSITION)).otherwise(F.min_by(F.col(col), F.col("pos")))


def _field(name: str):
    return lambda r: r[name]


def _window_value(values: pa.ChunkedArray, n: int) -> pa.Array:
    """:func:`window_value` of every n consecutive values."""
    codes = pc.fill_null(values.combine_chunks().dictionary_encode().indices, -1).to_numpy().reshape(-1, n)
    least = np.where(codes < 0, len(values), codes).min(axis=1)
    return pc.if_else(pa.array(codes.max(axis=1) > least), spec.TRANSITION, values.take(np.arange(0, len(values), n)).combine_chunks())


def _cut_block(samples: pa.Table, sizes: list[int], values: list[str], channels: list[str], drop_full_last: bool) -> pa.Table:
    """The windows of every size that lie within one block of a recording."""
    samples = samples.sort_by("pos")
    start, total = samples["pos"][0].as_py(), samples["n_total"][0].as_py()
    end = min(start + len(samples), total - 1 if drop_full_last else total)
    cut = []
    for n in sizes:
        first = -(-start // n)
        count = max(0, end // n - first)
        own = samples.slice(first * n - start, count * n)
        starts = np.arange(count + 1) * n
        heads, tails = own.take(starts[:-1]), own.take(starts[1:] - 1)
        cut.append(pa.table({
            **{c: heads[c] for c in REC}, "window_size": pa.array([n] * count, pa.int32()),
            "t_index": pa.array(np.arange(first, first + count), pa.int32()),
            "first_sample_idx": heads["sample_idx"], "last_sample_idx": tails["sample_idx"],
            **{c: _window_value(own[c], n) for c in values},
            **{c: pa.ListArray.from_arrays(pa.array(starts, pa.int32()), own[c].combine_chunks()) for c in channels}}))
    return pa.concat_tables(cut)


def window_frames(pos_samples: DataFrame, sizes: list[int], channels: list[str] | None = None,
                  with_labels: bool = True, drop_full_last: bool = True) -> DataFrame:
    """Gather the samples of each window of every size in order: one array per channel plus label and group.

    The windows of all sizes are cut from a block's samples at once, so
    samples aren't copied and sorted for each size.  Only windows that cross
    an edge between blocks are gathered by themselves.
    """
    channels = spec.CHANNELS if channels is None else channels
    values = ["label", "label_group"] if with_labels else []
    crossing = assign_windows(pos_samples, sizes, drop_full_last).where(~_inside_block()).groupBy(*REC, "window_size", "t_index").agg(
        F.array_sort(F.collect_list(F.struct("pos", *channels))).alias("_rows"),
        F.min("sample_idx").alias("first_sample_idx"), F.max("sample_idx").alias("last_sample_idx"),
        *[window_value(c).alias(c) for c in values],
    ).select(*REC, "window_size", "t_index", "first_sample_idx", "last_sample_idx", *values,
             *[F.transform("_rows", _field(c)).alias(c) for c in channels])
    whole = pos_samples.select(*REC, "block", "pos", "n_total", "sample_idx", *values, *channels).groupBy(*REC, "block").applyInArrow(
        lambda samples: _cut_block(samples, sizes, values, channels, drop_full_last), crossing.schema)
    return whole.unionByName(crossing)


def with_spectra(frames: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Replace each channel array by its normalised half spectrum (null if any value is null)."""
    channels = spec.CHANNELS if channels is None else channels
    return frames.select(
        *[c for c in frames.columns if c not in channels],
        *[half_spectrum(F.col(c)).alias(c) for c in channels],
    )


def spec_features(spectra_df: DataFrame, sizes: list[int]) -> Column:
    """The 65 spec features of each window, bins fixed per window size at plan time."""
    per_size = None
    for n in sizes:
        feats = F.array(*[
            F.element_at(F.col(channel), k + 1)
            for (channel, _), k in zip(spec.spec_entries(), spec_bins(n))
        ])
        cond = F.col("window_size") == F.lit(n)
        per_size = F.when(cond, feats) if per_size is None else per_size.when(cond, feats)
    return per_size


def featurize(labelled: DataFrame, sizes: list[int] | None = None, drop_unlabelled: bool = True) -> DataFrame:
    """Labelled samples (with label and label_group) -> one feature row per window and size."""
    sizes = [spec.DEFAULT_WINDOW] if sizes is None else sizes
    frames = window_frames(positioned(labelled), sizes)
    if drop_unlabelled:
        frames = frames.where(F.col("label").isNotNull())
    spectra = with_spectra(frames)
    return spectra.select(
        *REC, "window_size", "t_index", "label", "label_group",
        spec_features(spectra, sizes).alias("features"),
    )
