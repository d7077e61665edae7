"""Spectral maths used inside Spark jobs.

Windows arrive as array columns; the pandas UDFs below stack every window of
one length in an Arrow batch into a matrix and run one vectorised FFT, so the
per-window cost is a row of a NumPy call rather than a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from actiwave.spec import SAMPLE_RATE_HZ, spec_entries

#: Values of long signals whose spectra a Python worker holds at once (8 MB).
VALUES_AT_ONCE = 1 << 20


@lru_cache(maxsize=256)
def hann_taper(n: int) -> np.ndarray:
    """Symmetric Hann taper h[i] = 0.5 - 0.5 cos(2 pi i / (n - 1))."""
    if n < 2:
        return np.ones(n)
    i = np.arange(n, dtype=np.float64)
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * i / (n - 1))


def position_label_hz(n: int, p, fs: float = SAMPLE_RATE_HZ):
    """Frequency label of shifted position p: fs/2 * (-1 + 2p/(n-1))."""
    return fs / 2.0 * (-1.0 + 2.0 * np.asarray(p, dtype=np.float64) / (n - 1))


@lru_cache(maxsize=4096)
def nearest_position(n: int, freq: float, fs: float = SAMPLE_RATE_HZ) -> int:
    """Shifted position whose label is nearest ``freq``; the lowest position on ties."""
    labels = position_label_hz(n, np.arange(n), fs)
    return int(np.argmin(np.abs(labels - freq)))


def band_bin(n: int, freq: float, fs: float = SAMPLE_RATE_HZ) -> int:
    """Signed FFT bin k = p - floor(n/2) of the nearest labelled position."""
    return nearest_position(n, freq, fs) - n // 2


@lru_cache(maxsize=4096)
def feature_bin(n: int, freq: float, fs: float = SAMPLE_RATE_HZ) -> int:
    """Bin k >= 0 whose frequency fs*k/(n-1) is nearest ``freq``; the lowest k on ties."""
    k = np.arange(n // 2 + 1, dtype=np.float64)
    return int(np.argmin(np.abs(fs * k / (n - 1) - freq)))


@lru_cache(maxsize=256)
def spec_bins(n: int, shifted_axis: bool = False, fs: float = SAMPLE_RATE_HZ) -> tuple[int, ...]:
    """Half-spectrum index of every spec entry at window length n.

    By default the bin is the k >= 0 nearest on the fs*k/(n-1) axis; with
    ``shifted_axis`` it is |k| of the nearest labelled shifted position, which
    differs only for even n.  Real input is symmetric, so |k| is enough.
    """
    if shifted_axis:
        return tuple(abs(band_bin(n, f, fs)) for _, f in spec_entries())
    return tuple(feature_bin(n, f, fs) for _, f in spec_entries())


def _magnitudes(matrix: np.ndarray) -> np.ndarray:
    """|rfft(h * x)| row by row for a (windows x n) matrix."""
    n = matrix.shape[1]
    return np.abs(np.fft.rfft(matrix * hann_taper(n), axis=1))


def normalised_half_spectra(values: pd.Series) -> pd.Series:
    """M[k] / max M for k = 0..floor(n/2); None for windows with a null or a zero maximum."""
    out = [None] * len(values)
    by_len: dict[int, list[int]] = {}
    arrays = []
    for i, v in enumerate(values):
        if v is None:
            arrays.append(None)
            continue
        a = np.asarray(v, dtype=np.float64)
        if a.size == 0 or np.isnan(a).any():
            arrays.append(None)
            continue
        arrays.append(a)
        by_len.setdefault(a.size, []).append(i)
    for _, rows in by_len.items():
        mags = _magnitudes(np.vstack([arrays[i] for i in rows]))
        peak = mags.max(axis=1)
        for j, i in enumerate(rows):
            if peak[j] > 0:
                out[i] = mags[j] / peak[j]
    return pd.Series(out, dtype=object)


@pandas_udf(ArrayType(DoubleType()))
def half_spectrum_udf(values: pd.Series) -> pd.Series:
    return normalised_half_spectra(values)


def half_spectrum(col: Column) -> Column:
    """Tapered, max-normalised magnitude spectrum, bins 0..floor(n/2)."""
    return half_spectrum_udf(col)


def full_db_spectra(values: pd.Series) -> pd.Series:
    """20 log10(M / max M) at every shifted position p = 0..n-1 (bin p - floor(n/2))."""
    out = []
    for v in values:
        if v is None:
            out.append(None)
            continue
        a = np.asarray(v, dtype=np.float64)
        n = a.size
        if n < 3 or np.isnan(a).any():
            out.append(None)
            continue
        mags = np.abs(np.fft.fft(a * hann_taper(n)))
        shifted = np.fft.fftshift(mags)
        peak = shifted.max()
        if peak <= 0:
            out.append(None)
            continue
        with np.errstate(divide="ignore"):
            out.append(20.0 * np.log10(shifted / peak))
    return pd.Series(out, dtype=object)


def runs_of_rows(lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows, as start and end, whose lengths add up to at most ``most``; a longer row stands alone."""
    ends = np.cumsum(lengths)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, end
        start = end


def replace_by_db_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signals in the last column replaced by their decibel spectra, for ``mapInArrow``.

    Signals may be long, so a batch is answered in parts of at most
    ``VALUES_AT_ONCE`` values and never held a second time as a whole.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.list_value_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
        for start, end in runs_of_rows(lengths, VALUES_AT_ONCE):
            *kept, signals = batch.slice(start, end - start).columns
            values = pd.Series([None if x.values is None else x.values.to_numpy(zero_copy_only=False) for x in signals], dtype=object)
            spectra = pa.array(full_db_spectra(values).tolist(), type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*kept, spectra], names=[*batch.schema.names[:-1], "db"])


def gathered_signals(batches: Iterator[pa.RecordBatch], keys: list[str], channels: list[str]) -> Iterator[pa.RecordBatch]:
    """Samples whose equal keys stand together, as one signal per channel: the keys, ``n``, ``channel`` and ``x``.

    Only the samples of one signal are held, however many signals there are.
    """
    held: list[pa.RecordBatch] = []

    def whole() -> pa.RecordBatch:
        samples = pa.Table.from_batches(held).combine_chunks()
        n, each = samples.num_rows, len(channels)
        values = pa.concat_arrays([samples[c].combine_chunks().cast(pa.float64()) for c in channels])
        signals = pa.ListArray.from_arrays(pa.array(np.arange(each + 1) * n, pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [*[pa.repeat(samples[k][0], each) for k in keys], pa.array([n] * each, pa.int32()), pa.array(channels), signals],
            names=[*keys, "n", "channel", "x"])

    for batch in batches:
        if not batch.num_rows:
            continue
        changes = [pc.not_equal(batch[k][1:], batch[k][:-1]).to_numpy(zero_copy_only=False) for k in keys]
        cuts = [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            if held and any(held[-1][k][0] != part[k][0] for k in keys):
                yield whole()
                held.clear()
            held.append(part)
    if held:
        yield whole()


def packet_features_from_channels(*channels: pd.Series) -> pd.Series:
    """65 spec features per packet, each packet at its own length."""
    names = [c for c, _ in spec_entries()]
    spectra = {c: list(normalised_half_spectra(values)) for c, values in zip(dict.fromkeys(names), channels)}
    out = []
    for row, first in enumerate(channels[0]):
        if first is None:
            out.append(None)
            continue
        found = [(spectra[c][row], k) for c, k in zip(names, spec_bins(len(first), shifted_axis=True))]
        out.append([None if s is None else float(s[k]) for s, k in found])
    return pd.Series(out, dtype=object)


@pandas_udf(ArrayType(DoubleType()))
def packet_features_udf(ax: pd.Series, ay: pd.Series, az: pd.Series,
                        gx: pd.Series, gy: pd.Series, gz: pd.Series) -> pd.Series:
    return packet_features_from_channels(ax, ay, az, gx, gy, gz)
