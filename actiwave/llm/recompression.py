"""Locally consistent phrases of word sequences: equal substrings get equal phrases inside.

A sequence of word hashes is compressed in rounds.  A round first names short
runs of one symbol, then pairs of a "left" symbol followed by a "right" one.
A name is a hash of what it stands for, so every task on every machine gives a
pair or run the same name without asking for it, and two equal substrings
differ only near their ends, where a symbol may merge with one outside.
"""

from __future__ import annotations

import numpy as np
import xxhash

ROUNDS = 2
#: Words that the parse of a substring may depend on outside it, and so loses, at either end.
MARGIN = sum(2 * 2 ** (level + 1) for level in range(ROUNDS))
#: Words in the longest phrase after the last round.
LONGEST = 2 ** (ROUNDS + 1)

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)
_BASES = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _C
    x = (x ^ (x >> np.uint64(29))) * _A
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def phrase_starts(words: np.ndarray) -> np.ndarray:
    """Word positions at which the phrases of the last round start."""
    names, starts = words, np.arange(len(words))
    for level in range(ROUNDS):
        longest = 2 ** (level + 1)
        names, starts = _name_runs(names, starts, len(words), longest)
        names, starts = _name_pairs(names, starts, level)
    return starts


def _name_runs(names: np.ndarray, starts: np.ndarray, end: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs that span at most ``longest`` words become one symbol; longer ones stay, so no end of a substring loses more."""
    heads = np.flatnonzero(np.r_[True, names[1:] != names[:-1]][: len(names)])
    counts = np.diff(np.r_[heads, len(names)])
    spans = np.diff(np.r_[starts[heads], end])
    merged = (counts > 1) & (spans <= longest)
    if not merged.any():
        return names, starts
    keep = np.ones(len(names), dtype=bool)
    inside = np.repeat(merged, counts)
    keep[inside] = False
    keep[heads] = True
    names = names.copy()
    names[heads[merged]] = _mix(names[heads[merged]] + _B * counts[merged].astype(np.uint64))
    return names[keep], starts[keep]


def _name_pairs(names: np.ndarray, starts: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    left = (_mix(names + np.uint64(level + 1)) & np.uint64(1)) == 0
    first = np.flatnonzero(left[:-1] & ~left[1:])
    keep = np.ones(len(names), dtype=bool)
    keep[first + 1] = False
    paired = names.copy()
    paired[first] = _mix(names[first] * _A + _mix(names[first + 1]) + np.uint64(level))
    return paired[keep], starts[keep]


class Spans:
    """Hashes of any stretch of a word sequence, by two polynomials over prefix sums."""

    _powers: list[tuple[np.ndarray, np.ndarray]] = []

    def __init__(self, words: np.ndarray):
        n = len(words) + 1
        if not Spans._powers or len(Spans._powers[0][0]) < n:
            size = max(1 << 12, 2 * n)
            Spans._powers = [tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b)])
                                   for b in (base, np.uint64(pow(int(base), -1, 1 << 64)))) for base in _BASES]
        self.sums = [np.r_[np.uint64(0), np.add.accumulate(words * up[: n - 1])] for up, _ in Spans._powers]

    def hashes(self, starts: np.ndarray, length: int, which: int = 0) -> np.ndarray:
        sums, down = self.sums[which], Spans._powers[which][1]
        return _mix((sums[starts + length] - sums[starts]) * down[starts])


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, Spans | None]:
    """For each window, the name of one place inside it that every equal window has too.

    Returns the place's name for each window start, the distinct names, and
    the sequence's ``Spans``.  The place is a phrase start at least ``MARGIN``
    words inside the window; its name is the hash of the ``MARGIN`` words on
    either side, and of several such places the smallest name is taken.  All
    of this depends on nothing outside the window.
    """
    if window - 2 * MARGIN < LONGEST:
        raise ValueError(f"windows need at least {2 * MARGIN + LONGEST} words")
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), None
    spans = Spans(words)
    starts = phrase_starts(words)
    starts = starts[(starts >= MARGIN) & (starts <= len(words) - MARGIN)]
    names = np.full(len(words) - 2 * MARGIN + 1, np.iinfo(np.uint64).max)
    names[starts - MARGIN] = spans.hashes(starts - MARGIN, 2 * MARGIN)
    chosen = np.lib.stride_tricks.sliding_window_view(names, window - 2 * MARGIN + 1).min(axis=1)
    return chosen, np.unique(chosen), spans
