"""Longest common extension (LCE) queries via a difference cover (Burkhardt and Kärkkäinen, 2003), for one chunk in one task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)

_IS_SAMPLED = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
_SAMPLED_AHEAD = sliding_window_view(_IS_SAMPLED, PERIOD)[:PERIOD]
# Smallest offset at which two positions are both sampled, indexed by their remainders modulo the period.
_STEPS_TO_SAMPLES = (_SAMPLED_AHEAD[:, None] & _SAMPLED_AHEAD).argmax(axis=2)


class LongestCommonExtensionIndex:
    """Constant-time lookup of the longest common prefix (LCP) of two suffixes of a non-negative integer sequence.

    Only suffixes whose start position modulo the period is in the cover are sorted, about a fifth of the total. Any
    two positions reach sampled suffixes at a common offset within one period. The LCP of two sampled suffixes is a
    range minimum over the LCPs of adjacent suffixes in sorted order, looked up in a sparse table.
    """

    def __init__(self, symbols: np.ndarray):
        padded = np.concatenate([symbols, -1 - np.arange(2 * PERIOD)], dtype=np.int32)
        self._blocks = sliding_window_view(padded, PERIOD)
        samples = np.flatnonzero(np.resize(_IS_SAMPLED, len(symbols) + PERIOD))
        levels = self._rank_by_doubling(samples)
        self._ranks = levels[-1]
        self._minima = _build_sparse_table(self._between_neighbours(samples, levels))

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions. A position may equal the sequence length."""
        lengths = self._within_a_period(left, right)
        offsets = _STEPS_TO_SAMPLES[left % PERIOD, right % PERIOD]
        unresolved = np.flatnonzero(lengths >= offsets)
        periods, remainders = np.divmod(
            np.stack([left[unresolved], right[unresolved]]) + offsets[unresolved],
            PERIOD,
        )
        low, high = np.sort(
            self._ranks[periods * len(COVER) + np.searchsorted(COVER, remainders)],
            axis=0,
        )
        level = np.frexp(high - low)[1] - 1
        lengths[unresolved] = offsets[unresolved] + np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lengths

    def _within_a_period(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = self._blocks[left] != self._blocks[right]
        return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), PERIOD)

    def _rank_by_doubling(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefix doubling (1, 2, 4, ... periods) until all ranks are unique.

        The position one period after a sample is also sampled. Blocks are compared as bytes because any consistent
        symbol ordering works.
        """
        levels = [
            np.unique(
                self._blocks[samples].view(f"S{4 * PERIOD}").ravel(),
                return_inverse=True,
            )[1]
        ]
        while (ranks := levels[-1]).max() < len(samples) - 1:
            next_ranks = ranks.take(
                np.arange(len(samples)) + (len(COVER) << len(levels) - 1), mode="clip"
            )
            levels.append(
                np.unique(ranks * len(samples) + next_ranks, return_inverse=True)[1]
            )
        return levels

    def _between_neighbours(
        self, samples: np.ndarray, levels: list[np.ndarray]
    ) -> np.ndarray:
        order = np.argsort(levels[-1])
        left, right = order[:-1], order[1:]
        for level in reversed(range(len(levels) - 1)):
            n_skipped = (levels[level][left] == levels[level][right]) * (
                len(COVER) << level
            )
            left, right = left + n_skipped, right + n_skipped
        return (
            samples[left]
            - samples[order[:-1]]
            + self._within_a_period(samples[left], samples[right])
        )


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table where row ``k`` holds the minimum of ``2 ** k`` values starting at each position."""
    minima = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(minima)):
        half = 1 << level - 1
        np.minimum(
            minima[level - 1, :-half],
            minima[level - 1, half:],
            out=minima[level, :-half],
        )
    return minima
