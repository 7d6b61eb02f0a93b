"""An FM-index that computes matching statistics by backward search.

The index stores neither the text nor a suffix array, only the Burrows-Wheeler transform in a
wavelet matrix and a capped longest common prefix (LCP) array of one or two bytes per symbol. The
LCP array lets a match that cannot be extended to the left be shortened from the right, as in
Ohlebusch, Gog and Kügel,
"Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from skyledger.llm import ragged
from skyledger.llm.suffix_array import suffix_ranks
from skyledger.llm.wavelet import WaveletMatrix

# Sequences are split into lanes of this many symbols, and the search is vectorized across lanes.
_LANE = 96


class FMIndex:
    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, longest: int):
        """Index one or more sequences of non-negative symbols for matches up to length ``longest``."""
        text = np.insert(symbols.astype(np.int32) + 1, bounds[1:], 0)
        suffixes = np.empty(len(text), np.int32)
        suffixes[suffix_ranks(text)] = np.arange(len(text))
        self._size, self._longest = len(text), longest
        self._transform = WaveletMatrix.of(text[suffixes - 1])
        first_rows = ragged.lengths_to_bounds(np.bincount(text))[:-1]
        alphabet = np.arange(len(first_rows))
        self._offsets = first_rows - self._transform.descend(
            alphabet, np.zeros_like(alphabet)
        )
        self._shared = _build_min_tree(_build_lcp_array(text, suffixes, longest))

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each position.

        Lengths are capped at the index's ``longest``. A substring of sequence ``i`` matches only if
        it occurs in the index at least ``min_occurrences[i]`` times.
        """
        symbols, statistics = symbols + 1, np.zeros(len(symbols), np.int32)
        lane_bounds = ragged.lengths_to_bounds(-(-np.diff(bounds) // _LANE))
        seq_ids = ragged.segment_ids(lane_bounds)
        start = (
            bounds[seq_ids] + (np.arange(len(seq_ids)) - lane_bounds[seq_ids]) * _LANE
        )
        pos = np.minimum(start + _LANE + self._longest - 1, bounds[seq_ids + 1]) - 1
        intervals = np.tile([[0], [self._size]], len(pos))
        length = np.zeros_like(pos)
        min_counts = min_occurrences[seq_ids]
        lanes = np.arange(len(pos))
        while len(lanes := lanes[pos[lanes] >= start[lanes]]):
            next_intervals = self._prepend(symbols[pos[lanes]], intervals[:, lanes])
            can_extend = next_intervals[1] - next_intervals[0] >= min_counts[lanes]
            must_shorten = ~can_extend & (length[lanes] > 0)

            extended = lanes[can_extend]
            intervals[:, extended] = next_intervals[:, can_extend]
            length[extended] = np.minimum(length[extended] + 1, self._longest)
            np.maximum.at(statistics, pos[extended], length[extended].astype(np.int32))
            pos[lanes[~must_shorten]] -= 1
            if len(shortened := lanes[must_shorten]):
                length[shortened], intervals[:, shortened] = self._shorten(
                    intervals[:, shortened]
                )
        return statistics

    def _prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Apply one backward search step to each half-open suffix array interval."""
        in_alphabet = symbols < len(self._offsets)
        symbols = symbols * in_alphabet
        return (
            self._offsets[symbols] + self._transform.descend(symbols, intervals)
        ) * in_alphabet

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and interval of each match's longest prefix with more occurrences."""
        length = self._shared[0][intervals].max(axis=0)
        limit = np.maximum(length, 1)
        parents = [
            self._next_below(intervals[0], limit, -1),
            self._next_below(intervals[1], limit, 1),
        ]
        return length, np.where(length > 0, parents, [[0], [self._size]])

    def _next_below(
        self, rows: np.ndarray, limit: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the first row with LCP below ``limit``, from each row (inclusive) in ``direction``."""

        def skip_subtrees(level: int) -> bool:
            node = rows >> level
            can_skip = self._shared[level][node] >= limit
            rows[can_skip] = (
                (node + 1) << level if direction > 0 else (node << level) - 1
            )[can_skip]
            return can_skip.any()

        rows, top_level = rows.copy(), 0
        while skip_subtrees(top_level):
            top_level += 1
        for level in reversed(range(top_level)):
            skip_subtrees(level)
        return rows


def _build_lcp_array(
    text: np.ndarray, suffixes: np.ndarray, longest: int
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, capped at ``longest``, with 0 at both ends."""
    padded = np.append(text, -1)
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(longest))
    rows = np.arange(1, len(text))
    previous = suffixes[:-1]
    current = suffixes[1:]
    for length in range(longest):
        is_match = padded[length:].take(previous) == padded[length:].take(current)
        lcp[rows[~is_match]] = length
        rows = rows[is_match]
        previous = previous[is_match]
        current = current[is_match]
    lcp[rows] = longest
    return lcp


def _build_min_tree(values: np.ndarray) -> list[np.ndarray]:
    """Build a segment tree whose level ``n`` holds the minimum of each block of ``2 ** n`` values."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2)))
    return levels
