"""Blockwise suffix array construction, using a difference cover to break ties on long prefixes.

See Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). Suffixes that start
at cover positions are ranked up front. For any two positions, some shift smaller than the period
moves both onto cover positions. Two suffixes that share a period-length prefix can therefore be
ordered with one rank comparison, however long their common prefix is. The full suffix array is
never held in memory.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm import ragged

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD, COVER = 32, (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 2**15


def _build_cover_lookup() -> np.ndarray:
    """Map remainders ``(i, j)`` to the cover index of ``i`` after shifting both onto the cover."""
    in_cover = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    cover_windows = sliding_window_view(in_cover, PERIOD)[:PERIOD]
    shifts = (cover_windows[:, None] & cover_windows[None, :]).argmax(axis=2)
    return (np.cumsum(in_cover) - 1)[np.c_[:PERIOD] + shifts]


_COVER_LOOKUP = _build_cover_lookup()


def suffix_ranks(symbols: np.ndarray, stride: int = 1) -> np.ndarray:
    """Rank the sequences ``symbols[i::stride]`` by prefix doubling. They must all be distinct."""
    size = len(symbols)
    ranks = np.full(size + 1, -1, np.int32)
    tied = slots = np.arange(size, dtype=np.int32)
    keys = symbols
    while len(tied):
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        bounds = ragged.run_bounds(keys[order])
        counts = np.diff(bounds)
        ranks[tied] = np.repeat(slots[bounds[:-1]], counts)
        still_tied = np.repeat(counts > 1, counts)
        tied, slots = tied[still_tied], slots[still_tied]
        keys = (
            ranks[tied] * np.int64(size + 1)
            + ranks[np.minimum(tied + np.int64(stride), size)]
        )
        stride *= 2
    return ranks[:size]


class BlockwiseSuffixArray:
    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._random = np.random.default_rng(0)
        # Zero padding preserves suffix order as long as the shorter suffix sorts first on a tie.
        num_periods = len(data) // PERIOD + 2
        padded = np.pad(data, (0, (num_periods + 1) * PERIOD - len(data)))
        self._heads = sliding_window_view(padded, PERIOD).view(f"S{PERIOD}")[:, 0]
        self._cover_ranks = suffix_ranks(
            self._cover_names(num_periods), stride=len(COVER)
        )

    def buckets(
        self, bucket_size: int = BUCKET_SUFFIXES, wanted: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array in consecutive buckets of about ``bucket_size`` positions.

        If the ``wanted`` mask is given, include only the suffixes that start at those positions.
        """
        wanted = np.ones(self._size, bool) if wanted is None else wanted
        oversampling = 16
        sample_size = min(self._size, self._size // bucket_size * oversampling)
        sample = self._random.choice(self._size, sample_size, replace=False)
        splitters = self._sorted(sample[wanted[sample]])[
            oversampling // 2 :: oversampling
        ]
        num_buckets = len(splitters) + 1
        bucket_ids = np.full(self._size, num_buckets, np.min_scalar_type(num_buckets))
        for start in range(0, self._size, bucket_size):
            positions = start + np.flatnonzero(wanted[start : start + bucket_size])
            bucket_ids[positions] = self._splitters_before(positions, splitters)
        for bucket_id in range(num_buckets):
            yield self._sorted(np.flatnonzero(bucket_ids == bucket_id))

    def _cover_names(self, num_periods: int) -> np.ndarray:
        """Rank cover positions by period-length prefix, with unique ranks for the last period."""
        order, bounds = _sort_prefixes(
            self._heads[(PERIOD * np.c_[: num_periods - 1] + COVER).ravel()]
        )
        prefix_ranks = np.arange(num_periods * len(COVER), dtype=np.int32)[::-1]
        prefix_ranks[order] = len(COVER) + ragged.segment_ids(bounds)
        return prefix_ranks

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share a period-length prefix, returning -1, 0 or 1."""
        periods = left // PERIOD, right // PERIOD
        lookup_indices = (
            (left - periods[0] * PERIOD) * PERIOD + right - periods[1] * PERIOD
        )
        ranks = [
            self._cover_ranks.take(period * len(COVER) + lookup.take(lookup_indices))
            for period, lookup in zip(periods, (_COVER_LOOKUP, _COVER_LOOKUP.T))
        ]
        return np.sign(ranks[0] - ranks[1])

    def _splitters_before(
        self, positions: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        prefixes = self._heads[positions]
        boundaries = self._heads[splitters]
        keys = _prefix_keys(prefixes)
        boundary_keys = np.append(_prefix_keys(boundaries), ~np.uint64(0))
        low = np.searchsorted(boundary_keys, keys)
        high, tied = low.copy(), np.flatnonzero(boundary_keys.take(low) == keys)
        low[tied], high[tied] = (
            np.searchsorted(boundaries, prefixes[tied], s) for s in ("left", "right")
        )
        while len(tied := tied[low[tied] < high[tied]]):
            mid = (low[tied] + high[tied]) // 2
            is_greater = self._compare_tied(positions[tied], splitters[mid]) > 0
            low[tied[is_greater]], high[tied[~is_greater]] = (
                mid[is_greater] + 1,
                mid[~is_greater],
            )
        return low

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort by period-length prefix, then quicksort all tied runs at once by cover rank."""
        order, bounds = _sort_prefixes(self._heads[positions])
        positions = positions.take(order)
        counts = np.diff(bounds)
        tied = np.arange(len(positions))
        while len(tied := tied[np.repeat(counts > 1, counts)]):
            counts = counts[counts > 1]
            suffixes = positions.take(tied)
            bounds = ragged.lengths_to_bounds(counts)
            pivots = np.repeat(
                suffixes[bounds[:-1] + self._random.integers(counts)], counts
            )
            partition_ids = (
                3 * ragged.segment_ids(bounds)
                + 1
                + self._compare_tied(suffixes, pivots)
            )
            # Downcast because NumPy uses radix sort for narrow integer types.
            partition_ids = partition_ids.astype(np.min_scalar_type(3 * len(counts)))
            order = np.argsort(partition_ids, kind="stable")
            positions[tied] = suffixes.take(order)
            counts = np.diff(ragged.run_bounds(partition_ids.take(order)))
        return positions


def _prefix_keys(prefixes: np.ndarray) -> np.ndarray:
    """Return each prefix's first eight bytes as an integer, which sorts the same but much faster."""
    return prefixes.view(">u8")[:: PERIOD // 8].astype(np.uint64)


def _sort_prefixes(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of period-length prefixes and the bounds of each run of equal ones."""
    order = np.argsort(_prefix_keys(prefixes))
    # The stable sort is fast on nearly sorted input.
    order = order.take(np.argsort(prefixes.take(order), kind="stable"))
    return order, ragged.run_bounds(
        *prefixes.take(order).view(np.uint64).reshape(-1, PERIOD // 8).T
    )
