"""Wavelet matrix: an integer sequence stored as bit planes, supporting access, rank and select.

See Claude et al., "The Wavelet Matrix" (2015). Plane 0 holds the most significant bit of every
value. The values are then stably partitioned by that bit, zeros first, and the next plane holds
their next bit in that order. All queries are vectorized over arrays.
"""

from collections.abc import Iterator

import numpy as np

PLANE_WORD_DTYPE = np.dtype("<u8")

# Planes are encoded and decoded in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**15

_ONE = np.uint64(1)


class WaveletMatrix:
    def __init__(self, planes: np.ndarray, size: int):
        """Wrap stored ``planes`` of ``size // 64 + 1`` words each and build the rank index."""
        self.planes, self.size = planes, size
        popcounts = np.bitwise_count(planes)
        self._ones_before = np.cumsum(popcounts, axis=1, dtype=np.int32) - popcounts
        self._zeros = size - popcounts.sum(axis=1, dtype=np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from fewer than ``2**31`` non-negative integers."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value), copy=False)
        planes = np.zeros(
            (max_value.bit_length(), len(values) // 64 + 1), PLANE_WORD_DTYPE
        )
        for level, plane in enumerate(planes):
            bits = (values & (1 << (len(planes) - 1 - level))).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            plane.view(np.uint8)[: len(packed)] = packed
            partitioned = np.empty_like(values)
            for source, indices, target in _stable_partition_moves(bits):
                partitioned[target] = values[source].take(indices)
            values = partitioned
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the partitions from the last plane to the first."""
        values = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            )
            values[self._zeros[-1 - shift] :] |= 1 << shift
            restored = np.empty_like(values)
            for source, indices, target in _stable_partition_moves(bits.view(bool)):
                restored[source][indices] = values[target]
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
            ).astype(bool)
            values = 2 * values + bits
            positions = self._down(level, bits, positions)
        return values

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before the corresponding position."""
        counts = self.descend(values, positions) - self.descend(
            values, np.zeros_like(positions)
        )
        return np.where(values >> len(self.planes), 0, counts)

    def count(self, values: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value in the full sequence."""
        return self.rank(values, np.full(len(values), self.size))

    def select(self, value: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given 0-based occurrences of ``value``."""
        positions = self.descend(np.array([value]), np.array([0])) + occurrences
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = bool(value >> shift & 1)
            positions = self._select_bit(
                level, bit, positions - bit * self._zeros[level]
            )
        return positions

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions through all planes by each value's bits: rank plus a per-value offset."""
        for level in range(len(self.planes)):
            bits = (values & (1 << (len(self.planes) - 1 - level))).astype(bool)
            positions = self._down(level, bits, positions)
        return positions

    def _down(self, level: int, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        lower_bits = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        lower_bits &= self.planes[level].take(word_idx)
        ones = self._ones_before[level].take(word_idx) + np.bitwise_count(lower_bits)
        return np.where(bits, self._zeros[level] + ones, positions - ones)

    def _select_bit(self, level: int, bit: bool, occurrences: np.ndarray) -> np.ndarray:
        plane = self.planes[level]
        prefix_counts = self._ones_before[level]
        if not bit:
            plane, prefix_counts = ~plane, 64 * np.arange(len(plane)) - prefix_counts
        word_idx = np.searchsorted(prefix_counts, occurrences, "right") - 1
        bits = plane[word_idx]
        rank_in_word = occurrences - prefix_counts[word_idx]
        offset = np.zeros(len(word_idx), np.uint64)
        for step in np.array([32, 16, 8, 4, 2, 1], np.uint64):
            offset += step * (
                np.bitwise_count(bits & (_ONE << offset + step) - _ONE) <= rank_in_word
            )
        return 64 * word_idx + offset.astype(np.int64)


def _stable_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (source chunk, indices within it, target slice) for a stable partition by ``bits``."""
    offset = 0
    for mask in (~bits, bits):
        for start in range(0, len(bits), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            indices = mask[chunk].nonzero()[0]
            yield chunk, indices, slice(offset, offset + len(indices))
            offset += len(indices)
