"""Word shingles, MinHash signatures, and the LSH bands and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one parity bit per MinHash sample. Samples
common to two documents cancel out in the XOR of their sketches, so its popcount reflects only the
samples that differ. The estimate is most accurate at high similarity.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm import ragged
from skyledger.llm.words import Words, hash_ngrams, mix64, hash_values

# Sized so that a chunk of shingles stays in the CPU cache across all permutations.
_SHINGLES_PER_CHUNK = 2**15


class Shingles:
    """The word n-grams of length ``width`` in each text, after ASCII lowercasing.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words.of(pc.ascii_lower(texts))
        word_ids, self._vocabulary = words.numbered()
        word_counts = np.diff(words.bounds)
        # Pad short texts with word id 0, which is reserved for padding.
        padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        self._words = np.insert(word_ids + 1, np.repeat(words.bounds[1:], padding), 0)
        shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
        self._starts = ragged.concat_ranges(
            ragged.lengths_to_bounds(word_counts + padding)[:-1], shingle_counts
        )
        self._width = width
        self.bounds = ragged.lengths_to_bounds(shingle_counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle, including duplicates."""
        word_hashes = np.insert(hash_values(self._vocabulary), 0, 1)
        return hash_ngrams(word_hashes[self._words], self._width)[self._starts]

    def set_sizes(self) -> np.ndarray:
        """Return the exact number of distinct shingles in each text."""
        keys = np.sort(_row_keys([ragged.segment_ids(self.bounds), *self._columns()]))
        return np.diff(np.searchsorted(ragged.run_bounds(keys), self.bounds))

    def shared_bitsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and a bitset of those shared with other texts."""
        num_texts = len(self.bounds) - 1
        _, shingle_ids = np.unique(_row_keys(self._columns()), return_inverse=True)
        pairs = np.sort(shingle_ids * num_texts + ragged.segment_ids(self.bounds))
        shingle_ids, text_ids = np.divmod(
            pairs[ragged.run_bounds(pairs)[:-1]], num_texts
        )
        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
        bitsets = np.zeros((num_texts, is_shared.sum() // 64 + 1), np.uint64)
        flat_idx = text_ids[shared_mask] * bitsets.shape[1] + (bit_idx >> 6)
        np.add.at(
            bitsets.ravel(), flat_idx, np.uint64(1) << (bit_idx & 63).astype(np.uint64)
        )
        return np.bincount(text_ids, minlength=num_texts), bitsets

    def _columns(self) -> list[np.ndarray]:
        return [
            self._words[offset:].take(self._starts) for offset in range(self._width)
        ]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings, based on a Jaccard ``threshold`` over word shingle sets.

    LSH banding and the sketch filter are each tuned for a false negative rate of at most
    ``miss_chance`` for pairs exactly at the threshold, and far lower for pairs above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    sketch_bits: int = 1024
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "shingles need words, a threshold up to 1, and sketches whole words"
            )
        if (1 - self.threshold) ** self.samples > self.miss_chance:
            raise ValueError("there are too few samples for so low a threshold")

    @cached_property
    def band_samples(self) -> int:
        """The maximum number of samples per LSH band that satisfies ``miss_chance``."""
        return max(
            band_size
            for band_size in range(1, self.samples + 1)
            if (1 - self.threshold**band_size) ** (self.samples // band_size)
            <= self.miss_chance
        )

    @cached_property
    def most_odd_bits(self) -> int:
        """The maximum allowed XOR popcount, derived from its exact distribution at the threshold."""
        pmf = np.zeros(self.sketch_bits + 1)
        pmf[0] = 1
        odd_fraction = np.linspace(0, 1, self.sketch_bits + 1)

        def apply_bit_flip(prior: np.ndarray) -> np.ndarray:
            return np.roll(prior * (1 - odd_fraction), 1) + np.roll(
                prior * odd_fraction, -1
            )

        for _ in range(self.samples):
            pmf = self.threshold * pmf + (1 - self.threshold) * apply_bit_flip(
                apply_bit_flip(pmf)
            )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_chance))

    def minhash(self, shingles: Shingles) -> np.ndarray:
        """Return a signature per text. Each sample is a 64-bit hash of a permutation and its minimum."""
        permutations = np.arange(self.samples, dtype=np.uint64)
        multipliers = mix64(permutations).astype(np.uint32) | 1
        hashes = (shingles.hashes() >> np.uint64(32)).astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(shingles.bounds))
        bounds = np.append(shingles.bounds[non_empty], len(hashes))
        min_hashes = np.zeros((self.samples, len(shingles.bounds) - 1), np.uint32)
        for chunk in ragged.chunk_slices(np.diff(bounds), _SHINGLES_PER_CHUNK):
            chunk_hashes = hashes[bounds[chunk.start] : bounds[chunk.stop]]
            starts = bounds[chunk] - bounds[chunk.start]
            permuted = np.empty_like(chunk_hashes)
            for row, multiplier in zip(min_hashes, multipliers):
                np.multiply(chunk_hashes, multiplier, out=permuted)
                row[non_empty[chunk]] = np.minimum.reduceat(permuted, starts)
        return mix64(np.ascontiguousarray(min_hashes.T) | permutations << np.uint64(32))

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per text."""
        num_bands = self.samples // self.band_samples
        banded = signatures[:, : num_bands * self.band_samples].reshape(
            len(signatures), num_bands, -1
        )
        return banded.sum(axis=2).view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return each text's odd sketch as a row of 64-bit words."""
        sketches = np.zeros((len(signatures), self.sketch_bits // 64), np.uint64)
        text_ids = np.arange(len(signatures))
        for bit_idx in (signatures % np.uint64(self.sketch_bits)).T:
            sketches[text_ids, bit_idx >> np.uint64(6)] ^= np.uint64(1) << (
                bit_idx & np.uint64(63)
            )
        return sketches

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between ``sketch`` and each of ``other_sketches``."""
        return self._estimate(np.bitwise_count(other_sketches ^ sketch).sum(axis=1))

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be a near-duplicate candidate."""
        return float(self._estimate(np.array(self.most_odd_bits + 0.5)))

    def holds(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def _estimate(self, popcount: np.ndarray) -> np.ndarray:
        parity_bias = np.maximum(1 - 2 * popcount / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )


def _row_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode non-negative columns as one integer key per row, preserving equality and sort order."""
    keys, key_range = np.int64(0), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range * radix >= 2**63:
            distinct_keys, keys = np.unique(keys, return_inverse=True)
            key_range = len(distinct_keys)
        keys = keys * radix + column
        key_range = key_range * radix
    return keys
