"""Vectorized word tokenization and n-gram hashing."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm import ragged

# By default, words are delimited by ASCII whitespace.
_NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Constants from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

# Values per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**13


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:stops[i]]``, and ``bounds`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = _NOT_SPACE
    ) -> "Words":
        """Tokenize into maximal runs of the bytes allowed by the 256-entry mask ``word_bytes``."""
        data, text_bounds = ragged.flat_bytes(texts)
        in_word = word_bytes[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, stops, np.searchsorted(starts, text_bounds))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        words_and_gaps = ragged.as_binary(self.data, offsets)
        return ragged.numbered(
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        indices, vocabulary = self.numbered()
        return hash_values(vocabulary)[indices]

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract the text of each word range ``[start, stop)``."""
        return ragged.excerpts(self.data, self.starts[starts], self.stops[stops - 1])

    def byte_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to byte ranges, including whitespace up to the text's next word."""
        is_text_end = np.isin(stops, self.bounds)
        next_starts = self.starts[np.where(is_text_end, 0, stops)]
        return self.starts[starts], np.where(
            is_text_end, self.stops[stops - 1], next_starts
        )


@dataclass(frozen=True)
class Bytes:
    """Byte-level counterpart of ``Words`` that treats each byte as a token."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Bytes":
        return cls(*ragged.flat_bytes(texts))

    def hashes(self) -> np.ndarray:
        return mix64(np.arange(256, dtype=np.uint64))[self.data]

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        return ragged.excerpts(self.data, starts, stops)

    def byte_spans(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, stops


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value, deterministic across processes."""
    items = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the final halves may overlap."""
    result = np.empty(max(0, len(values) - width + 1), values.dtype)
    for start in range(0, len(result), _CHUNK_SIZE):
        chunk = values[start : start + _CHUNK_SIZE + width - 1]
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            chunk = combine(chunk[:-step], chunk[step:])
            current_width += step
        result[start : start + _CHUNK_SIZE] = chunk
    return result


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two 64-bit hashes into one order-dependent hash."""
    combined = first * np.uint64(_GOLDEN)
    combined ^= combined >> np.uint64(29)
    combined += second
    return combined


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` consecutive token hashes."""
    return sliding_reduce(hashes, width, chained)
