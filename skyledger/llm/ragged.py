"""Ragged array utilities for vectorised text processing without per-word Python loops.

Variable-length sequences are stored as one flat array plus an array of offsets, ``bounds``, which
has one more entry than there are sequences: sequence ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes of memory per byte of text.
BATCH_BYTES = 2 * 2**20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds (cumulative offsets starting at 0)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the sequence index of each position in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[has_gap[:-1]], stops[has_gap[1:]]


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by sorted, non-overlapping half-open intervals."""
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items, each exceeding ``target_size`` by at most its last item."""
    for start, stop in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, stop)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct ``key``. The input must be sorted by that column."""
    keyed_chunks = (
        (keys[start], batch[start:stop])
        for batch in batches
        for keys in [batch[key].to_numpy()]
        for start, stop in pairwise(run_bounds(keys).tolist())
    )
    for _, group in groupby(keyed_chunks, itemgetter(0)):
        first, *rest = (chunk for _, chunk in group)
        yield pa.concat_batches([first, *rest]) if rest else first


def flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a non-null string or binary array."""
    values = _combine_chunks(values.cast(pa.large_binary()))
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flat_numbers(
    values: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``as_binary`` into a flat array of ``dtype`` and its bounds."""
    data, bounds = flat_bytes(values)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def as_matrix(values: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack the output of ``rows_as_binary`` into a matrix. Requires at least one row."""
    return flat_bytes(values)[0].view(dtype).reshape(len(values), -1)


def flat_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and bounds of a non-null numeric list array."""
    values = _combine_chunks(values)
    return values.flatten().to_numpy(), lengths_to_bounds(
        values.value_lengths().to_numpy()
    )


def as_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each sequence into one Arrow binary value."""
    offsets = pa.array(bounds * flat.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one Arrow binary value."""
    return as_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_lists(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), flat)


def excerpts(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return ``data[start:stop]`` for each interval as an Arrow binary array."""
    return as_binary(
        data[concat_ranges(starts, stops - starts)], lengths_to_bounds(stops - starts)
    )


def numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the indices and the dictionary."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values``, and their indices in it."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
