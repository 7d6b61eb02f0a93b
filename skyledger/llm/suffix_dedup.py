"""Byte-level substring deduplication against earlier documents, using a suffix array per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from skyledger.llm import passages, ragged
from skyledger.llm.passages import ShardingConfig, WindowConfig
from skyledger.llm.suffix_array import BlockwiseSuffixArray
from skyledger.llm.words import Bytes

MATCH_BYTES = 50


def remove_seen_bytes(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of ``match_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Each output row has ``doc_id``, its ``length`` in UTF-8 bytes, the maximal removed ``spans`` as
    half-open byte ranges, and the remaining bytes in ``kept``, which may be cut mid-character.
    Matches are detected on the original input and never cross document boundaries. Repeats within
    a document are preserved, so rows that share a ``doc_id`` do not deduplicate each other.
    """
    window_config = WindowConfig(Bytes, match_bytes, anchor_width=match_bytes * 9 // 16)
    return passages.remove_matches(
        docs, window_config, partial(_find_seen_spans, width=match_bytes), sharding
    )


def _find_seen_spans(shard: pa.Table, width: int) -> np.ndarray:
    data, bounds = ragged.flat_bytes(shard["text"])
    start_mask = passages.window_start_mask(bounds, width)
    substring_ids = _assign_substring_ids(data, start_mask, width)[start_mask]

    # Use 32-bit ranks instead of 64-bit document ids to halve the memory they take.
    window_counts = np.diff(bounds) - width + 1
    doc_ids, first_doc_ranks = np.unique(
        shard["first_doc"].to_numpy(), return_inverse=True
    )
    last_doc_ranks = np.searchsorted(doc_ids, shard["last_doc"].to_numpy()).astype(
        np.int32
    )
    min_ranks = np.full(substring_ids.max() + 1, len(doc_ids), np.int32)
    np.minimum.at(
        min_ranks,
        substring_ids,
        np.repeat(first_doc_ranks.astype(np.int32), window_counts),
    )
    min_ranks = min_ranks[substring_ids]
    seen = min_ranks < np.repeat(last_doc_ranks, window_counts)
    start_mask[start_mask] = seen
    return passages.windows_to_spans(
        np.flatnonzero(start_mask), doc_ids[min_ranks[seen]] + 1, bounds, width
    )


def _assign_substring_ids(
    data: np.ndarray, start_mask: np.ndarray, width: int
) -> np.ndarray:
    """Assign one id per distinct substring at ``start_mask``, grouping them by suffix order."""
    substrings = sliding_window_view(data, width).view(f"V{width}")[:, 0]
    ids = np.zeros(len(data), np.int32)
    prev_position = np.empty(0, np.int64)
    for bucket in BlockwiseSuffixArray(data).buckets(wanted=start_mask):
        positions = np.concatenate([prev_position, bucket])
        ordered = substrings[positions]
        ids[positions[1:]] = ids[positions[:1]] + np.cumsum(ordered[1:] != ordered[:-1])
        prev_position = positions[-1:]
    return ids
