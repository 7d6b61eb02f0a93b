"""Top-k scan of a vector list for a batch of queries, with early abandoning.

See Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient
Distance Comparison Operations" (2023). After a random rotation, the first d of D dimensions account
for about d / D of any squared distance. Vectors are stored in blocks of dimensions, and after each
block a hypothesis test prunes candidates that are already too far to enter a query's top k.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 16

# A partial distance may be up to 1 + CONFIDENCE / sqrt(dimensions seen) times its expected value.
CONFIDENCE = 2.1

# Tolerance for single-precision rounding error, so that exact ties are never pruned.
_ROUNDING_TOLERANCE = 1e-5

_MAX_STRIPE_ROWS = 256
_VALUES_PER_STEP = 2**21


class Vectors(NamedTuple):
    """The ``original`` vectors and their rotated unit vectors, split into blocks of dimensions."""

    ids: np.ndarray
    original: np.ndarray
    blocks: Sequence[np.ndarray]


class Hits(NamedTuple):
    """Search results as parallel arrays of query index, candidate row index and score."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two (lossless) so squares can't overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def column_blocks(rotated: np.ndarray) -> list[np.ndarray]:
    starts = range(0, rotated.shape[1], BLOCK_DIMENSIONS)
    return [
        rotated[:, start : start + BLOCK_DIMENSIONS].astype(np.float32)
        for start in starts
    ]


def scan(queries: Vectors, min_scores: np.ndarray, candidates: Vectors, k: int) -> Hits:
    """Return each query's top ``k`` hits, skipping itself and rows clearly below ``min_scores``."""
    min_scores = min_scores.copy()
    best = Hits(np.empty(0, int), np.empty(0, int), np.empty(0))
    start, stripe_rows = 0, 2 * k
    while start < len(candidates.ids):
        query, row = prune_candidates(
            queries, 2 - 2 * min_scores, candidates, slice(start, start + stripe_rows)
        )
        not_self = queries.ids[query] != candidates.ids[row]
        hits = score_pairs(queries, candidates, query[not_self], row[not_self])
        best, ranks = top_k(
            Hits(*map(np.concatenate, zip(best, hits))), candidates.ids, k
        )
        np.maximum.at(
            min_scores, best.query[ranks == k - 1], best.score[ranks == k - 1]
        )
        # Start with small stripes so the thresholds tighten before most rows are scanned.
        start = start + stripe_rows
        stripe_rows = min(4 * stripe_rows, _MAX_STRIPE_ROWS)
    return best


def prune_candidates(
    queries: Vectors, max_sq_dists: np.ndarray, candidates: Vectors, rows: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) index pairs whose squared distance may be within ``max_sq_dists``."""
    dims_seen = np.cumsum([block.shape[1] for block in candidates.blocks])
    fractions = np.minimum(
        1, dims_seen / dims_seen[-1] * (1 + CONFIDENCE / np.sqrt(dims_seen)) ** 2
    )
    limits = fractions[:, None] * max_sq_dists + _ROUNDING_TOLERANCE

    query_block = queries.blocks[0]
    row_block = candidates.blocks[0][rows]
    sq_dists = (
        (query_block**2).sum(axis=1)[:, None]
        + (row_block**2).sum(axis=1)
        - 2 * query_block @ row_block.T
    )
    query, row = np.nonzero(sq_dists <= limits[0][:, None])
    sq_dists = sq_dists[query, row]
    row = row + rows.start
    for query_block, row_block, limit in zip(
        queries.blocks[1:], candidates.blocks[1:], limits[1:]
    ):
        differences = query_block[query] - row_block[row]
        sq_dists += np.einsum("ij,ij->i", differences, differences)
        within_limit = sq_dists <= limit[query]
        query = query[within_limit]
        row = row[within_limit]
        sq_dists = sq_dists[within_limit]
    return query, row


def score_pairs(
    queries: Vectors, candidates: Vectors, query: np.ndarray, row: np.ndarray
) -> Hits:
    """Score each pair by the cosine similarity of its original vectors, in double precision."""
    scores = np.empty(len(query))
    batch_size = _VALUES_PER_STEP // queries.original.shape[1] + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(query), batch_size)
    ):
        a = rescale(queries.original[query[batch]])
        b = rescale(candidates.original[row[batch]])
        scores[batch] = (a * b).sum(axis=1) / (
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        )
    return Hits(query, row, scores)


def top_k(hits: Hits, ids: np.ndarray, k: int) -> tuple[Hits, np.ndarray]:
    """Return each query's top ``k`` hits and their 0-based ranks, breaking ties by smaller id."""
    order = np.lexsort((ids[hits.row], -hits.score, hits.query))
    query = hits.query[order]
    ranks = np.arange(len(query)) - np.searchsorted(query, query)
    return Hits(*(column[order[ranks < k]] for column in hits)), ranks[ranks < k]
