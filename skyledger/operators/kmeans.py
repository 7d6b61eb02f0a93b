"""K-means over the full dataset, with results that do not depend on partitioning.

MLlib initializes from per-partition random draws, so its result can change with the file layout.
Here, k-means++ samples by the hash of each row's key instead. Several initializations are seeded
and refined together, with one aggregation per step, and the lowest-cost one is run to convergence.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_INITS = 8
TRIAL_ITERATIONS = 4

# Clustering has converged when at most this fraction of the rows would be reassigned.
CONVERGENCE_TOLERANCE = 0.01

# Iteration limit. Each iteration lowers the cost, so only rounding errors can prevent convergence.
_PRUNING_HORIZON = 1000


def nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return ``struct<distance, cluster>`` for the nearest centroid by squared Euclidean distance."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        diffs = [
            F.col(feature) - coordinate
            for feature, coordinate in zip(features, centroid)
        ]
        return sum(diff * diff for diff in diffs)

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def fit_centroids(
    points_df: DataFrame, keys: Sequence[str], features: Sequence[str], k: int
) -> list[list[float]]:
    """Fit ``k`` centroids to a non-empty ``points_df``, or one per distinct point if that is fewer."""
    aggregator = _PointAggregator(points_df, keys, features)
    starts = aggregator.filled({init_id: [] for init_id in range(NUM_INITS)}, k)
    for _ in range(TRIAL_ITERATIONS):
        trials = aggregator.clusters(starts, starts)
        means = {
            init_id: [c.mean for c in clusters] for init_id, clusters in trials.items()
        }
        starts = aggregator.filled(means, len(starts[0]))
    # Compare costs in single precision so that summation order does not decide ties.
    best_init = min(
        starts, key=lambda init_id: np.float32(sum(c.cost for c in trials[init_id]))
    )

    centroids = previous = starts[best_init]
    previous_all_nonempty = False
    for _ in range(_PRUNING_HORIZON):
        clusters = aggregator.clusters({best_init: centroids}, {best_init: previous})[
            best_init
        ]
        # These centroids are the means of the previous clusters, so the check applies to those.
        reassigned_fraction = sum(c.moved for c in clusters) / sum(
            c.size for c in clusters
        )
        if previous_all_nonempty and reassigned_fraction <= CONVERGENCE_TOLERANCE:
            return previous
        previous_all_nonempty = len(clusters) == len(centroids)
        previous = centroids
        centroids = aggregator.filled(
            {best_init: [c.mean for c in clusters]}, len(previous)
        )[best_init]
    raise RuntimeError(f"the clusters have not settled after {_PRUNING_HORIZON} passes")


# Centroids keyed by initialization id.
_CentroidsByInit = Mapping[int, list[list[float]]]


class _PointAggregator:
    """Runs the k-means aggregations over all points.

    Each task pre-aggregates a batch of points into a few rows per initialization, which Spark then
    merges. Points are never replicated per initialization, joined or sorted.
    """

    def __init__(
        self, points_df: DataFrame, keys: Sequence[str], features: Sequence[str]
    ):
        self._points = points_df
        self._keys = keys
        self._features = features

    def filled(self, starts: _CentroidsByInit, k: int) -> _CentroidsByInit:
        """Extend each initialization up to ``k`` centroids, weighting points by squared distance."""
        starts = {init_id: list(centroids) for init_id, centroids in starts.items()}
        while incomplete := {
            init_id: centroids
            for init_id, centroids in starts.items()
            if len(centroids) < k
        }:
            draws = [
                self._draw(init_id, len(centroids))
                for init_id, centroids in incomplete.items()
            ]
            candidates_df = self._points.select(*self._features, *draws).mapInArrow(
                partial(_select_seed_candidates, incomplete),
                "start long, draw double, point array<double>",
            )
            seeds = (
                candidates_df.groupBy("start")
                .agg(F.min(F.struct("draw", "point")))
                .collect()
            )
            if not seeds:
                break
            for init_id, (_, point) in seeds:
                starts[init_id].append(point)
        return starts

    def clusters(
        self, starts: _CentroidsByInit, previous: _CentroidsByInit
    ) -> dict[int, list[Row]]:
        """Return each non-empty cluster's ``mean``, ``size``, ``cost`` and ``moved`` row count."""
        partial_totals_df = self._points.select(*self._features).mapInArrow(
            partial(_partial_cluster_totals, starts, previous),
            "start long, cluster long, sums array<double>, size long, cost double, moved long",
        )
        mean_exprs = [
            F.sum(F.col("sums")[i]) / F.sum("size") for i in range(len(self._features))
        ]
        sum_exprs = [F.sum(name).alias(name) for name in ("size", "cost", "moved")]
        by_cluster = partial_totals_df.groupBy("start", "cluster")
        cluster_stats = by_cluster.agg(
            F.array(*mean_exprs).alias("mean"), *sum_exprs
        ).collect()
        return {
            init_id: sorted(row for row in cluster_stats if row.start == init_id)
            for init_id in starts
        }

    def _draw(self, init_id: int, num_centroids: int) -> Column:
        """Return a deterministic Exp(1) draw per row for choosing an initialization's next centroid."""
        row_hash = F.xxhash64(
            *self._keys, F.lit(init_id), F.lit(num_centroids).cast("long")
        )
        uniform = (F.shiftrightunsigned(row_hash, 11) + 1) / 2**53
        return (-F.log(uniform)).alias(f"draw_{init_id}")


def _select_seed_candidates(
    starts: _CentroidsByInit, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a seed candidate per initialization from each batch of feature and draw columns."""
    for batch in batches:
        columns = _as_matrix(batch)
        points, candidates = columns[: -len(starts)], []
        for (init_id, centroids), draws in zip(starts.items(), columns[-len(starts) :]):
            weights = (
                _squared_distances(points, centroids).min(axis=0)
                if centroids
                else np.ones(len(batch))
            )
            eligible_indices = np.flatnonzero(weights > 0)
            if eligible_indices.size:
                # The minimum exponential draw selects a row with probability proportional to its rate.
                weighted_draws = draws[eligible_indices] / weights[eligible_indices]
                min_draw = weighted_draws.min()
                point = min(
                    points[:, eligible_indices[weighted_draws == min_draw]].T.tolist()
                )
                candidates.append({"start": init_id, "draw": min_draw, "point": point})
        if candidates:
            yield pa.RecordBatch.from_pylist(candidates)


def _partial_cluster_totals(
    starts: _CentroidsByInit,
    previous: _CentroidsByInit,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per initialization and cluster for each batch of points."""
    for batch in batches:
        points, totals = _as_matrix(batch), []
        for init_id, centroids in starts.items():
            distances = _squared_distances(points, centroids)
            labels = previous_labels = distances.argmin(axis=0)
            if previous[init_id] != centroids:
                previous_labels = _squared_distances(points, previous[init_id]).argmin(
                    axis=0
                )
            sums = np.transpose(
                [np.bincount(labels, feature) for feature in points]
            ).tolist()
            sizes, costs = np.bincount(labels), np.bincount(
                labels, distances.min(axis=0)
            )
            reassigned_counts = np.bincount(
                labels[labels != previous_labels], minlength=len(sizes)
            )
            totals += [
                {
                    "start": init_id,
                    "cluster": cluster,
                    "sums": sums[cluster],
                    "size": sizes[cluster],
                    "cost": costs[cluster],
                    "moved": reassigned_counts[cluster],
                }
                for cluster in np.flatnonzero(sizes)
            ]
        if totals:
            yield pa.RecordBatch.from_pylist(totals)


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the batch to a float matrix of shape (columns, rows)."""
    return np.array([column.to_numpy() for column in batch.columns], dtype=float)


def _squared_distances(
    points: np.ndarray, centroids: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return squared distances of shape (centroids, points) for input of shape (features, points)."""
    return np.array(
        [
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(points, centroid)
            )
            for centroid in centroids
        ]
    )
