"""Approximate nearest neighbours by cosine, from inverted lists that are scanned adaptively.

Every vector is rotated, filed under its nearest centre, and stored in column blocks. A query first
scans the list of its own centre. The k-th best score from there then lets it abandon most rows of
its other lists after a block or two. Rows and queries meet in tiles of bounded size, so neither a
crowded list nor a popular one lands in one task.

Vectors are rows with a ``vec_id`` and an ``embedding``. One that is null, all zero, has a null or
non-finite component, or is not of the table's most common length takes no part.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import ragged, vector_scan
from skyledger.llm.frames import stage
from skyledger.llm.vector_scan import Hits, Vectors
from skyledger.operators.sampling import hash_sample

SAMPLE_ROWS = 50_000
RECALL_SAMPLE_QUERIES = 256
TARGET_RECALL = 0.98

TILE_ROWS = 2**14

_KMEANS_ITERATIONS = 10
_ROWS_PER_CENTROID = 16
_ROWS_PER_MATMUL = 1024

_HITS_SCHEMA = "query_id long, vec_id long, score double, list int"


@dataclass(frozen=True)
class Quantizer:
    """A random rotation, and the unit centres of the lists in the rotated space."""

    rotation: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantizer":
        """Spherical k-means, started from the first distinct rows of a shuffled sample."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(sample.shape[1],) * 2)
        )
        points = cls(rotation, sample[:0]).rotate(sample)
        centres = points[
            np.sort(np.unique(points, axis=0, return_index=True)[1])[:lists]
        ]
        for _ in range(_KMEANS_ITERATIONS):
            # A trace of the old centre keeps one that has lost all its rows in place.
            sums = centres * np.float32(1e-3)
            np.add.at(
                sums, cls(rotation, centres).nearest_lists(points, 1)[:, 0], points
            )
            centres = vector_scan.l2_normalize(sums).astype(np.float32)
        return cls(rotation, centres)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (vector_scan.l2_normalize(vectors) @ self.rotation).astype(np.float32)

    def nearest_lists(self, rotated: np.ndarray, count: int) -> np.ndarray:
        """For each vector, a row of its nearest ``count`` lists, the nearest first."""
        nearest = np.empty((len(rotated), min(count, len(self.centres))), np.int32)
        for start in range(0, len(rotated), _ROWS_PER_MATMUL):
            rows = slice(start, start + _ROWS_PER_MATMUL)
            cosines = rotated[rows] @ self.centres.T
            ranked = (
                np.argsort(-cosines, axis=1)
                if count > 1
                else cosines.argmax(1, keepdims=True)
            )
            nearest[rows] = ranked[:, :count]
        return nearest


@dataclass(frozen=True)
class VectorIndex:
    """``rows`` has each ``vec_id``, its ``embedding``, its ``list`` and a column per block."""

    rows: DataFrame
    quantizer: Quantizer

    @property
    def dimensions(self) -> int:
        return len(self.quantizer.rotation)

    def list_sizes(self) -> np.ndarray:
        """The number of rows under each centre."""
        counted = self.rows.groupBy("list").count().toArrow()
        sizes = np.zeros(len(self.quantizer.centres), np.int64)
        sizes[counted["list"].to_numpy()] = counted["count"].to_numpy()
        return sizes


def build_index(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> VectorIndex:
    """Index every usable row, and a repeated one once.

    The centres are fitted on at most ``sample_rows`` rows, picked by a hash of their ids. There are
    twice as many lists as the root of the number of rows, if the sample allows that many.
    """
    lengths = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, count = lengths.orderBy(F.desc("count"), "length").first() or (1, 0)
    usable = _filter_valid_vectors(vectors, dimensions)
    sample = np.ones((1, 1))
    if count:
        drawn = hash_sample(
            usable, ["vec_id"], max(1, count // sample_rows), sample_rows
        )
        sample = _embedding_matrix(drawn.toArrow())
    lists = max(1, min(2 * math.isqrt(count), len(sample) // _ROWS_PER_CENTROID))
    quantizer = Quantizer.fit(sample, lists)

    def file_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = quantizer.rotate(_embedding_matrix(batch))
            batch = batch.append_column(
                "list", quantizer.nearest_lists(rotated, 1)[:, 0]
            )
            for name, block in zip(names, vector_scan.column_blocks(rotated)):
                batch = batch.append_column(name, ragged.rows_as_binary(block))
            yield batch

    names = [
        f"block_{start}" for start in range(0, dimensions, vector_scan.BLOCK_DIMENSIONS)
    ]
    columns = {"list": F.lit(0)} | dict.fromkeys(names, F.lit(b""))
    filed = usable.distinct().mapInArrow(
        file_partition, usable.withColumns(columns).schema
    )
    return VectorIndex(stage(filed, "vector_index"), quantizer)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """The ``k`` nearest rows found for each distinct query, other than the one with its own id.

    The columns are ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine of the
    original vectors. Ties go to the smaller ``vec_id``. A query scans ``probes`` lists, by default
    as many as ``probes_for_recall`` finds necessary, and more until it has seen ``k`` other rows.
    """
    probes, quantizer = probes or estimate_nprobe(index, queries, k), index.quantizer
    sizes = index.list_sizes()
    most_probes = max(probes, int((np.cumsum(np.sort(sizes)) <= k).sum()) + 1)

    @F.arrow_udf("array<int>")
    def nearest_lists(embeddings: pa.Array) -> pa.Array:
        rotated = quantizer.rotate(_embedding_matrix({"embedding": embeddings}))
        lists = quantizer.nearest_lists(rotated, most_probes)
        seen_before = np.cumsum(sizes[lists], axis=1) - sizes[lists]
        probed = (np.arange(lists.shape[1]) < probes) | (seen_before <= k)
        return ragged.as_lists(
            lists[probed], ragged.lengths_to_bounds(probed.sum(axis=1))
        )

    asking = _filter_valid_vectors(queries, index.dimensions).distinct()
    routed = stage(asking.withColumn("lists", nearest_lists("embedding")), "routes")
    own_list = routed.withColumns({"list": F.col("lists")[0], "floor": F.lit(-1.0)})
    first = stage(_top_k(_scan_lists(index, own_list, k, tile_rows), k), "first_hits")

    floors = first.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    further = F.explode(F.slice("lists", 2, most_probes))
    other_lists = routed.join(floors, "vec_id", "left").withColumns(
        {"list": further, "floor": F.coalesce("score", F.lit(-1.0))}
    )
    found = first.drop("rank").unionByName(
        _scan_lists(index, other_lists, k, tile_rows)
    )
    return _top_k(found, k).select("query_id", "rank", "vec_id", "score")


def estimate_nprobe(
    index: VectorIndex, queries: DataFrame, k: int, recall: float = TARGET_RECALL
) -> int:
    """How many lists hold that share of the true neighbours, for ``MEASURED_QUERIES`` queries."""
    measured = _sample_queries(index, queries)
    truth = _find_exact_neighbours(index, measured, k).toArrow()
    if not truth.num_rows:
        return 1
    quantizer = index.quantizer
    order = quantizer.nearest_lists(
        quantizer.rotate(_embedding_matrix(measured)), len(quantizer.centres)
    )
    query = np.searchsorted(measured["vec_id"].to_numpy(), truth["query_id"].to_numpy())
    needed = np.argsort(order, axis=1)[query, truth["list"].to_numpy()] + 1
    return int(np.quantile(needed, recall, method="higher"))


def measure_recall(
    index: VectorIndex, queries: DataFrame, found: DataFrame, k: int
) -> float:
    """The share of the true neighbours in ``found``, for ``MEASURED_QUERIES`` of the queries."""
    truth = _find_exact_neighbours(index, _sample_queries(index, queries), k)
    hits = found.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    compared = truth.join(hits, ["query_id", "vec_id"], "left").fillna({"hit": 0.0})
    return compared.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    # NaN is the greatest of all numbers here.
    extent = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    complete = F.size(F.array_compact("embedding")) == F.size("embedding")
    rows = rows.where(
        F.col("vec_id").isNotNull() & (extent > 0) & (extent < math.inf) & complete
    )
    return rows.where(F.size("embedding") == dimensions) if dimensions else rows


def _embedding_matrix(rows) -> np.ndarray:
    return ragged.flat_lists(rows["embedding"])[0].reshape(len(rows["embedding"]), -1)


def _sample_queries(index: VectorIndex, queries: DataFrame) -> pa.Table:
    usable = _filter_valid_vectors(queries, index.dimensions)
    return (
        hash_sample(usable, ["vec_id"], 1, RECALL_SAMPLE_QUERIES)
        .toArrow()
        .sort_by("vec_id")
    )


def _find_exact_neighbours(index: VectorIndex, measured: pa.Table, k: int) -> DataFrame:
    """Compare a few queries with every row."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asking = Vectors(
                measured["vec_id"].to_numpy(), _embedding_matrix(measured), []
            )
            listed = Vectors(batch["vec_id"].to_numpy(), _embedding_matrix(batch), [])
            cosines = (
                vector_scan.l2_normalize(asking.original)
                @ vector_scan.l2_normalize(listed.original).T
            )
            least = max(0, len(batch) - k - 1)
            near = cosines >= np.partition(cosines, least, axis=1)[:, [least]] - 1e-12
            pairs = np.nonzero(near & (asking.ids[:, None] != listed.ids))
            hits, _ = vector_scan.top_k(
                vector_scan.score_pairs(asking, listed, *pairs), listed.ids, k
            )
            yield pa.record_batch(_hit_columns(hits, asking, batch))

    rows = index.rows.select("vec_id", "embedding", "list").where(
        F.lit(measured.num_rows > 0)
    )
    return _top_k(rows.mapInArrow(compare_partition, _HITS_SCHEMA), k)


def _scan_lists(
    index: VectorIndex, visits: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Let each query in ``visits`` scan the ``list`` that its row names."""
    quantizer = index.quantizer

    def scan_tile(asking: pa.Table, stored: pa.Table) -> pa.Table:
        if not asking.num_rows or not stored.num_rows:
            return pa.table({})
        original = _embedding_matrix(asking)
        blocks = vector_scan.column_blocks(quantizer.rotate(original))
        queries = Vectors(asking["vec_id"].to_numpy(), original, blocks)
        names = (name for name in stored.column_names if name.startswith("block_"))
        blocks = [ragged.as_matrix(stored[name], np.float32) for name in names]
        listed = Vectors(stored["vec_id"].to_numpy(), _embedding_matrix(stored), blocks)
        hits = vector_scan.scan(queries, asking["floor"].to_numpy(), listed, k)
        return pa.table(_hit_columns(hits, queries, stored))

    def parts(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / size).alias(name))

    # There is a row per list here, and the sample bounds the number of lists.
    layout = parts(index.rows, tile_rows, "row_parts").join(
        parts(visits, max(1, tile_rows // 16), "query_parts"), "list"
    )

    def tiled(rows: DataFrame, own: str, other: str):
        dealt = rows.join(F.broadcast(layout), "list").withColumns(
            {
                f"{own}_part": F.pmod(F.xxhash64("vec_id"), f"{own}_parts"),
                f"{other}_part": F.explode(
                    F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)
                ),
            }
        )
        return dealt.toDF(*dealt.columns).groupBy("list", "row_part", "query_part")

    asking = tiled(
        visits.select("vec_id", "embedding", "list", "floor"), "query", "row"
    )
    return asking.cogroup(tiled(index.rows, "row", "query")).applyInArrow(
        scan_tile, _HITS_SCHEMA
    )


def _hit_columns(
    hits: Hits, queries: Vectors, stored: pa.Table | pa.RecordBatch
) -> dict:
    vec_ids, lists = (stored[name].take(hits.row) for name in ("vec_id", "list"))
    return {
        "query_id": queries.ids[hits.query],
        "vec_id": vec_ids,
        "score": hits.score,
        "list": lists,
    }


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(nearest_first)).where(
        F.col("rank") <= k
    )
