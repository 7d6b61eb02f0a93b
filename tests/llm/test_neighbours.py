import math

import numpy as np

from skyledger.llm import neighbours, queries, vector_scan
from tests.llm.corpora import read_sample_rows


def make_vectors_df(spark, rows):
    rows = [(*row, "extra") for row in rows]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, list string"
    )


def brute_force_neighbours(
    rows, query_stride: int, k: int
) -> dict[tuple[int, int], float]:
    ids, matrix = np.array([row[0] for row in rows]), np.array(
        [row[1] for row in rows], float
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return {
        (ids[query], ids[row]): scores[row]
        for query in np.flatnonzero(ids % query_stride == 0)
        for scores in [matrix @ matrix[query]]
        for row in [row for row in np.argsort(-scores) if row != query][:k]
    }


def recall(results, ground_truth) -> float:
    hits = [row for row in results if (row.query_id, row.vec_id) in ground_truth]
    assert all(
        abs(row.score - ground_truth[row.query_id, row.vec_id]) < 1e-12 for row in hits
    )
    assert len(results) == len(ground_truth)
    return len(hits) / len(ground_truth)


def test_first_block_prunes_distant_vectors_and_keeps_near_ones():
    generator = np.random.default_rng(1)
    query = generator.normal(size=(1, 128))
    rows = np.vstack(
        [
            query + 0.2 * generator.normal(size=(50, 128)),
            generator.normal(size=(950, 128)),
        ]
    )
    query_vectors, candidates = (
        vector_scan.Vectors(
            np.arange(len(v)), v, vector_scan.column_blocks(vector_scan.l2_normalize(v))
        )
        for v in (query, rows)
    )
    for query_block, candidate_block in zip(
        query_vectors.blocks[1:], candidates.blocks[1:]
    ):
        candidate_block[:] = query_block
    _, unpruned_indices = vector_scan.prune_candidates(
        query_vectors, np.array([0.08]), candidates, slice(0, 1000)
    )
    assert unpruned_indices.tolist() == list(range(50))


def test_recall_holds_beyond_calibration_queries_and_across_tiles(spark):
    generator = np.random.default_rng(2)
    centroids = generator.normal(size=(20, 40))
    points = centroids[generator.integers(20, size=2000)] + 0.7 * generator.normal(
        size=(2000, 40)
    )
    rows = list(enumerate(points.tolist()))
    index = neighbours.build_index(make_vectors_df(spark, rows), 200)
    queries_df = make_vectors_df(spark, rows[::4])
    assert index.rows.count() == len(rows)
    assert (
        neighbours.estimate_nprobe(index, queries_df, 5)
        < len(index.quantizer.centres) / 2
    )
    result_df = neighbours.search(index, queries_df, 5, tile_rows=160)
    assert recall(result_df.collect(), brute_force_neighbours(rows, 4, 5)) >= 0.9
    assert neighbours.measure_recall(index, queries_df, result_df, 5) >= 0.9


def test_search_handles_edge_case_vectors_ties_and_too_few_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [4e300, 0.0]),
        (3, [2e-300, 0.0]),
        (3, [2e-300, 0.0]),
        (-1, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id % 2 = 0"), 5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 3, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, -1, -1.0),
    ]


def test_search_probes_more_inverted_lists_until_enough_candidates(spark):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(160, 8)).tolist())
    )
    index = neighbours.build_index(vectors_df)
    assert index.list_sizes().max() < 40
    result_df = neighbours.search(index, vectors_df.where("vec_id < 3"), 40, probes=1)
    assert dict(result_df.groupBy("query_id").count().collect()) == {
        0: 40,
        1: 40,
        2: 40,
    }


def test_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    assert (
        neighbours.search(neighbours.build_index(empty_df), empty_df, 5).collect() == []
    )


def test_query_recall_on_sample_data(spark, sample_dir):
    ground_truth = brute_force_neighbours(
        read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"), 50, 5
    )
    assert (
        recall(queries.nearest_neighbours(spark, sample_dir).collect(), ground_truth)
        >= 0.9
    )
