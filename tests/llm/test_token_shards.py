import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard

from skyledger.llm import queries, token_shards
from skyledger.llm.tokens import TOKEN_ID_DTYPE, vocabulary_file
from skyledger.llm.wavelet import WaveletMatrix
from skyledger.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows

ROWS = sorted(
    [*zip(range(-4, 100, 3), EDGE_CASE_TEXTS), (5, EDGE_CASE_TEXTS[3])],
    key=lambda row: row[0],
)


def expected_documents(library_ids, rows):
    start = 0
    for (doc_id, _), ids in zip(
        rows, library_ids(queries.SHARD_TOKENIZER, [text for _, text in rows])
    ):
        yield doc_id, start, np.array([*ids, 2], TOKEN_ID_DTYPE).tobytes()
        start += len(ids) + 1


def write_test_shards(spark, rows, output_dir):
    tokenizer = vocabulary_file(queries.SHARD_TOKENIZER)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return token_shards.write_shards(
            documents(spark, rows), str(output_dir), tokenizer, 2, 10
        )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    return write_test_shards(
        spark, ROWS, tmp_path_factory.mktemp("shards") / "with space"
    )


@pytest.fixture(scope="module")
def stream(library_ids):
    """Return the expected token stream as (position, doc_id, offset, token) tuples."""
    return [
        (start + offset, doc_id, offset, token)
        for doc_id, start, ids in expected_documents(library_ids, ROWS)
        for offset, token in enumerate(np.frombuffer(ids, TOKEN_ID_DTYPE).tolist())
    ]


@pytest.mark.parametrize(
    "size, greatest", [(0, 1), (1, 0), (64, 1), (1000, 255), (70_000, 70_000)]
)
def test_wavelet_matrix_access_rank_and_select_match_numpy(size, greatest):
    values = np.random.default_rng(size).integers(greatest + 1, size=size)
    matrix = WaveletMatrix.of(values)
    assert np.array_equal(matrix.values(), values)
    assert np.array_equal(matrix.access(np.arange(size)), values)
    for value in [*values[:3].tolist(), 0, 4 * greatest + 4]:
        positions = np.flatnonzero(values == value)
        ranks = matrix.rank(np.full(size + 1, value), np.arange(size + 1))
        assert np.array_equal(ranks, np.searchsorted(positions, np.arange(size + 1)))
        assert np.array_equal(
            matrix.select(value, np.arange(len(positions))), positions
        )


def test_round_trip_preserves_document_order_across_shards(manifest, library_ids):
    assert manifest.count() > 3
    actual = token_shards.read_documents(manifest).orderBy("start").collect()
    assert list(map(tuple, actual)) == list(expected_documents(library_ids, ROWS))


def test_counts_and_locates_tokens(manifest, stream):
    tokens = [row[3] for row in stream]
    query_tokens = [2, tokens[-3], 50_255, 10**6]
    counts = dict(token_shards.count_tokens(manifest, query_tokens).collect())
    assert counts == {token: tokens.count(token) for token in query_tokens}
    matches = token_shards.find_token(manifest, 2).collect()
    assert sorted(map(tuple, matches)) == [row[:3] for row in stream if row[3] == 2]


def test_reads_tokens_by_position(spark, manifest, stream):
    positions_df = spark.range(-2, len(stream) + 2).toDF("position")
    assert (
        sorted(map(tuple, token_shards.tokens_at(manifest, positions_df).collect()))
        == stream
    )


def test_rejects_corrupt_shard(manifest, tmp_path):
    content = bytearray(Path(manifest.first().path.removeprefix("file:")).read_bytes())
    content[-1] ^= 1  # Flip a bit to simulate corruption.
    (tmp_path / "damaged").write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        token_shards.Shard.read(str(tmp_path / "damaged"))


def test_empty_input(spark, tmp_path):
    assert (
        token_shards.read_documents(write_test_shards(spark, [], tmp_path)).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir, library_ids):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected_documents(library_ids, rows)
    ]
    assert (
        sorted(map(tuple, queries.sharded_tokens(spark, sample_dir).collect()))
        == expected
    )
