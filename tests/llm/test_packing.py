import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm import packing, queries
from skyledger.llm.tokens import TOKEN_ID_DTYPE, vocabulary_file
from skyledger.session import SHUFFLE_PARTITIONS, session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows


def sequential_best_fit(lengths, capacity) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length, "mine", -1) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(
        rows, "doc_id long, piece int, length long, size string, offset int"
    )


def expected_pieces(library_ids, rows, capacity):
    encoded = library_ids(queries.PACKING_TOKENIZER, [text for _, text in rows])
    for (doc_id, _), ids in zip(rows, encoded):
        ids = np.array([*ids, 0], TOKEN_ID_DTYPE)
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def test_assigns_each_piece_to_best_fit_sequence(spark):
    rows = packing.pack_sequences(
        make_pieces_df(spark, [8, 7, 6, 4, 3, 2]), 10
    ).collect()
    pieces_by_sequence = defaultdict(set)
    for row in rows:
        pieces_by_sequence[row.sequence_id].add((row.offset, row.length))
    assert sorted(map(sorted, pieces_by_sequence.values())) == [
        [(0, 6), (6, 4)],
        [(0, 7), (7, 3)],
        [(0, 8), (8, 2)],
    ]
    assert {row["size"] for row in rows} == {"mine"}


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 3000,
        [51] * 40 + [34] * 41,
        random.Random(3).choices(range(1, 101), k=2000),
    ],
    ids=["tiny", "awkward", "uniform"],
)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, lengths):
    rows = packing.pack_sequences(make_pieces_df(spark, lengths), 100).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert validate_and_count_sequences(rows, 100) <= 1.002 * sequential_best_fit(
        lengths, 100
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, random.Random(4).choices(range(3, 9), k=200))
    single_partition_rows = packing.pack_sequences(
        pieces_df.repartition(1), 10
    ).collect()
    shuffle_conf = {
        SHUFFLE_PARTITIONS: "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        multi_partition_rows = packing.pack_sequences(
            pieces_df.repartition(7), 10
        ).collect()
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(Exception, match="every length must be from 1 to 10"):
        packing.pack_sequences(make_pieces_df(spark, [5, length]), 10)


def test_splits_packs_and_assembles_edge_case_texts_losslessly(spark, library_ids):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3])]
    tokenizer = vocabulary_file(queries.PACKING_TOKENIZER)
    packed_df = packing.pack_sequences(
        packing.tokenize_and_split(documents(spark, rows), tokenizer, 0, 64), 64
    )
    pieces = packed_df.collect()
    assert sorted(row[:5] for row in pieces) == sorted(
        expected_pieces(library_ids, rows, 64)
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(pieces, 64)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in pieces
    )


def test_empty_input(spark):
    pieces_df = packing.tokenize_and_split(
        documents(spark, []), vocabulary_file(queries.PACKING_TOKENIZER), 0
    )
    assert packing.pack_sequences(pieces_df).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir, library_ids):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(library_ids, rows, 2048)
    ]
    actual = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    best_fit_count = sequential_best_fit([row.length for row in actual], 2048)
    assert validate_and_count_sequences(actual, 2048) <= best_fit_count
