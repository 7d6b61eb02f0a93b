"""Tests for word- and byte-level substring deduplication and the underlying indexes."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from skyledger.llm import queries, ragged
from skyledger.llm.fm_index import FMIndex
from skyledger.llm.passages import ShardingConfig
from skyledger.llm.substring_dedup import drop_repeated_passages, remove_repeated_words
from skyledger.llm.suffix_array import COVER, PERIOD, BlockwiseSuffixArray
from skyledger.llm.suffix_dedup import remove_seen_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
    split_words,
)

# Low limits produce many blocks and shards and exercise all three routing strategies.
SMALL_SHARDING = ShardingConfig(
    block_bytes=3000, corpus_bytes_per_shard=4000, most_rare=3, most_common=12
)


def make_repetitive_rows() -> list[tuple[int, str | None]]:
    generator = random.Random(5)
    base = prose(generator, 60)
    passage = prose(generator, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 3,
        *(replace_random_words(generator, base, 3) for _ in range(5)),
        *(f"{prose(generator, 7)} {passage}\n{prose(generator, n)}" for n in range(30)),
        *(" ".join(generator.choices("ab", k=n)) for n in range(25)),
        passage.replace(" ", "\t "),
        " x ".join([prose(generator, 6)] * 2),
    ]
    rows = list(zip(generator.sample(range(-100, 100), len(texts)), texts))
    return [*rows, *[(500, prose(generator, 20))] * 2]


def positions_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


def reference_window_removal(rows, width, should_remove):
    """Yield (doc_id, original symbol count, removed spans, remaining symbols) for each row."""
    for doc_id, symbols in rows:
        removal_mask = [False] * len(symbols)
        for start in range(len(symbols) - width + 1):
            if should_remove(doc_id, symbols[start : start + width]):
                removal_mask[start : start + width] = [True] * width
        remaining = [
            symbol
            for symbol, is_removed in zip(symbols, removal_mask)
            if not is_removed
        ]
        yield doc_id, len(symbols), positions_to_spans(removal_mask), remaining


def reference_remove_repeats(rows, width):
    rows = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    counts = Counter(
        words[i : i + width] for _, words in rows for i in range(len(words))
    )
    return sorted(
        reference_window_removal(rows, width, lambda _, window: counts[window] > 1)
    )


def reference_keep_first_document(rows, width):
    rows = sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in rows), reverse=True
    )
    first_doc_ids = {
        data[i : i + width]: doc_id for doc_id, data in rows for i in range(len(data))
    }
    return sorted(
        reference_window_removal(
            rows, width, lambda doc_id, window: first_doc_ids[window] < doc_id
        )
    )


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"x",
        b"\0" * 200,
        b"ab" * 300 + b"\0",
        bytes(random.Random(6).choices(b"\0a\xff", k=150)) * 5,
    ],
    ids=["empty", "single", "zeros", "periodic", "copies"],
)
def test_concatenated_buckets_form_suffix_array(data):
    buckets = list(BlockwiseSuffixArray(np.frombuffer(data, np.uint8)).buckets(50))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )
    assert max(map(len, buckets)) <= 100


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("occurrences", [1, 2])
def test_matching_statistics_match_brute_force_search(occurrences):
    generator = random.Random(7)
    indexed_texts = [
        bytes(generator.choices(range(3), k=size)) for size in (300, 1, 40)
    ]
    query_texts = [
        *indexed_texts,
        b"",
        bytes(generator.choices([0, 1, 2] * 5 + [9], k=250)),
    ]
    counts = Counter(
        text[i : i + n]
        for text in indexed_texts
        for n in range(1, 7)
        for i in range(len(text) - n + 1)
    )

    def flatten(texts):
        return np.array(list(b"".join(texts))), ragged.lengths_to_bounds(
            list(map(len, texts))
        )

    index = FMIndex(*flatten(indexed_texts), longest=6)
    actual = index.matching_statistics(
        *flatten(query_texts), np.full(len(query_texts), occurrences)
    )
    assert actual.tolist() == [
        sum(
            counts[text[i : i + n]] >= occurrences
            for n in range(1, min(6, len(text) - i) + 1)
        )
        for text in query_texts
        for i in range(len(text))
    ]


def test_remove_repeated_words_matches_reference(spark):
    rows = make_repetitive_rows()
    actual = remove_repeated_words(documents(spark, rows), 6, SMALL_SHARDING).collect()
    actual = [
        (*row[:2], list(map(tuple, row.spans)), split_words(row.text)) for row in actual
    ]
    assert sorted(actual) == reference_remove_repeats(rows, 6)


def test_remove_seen_bytes_matches_reference(spark):
    rows = make_repetitive_rows()
    actual = remove_seen_bytes(documents(spark, rows), 14, SMALL_SHARDING).collect()
    actual = [(*row[:2], list(map(tuple, row.spans)), list(row.kept)) for row in actual]
    assert sorted(actual) == reference_keep_first_document(rows, 14)


def test_drop_repeated_passages_preserves_columns_and_whitespace(spark):
    rows = [
        (1, "a\tb x y z\nc", 11, "one"),
        (2, " x y z", 6, None),
        (3, " left  alone\n", 13, ""),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, n_chars long, spans string"
    )
    actual = sorted(map(tuple, drop_repeated_passages(docs_df, 3).collect()))
    assert actual == [(1, "a\tb c", 5, "one"), (2, " ", 1, None), rows[2]]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_seen_bytes])
def test_empty_input_and_null_text(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    assert [row[:3] for row in remove(documents(spark, [(1, None)])).collect()] == [
        (1, 0, [])
    ]


def test_word_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            hashlib.sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, size, _, remaining in reference_remove_repeats(rows, 35)
    ]
    assert (
        sorted(map(tuple, queries.repeated_words(spark, sample_dir).collect()))
        == expected
    )


def test_byte_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_keep_first_document(rows, 50)
    ]
    assert (
        sorted(map(tuple, queries.seen_bytes(spark, sample_dir).collect())) == expected
    )


def test_sparse_suffix_array_contains_only_selected_positions():
    data = bytes(random.Random(7).choices(b"\0a\xff", k=150)) * 5 + b"\xff" * 90
    position_mask = np.random.default_rng(7).random(len(data)) < 0.4
    buckets = BlockwiseSuffixArray(np.frombuffer(data, np.uint8)).buckets(
        32, position_mask
    )
    expected = sorted(np.flatnonzero(position_mask), key=lambda start: data[start:])
    assert np.concatenate(list(buckets)).tolist() == expected
