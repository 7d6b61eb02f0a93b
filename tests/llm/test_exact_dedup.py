import hashlib
from collections import defaultdict

import pytest

from skyledger.llm import queries
from skyledger.llm.exact_dedup import BITMAP_ROWS, drop_duplicates, find_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows

COMMON_PREFIX = "x" * 300
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "ab",
    "ba",
    "Ab",
    "ab ",
    f"{COMMON_PREFIX}1",
    f"{COMMON_PREFIX}2",
]
ROWS = [*enumerate([*TEXTS, *["hot"] * 200]), (-5, "twice"), (-5, "twice")]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


@pytest.mark.parametrize("bitmap_rows", [BITMAP_ROWS, 1])
def test_duplicate_groups_match_grouping_by_full_text(spark, bitmap_rows):
    actual = find_duplicates(documents(spark, ROWS), bitmap_rows=bitmap_rows).collect()
    assert sorted(map(tuple, actual)) == reference_exact_dedup(ROWS)


def test_drop_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {keep_id for _, keep_id, _, _ in reference_exact_dedup(ROWS)}
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected)


def test_empty_input(spark):
    assert find_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (*row, hashlib.sha256(texts[row[0]].encode()).hexdigest())
        for row in reference_exact_dedup(texts.items())
    ]
    assert (
        sorted(map(tuple, queries.exact_copies(spark, sample_dir).collect()))
        == expected
    )
