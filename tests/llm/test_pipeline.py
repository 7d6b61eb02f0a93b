import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpora import documents, replace_random_words, prose
from tests.llm.test_toxicity import insulting

BOOK = prose(random.Random(14), 60_000)
PAGE = prose(random.Random(15), 40)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, BOOK),
    (4, PAGE),
    (4, PAGE),
    (5, "a tie"),
    (6, "a tie"),
]


def write_data_folder(
    data_dir,
    doc_rows: list[tuple[int | None, str | None]],
    label_rows: list[tuple[int, int]],
):
    doc_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in doc_rows], pa.int64()),
        "text": pa.array([text for _, text in doc_rows], pa.string()),
        "n_chars": pa.nulls(len(doc_rows), pa.int64()),
        "length": pa.nulls(len(doc_rows), pa.string()),
    }
    pq.write_table(pa.table(doc_columns), data_dir / "documents.parquet")
    doc_ids, toxic = np.array(label_rows, np.int64).reshape(-1, 2).T
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": toxic}), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, library_ids):
    generator = random.Random(12)
    clean_docs = {n: prose(generator, 150) for n in range(100)}
    toxic_docs = {n: insulting(generator, 60) for n in range(100, 130)}
    passage = prose(generator, 55)
    prefix = prose(generator, 90)
    suffix = prose(generator, 90)
    injected_docs = {
        200: clean_docs[1],
        201: replace_random_words(generator, clean_docs[2], 1),
        202: f"{prefix} {passage}",
        203: f"{passage} {suffix}",
        204: None,
    }
    doc_rows = [
        *(clean_docs | toxic_docs | injected_docs).items(),
        (3, clean_docs[3]),
        (None, "a row without an id"),
    ]
    label_rows = [(n, n in toxic_docs) for n in range(0, 130, 2)]
    pieces = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, doc_rows, label_rows)
    ).collect()

    expected = {200: clean_docs.pop(1), 202: prefix, 203: suffix, 204: ""} | clean_docs
    encoded = library_ids(queries.PACKING_TOKENIZER, list(expected.values()))
    assert sorted((row.doc_id, row.ids) for row in pieces) == sorted(
        (doc_id, np.array([*ids, 0], TOKEN_ID_DTYPE).tobytes())
        for doc_id, ids in zip(expected, encoded)
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", EDGE_CASE_ROWS),
        ("exact_dedup", [(2, ""), (3, BOOK), (4, PAGE), (6, "a tie")]),
        ("near_dedup", [(1, None), (2, ""), (3, BOOK), (4, PAGE), (5, "a tie")]),
        (
            "substring_dedup",
            [(1, ""), (2, ""), (3, BOOK), (4, ""), (4, ""), *EDGE_CASE_ROWS[-2:]],
        ),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, tmp_path, name, expected):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    data_dir = write_data_folder(
        tmp_path, [], [(2, 1), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (8, 0)]
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [
        (row.doc_id, row.text) for row in filtered_df.orderBy("doc_id").collect()
    ] == expected


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(tmp_path, [(1, "one"), (2, "two")], [])
    started_stages = []

    def make_filter_stage(name, condition):
        def apply_filter(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.where(condition)

        return name, apply_filter

    def run_pipeline(last_condition):
        stages = [
            make_filter_stage("first", "doc_id > 1"),
            make_filter_stage("last", last_condition),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("assert_true(doc_id < 0, 'stopped') IS NULL")
    assert [row.doc_id for row in run_pipeline("true").collect()] == [2]
    assert started_stages == ["first", "last", "last"]


def test_writes_sequences_alongside_stage_outputs(
    spark, tmp_path, monkeypatch, library_ids
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    data_dir = write_data_folder(tmp_path, [(1, None), (2, "two words")], [])
    corpus_pipeline.write_sequences(spark, data_dir, str(tmp_path / "out"))
    (ids,) = library_ids(queries.PACKING_TOKENIZER, ["two words"])
    (sequence,) = spark.read.parquet(str(tmp_path / "out" / "sequences")).collect()
    assert (sequence.doc_ids, sequence.ids) == (
        [2, 1],
        np.array([*ids, 0, 0], TOKEN_ID_DTYPE).tobytes(),
    )


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, [], [])
    docs_df = queries.read_corpus_table(spark, data_dir)
    *filtered_dfs, packed_df = (
        run_stage(spark, docs_df, data_dir) for _, run_stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
    assert packed_df.isEmpty()
