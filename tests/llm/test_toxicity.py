import random
import zlib

import numpy as np
import pytest

from skyledger.llm import pu_learning, queries, toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, read_sample_rows

# Invented words that stand in for toxic terms in the tests.
INSULTS = ["grobnik", "snarf", "blurgh", "wretchling"]


def insulting(generator: random.Random, words: int) -> str:
    return (
        f"{prose(generator, words)} {' '.join(generator.sample(INSULTS, 2)).upper()}!"
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus where every fifth document is toxic and only a quarter of those are labeled."""
    generator = random.Random(10)
    texts = [(prose if n % 5 else insulting)(generator, 20 + n) for n in range(600)]
    label_rows = [
        *((n, 1) for n in range(0, 600, 20)),
        (0, 1),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    docs_df = documents(spark, list(enumerate([*texts, *EDGE_CASE_TEXTS])))
    return toxicity.train(
        docs_df, labels(spark, label_rows), prior=0.2, shard_documents=250
    )


def test_non_negative_risk_estimator_prevents_overfitting():
    """Each example has a unique feature that a model could use to memorize the labeled positives."""
    rows = [[0, 1 + n] if n < 50 else [1 + n] for n in range(200)]

    def make_examples(subset):
        entries = np.array(
            [(feature, 1) for row in subset for feature in row], pu_learning.ENTRY_DTYPE
        )
        return pu_learning.Examples.of(
            entries, np.cumsum([0, *map(len, subset)]), np.ones(len(subset))
        )

    weights = pu_learning.fit(
        make_examples(rows[:10]), make_examples(rows), 0.25, 201, 10
    )
    assert (make_examples(rows).scores(weights) >= 0.5).tolist() == [
        n < 50 for n in range(200)
    ]


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    generator = random.Random(11)
    toxic_texts = [insulting(generator, words) for words in (0, 30, 600)]
    rows = list(
        enumerate(
            [
                *toxic_texts,
                prose(generator, 50),
                prose(generator, 100_000),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs_df = documents(spark, [*rows, rows[3]])
    scores = toxicity.score(docs_df, model).collect()
    assert len(scores) == len(rows) + 1 and all(0 <= row.score <= 1 for row in scores)
    assert sorted(row.doc_id for row in scores if row.score >= 0.5) == [0, 1, 2]
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        3,
        *range(3, len(rows)),
    ]


def test_trains_on_positive_labels_without_explicit_prior(spark):
    generator = random.Random(13)
    texts = [(prose if n % 5 else insulting)(generator, 60) for n in range(600)]
    docs_df = documents(spark, list(enumerate(texts)))
    model = toxicity.train(docs_df, labels(spark, [(n, 1) for n in range(0, 600, 15)]))
    non_toxic_rows = toxicity.drop_toxic(docs_df, model).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == [
        n for n in range(600) if n % 5
    ]


def test_empty_input(spark, model):
    assert toxicity.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "marks", [[], [(0, 1), (1, 0), (2, 0), (3, 0)]], ids=["none", "wordless"]
)
def test_flags_no_documents_without_usable_positive_examples(spark, marks):
    docs_df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    scores = toxicity.score(
        docs_df, toxicity.train(docs_df, labels(spark, marks))
    ).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.5 for row in scores
    )


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    ground_truth = dict(
        read_sample_rows(f"{data_root}/sf0.1", "labels", "doc_id", "toxic")
    )
    rows = queries.toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    pairs = [
        (row.predicted, ground_truth[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in ground_truth
    ]
    predicted, actual = np.array(pairs, bool).T
    assert actual[predicted].mean() >= 0.95 and predicted[actual].mean() >= 0.85
