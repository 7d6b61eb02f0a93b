import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.linking import find_components_within_groups
from skyledger.llm.minhash import Shingles, SimilarityConfig
from skyledger.llm.near_dedup import find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
    split_words,
)


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def reference_near_dedup(rows, width: int, threshold_percent: int):
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    components, postings = {doc_id: {doc_id} for doc_id in shingle_sets}, defaultdict(
        list
    )
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in postings[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = components[doc_id] | components[other_id]
                components |= dict.fromkeys(merged, merged)
        for shingle in shingles:
            postings[shingle].append(doc_id)
    min_ids = {doc_id: min(members) for doc_id, members in components.items()}
    return sorted(
        (i, len(shingle_sets[i]), min_ids[i], min_ids[i] == i) for i, _ in rows
    )


def test_odd_sketches_estimate_high_similarity_accurately():
    generator = random.Random(8)
    config = SimilarityConfig(shingle_words=3)
    base = prose(generator, 400)
    texts = [
        replace_random_words(generator, base, num_edits) for num_edits in range(16)
    ] + [prose(generator, 400)]
    sketches = config.odd_sketches(config.minhash(Shingles(pa.array(texts), 3)))
    estimates = config.estimate(sketches[0], sketches)
    first, *_ = shingle_sets = [shingle_set(text, 3) for text in texts]
    errors = estimates - [
        len(first & other) / len(first | other) for other in shingle_sets
    ]
    assert estimates[0] == 1 and np.abs(errors[:-1]).mean() < 0.025
    assert estimates[-1] < config.least_estimate < config.threshold


def test_components_match_all_pairs_reference(spark):
    generator = random.Random(9)
    base = prose(generator, 60)
    chain = [prose(generator, 80)]
    words = prose(generator, 42).split()
    for _ in range(8):
        chain.append(replace_random_words(generator, chain[-1], 1))
    # A Jaccard similarity of 17/20 exactly meets the threshold; 15/18 falls below it.
    borderline = [
        " ".join(part) for part in (words[:22], words[:19], words[22:], words[22:39])
    ]
    variants = [
        replace_random_words(generator, base, generator.randint(0, 3))
        for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWords",
        "É b c",
        "é b c",
        *borderline,
        *chain,
        *variants,
    ]
    rows = list(zip(generator.sample(range(-200, 200), len(texts)), texts))
    rows.append(rows[-1])
    result_df = find_near_duplicates(
        documents(spark, rows), queries.NEAR_DUPLICATE_SIMILARITY, block_documents=8
    )
    assert sorted(map(tuple, result_df.collect())) == reference_near_dedup(rows, 3, 85)


def test_links_all_isolated_pairs_in_oversized_group(spark):
    members_df = spark.range(200).withColumns({"group": F.lit(0), "weight": F.lit(1)})
    payloads_df = spark.range(200).withColumn("pair", F.col("id") % 100)

    def make_pair_matcher(tile):
        pair_ids = tile["pair"].to_numpy()
        assert len(pair_ids) < 60
        return lambda row, candidates: pair_ids[candidates] == pair_ids[row]

    components_df = find_components_within_groups(
        members_df, payloads_df, make_pair_matcher, block_weight=10
    )
    assert dict(components_df.collect()) == {
        node: node - 100 for node in range(100, 200)
    }


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    actual = queries.near_copies(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == reference_near_dedup(rows, 3, 85)
