"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents in the same LSH bucket are compared by their sketches, which are small enough to replicate
to every bucket. This produces clusters of candidate near-duplicates. Text is fetched only for those
clusters, where pairs that pass the sketch filter are verified against their exact shingle sets.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import ragged
from skyledger.llm.frames import (
    filter_by_doc_ids,
    stage,
    select_texts,
    with_group_aggregates,
)
from skyledger.llm.linking import Test, find_components_within_groups
from skyledger.llm.minhash import Shingles, SimilarityConfig

BLOCK_DOCUMENTS = 1024

# When comparing full texts, a document's weight is its size in units of this many bytes, rounded up.
_BYTES_PER_WEIGHT = 2048


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Label each row with the smallest ``doc_id`` in its connected component of near-duplicates.

    Output columns are ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which flags the
    document with that id. Texts with no words never match. Repeated input rows are each returned.
    ``block_documents`` limits how much a task compares at once and does not affect the result.
    """
    texts = select_texts(docs)
    schema = (
        "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
    )
    signatures = stage(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, similarity), schema
        ),
        "signatures",
    )

    # Deduplicate identical texts so that only one representative is compared.
    non_empty_df = signatures.where(F.col("n_shingles") > 0).withColumnRenamed(
        "doc_id", "id"
    )
    distinct_df = non_empty_df.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"),
    )
    sketches = distinct_df.select("id", "sketch")
    buckets = distinct_df.select(
        F.explode("bands").alias("group"), "id", F.lit(1).alias("weight")
    )
    make_predicate = partial(_make_sketch_predicate, similarity=similarity)
    candidate_components = find_components_within_groups(
        buckets, sketches, make_predicate, block_documents
    )

    clusters = candidate_components.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root"))
    )
    candidates = clusters.toDF("group", "id").distinct().join(sketches, "id")
    candidates = stage(
        candidates.join(texts.toDF("id", "text"), "id").distinct(), "candidates"
    )
    weight = F.least(
        F.ceil(F.octet_length("text") / _BYTES_PER_WEIGHT), F.lit(block_documents)
    )
    verified_components = find_components_within_groups(
        candidates.select("group", "id", weight.alias("weight")),
        candidates.drop("group"),
        partial(_make_jaccard_predicate, similarity=similarity),
        block_documents,
    )

    result_df = signatures.join(
        verified_components, F.col("doc_id") == F.col("node"), "left"
    ).select("doc_id", "n_shingles", "digest", "root")
    result_df = with_group_aggregates(
        result_df, "digest", "doc_id", least=(F.min, F.coalesce("root", "doc_id"))
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(
        F.col("doc_id")
    )
    is_kept = (component_id == F.col("doc_id")).alias("kept")
    return result_df.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates from ``docs``, keeping the row with the smallest ``doc_id`` per cluster."""
    return filter_by_doc_ids(docs, find_near_duplicates(docs, similarity).where("kept"))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in ragged.rebatch_by_text_size(batches):
        shingles = Shingles(batch["text"], similarity.shingle_words)
        signatures = similarity.minhash(shingles)
        bands = similarity.bands(signatures)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingles.set_sizes(),
                "digest": [
                    hashlib.sha256(text.as_buffer()).digest() for text in batch["text"]
                ],
                "bands": ragged.as_lists(
                    bands.ravel(), np.arange(len(bands) + 1) * bands.shape[1]
                ),
                "sketch": ragged.rows_as_binary(similarity.odd_sketches(signatures)),
            }
        )


def _make_sketch_predicate(tile: pa.RecordBatch, similarity: SimilarityConfig) -> Test:
    sketches = ragged.as_matrix(tile["sketch"], np.uint64)

    def passes_sketch_filter(row: int, candidates: np.ndarray) -> np.ndarray:
        return (
            similarity.estimate(sketches[row], sketches[candidates])
            >= similarity.least_estimate
        )

    return passes_sketch_filter


def _make_jaccard_predicate(tile: pa.RecordBatch, similarity: SimilarityConfig) -> Test:
    passes_sketch_filter = _make_sketch_predicate(tile, similarity)
    sizes, bitsets = Shingles(tile["text"], similarity.shingle_words).shared_bitsets()

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        is_match = passes_sketch_filter(row, candidates)
        to_verify = candidates[is_match]
        overlap = np.bitwise_count(bitsets[to_verify] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        is_match[is_match] = similarity.holds(
            overlap, sizes[to_verify] + sizes[row] - overlap
        )
        return is_match

    return is_similar
