"""Queries that run each corpus operator on a data directory and report counts and digests.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``NAME.parquet``.
The reports are small enough to store, and show whether two runs produced the same corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    neighbours,
    packing,
    passages,
    substring_dedup,
    suffix_dedup,
    token_shards,
    toxicity,
    web_archives,
)
from skyledger.llm.minhash import SimilarityConfig
from skyledger.llm.tokens import TOKEN_ID_DTYPE, vocabulary_file
from skyledger.sources.tables import table_path
from skyledger.workspace import make_unique_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 2
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)
FOLDS = 5
QUERY_EVERY, NEIGHBOURS = 50, 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_corpus_table(spark, data_dir)
    pieces = packing.tokenize_and_split(
        docs, vocabulary_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the lowest document id in its near-duplicate cluster.

    Documents are linked when their three-word shingles are at least 85% similar.
    """
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its canonical copy, number of copies and text digest."""
    digest = F.sha2("text", 256).alias("text_sha256")
    return exact_dedup.find_duplicates(read_corpus_table(spark, data_dir), digest)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages in ``output_dir``, then read back and summarise each record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = web_archives.write_archives(
        pages, output_dir or make_unique_path(spark, "web_archives")
    )
    records = web_archives.read_records(web_archives.read_indexes(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks_file = vocabulary_file(BPE_RANKS)
    decoded = bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir), ranks_file), ranks_file
    )
    return decoded.select(
        "doc_id",
        _token_count(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards in ``output_dir``, then read back and summarise each."""
    manifest = token_shards.write_shards(
        read_corpus_table(spark, data_dir),
        output_dir or make_unique_path(spark, "token_shards"),
        vocabulary_file(SHARD_TOKENIZER),
        SHARD_END_ID,
    )
    stored_docs = token_shards.read_documents(manifest)
    return stored_docs.select(
        "doc_id", "start", _token_count(), F.crc32("ids").alias("ids_crc32")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeated passages, and a digest of the rest."""
    deduplicated = substring_dedup.remove_repeated_words(
        read_corpus_table(spark, data_dir)
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        F.col("length").alias("n_words"),
        passages.removed_count().alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = read_corpus_table(spark, data_dir)
    model = toxicity.train(
        docs, training_labels(read_corpus_table(spark, data_dir, "labels"))
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NEIGHBOURS)


def seen_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed bytes, and a digest of the rest.

    Bytes are removed when they duplicate a span of an earlier document.
    """
    return suffix_dedup.remove_seen_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.col("length").alias("n_bytes"),
        passages.removed_count().alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels excluding the fold held out for evaluating the toxicity model."""
    return labels.where(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def _token_count() -> Column:
    return (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens")
