"""Exact deduplication by progressive filtering, using only built-in DataFrame functions.

Texts are grouped by length, then by a prefix hash, and only those that collide on both are hashed
in full. No text is shuffled to find duplicates: each step broadcasts its candidate keys back to the
scan as a fixed-size bitmap. Bit collisions only cause more texts to be hashed, so a saturated
bitmap costs time but never changes the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    filter_by_doc_ids,
    stage,
    select_texts,
    with_group_aggregates,
)

PREFIX_BYTES = 256

# Bitmaps are broadcast sparsely: one row per 64 bits, omitting rows with no bits set.
BITMAP_ROWS = 2**21


def find_duplicates(
    docs: DataFrame,
    *extra_cols: Column,
    prefix_bytes: int = PREFIX_BYTES,
    bitmap_rows: int = BITMAP_ROWS,
) -> DataFrame:
    """For each row, return the maximum ``doc_id`` and the count of rows with the same text.

    Output columns are ``doc_id``, ``keep_id``, ``group_size`` and ``kept``, followed by any
    ``extra_cols`` expressions on ``text``. Texts are compared as bytes, ultimately by SHA-256. Null
    and empty texts form one group. Repeated input rows are each counted and returned.
    """
    texts = select_texts(docs)
    content = F.col("text").cast("binary")
    length = F.octet_length(content)
    is_candidate = F.lit(True)
    for step, key in enumerate(
        [length, F.xxhash64(length, F.substring(content, 1, prefix_bytes))]
    ):
        texts = _flag_duplicate_keys(
            texts, is_candidate, key, f"shared_{step}", bitmap_rows
        )
        is_candidate = F.col(f"shared_{step}")

    digest = F.when(is_candidate, F.unhex(F.sha2(content, 256))).alias("digest")
    hashed_df = stage(texts.select("doc_id", digest, *extra_cols), "digests")
    grouped_df = with_group_aggregates(
        hashed_df.where(F.col("digest").isNotNull()),
        "digest",
        salted_by="doc_id",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, F.lit(1)),
    )
    unique_df = hashed_df.where(F.col("digest").isNull()).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    result_df = grouped_df.unionByName(unique_df)
    return result_df.select(
        "doc_id", "keep_id", "group_size", is_kept, *hashed_df.columns[2:]
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest ``doc_id``."""
    return filter_by_doc_ids(docs, find_duplicates(docs).where("kept"))


def _flag_duplicate_keys(
    texts: DataFrame, is_candidate: Column, key: Column, flag_col: str, bitmap_rows: int
) -> DataFrame:
    """Add ``flag_col`` to mark candidates with a duplicate ``key``, allowing false positives."""

    def locate_bit(value: Column) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(value), F.lit(64 * bitmap_rows))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        return F.shiftright(bit_index, 6), mask

    key_counts = texts.where(is_candidate).groupBy(key.alias("key")).count()
    row, mask = locate_bit(F.col("key"))
    bitmap = (
        key_counts.where("count > 1")
        .groupBy(row.alias("row"))
        .agg(F.bit_or(mask).alias("bits"))
    )

    row, mask = locate_bit(key)
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(mask) != 0
    joined_df = texts.join(F.broadcast(bitmap), row == F.col("row"), "left")
    return joined_df.withColumn(flag_col, is_candidate & is_set).drop("row", "bits")
