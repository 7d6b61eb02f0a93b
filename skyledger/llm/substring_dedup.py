"""Word-level exact substring deduplication using one FM-index per shard.

Each shard indexes the passages routed to it, then queries the index with those same passages.
A window is reported as a duplicate wherever the matching statistic reaches the window length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import passages
from skyledger.llm.fm_index import FMIndex
from skyledger.llm.frames import column_list
from skyledger.llm.passages import ShardingConfig, WindowConfig
from skyledger.llm.words import Words

WINDOW_WORDS = 35

# A word spans several bytes, so a word-level shard can cover more of the corpus.
WORD_SHARDING = ShardingConfig(corpus_bytes_per_shard=8 * 2**20)


def remove_repeated_words(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    sharding: ShardingConfig = WORD_SHARDING,
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that occurs more than once in the corpus.

    Each output row has ``doc_id``, its ``length`` in words, the maximal removed ``spans`` as
    half-open word ranges, and the remaining ``text`` with its original whitespace. Words are split
    on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input, and all occurrences are removed, including those within a single document. Duplicate
    rows count as separate occurrences.
    """
    window_config = WindowConfig(
        Words, window_words, anchor_width=max(1, window_words // 3)
    )
    matcher = partial(_find_repeated_spans, width=window_words)
    cleaned = passages.remove_matches(docs, window_config, matcher, sharding)
    return cleaned.withColumn("text", F.col("kept").cast("string")).drop("kept")


def drop_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove repeated passages from each ``text`` in ``docs``, updating ``n_chars`` if present."""
    cleaned = remove_repeated_words(docs, window_words).select("doc_id", "text")
    result = cleaned.join(docs.drop("text").dropDuplicates(["doc_id"]), "doc_id")
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return result.select(*column_list(docs))


def _find_repeated_spans(shard: pa.Table, width: int) -> np.ndarray:
    words = Words.of(shard["text"])
    symbols, _ = words.numbered()
    # Identical passages are indexed once and every passage matches itself, so a passage with only
    # one copy needs a second match to count as a duplicate.
    min_matches = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    index = FMIndex(symbols, words.bounds, longest=width)
    starts = np.flatnonzero(
        index.matching_statistics(symbols, words.bounds, min_matches) == width
    )
    min_doc_ids = np.full(len(starts), np.iinfo(np.int64).min)
    return passages.windows_to_spans(starts, min_doc_ids, words.bounds, width)
