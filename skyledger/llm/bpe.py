"""Byte-level BPE encoding and decoding, run as DuckDB queries within each partition.

Encoding is a single recursive query over (word, position, token) rows. Each iteration joins
adjacent tokens to the merge table and merges the leftmost lowest-rank pair in every word, until no
mergeable pairs remain. Decoding is an ordered aggregation. Neither requires a shuffle, and a task
encodes each distinct word once.
"""

import base64
import heapq
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import ragged
from skyledger.llm.frames import select_texts
from skyledger.llm.tokens import ENCODING_BATCH_BYTES, TOKEN_ID_DTYPE, FragmentCache

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query scans n^2 / 2 rows for an n-byte word, so longer words use a heap-based merge instead.
MAX_SQL_WORD_BYTES = 1024

_ROWS_PER_QUERY = 2**17

_CREATE_MERGES_SQL = """
CREATE TABLE merges AS
WITH splits AS (
    SELECT token, spelling, unnest(range(2, length(spelling), 2)) AS cut FROM vocabulary
)
SELECT head.token AS token, tail.token AS next_token, splits.token AS merged
FROM splits
JOIN vocabulary AS head ON head.spelling = splits.spelling[:cut]
JOIN vocabulary AS tail ON tail.spelling = splits.spelling[cut + 1:]
"""

# Each row holds a token spanning bytes [`position`, `stop`), the next token, and the id (also the
# rank) of the `merged` pair. A merge drops the pair's first row, extends its second row and updates
# the preceding row. `least` packs a pair's rank, start and end into one integer.
_APPLY_MERGES_SQL = """
WITH RECURSIVE steps(word, position, stop, token, next_stop, next_token, merged, settled) AS (
    SELECT word, position, position + 1, token, position + 2, next_token, merged, false
    FROM word_bytes LEFT JOIN merges USING (token, next_token)
    UNION ALL (
        WITH ranked AS (
            SELECT word, min(merged * 4294967296 + position * 65536 + next_stop) AS least
            FROM steps WHERE NOT settled GROUP BY word
        ), chosen AS MATERIALIZED (
            SELECT word, (least >> 32)::INTEGER AS new_token,
                   (least >> 16 & 65535)::INTEGER AS new_position,
                   (least & 65535)::INTEGER AS new_stop
            FROM ranked
        ), contracted AS (
            SELECT word, stop, new_token IS NULL AS settled,
                   if(stop = new_stop, new_position, position) AS position,
                   if(stop = new_stop, new_token, token) AS token,
                   if(stop = new_position, new_stop, next_stop) AS next_stop,
                   if(stop = new_position, new_token, next_token) AS next_token
            FROM steps JOIN chosen USING (word)
            WHERE position IS DISTINCT FROM new_position
        )
        SELECT word, position, stop, token, next_stop, next_token, merged, settled
        FROM contracted LEFT JOIN merges USING (token, next_token)
    )
)
SELECT word, token FROM steps WHERE settled ORDER BY word, position
"""

_DECODE_SQL = """
SELECT document, unhex(string_agg(spelling, '' ORDER BY position)) AS decoded, count(*) AS tokens
FROM document_tokens JOIN vocabulary USING (token)
GROUP BY document
"""


def encode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize each row, including duplicates, into ``doc_id`` and ``ids``, matching ``tiktoken``.

    Each line of ``ranks_file`` holds a base64 token and its rank. Each match of ``pattern`` is
    encoded independently. ``ids`` is binary, four little-endian bytes per id, and is empty for an
    empty text.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect(broadcast_ranks.value) as conn:
            encoder = _Encoder(conn, broadcast_ranks.value, pattern)
            if pattern == SPLIT_PATTERN:
                encoder = FragmentCache(encoder)
            for batch in ragged.rebatch_by_text_size(batches, ENCODING_BATCH_BYTES):
                ids = ragged.as_binary(*encoder(batch["text"]))
                yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_texts(docs).mapInArrow(encode_partition, "doc_id bigint, ids binary")


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    Null ``ids`` are treated as empty. An out-of-vocabulary id raises an error.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(
        read_ranks(ranks_file)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect(broadcast_ranks.value) as conn:
            for batch in batches:
                sizes = pc.binary_length(batch["ids"]).to_numpy()
                for row_slice in ragged.chunk_slices(sizes, ragged.BATCH_BYTES):
                    chunk = batch[row_slice]
                    yield chunk.append_column(
                        "decoded", _decode_batch(conn, chunk["ids"])
                    )

    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    ids_df = encoded_df.select(F.col("doc_id").cast("bigint"), ids)
    return ids_df.mapInArrow(
        decode_partition, "doc_id bigint, ids binary, decoded binary"
    )


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file, which must include every single-byte token."""
    lines = (
        line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} lacks a rank for some single byte")
    return ranks


def _connect(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    """Open a per-task in-memory database with a vocabulary table of hex-encoded tokens."""
    conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    columns = {
        "token": pa.array(ranks.values(), pa.int32()),
        "spelling": map(bytes.hex, ranks),
    }
    conn.from_arrow(pa.table(columns)).create("vocabulary")
    return conn


class _Encoder:
    """Splits strings into words and applies BPE merges to each distinct word."""

    def __init__(
        self, conn: duckdb.DuckDBPyConnection, ranks: dict[bytes, int], pattern: str
    ):
        self._database = conn.execute(_CREATE_MERGES_SQL)
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        matches = [self._pattern.findall(string) for string in strings.to_pylist()]
        word_ids, words = ragged.numbered(
            pa.array(chain.from_iterable(matches), pa.binary())
        )
        ids, bounds = ragged.flat_numbers(
            self._encode_words(words).take(word_ids), TOKEN_ID_DTYPE
        )
        return ids, bounds[ragged.lengths_to_bounds(list(map(len, matches)))]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_pylist()
        sizes = pc.binary_length(words).to_numpy()
        # A word in the vocabulary maps directly to its token, even if no merge sequence produces it.
        direct_ids = np.array([self._ranks.get(word, -1) for word in word_list], int)
        results = [(np.flatnonzero(direct_ids >= 0), direct_ids[direct_ids >= 0])]
        short_word_ids = np.flatnonzero(
            (direct_ids < 0) & (sizes <= MAX_SQL_WORD_BYTES)
        )
        for chunk in ragged.chunk_slices(sizes[short_word_ids], _ROWS_PER_QUERY):
            word_idx, ids = self._contract(words.take(short_word_ids[chunk]))
            results.append((short_word_ids[chunk][word_idx], ids))
        for word_idx in np.flatnonzero((direct_ids < 0) & (sizes > MAX_SQL_WORD_BYTES)):
            tokens = _encode_long_word(word_list[word_idx], self._ranks)
            results.append((np.full(len(tokens), word_idx), tokens))
        word_idx, ids = map(np.concatenate, zip(*results))
        bounds = ragged.lengths_to_bounds(np.bincount(word_idx, minlength=len(words)))
        return ragged.as_binary(
            ids[np.argsort(word_idx, kind="stable")].astype(TOKEN_ID_DTYPE), bounds
        )

    def _contract(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = ragged.flat_bytes(words)
        word_ids = ragged.segment_ids(bounds)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[bounds[1:] - 1] = -1
        columns = {
            "word": word_ids.astype(np.int32),
            "position": (np.arange(len(data)) - bounds[word_ids]).astype(np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._database.register("word_bytes", pa.table(columns))
        result = self._database.execute(_APPLY_MERGES_SQL).fetchnumpy()
        return result["word"], result["token"]


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges in the same order as the SQL query, in O(n log n) using a heap."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if middle in start_by_stop and middle in stop_by_start:
            start = start_by_stop[middle]
            stop = stop_by_start[middle]
            if word[start:stop] in ranks:
                heapq.heappush(heap, (ranks[word[start:stop]], start, middle, stop))

    for middle in range(1, len(word)):
        push_candidate(middle)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == middle and stop_by_start.get(middle) == stop:
            del stop_by_start[middle], start_by_stop[middle]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]


def _decode_batch(conn: duckdb.DuckDBPyConnection, packed_ids: pa.Array) -> pa.Array:
    ids, bounds = ragged.flat_numbers(packed_ids, TOKEN_ID_DTYPE)
    columns = {
        "document": ragged.segment_ids(bounds).astype(np.int32),
        "position": np.arange(len(ids), dtype=np.int32),
        "token": ids.astype(np.int32),
    }
    conn.register("document_tokens", pa.table(columns))
    results = conn.execute(_DECODE_SQL).fetchall()
    if sum(token_count for _, _, token_count in results) != len(ids):
        raise ValueError("the ids hold a token that the vocabulary lacks")
    texts = {doc_idx: decoded for doc_idx, decoded, _ in results}
    return pa.array(
        [texts.get(row, b"") for row in range(len(packed_ids))], pa.binary()
    )
