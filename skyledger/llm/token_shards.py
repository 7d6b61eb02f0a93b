"""Sharded storage for a tokenised corpus, with each shard's token ids held in a wavelet matrix.

The shards form a single token stream in ascending ``doc_id`` order, and a *position* is a global
offset into that stream. The files support reading whole documents, looking up tokens by position,
and counting or locating a token's occurrences, all without a separate index.

Each file is one checksummed Zstandard frame of little-endian values: the header defined below, the
document ids and document lengths as 64-bit integers, and the bit planes.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import ragged, storage
from skyledger.llm.frames import stage, select_texts
from skyledger.llm.tokens import ENCODING_BATCH_BYTES, TOKEN_ID_DTYPE, DocumentEncoder
from skyledger.llm.wavelet import PLANE_WORD_DTYPE, WaveletMatrix
from skyledger.workspace import SharedPath

SHARD_TOKENS = 2**24

# Magic bytes (format name and version), document count, token count.
_HEADER_FORMAT = "<8sQQ"
_MAGIC = b"WAVELET1"

_TOKENS_PER_BATCH = 2**20

# Positions are binned into chunks of this size so they can be matched to shards with an equi-join.
_CHUNK_TOKENS = 2**20


@dataclass(frozen=True)
class Shard:
    """The documents in one shard file. ``bounds`` holds their offsets into ``tokens``."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def read(cls, path: str) -> "Shard":
        with storage.open_file(path) as file:
            content = zstandard.decompress(file.read())
        magic, num_docs, num_tokens = struct.unpack_from(_HEADER_FORMAT, content)
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token shard")
        payload = np.frombuffer(content, "<i8", offset=struct.calcsize(_HEADER_FORMAT))
        doc_ids, lengths, planes = np.split(payload, [num_docs, 2 * num_docs])
        planes = planes.view(PLANE_WORD_DTYPE).reshape(-1, num_tokens // 64 + 1)
        return cls(
            doc_ids,
            ragged.lengths_to_bounds(lengths),
            WaveletMatrix(planes, num_tokens),
        )

    def write(self, folder: str) -> str:
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(self.doc_ids), self.tokens.size
        )
        doc_metadata = np.concatenate([self.doc_ids, np.diff(self.bounds)]).astype(
            "<i8"
        )
        content = b"".join([header, doc_metadata, self.tokens.planes])
        path, stream = storage.create_file(folder, ".wavelet")
        with stream:
            stream.write(
                zstandard.ZstdCompressor(1, write_checksum=True).compress(content)
            )
        return path


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenise documents into shards of about ``shard_tokens`` tokens and return the manifest.

    The manifest has each shard's ``path``, ``start`` position, ``n_tokens``, and first and last
    ``doc_id``. Documents never span shards. Each ends with ``end_id``, so an empty document is just
    that token. Rows with a duplicate ``doc_id`` are all written, ordered by text.
    """
    folder = str(SharedPath(docs.sparkSession, folder))
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for shard in _build_shards(batches, encoder, shard_tokens):
            row = {
                "part": TaskContext.get().partitionId(),
                "path": shard.write(folder),
                "start": start,
                "n_tokens": shard.tokens.size,
                "first_doc_id": shard.doc_ids[0],
                "last_doc_id": shard.doc_ids[-1],
            }
            start += shard.tokens.size
            yield pa.RecordBatch.from_pylist([row])

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "part long, path string, start long, n_tokens long, first_doc_id long, last_doc_id long"
    shards = stage(sorted_docs.mapInArrow(write_partition, schema), "shards")

    # The unpartitioned window is cheap because it sees only one row per input partition.
    partition_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    joined = shards.join(
        partition_sizes.select("part", partition_offset.alias("earlier")), "part"
    )
    manifest = joined.withColumn("start", F.col("start") + F.col("earlier")).drop(
        "part", "earlier"
    )
    return storage.write_manifest(manifest, folder)


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` position and ``ids`` (little-endian uint32)."""

    def decode_documents(shard: Shard, start: int) -> Iterator[dict]:
        ids = shard.tokens.values()
        for doc_slice in ragged.chunk_slices(np.diff(shard.bounds), _TOKENS_PER_BATCH):
            bounds = shard.bounds[doc_slice.start : doc_slice.stop + 1]
            packed = ragged.as_binary(
                ids[bounds[0] : bounds[-1]].astype(TOKEN_ID_DTYPE), bounds - bounds[0]
            )
            yield {
                "doc_id": shard.doc_ids[doc_slice],
                "start": start + bounds[:-1],
                "ids": packed,
            }

    return _map_shards(
        manifest, decode_documents, "doc_id long, start long, ids binary"
    )


def count_tokens(manifest: DataFrame, tokens: Sequence[int]) -> DataFrame:
    """Return the ``count`` of each given ``token``, using two rank queries per shard."""
    token_ids = np.unique(np.array(tokens, np.int64))

    def count_in_shard(shard: Shard, _: int) -> list[dict]:
        return [{"token": token_ids, "count": shard.tokens.count(token_ids)}]

    shard_counts = _map_shards(manifest, count_in_shard, "token long, count long")
    return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))


def find_token(manifest: DataFrame, token: int) -> DataFrame:
    """Find each occurrence's ``position``, ``doc_id`` and document ``offset`` via select queries."""

    def find_in_shard(shard: Shard, start: int) -> Iterator[dict]:
        (count,) = shard.tokens.count(np.array([token]))
        for batch_start in range(0, count, _TOKENS_PER_BATCH):
            ranks = np.arange(batch_start, min(count, batch_start + _TOKENS_PER_BATCH))
            yield _resolve_positions(shard, start, shard.tokens.select(token, ranks))

    return _map_shards(
        manifest, find_in_shard, "position long, doc_id long, offset long"
    )


def tokens_at(manifest: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the ``doc_id``, ``offset`` and ``token`` at each distinct in-range ``position``."""

    def chunk_id(position: F.Column) -> F.Column:
        return F.floor(position / _CHUNK_TOKENS)

    def lookup_tokens(group: pa.Table) -> pa.Table:
        shard = Shard.read(group["path"][0].as_py())
        start = group["start"][0].as_py()
        indices = ragged.flat_lists(group["positions"])[0] - start
        return pa.table(
            _resolve_positions(shard, start, indices)
            | {"token": shard.tokens.access(indices)}
        )

    first = F.col("start")
    last = F.col("start") + F.col("n_tokens") - 1
    shards = manifest.withColumn(
        "stretch", F.explode(F.sequence(chunk_id(first), chunk_id(last)))
    )
    queries = positions.select(F.col("position").cast("bigint")).distinct()
    joined = queries.withColumn("stretch", chunk_id(F.col("position"))).join(
        shards, "stretch"
    )
    by_chunk = joined.where(F.col("position").between(first, last)).groupBy(
        "path", first, "stretch"
    )
    chunk_positions = by_chunk.agg(F.collect_list("position").alias("positions"))
    schema = "position long, doc_id long, offset long, token long"
    return chunk_positions.groupBy("path").applyInArrow(lookup_tokens, schema)


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[Shard]:
    def flush() -> Shard:
        doc_ids, lengths, ids = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return Shard(doc_ids, ragged.lengths_to_bounds(lengths), WaveletMatrix.of(ids))

    buffer: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for batch in ragged.rebatch_by_text_size(
        batches, min(shard_tokens, ENCODING_BATCH_BYTES)
    ):
        ids, bounds = encoder(batch["text"])
        downcast_ids = ids.astype(np.min_scalar_type(ids.max()))
        buffer.append(
            (batch["doc_id"].to_numpy().copy(), np.diff(bounds), downcast_ids)
        )
        if sum(len(ids) for _, _, ids in buffer) >= shard_tokens:
            yield flush()
    if buffer:
        yield flush()


def _resolve_positions(
    shard: Shard, start: int, indices: np.ndarray
) -> dict[str, np.ndarray]:
    doc_indices = np.searchsorted(shard.bounds, indices, "right") - 1
    offsets = indices - shard.bounds[doc_indices]
    return {
        "position": start + indices,
        "doc_id": shard.doc_ids[doc_indices],
        "offset": offsets,
    }


def _map_shards(
    manifest: DataFrame, shard_fn: Callable[[Shard, int], Iterable[dict]], schema: str
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from map(
                    pa.record_batch, shard_fn(Shard.read(row["path"]), row["start"])
                )

    num_partitions = 4 * manifest.sparkSession.sparkContext.defaultParallelism
    repartitioned = manifest.select("path", "start").repartitionByRange(
        num_partitions, "start"
    )
    return repartitioned.mapInArrow(read_partition, schema)
