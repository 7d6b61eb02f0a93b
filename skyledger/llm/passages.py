"""Content-based sharding of a corpus, so that per-shard indexes find every duplicate window.

A *window* is a fixed number of consecutive symbols (words or bytes) in one document. Sharding by
document would require checking every document against every shard. Instead, each window is routed
to a single shard, and identical windows are routed to the same one:

1. The documents are packed into compressed blocks.
2. A window's *anchor* is its n-gram with the smallest hash (its minimiser). Identical windows have
   the same anchor, and adjacent windows usually share one. Anchors are counted across the whole
   corpus. A window whose anchor occurs only once cannot be a duplicate, and is not shuffled.
3. Every other anchor is assigned a route. A rare anchor is routed by one of the locations where it
   occurs, so that a duplicated text stays contiguous. A common anchor is routed by its own hash,
   which spreads a large group of duplicates across shards. For a very common anchor, each window is
   routed by its own hash.
4. Adjacent windows with the same route form a *passage*. Passages are deduplicated within their
   block and again in the shuffle, and each shard's matcher indexes its distinct passages.
5. The spans that the matchers report are joined back to the blocks and removed from the text.

Hashes are used only for routing. The matchers compare the actual symbols.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm import ragged
from skyledger.llm.frames import get_shuffle_partitions, stage, staged, select_texts
from skyledger.llm.words import Bytes, Words, hash_ngrams, mix64, sliding_reduce

# Marks symbols [start, stop) of a passage for removal from documents with doc_id >= from_doc.
SPAN_DTYPE = np.dtype(
    [("passage", "<i4"), ("start", "<i4"), ("stop", "<i4"), ("from_doc", "<i8")]
)

# Maps a shard's passages (text, copies, first_doc, last_doc) to spans sorted by passage.
Matcher = Callable[[pa.Table], np.ndarray]

_BY_WINDOW = -1
_REGIONS = 256
_MAX_COUNT = 2**16 - 1

_PASSAGES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "text": pa.binary(),
        "first_doc": pa.int64(),
        "last_doc": pa.int64(),
        "block": pa.int64(),
        "starts": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class ShardingConfig:
    """Tuning parameters that bound the work per task. They do not affect the results."""

    block_bytes: int = ragged.BATCH_BYTES
    corpus_bytes_per_shard: int = 4 * 2**20
    most_rare: int = 64
    most_common: int = _MAX_COUNT - 1


@dataclass(frozen=True)
class WindowConfig:
    """Settings for sliding windows of ``width`` symbols, with anchors of ``anchor_width`` symbols."""

    symbols: type[Words] | type[Bytes]
    width: int
    anchor_width: int

    def __post_init__(self):
        if not 1 <= self.anchor_width < self.width:
            raise ValueError(
                "a window must be longer than its anchor, which has a symbol or more"
            )


def remove_matches(
    docs: DataFrame, windows: WindowConfig, matcher: Matcher, sharding: ShardingConfig
) -> DataFrame:
    """Remove the spans reported by ``matcher`` from each document.

    Returns one row per input row, with ``doc_id``, the original ``length`` in symbols, the removed
    ``spans`` and the remaining bytes in ``kept``.
    """
    blocks = _pack_blocks(select_texts(docs), sharding.block_bytes)
    matches = _find_matches(blocks, windows, matcher, sharding)
    return (
        _group_by_block(blocks)
        .cogroup(matches.groupBy("block"))
        .applyInArrow(
            lambda block, block_matches: _remove_spans(block, block_matches, windows),
            "doc_id long, length long, spans array<struct<start: long, stop: long>>, kept binary",
        )
    )


def removed_count() -> F.Column:
    """Return an expression for the total number of symbols in the removed ``spans``."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        "spans", zero, lambda total, span: total + span.stop - span.start
    )


def windows_to_spans(
    starts: np.ndarray, from_doc: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Merge the windows at the sorted ``starts`` into spans of the passages delimited by ``bounds``."""
    runs = ragged.run_bounds(starts - np.arange(len(starts)), from_doc)
    first = starts[runs[:-1]]
    last = starts[runs[1:] - 1]
    passage_idx = np.searchsorted(bounds, first, "right") - 1
    columns = (
        passage_idx,
        first - bounds[passage_idx],
        last - bounds[passage_idx] + width,
        from_doc[runs[:-1]],
    )
    return np.rec.fromarrays(columns, SPAN_DTYPE)


def window_start_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions with at least ``width`` symbols left in their sequence."""
    stops = np.maximum(bounds[:-1], bounds[1:] - width + 1)
    return ragged.interval_mask(bounds[:-1], stops, bounds[-1])


@staged
def _find_matches(
    blocks: DataFrame, windows: WindowConfig, matcher: Matcher, sharding: ShardingConfig
) -> DataFrame:
    """Return the ``block``, in-block ``starts`` and ``spans`` to remove for each matched passage."""
    corpus_bytes = blocks.agg(F.sum("size")).first()[0] or 0
    router = _PassageRouter(
        windows, sharding, corpus_bytes // sharding.corpus_bytes_per_shard + 1
    )
    num_partitions = min(get_shuffle_partitions(blocks.sparkSession), router.shards)

    anchor_counts = blocks.mapInArrow(
        router.count_anchors,
        "bucket int, block long, anchors binary, counts binary, regions binary",
    )
    routes = anchor_counts.groupBy("bucket").applyInArrow(
        lambda bucket_counts: router.route_anchors(bucket_counts),
        "bucket int, block long, anchors binary, routes binary",
    )
    extracted = (
        _group_by_block(blocks)
        .cogroup(routes.groupBy("block"))
        .applyInArrow(
            lambda block, block_routes: router.cut_passages(block, block_routes),
            from_arrow_schema(_PASSAGES_SCHEMA),
        )
    )
    passages = stage(extracted, "passages")

    digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("digest")
    distinct_passages = passages.groupBy("shard", "text").agg(
        F.sum(F.size("starts")).alias("copies"),
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
    )
    shards = (
        distinct_passages.select("*", digest)
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )
    matches = shards.applyInArrow(
        lambda shard: _match_shard(shard, matcher), "digest binary, spans binary"
    )
    return (
        passages.select(digest, "block", "starts")
        .join(matches, "digest")
        .drop("digest")
    )


def _group_by_block(blocks: DataFrame) -> GroupedData:
    return blocks.select("block", "content").groupBy("block")


def _pack_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in ragged.rebatch_by_text_size(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {"content": [bytes(sink.getvalue())], "size": [batch.nbytes]}
            )

    packed = texts.mapInArrow(pack_partition, "content binary, size long")
    return stage(packed.withColumn("block", F.monotonically_increasing_id()), "blocks")


def _deserialize_block(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


@dataclass(frozen=True)
class _PassageRouter:
    """Executor-side steps that turn blocks into passages, with one anchor-count bucket per shard."""

    windows: WindowConfig
    sharding: ShardingConfig
    shards: int

    def count_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct anchors by bucket, with counts and first-occurrence regions."""
        for batch in batches:
            for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
                ngrams, positions = self._anchor_places(
                    self.windows.symbols.of(_deserialize_block(content)["text"])
                )
                keys, first_idx, counts = np.unique(
                    self._keys(ngrams[positions]), True, return_counts=True
                )
                bounds = ragged.run_bounds(keys >> 32)
                regions = positions[first_idx] * _REGIONS // max(1, len(ngrams))
                yield pa.record_batch(
                    {
                        "bucket": (keys[bounds[:-1]] >> 32).astype(np.int32),
                        "block": np.full(len(bounds) - 1, block_id),
                        "anchors": ragged.as_binary(keys.astype("<u4"), bounds),
                        "counts": ragged.as_binary(
                            counts.clip(0, _MAX_COUNT).astype("<u2"), bounds
                        ),
                        "regions": ragged.as_binary(regions.astype(np.uint8), bounds),
                    }
                )

    def route_anchors(self, bucket_counts: pa.Table) -> pa.Table:
        """Return the repeated anchors and their routes for each block in one bucket."""
        anchors, bounds = ragged.flat_numbers(bucket_counts["anchors"], "<u4")
        distinct_anchors, inverse = np.unique(anchors, return_inverse=True)
        total_counts = np.bincount(
            inverse, ragged.flat_numbers(bucket_counts["counts"], "<u2")[0]
        )[inverse]

        block_ids = np.repeat(bucket_counts["block"].to_numpy(), np.diff(bounds))
        regions = block_ids * _REGIONS + ragged.flat_bytes(bucket_counts["regions"])[0]
        max_region_hash = np.zeros(len(distinct_anchors), np.uint64)
        np.maximum.at(max_region_hash, inverse, mix64(regions.view(np.uint64)))
        routes = np.select(
            [
                total_counts <= self.sharding.most_rare,
                total_counts <= self.sharding.most_common,
            ],
            [
                (max_region_hash % self.shards).astype("<i4")[inverse],
                bucket_counts["bucket"][0].as_py(),
            ],
            _BY_WINDOW,
        )

        repeated_idx = np.flatnonzero(total_counts > 1)
        bounds = np.searchsorted(repeated_idx, bounds)
        columns = {
            "bucket": bucket_counts["bucket"],
            "block": bucket_counts["block"],
            "anchors": ragged.as_binary(anchors[repeated_idx], bounds),
            "routes": ragged.as_binary(routes[repeated_idx].astype("<i4"), bounds),
        }
        return pa.table(columns).filter(np.diff(bounds) > 0)

    def cut_passages(self, block: pa.Table, block_routes: pa.Table) -> pa.Table:
        """Extract a block's distinct passages, with their offsets in the block as ``starts``."""
        docs = _deserialize_block(block["content"][0])
        symbols = self.windows.symbols.of(docs["text"])
        starts, stops, shards = self._passages(symbols, block_routes)
        doc_ids = docs["doc_id"].to_numpy()[
            np.searchsorted(symbols.bounds, starts, "right") - 1
        ]
        shard_order = np.argsort(shards, kind="stable")
        batches = []
        for chunk in ragged.chunk_slices(
            (stops - starts)[shard_order], self.sharding.block_bytes // 4
        ):
            indices = shard_order[chunk]
            text_ids, texts = ragged.numbered(
                symbols.excerpts(starts[indices], stops[indices])
            )
            indices = indices[np.argsort(text_ids, kind="stable")]
            bounds = ragged.lengths_to_bounds(np.bincount(text_ids))
            columns = [
                shards[indices[bounds[:-1]]],
                texts,
                np.minimum.reduceat(doc_ids[indices], bounds[:-1]),
                np.maximum.reduceat(doc_ids[indices], bounds[:-1]),
                pa.repeat(block["block"][0], len(texts)),
                ragged.as_lists(starts[indices].astype(np.int32), bounds),
            ]
            batches.append(pa.record_batch(columns, _PASSAGES_SCHEMA))
        return pa.Table.from_batches(batches, _PASSAGES_SCHEMA)

    def _passages(
        self, symbols: Words | Bytes, block_routes: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start, stop and shard of each run of adjacent windows with the same route."""
        low_bits, bounds = ragged.flat_numbers(block_routes["anchors"], "<u4")
        keys = (
            np.repeat(
                block_routes["bucket"].to_numpy().astype(np.int64), np.diff(bounds)
            )
            << 32
            | low_bits
        )
        key_order = np.argsort(keys)

        hashes = symbols.hashes()
        anchors = self._anchors(self._grams(hashes), symbols.bounds)
        runs = ragged.run_bounds(anchors)
        valid_runs = np.flatnonzero(anchors[runs[:-1]])
        found, key_idx = ragged.find_sorted(
            keys[key_order], self._keys(anchors[runs[valid_runs]])
        )
        lengths = np.diff(runs)[valid_runs[found]]
        starts = ragged.concat_ranges(runs[valid_runs[found]], lengths)
        routes = np.repeat(
            ragged.flat_numbers(block_routes["routes"], "<i4")[0][key_order[key_idx]],
            lengths,
        )
        if (is_per_window := routes == _BY_WINDOW).any():
            routes[is_per_window] = (
                hash_ngrams(hashes, self.windows.width)[starts[is_per_window]]
                % self.shards
            )

        runs = ragged.run_bounds(starts - np.arange(len(starts)), routes)
        return (
            starts[runs[:-1]],
            starts[runs[1:] - 1] + self.windows.width,
            routes[runs[:-1]],
        )

    @property
    def _grams_per_window(self) -> int:
        return self.windows.width - self.windows.anchor_width + 1

    def _grams(self, hashes: np.ndarray) -> np.ndarray:
        ngrams = hash_ngrams(hashes, self.windows.anchor_width)
        return np.maximum(ngrams, 1, out=ngrams)

    def _anchors(self, ngrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each window's anchor, or 0 if the window would cross a document boundary."""
        anchors = sliding_reduce(ngrams, self._grams_per_window, np.minimum)
        anchors[~window_start_mask(bounds, self.windows.width)[: len(anchors)]] = 0
        return anchors

    def _anchor_places(self, symbols: Words | Bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-gram hashes and the positions of those that anchor a window, including ties."""
        ngrams = self._grams(symbols.hashes())
        anchors = np.pad(
            self._anchors(ngrams, symbols.bounds), self._grams_per_window - 1
        )
        max_anchors = sliding_reduce(anchors, self._grams_per_window, np.maximum)
        return ngrams, np.flatnonzero(ngrams == max_anchors[: len(ngrams)])

    def _keys(self, anchors: np.ndarray) -> np.ndarray:
        """Hash each anchor to its bucket plus 32 low bits. Colliding anchors simply share a route."""
        return (mix64(anchors) % (self.shards << 32)).astype(np.int64)


def _match_shard(shard: pa.Table, matcher: Matcher) -> pa.Table:
    spans = matcher(shard)
    bounds = ragged.run_bounds(spans["passage"])
    digests = shard["digest"].take(spans["passage"][bounds[:-1]])
    return pa.table({"digest": digests, "spans": ragged.as_binary(spans, bounds)})


def _remove_spans(
    block: pa.Table, matches: pa.Table, windows: WindowConfig
) -> pa.Table:
    docs = _deserialize_block(block["content"][0])
    symbols = windows.symbols.of(docs["text"])
    doc_idx, starts, stops = _resolve_removal_spans(
        matches, docs["doc_id"].to_numpy(), symbols.bounds
    )
    span_bounds = np.searchsorted(doc_idx, np.arange(len(docs) + 1))
    local_offsets = [starts - symbols.bounds[doc_idx], stops - symbols.bounds[doc_idx]]

    data, byte_bounds = ragged.flat_bytes(docs["text"])
    starts, stops = symbols.byte_spans(starts, stops)
    retained_bytes = data[~ragged.interval_mask(starts, stops, len(data))]
    retained_bounds = (
        byte_bounds - ragged.lengths_to_bounds(stops - starts)[span_bounds]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "length": np.diff(symbols.bounds),
            "spans": ragged.as_lists(
                pa.StructArray.from_arrays(local_offsets, ["start", "stop"]),
                span_bounds,
            ),
            "kept": ragged.as_binary(retained_bytes, retained_bounds),
        }
    )


def _resolve_removal_spans(
    matches: pa.Table, doc_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and stop of each merged span to remove from a block."""
    positions, position_bounds = ragged.flat_lists(matches["starts"])
    spans, span_bounds = ragged.flat_numbers(matches["spans"], SPAN_DTYPE)
    passage_idx = ragged.segment_ids(position_bounds)
    counts = np.diff(span_bounds)[passage_idx]
    spans = spans[ragged.concat_ranges(span_bounds[passage_idx], counts)]
    positions = np.repeat(positions, counts)
    doc_idx = np.searchsorted(bounds, positions, "right") - 1
    to_remove = doc_ids[doc_idx] >= spans["from_doc"]

    # Pad by one position between documents so that spans never merge across a document boundary.
    padded = (positions + doc_idx)[to_remove]
    starts, stops = ragged.merge_intervals(
        padded + spans["start"][to_remove], padded + spans["stop"][to_remove]
    )
    doc_idx = np.searchsorted(bounds + np.arange(len(bounds)), starts, "right") - 1
    return doc_idx, starts - doc_idx, stops - doc_idx
