"""Connected components of a similarity graph, comparing only members of the same group.

Candidate pairs are never materialized. A task compares rows within a *tile* of bounded weight,
skips pairs it has already connected, and emits one edge per member. A group too large for one tile
is hash-partitioned into blocks, and each block is compared with the next. This ring pass connects a
large group of near-duplicates in linear time. Members outside the group's largest component by
weight are then compared with every block, so no connection is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import ragged
from skyledger.llm.frames import get_shuffle_partitions, stage
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join

# A factory builds a predicate for one tile. Given a row index and an array of candidate indices,
# the predicate returns a mask of the candidates that are similar to that row.
Test = Callable[[int, np.ndarray], np.ndarray]
TestFactory = Callable[[pa.RecordBatch], Test]


def find_components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: TestFactory,
    block_weight: int,
) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest id in its component.

    ``members`` has ``group``, ``id`` and a ``weight`` of at most ``block_weight``. ``payloads`` has
    each ``id`` with the columns the predicate needs. Root nodes have no output row of their own.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_weight)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _compare_tiles(tiles.join(payloads, "id"), make_predicate)

    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("members"), count_blocks(F.sum("weight")).alias("blocks")
    )
    multi_member_groups = group_sizes.where(F.col("members") > 1).drop("members")
    candidates = stage(lookup_join(members, multi_member_groups, ["group"]), "members")
    block = F.pmod(F.xxhash64("id"), "blocks")
    ring_blocks = F.array_distinct(F.array(block, (block + 1) % F.col("blocks")))
    ring_tiles = _assign_tiles(
        candidates.withColumn("label", F.col("id")),
        ring_blocks,
        lambda idx: (idx,),
        asks=True,
    )
    roots = connected_components(find_edges(ring_tiles))

    # With three blocks or fewer, the ring pass has already compared every pair of blocks.
    large_groups = candidates.where(F.col("blocks") > 3)
    if large_groups.isEmpty():
        return roots
    labelled_df = large_groups.join(roots, F.col("id") == F.col("node"), "left").select(
        *large_groups.columns, F.coalesce("root", "id").alias("label")
    )
    component_weights = labelled_df.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "label"))["label"].alias("core"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
    )
    unresolved_df = stage(
        lookup_join(
            labelled_df, largest_components.where("outer_blocks > 0"), ["group"]
        ),
        "members",
    )
    if unresolved_df.isEmpty():
        return roots
    outer_block = F.pmod(F.xxhash64("id"), "outer_blocks")
    non_core_df = unresolved_df.where(F.col("label") != F.col("core"))
    probes = _assign_tiles(
        non_core_df,
        _index_sequence("blocks"),
        lambda idx: (outer_block, idx),
        asks=True,
    )
    targets = _assign_tiles(
        unresolved_df,
        _index_sequence("outer_blocks"),
        lambda idx: (idx, block),
        asks=False,
    )
    return connected_components(roots.union(find_edges(probes.union(targets))))


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1)


def _assign_tiles(
    members: DataFrame,
    block_ids: Column,
    tile_key: Callable[[Column], tuple[Column, ...]],
    asks: bool,
) -> DataFrame:
    """Explode members over ``block_ids`` and assign tiles by hashing the group and ``tile_key``."""
    tile = F.xxhash64("group", *tile_key(F.col("visit"))).alias("tile")
    exploded_df = members.withColumn("visit", F.explode(block_ids))
    return exploded_df.select(tile, "id", "label", F.lit(asks).alias("asks"))


def _compare_tiles(tiles: DataFrame, make_predicate: TestFactory) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges: set[tuple[int, int]] = set()
        for tile in ragged.groups(batches, "tile"):
            edges.update(_spanning_edges(tile, make_predicate(tile)))
            if len(edges) > 100_000:
                yield _flush_edges(edges)
        yield _flush_edges(edges)

    # Cost scales with pair count rather than data size, so small partitions must not be coalesced.
    partitioned_df = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned_df.mapInArrow(compare_partition, "node long, root long")


def _spanning_edges(
    tile: pa.RecordBatch, is_similar: Test
) -> Iterator[tuple[int, int]]:
    """Compare each probe row (``asks``) with differently labelled rows and merge labels on a match."""
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    unvisited = np.ones(len(tile), bool)
    for row in np.flatnonzero(tile["asks"].to_numpy(zero_copy_only=False)):
        unvisited[row] = False
        candidates = np.flatnonzero(unvisited & (labels != labels[row]))
        if len(candidates) and len(matches := candidates[is_similar(row, candidates)]):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    changed = labels != initial_labels
    return zip(initial_labels[changed].tolist(), labels[changed].tolist())


def _flush_edges(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    nodes, roots = np.array(list(edges), np.int64).reshape(-1, 2).T
    edges.clear()
    return pa.record_batch({"node": nodes, "root": roots})
