"""Connected components of a graph, by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths
shrink by a factor in each iteration, the edge count never grows, and no step collects a node's full
adjacency list. As in a partial aggregation, each task first merges its own edges locally.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.workspace import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches merged at a time per task: a million edges at the default batch size.
_BATCHES_PER_MERGE = 100


def connected_components(df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to the ``root`` of its component, the minimum node id.

    ``df`` is an edge list with two non-null ``bigint`` columns. Roots have no output row.
    """
    src, dst = df.columns
    distinct_df = df.where(F.col(src) != F.col(dst)).distinct()
    edges_df = materialize(
        distinct_df.mapInArrow(_merge_partition_edges, "node bigint, root bigint"),
        "edges",
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
    return edges_df


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges, linking each node to its local component's minimum."""
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        non_root = nodes[root] != nodes
        yield pa.record_batch({"node": nodes[non_root], "root": nodes[root[non_root]]})


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), ["node"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees_df.where((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
