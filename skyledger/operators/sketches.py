"""Bounded-size sketches built with two-stage aggregation.

Each task builds a sketch for every group in its partition. With a plain aggregate, one task would
then merge all of a group's sketches, hundreds of thousands if the group spans a large table. Here
they are first merged in ``NUM_SHARDS`` independent shards, which bounds the final merge's fan-in.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SHARDS = 64

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
HLL_PRECISION = 14

# A frequent-items sketch tracking this many items has 2^14 slots. Its count error is at most
# 3.5 / slots times its row count, and an omitted item's true count is at most twice that.
MAX_TRACKED_ITEMS = 10_000
ITEM_COUNT_ERROR = 2 * 3.5 / 2**14

# Number of quantile points that summarize a group, selected from the points of its shards.
NUM_QUANTILE_POINTS = 256
_QUANTILE_POINTS_PER_SHARD = 512
_QUANTILE_ACCURACY = 2000

# Maximum difference (0.35%) between the fractions of quantile points and of values below any bound.
RANK_ERROR = (
    1 / (2 * NUM_QUANTILE_POINTS)
    + 1 / (2 * _QUANTILE_POINTS_PER_SHARD)
    + 1 / _QUANTILE_ACCURACY
)


def build_hll_sketches(df: DataFrame, keys: Sequence[str], item_col: str) -> DataFrame:
    """Return each group's ``row_count`` and a HyperLogLog ``sketch`` of its items."""
    shards_df = df.groupBy(*keys, _shard_id()).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(item_col, HLL_PRECISION).alias("sketch"),
    )
    return shards_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def find_frequent_items(df: DataFrame, item_col: str) -> DataFrame:
    """Return frequent non-null items with their ``approx_count`` and the ``total`` non-null count."""
    max_items = F.lit(MAX_TRACKED_ITEMS)
    top_items = F.call_function(
        "approx_top_k", F.col(item_col), max_items, max_items
    ).alias("leaders")
    shards_df = (
        df.dropna(subset=item_col)
        .groupBy(_shard_id())
        .agg(F.count("*").alias("rows"), top_items)
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    with_total_df = shards_df.withColumn(
        "total", F.sum("rows").over(Window.partitionBy())
    )
    counts_df = with_total_df.select(
        F.inline("leaders").alias(item_col, "count"), "total"
    )
    return counts_df.groupBy(item_col, "total").agg(
        F.sum("count").alias("approx_count")
    )


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``row_count``, non-null ``value_count`` and quantile points (``marks``).

    ``marks`` holds ``NUM_QUANTILE_POINTS`` values from the group in ascending order, each
    representing an equal fraction of its values. It is empty if all of the values are null.
    """
    ranks = [
        (i + 0.5) / _QUANTILE_POINTS_PER_SHARD
        for i in range(_QUANTILE_POINTS_PER_SHARD)
    ]
    fractions = F.from_json(F.lit(json.dumps(ranks)), "array<double>")
    shards_df = df.groupBy(*keys, _shard_id()).agg(
        F.count("*").alias("rows"),
        F.count(value_col).alias("weight"),
        F.percentile_approx(value_col, fractions, _QUANTILE_ACCURACY).alias("marks"),
    )
    # These windows process at most NUM_SHARDS * _QUANTILE_POINTS_PER_SHARD rows per group.
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("mark").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        "row_count": F.sum("rows").over(group_window),
        "value_count": F.sum("weight").over(group_window),
    }
    weighted_df = (
        shards_df.withColumns(totals)
        .withColumn("mark", F.explode_outer("marks"))
        .withColumn("through", F.sum("weight").over(cumulative_window))
    )

    def count_points_up_to(weight: Column) -> Column:
        return F.floor(
            F.try_divide(weight, F.col("value_count") * _QUANTILE_POINTS_PER_SHARD)
            * NUM_QUANTILE_POINTS
            + 0.5
        )

    repeat_count = count_points_up_to(F.col("through")) - count_points_up_to(
        F.col("through") - F.col("weight")
    )
    selected_points = F.collect_list(
        F.when(repeat_count > 0, F.array_repeat("mark", repeat_count.cast("int")))
    )
    return weighted_df.groupBy(*keys, *totals).agg(
        F.sort_array(F.flatten(selected_points)).alias("marks")
    )


def _shard_id() -> Column:
    # Shard by partition rather than by row so that each task builds only one sketch per group.
    return (F.spark_partition_id() % NUM_SHARDS).alias("shard")
