"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered_groups import build_ordered_groups, running_sum


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null ``value_count`` and one quantile column per named fraction.

    Results match Spark's ``percentile``, with linear interpolation. That function holds a group's
    distinct values in one task's memory; here they are counted and ranked in parallel.
    """
    counts_df = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    group_sizes_df = counts_df.groupBy(*keys).agg(F.sum("copies").alias("value_count"))
    ranked_groups = build_ordered_groups(counts_df, keys, [value_col]).with_columns(
        rank_end=running_sum("copies")
    )

    def value_at(rank: Column) -> Column:
        contains_rank = (F.col("rank_end") - F.col("copies") <= rank) & (
            rank < F.col("rank_end")
        )
        return F.max(F.when(contains_rank, F.col(value_col).cast("double")))

    def quantile(fraction: float) -> Column:
        position = (F.col("value_count") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    return (
        lookup_join(ranked_groups.rows(), group_sizes_df, keys)
        .groupBy(*keys, "value_count")
        .agg(*(quantile(fraction).alias(name) for name, fraction in fractions.items()))
    )
