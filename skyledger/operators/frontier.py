"""Compute the Pareto frontier of two measures without pairwise row comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered_groups import preceding_max, build_ordered_groups
from skyledger.workspace import materialize

# Bands are about 1.6% wide, so even the whole range of doubles has fewer than 100,000 of them.
_BANDS_PER_LOG_UNIT = 64


def pareto_frontier(
    df: DataFrame, keys: Sequence[str], low: str, high: str
) -> DataFrame:
    """Return the non-dominated rows of each group. Both measures must be finite.

    A row dominates another if its ``low`` is no greater, its ``high`` is no less, and at least one
    differs. A row is therefore kept if it has the maximum ``high`` for its ``low``, and a strictly
    greater ``high`` than every row with a smaller ``low``.
    """
    candidates_df = materialize(
        _prune_dominated_by_band(df, keys, low, high), "candidates"
    )
    maxima_df = candidates_df.groupBy(*keys, low).agg(F.max(high).alias(high))
    maxima_df = (
        build_ordered_groups(maxima_df, keys, [low])
        .with_columns(to_beat=preceding_max(high))
        .rows()
    )
    frontier_df = maxima_df.where(
        F.isnull("to_beat") | (F.col(high) > F.col("to_beat"))
    ).drop("to_beat")
    return lookup_join(candidates_df, frontier_df, [*keys, low, high], "left_semi")


def _prune_dominated_by_band(
    df: DataFrame, keys: Sequence[str], low: str, high: str
) -> DataFrame:
    """Prune most dominated rows with a small lookup of the maximum ``high`` per band of ``low``."""
    band = F.floor(F.signum(low) * F.log1p(F.abs(low)) * _BANDS_PER_LOG_UNIT)
    banded_df = df.withColumn("_band", band)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds_df = banded_df.groupBy(*keys, "_band").agg(
        F.max(F.max(high)).over(preceding_window).alias("_bar")
    )
    joined_df = lookup_join(
        banded_df, materialize(thresholds_df, "bands"), [*keys, "_band"]
    )
    return joined_df.where(F.isnull("_bar") | (F.col(high) > F.col("_bar"))).drop(
        "_band", "_bar"
    )
