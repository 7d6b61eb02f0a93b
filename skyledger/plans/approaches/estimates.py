"""Sketch-based estimates for queries that run too often to scan the source rows each time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.arrays import count_less_than
from skyledger.functions.dates import LOOKBACK_DAYS, month_start, run_dates_covering
from skyledger.functions.numbers import is_finite, nan_to_null
from skyledger.operators.joins import lookup_join
from skyledger.operators.loads import has_null_key
from skyledger.operators.range_sums import explode_date_ranges
from skyledger.operators.sketches import (
    NUM_QUANTILE_POINTS,
    build_hll_sketches,
    build_quantile_sketches,
)
from skyledger.plans.approaches.ranges import REQUEST_BOUNDS
from skyledger.schemas import DATE, DISTANCE, ID
from skyledger.sources.tables import read_table
from skyledger.workspace import resolve_output_path, save

PERCENTILES = (1, 25, 50, 75, 99)


def object_sketches(loads_df: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of object ids for each date."""
    return build_hll_sketches(loads_df.where(~has_null_key()), [DATE], ID)


def estimate_objects_per_window(
    sketches_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate the distinct id count in each run date's lookback window by merging daily sketches."""
    windows_df = sketches_df.withColumn(
        "run_date", F.explode(run_dates_covering(DATE, lookback_days))
    )
    return windows_df.groupBy("run_date").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_objects"),
    )


def estimate_distance_percentiles(
    approaches_df: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of the finite miss distances, without interpolation."""
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError("percents must lie between 0 and 100")
    distances_df = approaches_df.where(is_finite(DISTANCE)).select(
        month_start(DATE), DISTANCE
    )
    monthly_sketches_df = build_quantile_sketches(
        distances_df, ["month_start"], DISTANCE
    )
    point_index = F.least(
        (F.col("percent") * NUM_QUANTILE_POINTS / 100).cast("int"),
        F.lit(NUM_QUANTILE_POINTS - 1),
    )
    return monthly_sketches_df.withColumn(
        "percent", F.explode(F.lit(list(percents)))
    ).select(
        "month_start",
        "percent",
        "value_count",
        F.get("marks", point_index).alias("distance_km"),
    )


def distance_summaries(approaches_df: DataFrame) -> DataFrame:
    """Return each date's row count, distance count and quantile points, treating NaN as null."""
    return build_quantile_sketches(
        approaches_df.withColumn(DISTANCE, nan_to_null(DISTANCE)), [DATE], DISTANCE
    )


def estimate_matches(requests_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Count the rows in each request's date range and estimate how many are in its distance range.

    The date range count is exact. Each of the two distance bounds adds at most ``RANK_ERROR``
    to the error in the estimated fraction of matching distances.
    """

    def count_points_below(bound_col: str) -> Column:
        return count_less_than(F.col("marks"), F.col(bound_col), NUM_QUANTILE_POINTS)

    selectivity = (
        count_points_below("to_km") - count_points_below("from_km")
    ) / NUM_QUANTILE_POINTS
    estimated_matches = F.when(
        F.col("from_km") < nan_to_null("to_km"), selectivity * F.col("value_count")
    )
    request_dates_df = explode_date_ranges(
        requests_df.select(*REQUEST_BOUNDS).distinct(), summaries_df
    )
    estimates_df = (
        request_dates_df.join(summaries_df, DATE)
        .groupBy(*REQUEST_BOUNDS)
        .agg(
            F.sum("row_count").alias("dated_count"),
            F.round(F.sum(estimated_matches)).cast("bigint").alias("approx_count"),
        )
    )
    count_cols = ["dated_count", "approx_count"]
    joined_df = lookup_join(requests_df, estimates_df, REQUEST_BOUNDS, "left")
    return joined_df.select("request_id", *count_cols).fillna(0, count_cols)


def approx_distinct_objects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily sketches, then estimate distinct objects per lookback window from those alone."""
    sketches_df = object_sketches(read_table(spark, data_dir, "approach_loads"))
    return estimate_objects_per_window(
        save(sketches_df, resolve_output_path(spark, output_dir, "object_sketches"))
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly miss distance percentiles to help choose range bounds."""
    return estimate_distance_percentiles(read_table(spark, data_dir, "asteroids"))


def approx_range_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily summaries, then estimate each range request's row count from those alone."""
    summaries_df = distance_summaries(read_table(spark, data_dir, "asteroids"))
    saved_df = save(
        summaries_df, resolve_output_path(spark, output_dir, "distance_summaries")
    )
    return estimate_matches(read_table(spark, data_dir, "range_requests"), saved_df)
