"""Summary metrics for the stored table by day, rolling window, month and year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.dates import (
    LOOKBACK_DAYS,
    format_date,
    month_start,
    run_dates_covering,
)
from skyledger.functions.numbers import is_finite
from skyledger.functions.ranges import WATCHED_DISTANCES, Range
from skyledger.operators.sigma_clip import sigma_clip
from skyledger.schemas import DATE, DISTANCE, ID, VELOCITY
from skyledger.sources.tables import read_table

OVERALL_PERIOD = "all"


def compute_metrics_per_run_date(
    approaches: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    distances: Range = WATCHED_DISTANCES,
) -> DataFrame:
    """Compute the daily run's metrics for each run date with a non-empty lookback window.

    As in the daily run, the metrics include the run date and ``selected_count`` excludes it.
    """
    daily_summaries = _summarize_by_day(
        approaches, F.count_if(distances.contains(DISTANCE)).alias("selected")
    )
    windows = daily_summaries.withColumn(
        "run_date", F.explode(run_dates_covering(DATE, lookback_days))
    )
    selected_count = F.when(
        F.col(DATE) < F.col("run_date"), F.col("selected")
    ).otherwise(0)
    run_summaries = windows.groupBy("run_date").agg(
        *metrics.merge_aggregates(), F.sum(selected_count).alias("selected_count")
    )
    return run_summaries.select(
        "run_date", "row_count", *metrics.report(), "selected_count"
    )


def compute_metrics_per_period(approaches: DataFrame) -> DataFrame:
    """Compute the metrics and exact distinct object count per day, month, year and overall."""
    periods = F.array_prepend(_rollup_periods(DATE), format_date(DATE))
    partial_aggs = _summarize_by_day(approaches).withColumn(
        "period", F.explode(periods)
    )
    # Emit the overall row even if the table is empty.
    overall_row = approaches.sparkSession.range(0, 1, 1, 1).select(
        F.lit(OVERALL_PERIOD).alias("period")
    )
    partial_aggs = partial_aggs.unionByName(overall_row, allowMissingColumns=True)
    summaries = partial_aggs.groupBy("period").agg(*metrics.merge_aggregates())

    # Count objects by the set of months they appear in; the date range keeps these sets small.
    months = F.sort_array(F.collect_set(month_start(DATE))).alias("months")
    month_set_counts = approaches.groupBy(ID).agg(months).groupBy("months").count()
    active_periods = F.array_distinct(F.flatten(F.transform("months", _rollup_periods)))
    period_counts = month_set_counts.withColumn("period", F.explode(active_periods))
    objects_per_period = period_counts.groupBy("period").agg(
        F.sum("count").alias("objects")
    )
    # The table key makes ids unique within a day, so daily periods can use the row count.
    object_count = F.coalesce("objects", "row_count").alias("object_count")
    return summaries.join(objects_per_period, "period", "left").select(
        "period", "row_count", object_count, *metrics.report()
    )


def compute_clipped_velocity_stats(approaches: DataFrame) -> DataFrame:
    """Compute the monthly mean and standard deviation of velocity after 3-sigma clipping."""
    velocities = approaches.where(is_finite(VELOCITY)).select(
        month_start(DATE), VELOCITY
    )
    return sigma_clip(velocities, "month_start", VELOCITY).withColumnsRenamed(
        {"mean": "mean_velocity", "stddev": "stddev_velocity"}
    )


def _summarize_by_day(approaches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by date. Stored rows are unordered, so diameter ties go to the latest date, then lowest id."""
    tie_breaker = F.struct((-F.unix_date(DATE)).alias("age"), ID)
    return approaches.groupBy(DATE).agg(
        *metrics.summary_aggregates(tie_breaker), *extra_aggs
    )


def _rollup_periods(day: Column | str) -> Column:
    return F.array(
        F.date_format(day, "yyyy-MM"), F.date_format(day, "yyyy"), F.lit(OVERALL_PERIOD)
    )


def rolling_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily run's metrics and range count for every possible run date."""
    return compute_metrics_per_run_date(read_table(spark, data_dir, "asteroids"))


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the three metrics and the distinct object count by day, month, year and overall."""
    return compute_metrics_per_period(read_table(spark, data_dir, "asteroids"))


def clipped_velocity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly velocity statistics, excluding outliers such as values in the wrong unit."""
    return compute_clipped_velocity_stats(read_table(spark, data_dir, "asteroids"))
