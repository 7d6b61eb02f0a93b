"""Intermediate steps of the three summary metrics, across all ``approach_loads`` batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.numbers import nan_to_null
from skyledger.operators.loads import LOAD_ORDER, with_load_position
from skyledger.plans.feed.extraction import compute_row_metrics
from skyledger.schemas import DIAMETER_MAX
from skyledger.sources.tables import read_table


def hazardous_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged as potentially hazardous."""
    return _compute_load_metrics(spark, data_dir).select("potentially_hazardous_count")


def greatest_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum estimated diameter, ignoring NaN."""
    return _read_loads(spark, data_dir).agg(
        F.max(nan_to_null(DIAMETER_MAX)).alias(DIAMETER_MAX)
    )


def largest_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name from the first row with the maximum estimated diameter."""
    return _compute_load_metrics(spark, data_dir).select("name_with_max_estimated_diam")


def first_loaded_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row in arrival order, which is the order used to break ties."""
    return _read_loads(spark, data_dir).orderBy(*LOAD_ORDER).limit(1)


def collision_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's collision time: the hours the object takes to travel its miss distance."""
    hours = (metrics.collision_seconds() / metrics.SECONDS_PER_HOUR).alias(
        "collision_hours"
    )
    return _read_loads(spark, data_dir).select("batch_id", "row_no", hours)


def least_collision_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum collision time in hours."""
    return _compute_load_metrics(spark, data_dir).select("min_collision_hours")


def _read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "approach_loads")


def _compute_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_row_metrics(with_load_position(_read_loads(spark, data_dir)))
