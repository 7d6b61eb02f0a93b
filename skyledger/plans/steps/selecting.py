"""Intermediate steps of the range query on the ``asteroids`` table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.ranges import WATCHED_DISTANCES, Range
from skyledger.plans.approaches.ranges import DEFAULT_DATES
from skyledger.schemas import DATE, DISTANCE, NAME
from skyledger.sources.tables import named_view


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``asteroids`` table through a named view."""
    with named_view(spark, data_dir, "asteroids") as view_name:
        return spark.table(view_name)


def stored_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of every stored row, including duplicates."""
    return stored_rows(spark, data_dir).select(NAME)


def rows_in_dates(
    spark: SparkSession, data_dir: str, date_range: Range = DEFAULT_DATES
) -> DataFrame:
    """Filter the stored rows by date range only."""
    return stored_rows(spark, data_dir).where(date_range.contains(DATE))


def rows_in_distances(
    spark: SparkSession, data_dir: str, distance_range: Range = WATCHED_DISTANCES
) -> DataFrame:
    """Filter the stored rows by distance range only."""
    return stored_rows(spark, data_dir).where(distance_range.contains(DISTANCE))
