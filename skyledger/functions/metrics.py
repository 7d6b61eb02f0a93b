"""Mergeable summary metrics for a set of approaches.

* ``potentially_hazardous_count``: the number of rows flagged as hazardous.
* ``name_with_max_estimated_diam``: the name of the object with the largest diameter.
* ``min_collision_hours``: the minimum time for any object to travel its miss distance.

``summary_aggregates`` summarizes rows, ``merge_aggregates`` rolls up summaries, and ``report``
derives the final metrics from a summary. Shared by batch reports, rollups and streaming jobs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numbers import nan_to_null
from skyledger.schemas import DIAMETER_MAX, DISTANCE, HAZARDOUS, NAME, VELOCITY

SECONDS_PER_HOUR = 3600
METRIC_COLUMNS = (
    "potentially_hazardous_count",
    "name_with_max_estimated_diam",
    "min_collision_hours",
)
METRIC_SCHEMA = "{} bigint, {} string, {} double".format(*METRIC_COLUMNS)


def collision_seconds() -> Column:
    """Divide miss distance by velocity, returning null for zero velocity or a NaN result."""
    return nan_to_null(F.try_divide(DISTANCE, VELOCITY))


def summary_aggregates(tiebreaker: Column) -> list[Column]:
    """Return aggregates over approach rows. Diameter ties go to the smallest ``tiebreaker``."""
    diameter = nan_to_null(DIAMETER_MAX)
    sort_key = F.struct((-diameter).alias("rank"), tiebreaker.alias("tie_order"), NAME)
    return [
        F.count("*").alias("row_count"),
        F.count_if(HAZARDOUS).alias("hazardous"),
        F.min(F.when(diameter.isNotNull(), sort_key)).alias("largest"),
        F.min(collision_seconds()).alias("least_seconds"),
    ]


def merge_aggregates() -> list[Column]:
    """Return aggregates that merge partial summaries into a single summary."""
    return [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum("hazardous"), F.lit(0)).alias("hazardous"),
        F.min("largest").alias("largest"),
        F.min("least_seconds").alias("least_seconds"),
    ]


def report() -> list[Column]:
    """Return the three metric columns derived from a summary."""
    values = (
        F.col("hazardous"),
        F.col("largest")[NAME],
        F.col("least_seconds") / SECONDS_PER_HOUR,
    )
    return [value.alias(name) for value, name in zip(values, METRIC_COLUMNS)]
