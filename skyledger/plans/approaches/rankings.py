"""Rankings of approaches by diameter, miss distance and collision time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import month_start
from skyledger.functions.metrics import SECONDS_PER_HOUR, collision_seconds
from skyledger.functions.numbers import is_finite, is_positive_finite, nan_to_null
from skyledger.operators.frontier import pareto_frontier
from skyledger.schemas import (
    DATE,
    DIAMETER_MAX,
    DISTANCE,
    HAZARDOUS,
    ID,
    KEY_COLUMNS,
    NAME,
    VELOCITY,
)
from skyledger.sources.tables import read_table


def get_largest_approaches(approaches: DataFrame) -> DataFrame:
    """Return all rows tied for the maximum estimated diameter."""
    max_diameter = approaches.agg(F.max(nan_to_null(DIAMETER_MAX))).scalar()
    return approaches.where(F.col(DIAMETER_MAX) == max_diameter).select(
        *KEY_COLUMNS, NAME, DIAMETER_MAX
    )


def get_closest_per_day(approaches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` closest approaches per date. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(DATE).orderBy(DISTANCE, ID))
    ranked = approaches.where(is_finite(DISTANCE)).withColumn("place", rank)
    closest = ranked.where(F.col("place") <= top_n)
    return closest.select(DATE, "place", ID, NAME, HAZARDOUS, DISTANCE)


def get_most_urgent_objects(approaches: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` hazardous objects by minimum collision time (miss distance / velocity)."""
    hazardous_df = approaches.where(
        F.col(HAZARDOUS) & is_finite(DISTANCE) & is_positive_finite(VELOCITY)
    )
    collision_hours = (collision_seconds() / SECONDS_PER_HOUR).alias("collision_hours")
    min_per_object = hazardous_df.groupBy(ID).agg(
        F.min(F.struct(collision_hours, DATE, NAME)).alias("worst")
    )
    top_objects = (
        min_per_object.select(ID, "worst.*").orderBy("collision_hours", ID).limit(top_n)
    )
    # The unpartitioned window is safe because its input is limited to top_n rows.
    rank = F.row_number().over(Window.orderBy("collision_hours", ID))
    return top_objects.select(rank.alias("place"), ID, NAME, DATE, "collision_hours")


def compute_pareto_frontier(approaches: DataFrame) -> DataFrame:
    """Compute each month's Pareto frontier, maximising diameter and minimising miss distance."""
    valid_df = approaches.where(is_finite(DIAMETER_MAX, DISTANCE))
    valid_df = valid_df.select(
        month_start(DATE), *KEY_COLUMNS, NAME, DIAMETER_MAX, DISTANCE
    )
    return pareto_frontier(valid_df, ["month_start"], low=DISTANCE, high=DIAMETER_MAX)


def largest_diameter_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored approaches tied for the maximum diameter; the metric reports only one."""
    return get_largest_approaches(read_table(spark, data_dir, "asteroids"))


def closest_approaches_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten closest approaches for each date."""
    return get_closest_per_day(read_table(spark, data_dir, "asteroids"))


def hazardous_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 potentially hazardous objects with the lowest collision hours."""
    return get_most_urgent_objects(read_table(spark, data_dir, "asteroids"))


def size_distance_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's Pareto-optimal stored approaches by diameter and miss distance."""
    return compute_pareto_frontier(read_table(spark, data_dir, "asteroids"))
