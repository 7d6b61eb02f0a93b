"""Corrections for invalid stored measures whose intended value is unambiguous."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.metrics import SECONDS_PER_HOUR
from skyledger.functions.numbers import is_finite
from skyledger.schemas import APPROACH_COLUMNS, DIAMETER_MAX, DIAMETER_MIN, VELOCITY
from skyledger.sources.tables import read_table

# A body that orbits the Sun passes the Earth at no more than about 72 km/s.
MAX_VELOCITY_KM_SEC = 100.0


def repair_rows(
    approaches: DataFrame, max_velocity_km_sec: float = MAX_VELOCITY_KM_SEC
) -> DataFrame:
    """Return only the corrected rows, ready to upsert, with the applied fixes listed in ``repairs``.

    ``swapped_diameters``: the minimum diameter exceeds the maximum, understating the object's size.
    ``velocity_per_hour``: the velocity is implausible in km/s but plausible in km/h. A single
    such row can make the minimum collision hours 3600 times too small.
    """
    min_diameter = F.col(DIAMETER_MIN)
    max_diameter = F.col(DIAMETER_MAX)
    velocity = F.col(VELOCITY)
    is_swapped = is_finite(DIAMETER_MIN, DIAMETER_MAX) & (min_diameter > max_diameter)
    is_km_per_hour = (velocity > max_velocity_km_sec) & (
        velocity <= max_velocity_km_sec * SECONDS_PER_HOUR
    )
    repair_labels = F.when(is_swapped, "swapped_diameters"), F.when(
        is_km_per_hour, "velocity_per_hour"
    )
    corrections = {
        DIAMETER_MIN: F.when(is_swapped, max_diameter).otherwise(min_diameter),
        DIAMETER_MAX: F.when(is_swapped, min_diameter).otherwise(max_diameter),
        VELOCITY: F.when(is_km_per_hour, velocity / SECONDS_PER_HOUR).otherwise(
            velocity
        ),
        "repairs": F.concat_ws(",", *repair_labels),
    }
    return (
        approaches.select(*APPROACH_COLUMNS)
        .where(is_swapped | is_km_per_hour)
        .withColumns(corrections)
    )


def measure_repairs(
    spark: SparkSession, data_dir: str, max_velocity_km_sec: float = MAX_VELOCITY_KM_SEC
) -> DataFrame:
    """Return corrections for stored rows with swapped diameters or a velocity in the wrong unit."""
    return repair_rows(read_table(spark, data_dir, "asteroids"), max_velocity_km_sec)
