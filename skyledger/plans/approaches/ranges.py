"""Date and distance range queries. Lower bounds are inclusive and upper bounds are exclusive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import DEFAULT_RUN_DATE, lookback_start, month_start
from skyledger.functions.numbers import is_finite, nan_to_null
from skyledger.functions.ranges import WATCHED_DISTANCES, Range
from skyledger.operators.joins import lookup_join
from skyledger.operators.range_sums import compute_prefix_sums_by_date
from skyledger.schemas import DATE, DISTANCE, HAZARDOUS, ID, NAME
from skyledger.sources.tables import read_table

REQUEST_BOUNDS = ("start_date", "end_date", "from_km", "to_km")
DEFAULT_DATES = Range(lookback_start(DEFAULT_RUN_DATE), DEFAULT_RUN_DATE)

BAND_WIDTH_KM = 5_000_000
LAST_BAND_KM = 75_000_000
NO_BAND = -1


def select_names(approaches: DataFrame, dates: Range, distances: Range) -> DataFrame:
    """Return the name of every approach within both ranges, without deduplicating."""
    return approaches.where(dates.contains(DATE) & distances.contains(DISTANCE)).select(
        NAME
    )


def count_matches(requests: DataFrame, approaches: DataFrame) -> DataFrame:
    """Return exact total and hazardous approach counts within each request's ranges.

    Each count is a difference of prefix sums: rows below ``to_km`` minus rows below ``from_km``.
    Requests with identical bounds are computed once.
    """
    count_columns = ["match_count", "potentially_hazardous_count"]
    events = approaches.where(nan_to_null(DISTANCE).isNotNull()).select(
        ID,
        DATE,
        F.col(DISTANCE).alias("km"),
        F.lit(1).alias("match_count"),
        F.col(HAZARDOUS)
        .eqNullSafe(True)
        .cast("int")
        .alias("potentially_hazardous_count"),
    )
    bounds = requests.where(F.col("from_km") < nan_to_null("to_km")).select(
        *REQUEST_BOUNDS
    )
    endpoints = F.stack(F.lit(2), "from_km", F.lit(-1), "to_km", F.lit(1)).alias(
        "km", "sign"
    )
    prefix_sums = compute_prefix_sums_by_date(
        events, bounds.distinct().select("*", endpoints), ["km"], count_columns, False
    )
    range_counts = prefix_sums.groupBy(*REQUEST_BOUNDS).agg(
        *(
            F.sum(F.col(column) * F.col("sign")).alias(column)
            for column in count_columns
        )
    )
    request_counts = lookup_join(requests, range_counts, REQUEST_BOUNDS, "left")
    return request_counts.select("request_id", *count_columns).fillna(0, count_columns)


def count_by_distance_band(approaches: DataFrame) -> DataFrame:
    """Count approaches per month and miss distance band; invalid distances go to ``NO_BAND``."""
    capped_km = F.floor(F.least(F.col(DISTANCE), F.lit(LAST_BAND_KM)))
    is_valid = is_finite(DISTANCE) & (F.col(DISTANCE) >= 0)
    band = F.when(is_valid, capped_km - capped_km % BAND_WIDTH_KM).otherwise(NO_BAND)
    band_counts = approaches.groupBy(month_start(DATE), band.alias("band_from_km")).agg(
        F.count("*").alias("row_count"),
        F.count_if(HAZARDOUS).alias("potentially_hazardous_count"),
    )
    month_total = F.sum("row_count").over(Window.partitionBy("month_start"))
    return band_counts.withColumn("month_share", F.col("row_count") / month_total)


def names_in_range(
    spark: SparkSession,
    data_dir: str,
    dates: Range = DEFAULT_DATES,
    distances: Range = WATCHED_DISTANCES,
) -> DataFrame:
    """Return the names of the stored approaches within a date range and a distance range."""
    return select_names(read_table(spark, data_dir, "asteroids"), dates, distances)


def range_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching approaches for all range requests in one job."""
    requests = read_table(spark, data_dir, "range_requests")
    return count_matches(requests, read_table(spark, data_dir, "asteroids"))


def distance_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly histogram of approaches by miss distance band."""
    return count_by_distance_band(read_table(spark, data_dir, "asteroids"))
