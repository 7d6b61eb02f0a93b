"""Intermediate steps for building feed requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import LOOKBACK_DAYS, format_date
from skyledger.sources.tables import read_table


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date window of each fetch, formatted as in the request."""
    bounds = [format_date(bound).alias(bound) for bound in ("start_date", "end_date")]
    return read_table(spark, data_dir, "feed_responses").select("response_id", *bounds)


def fetch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed requests per run date."""
    run_date = F.col("fetched_at").cast("date").alias("run_date")
    responses_by_date = read_table(spark, data_dir, "feed_responses").groupBy(run_date)
    return responses_by_date.agg(F.count("*").alias("fetch_count"))


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inclusive lookback window that a daily run requests on each fetch date."""
    start_date = F.date_sub("run_date", LOOKBACK_DAYS).alias("start_date")
    return fetch_dates(spark, data_dir).select(
        start_date, F.col("run_date").alias("end_date")
    )
