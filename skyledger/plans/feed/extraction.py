"""Rows and metrics extracted directly from the feed's JSON."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.dates import DEFAULT_RUN_DATE, LOOKBACK_DAYS, lookback_start
from skyledger.operators import feed
from skyledger.schemas import APPROACH_COLUMNS, DATE, ID, POSITION
from skyledger.sources.files import write_csv
from skyledger.sources.tables import read_documents
from skyledger.workspace import materialize, make_unique_path

OBJECT_KEY = ("response_id", "date_pos", "object_pos")


def flatten(responses: DataFrame) -> DataFrame:
    """Flatten well-formed responses into approach rows with their positions in the document."""
    approaches = feed.explode_approaches(feed.parse_documents(responses))
    return approaches.select(*OBJECT_KEY, *APPROACH_COLUMNS)


def compute_row_metrics(approaches: DataFrame) -> DataFrame:
    """Compute the three summary metrics as one row. Ties for largest object go to the first listed."""
    return approaches.agg(*metrics.summary_aggregates(F.col(POSITION))).select(
        *metrics.report()
    )


def extract_close_approaches(responses: DataFrame) -> DataFrame:
    """Extract all close approaches of each object, unlike ``flatten``, which keeps only the first."""
    approaches = feed.explode_objects(feed.parse_documents(responses)).select(
        *OBJECT_KEY,
        F.posexplode("listed.approaches").alias("approach_pos", "approach"),
        F.col("listed")[ID].alias(ID),
        DATE,
    )
    return approaches.select(*OBJECT_KEY, "approach_pos", ID, DATE, "approach.*")


def extract_dates_in_window(
    responses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the date keys from ``start_date`` to ``end_date`` inclusive, with their object counts.

    Responses for non-overlapping windows are filtered out at the scan, before any JSON is parsed.
    """
    overlaps_window = (F.col("start_date") <= end_date) & (
        F.col("end_date") >= start_date
    )
    days = feed.explode_days(feed.parse_documents(responses.where(overlaps_window)))
    return days.where(F.col(DATE).between(start_date, end_date)).select(
        "response_id", "date_pos", DATE, F.size("objects").alias("object_count")
    )


def feed_flatten(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten all responses into typed approach rows and export them as CSV."""
    approaches = materialize(
        flatten(read_documents(spark, data_dir, "feed_responses")), "feed_rows"
    )
    write_csv(approaches, folder or make_unique_path(spark, "flattened"))
    return approaches


def feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hazardous count, largest object and minimum collision hours for the whole feed."""
    parsed = feed.parse_documents(read_documents(spark, data_dir, "feed_responses"))
    return compute_row_metrics(feed.explode_approaches(parsed))


def all_close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every close approach in the feed, including the later ones the daily run ignores."""
    return extract_close_approaches(read_documents(spark, data_dir, "feed_responses"))


def feed_window_scan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report object counts per response and date within a run's lookback window."""
    responses = read_documents(spark, data_dir, "feed_responses")
    return extract_dates_in_window(
        responses, lookback_start(run_date, lookback_days), run_date
    )
