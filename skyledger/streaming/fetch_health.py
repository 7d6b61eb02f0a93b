"""Streaming jobs that track outages and recoveries of the remote feed.

Neither job reads response bodies. Responses may arrive out of order and arbitrarily late.
"""

from datetime import datetime, timedelta
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import timestamp_ntz_literal
from skyledger.operators.ordered_groups import preceding_min, build_ordered_groups
from skyledger.sources.files import write_by_date
from skyledger.sources.tables import stream_table
from skyledger.streaming.runs import next_delivery, update_aggregate
from skyledger.workspace import make_unique_path, save

DATE_WINDOW = ("start_date", "end_date")
OUTAGE_GAP = timedelta(minutes=30)
RECOVERY_WAIT = timedelta(hours=1)


def track_outages(
    responses_df: DataFrame, folder: str, gap: timedelta = OUTAGE_GAP
) -> DataFrame:
    """Sessionize each date window's failed fetches into outages, splitting on gaps over ``gap``.

    Failures in the same tumbling window of length ``gap`` always belong to one outage, so the
    stream keeps one state row per tumbling window, regardless of the number of failures. These
    pre-aggregated rows are then merged into outages.
    """
    time_bucket = F.window(
        "fetched_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    failures_df = responses_df.where(~_is_successful())
    totals_df = failures_df.groupBy(*DATE_WINDOW, time_bucket).agg(
        F.min("fetched_at").alias("first_failed_at"),
        F.max("fetched_at").alias("last_failed_at"),
        F.count("*").alias("failure_count"),
    )
    window_spec = Window.partitionBy(*DATE_WINDOW).orderBy("first_failed_at")
    is_new_outage = (
        F.col("first_failed_at") > F.lag("last_failed_at").over(window_spec) + gap
    )
    outages_df = (
        update_aggregate(totals_df, folder)
        .withColumn("outage", F.count_if(is_new_outage).over(window_spec))
        .groupBy(*DATE_WINDOW, "outage")
        .agg(
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failure_count").alias("failure_count"),
        )
    )
    return save(outages_df.drop("outage"), f"{folder}/result")


def track_recoveries(
    responses_df: DataFrame, folder: str, max_wait: timedelta = RECOVERY_WAIT
) -> DataFrame:
    """Match each failed fetch to the next success for its date window within ``max_wait``.

    A stream-stream join of failures and successes would pair all fetches in a busy hour and keep
    them in state indefinitely. Instead, both are appended to a narrow log table, and each delivery
    recomputes the matches from the earliest day it can affect.
    """
    spark = responses_df.sparkSession
    path = f"{folder}/result"
    fetches_df = responses_df.select(
        "response_id", "fetched_at", *DATE_WINDOW, _is_successful().alias("ok")
    )
    with next_delivery(fetches_df, folder) as delivery:
        first_day = delivery.new_rows.agg(
            (F.min("fetched_at") - max_wait).cast("date")
        ).first()[0]
        is_affected = F.col("fetched_at") >= F.lit(first_day).cast("timestamp_ntz")
        matched_df = match_recoveries(delivery.all_rows.where(is_affected), max_wait)
        dated_df = matched_df.withColumn("day", F.col("fetched_at").cast("date"))
        write_by_date(dated_df, "day", path)
    return spark.read.schema(dated_df.schema).parquet(path).drop("day")


def match_recoveries(fetches_df: DataFrame, max_wait: timedelta) -> DataFrame:
    """For each failed fetch, find the next ``ok`` fetch of its date window within ``max_wait``."""
    # Sort newest first. Failures sort first on ties, so a matching success must be strictly later.
    with_age_df = fetches_df.withColumn(
        "age", timestamp_ntz_literal(datetime(1970, 1, 1)) - F.col("fetched_at")
    )
    newest_first = build_ordered_groups(
        with_age_df, DATE_WINDOW, ["age", "ok", "response_id"]
    )
    success = F.when(F.col("ok"), F.struct("fetched_at", "response_id"))
    failures_df = (
        newest_first.with_columns(next=preceding_min(success))
        .rows()
        .where(~F.col("ok"))
    )

    recovery = F.when(
        F.col("next.fetched_at") <= F.col("fetched_at") + max_wait, F.col("next")
    )
    return failures_df.select(
        "response_id",
        "fetched_at",
        recovery["response_id"].alias("recovery_id"),
        recovery["fetched_at"].alias("recovered_at"),
    )


def _is_successful() -> Column:
    return F.col("http_status").eqNullSafe(HTTPStatus.OK.value)


def stream_fetch_outages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group the failed fetches of each date window into outages."""
    responses_df = stream_table(spark, data_dir, "feed_responses")
    return track_outages(responses_df, folder or make_unique_path(spark, "outages"))


def stream_retry_recovery(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Match each failed fetch to its first successful retry, if any."""
    responses_df = stream_table(spark, data_dir, "feed_responses")
    return track_recoveries(
        responses_df, folder or make_unique_path(spark, "recoveries")
    )
