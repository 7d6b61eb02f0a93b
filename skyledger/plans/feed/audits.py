"""Feed validation, completeness checks and reconciliation against the stored table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import LOOKBACK_DAYS, format_date
from skyledger.operators import feed
from skyledger.operators.loads import get_latest_per_key
from skyledger.schemas import DATE, KEY_COLUMNS, VALUE_COLUMNS
from skyledger.sources.files import write_quarantine
from skyledger.sources.tables import read_documents, read_table
from skyledger.workspace import materialize, make_unique_path


def validate_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Count each response's validation errors by reason and quarantine invalid responses in full.

    A valid response is reported with the reason ``ok`` and its object count.
    """
    parsed = feed.parse_documents(responses)
    validated = parsed.withColumn(
        "object_count", feed.object_count(F.col("days"))
    ).drop("days")
    validated = materialize(validated, "checked_responses")
    is_rejected = F.col("status") == feed.REJECTED
    write_quarantine(validated.where(is_rejected).drop("object_count"), output_dir)

    ok_result = F.array(
        F.struct(F.lit("ok").alias("reason"), F.col("object_count").alias("n"))
    )
    return validated.select(
        "response_id",
        F.inline(F.when(is_rejected, F.col("faults")).otherwise(ok_result)),
    )


def find_windows_to_refetch(
    responses: DataFrame, window_days: int = LOOKBACK_DAYS + 1
) -> DataFrame:
    """Return request windows covering exactly the dates missing from all well-formed responses.

    All dates between the earliest and the latest requested date are checked.
    """
    days = feed.parse_documents(responses).select(
        "start_date", "end_date", F.explode_outer(F.col("days")[DATE]).alias(DATE)
    )
    coverage = days.agg(
        F.min("start_date").alias("first"),
        F.max("end_date").alias("last"),
        F.sort_array(F.collect_set(DATE)).alias("delivered"),
    )
    covered_dates = F.filter(
        "delivered", lambda day: day.between(F.col("first"), F.col("last"))
    )
    gap_starts = F.array_prepend(
        F.transform(covered_dates, lambda day: day + 1), F.col("first")
    )
    gap_ends = F.array_append(
        F.transform(covered_dates, lambda day: day - 1), F.col("last")
    )
    gaps = coverage.select(
        F.inline(F.arrays_zip(gap_starts, gap_ends)).alias("first", "last")
    )

    window_starts = F.sequence("first", "last", F.make_dt_interval(F.lit(window_days)))
    windows = gaps.where(F.col("first") <= F.col("last")).withColumn(
        "start", F.explode(window_starts)
    )
    window_end = F.least(F.date_add("start", window_days - 1), F.col("last"))
    return windows.select(
        format_date("start").alias("start_date"),
        format_date(window_end).alias("end_date"),
        (F.datediff(window_end, "start") + 1).alias("date_count"),
    )


def reconcile(responses: DataFrame, approaches: DataFrame) -> DataFrame:
    """Return the keys where the stored table differs from the feed's latest values.

    Only dates present in the feed are compared, including those with an empty object list.
    """
    parsed = materialize(
        feed.parse_documents(responses).drop("body"), "parsed_responses"
    )
    # Small enough to broadcast: at most one row per calendar day.
    feed_dates = F.broadcast(feed.explode_days(parsed).select(DATE).distinct())
    values = F.struct(*VALUE_COLUMNS)
    feed_rows = get_latest_per_key(feed.explode_approaches(parsed)).select(
        *KEY_COLUMNS, values.alias("sent")
    )
    stored_rows = approaches.join(feed_dates, DATE, "left_semi").select(
        *KEY_COLUMNS, values.alias("stored")
    )

    def get_name_if_different(column: str) -> Column:
        return F.when(
            ~F.col("sent")[column].eqNullSafe(F.col("stored")[column]), column
        )

    unmatched_status = F.when(F.isnull("stored"), "feed_only").when(
        F.isnull("sent"), "table_only"
    )
    differing_columns = F.concat_ws(",", *map(get_name_if_different, VALUE_COLUMNS))
    joined = feed_rows.join(stored_rows, list(KEY_COLUMNS), "full")
    return joined.where(~F.col("sent").eqNullSafe(F.col("stored"))).select(
        *KEY_COLUMNS,
        unmatched_status.otherwise("differs").alias("status"),
        F.when(unmatched_status.isNull(), differing_columns).alias("differing_columns"),
    )


def feed_validation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate every response and count its errors by reason."""
    responses = read_documents(spark, data_dir, "feed_responses")
    return validate_responses(
        responses, folder or make_unique_path(spark, "validation")
    )


def missing_date_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests needed to backfill dates the feed has never delivered."""
    return find_windows_to_refetch(read_documents(spark, data_dir, "feed_responses"))


def feed_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that are missing or stale in the stored table, or absent from the feed."""
    responses = read_documents(spark, data_dir, "feed_responses")
    return reconcile(responses, read_table(spark, data_dir, "asteroids"))
