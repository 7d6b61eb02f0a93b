"""Reports on duplicate and late-arriving responses. No JSON is parsed here."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered_groups import preceding_max, build_ordered_groups
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize


def find_duplicate_responses(responses: DataFrame) -> DataFrame:
    """Return successful responses that duplicate an earlier body, with the first response's id.

    The upsert is idempotent, but the metrics and the export count duplicate rows again. Full bodies
    are compared by their SHA-256 digest, so they are read once and never shuffled.
    """
    successful = responses.where(
        (F.col("http_status") == HTTPStatus.OK.value) & (F.col("body") != "")
    )
    digest = F.sha2("body", 256).alias("digest")
    body_bytes = F.octet_length("body").cast("bigint")
    digests = successful.select(
        "response_id", "fetched_at", digest, body_bytes.alias("body_bytes")
    )
    digests = materialize(digests, "body_digests")
    first_responses = digests.groupBy("digest").agg(
        F.min(F.struct("fetched_at", "response_id"))["response_id"].alias(
            "first_response_id"
        ),
        F.count("*").alias("landing_count"),
    )
    duplicates = lookup_join(
        digests, first_responses.where(F.col("landing_count") > 1), ["digest"]
    )
    return duplicates.where(F.col("response_id") != F.col("first_response_id")).select(
        "response_id", "first_response_id", "landing_count", "body_bytes"
    )


def compute_lateness(responses: DataFrame) -> DataFrame:
    """Compute the number of out-of-order responses and the maximum delay per fetch date.

    Response ids define the arrival order. A response's delay is the number of whole seconds its
    fetch time lags the latest fetch time seen so far. This is how long a daily run would have to
    wait to see all of its responses.
    """
    arrivals = responses.select(F.lit(0).alias("feed"), "response_id", "fetched_at")
    ordered_arrivals = build_ordered_groups(arrivals, ["feed"], ["response_id"])
    rows = ordered_arrivals.with_columns(newest=preceding_max("fetched_at")).rows()
    delay = F.greatest("newest", "fetched_at") - F.col("fetched_at")
    return rows.groupBy(F.col("fetched_at").cast("date").alias("fetch_date")).agg(
        F.count("*").alias("response_count"),
        F.count_if(F.col("fetched_at") < F.col("newest")).alias("late_count"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


def repeated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report responses with duplicate bodies, which inflate the metrics."""
    return find_duplicate_responses(read_table(spark, data_dir, "feed_responses"))


def response_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per day to determine when a daily run can safely start."""
    return compute_lateness(read_table(spark, data_dir, "feed_responses"))
