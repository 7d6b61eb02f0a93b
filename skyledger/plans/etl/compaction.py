"""Compact the archive of overlapping responses to those needed to rebuild the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import feed
from skyledger.schemas import KEY_COLUMNS
from skyledger.sources.tables import read_documents, table_path
from skyledger.workspace import SharedPath, materialize, make_unique_path, save

KEPT = "kept"
SUPERSEDED = "superseded"
UNLOADABLE = "unloadable"

_COUNT_COLUMNS = ("key_count", "current_count")


def classify_response_retention(responses: DataFrame) -> DataFrame:
    """Return each response's retention status and its counts of distinct and current keys.

    A key is current if no later response contains it. A response is ``kept`` if it has a current
    key and ``superseded`` otherwise. Responses the table would reject are ``unloadable`` and have
    null counts.
    """
    rows = feed.explode_approaches(feed.parse_documents(responses), outer=True)
    rows = materialize(
        rows.select("response_id", "fetched_at", "status", *KEY_COLUMNS), "listed_keys"
    )
    response_keys = (
        feed.filter_loadable(rows).dropna(subset=list(KEY_COLUMNS)).distinct()
    )
    key_counts = response_keys.groupBy("response_id").agg(
        F.count("*").alias("key_count")
    )
    latest_per_key = response_keys.groupBy(*KEY_COLUMNS).agg(
        F.max(F.struct("fetched_at", "response_id")).alias("last")
    )
    current_counts = latest_per_key.groupBy("last.response_id").agg(
        F.count("*").alias("current_count")
    )

    is_loadable = F.col("status") == feed.LOADED
    status = F.when(~is_loadable, UNLOADABLE).when(F.col("current_count") > 0, KEPT)
    count_exprs = (
        F.when(is_loadable, F.coalesce(c, F.lit(0))).alias(c) for c in _COUNT_COLUMNS
    )
    report = (
        rows.select("response_id", "status")
        .distinct()
        .join(key_counts, "response_id", "left")
    )
    report = report.join(current_counts, "response_id", "left")
    return report.select(
        "response_id", status.otherwise(SUPERSEDED).alias("status"), *count_exprs
    )


def landing_compaction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy the responses needed to rebuild the table to ``folder`` and return the retention report."""
    folder = folder or make_unique_path(spark, "compacted")
    source, target = (
        SharedPath(spark, table_path(d, "feed_responses")) for d in (data_dir, folder)
    )
    if f"{target}/".startswith(f"{source}/") or f"{source}/".startswith(f"{target}/"):
        raise ValueError("the compacted archive must not overlap its source")
    responses = read_documents(spark, data_dir, "feed_responses")
    report = materialize(classify_response_retention(responses), "compaction")
    retained_ids = report.where(F.col("status") == KEPT).select("response_id")
    save(responses.join(retained_ids, "response_id", "left_semi"), str(target))
    return report
