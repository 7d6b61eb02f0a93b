"""Streaming ingestion of feed responses into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import feed
from skyledger.schemas import APPROACH_COLUMNS
from skyledger.sources.approach_table import ApproachTable
from skyledger.sources.files import write_quarantine
from skyledger.sources.tables import read_table, stream_documents
from skyledger.streaming.runs import append_to_table, next_delivery
from skyledger.workspace import make_unique_path

LANDED, QUARANTINED = "landed", "quarantined"


def refresh_table(responses_df: DataFrame, table: ApproachTable, folder: str) -> None:
    """Upsert the responses that have arrived since the last run into ``table``.

    Corrections are applied regardless of age. The table records which fetch each row came from,
    so a late-arriving response never overwrites a more recently fetched one. Rejected responses
    are written to ``<folder>/deliveries/<number>/quarantine``.
    """
    table.keep_positions()
    with next_delivery(feed.parse_documents(responses_df), folder) as delivery:
        parsed_df = delivery.new_rows
        delivery_number = delivery.number
        if not parsed_df.isEmpty():
            write_quarantine(
                feed.get_rejected_documents(parsed_df),
                f"{folder}/deliveries/{delivery_number}",
            )
            table.upsert(feed.explode_approaches(feed.filter_loadable(parsed_df)))


def land_rows(responses_df: DataFrame, folder: str) -> DataFrame:
    """Append approach rows and rejected responses to the landing table and return the full table.

    The ``landed`` and ``quarantined`` rows are two partitions of that table, so a single commit
    covers both and each body is parsed once. Quarantined rows keep their ``body`` and ``faults``.
    """
    is_rejected = F.col("status") == feed.REJECTED
    parsed_df = feed.parse_documents(responses_df).withColumn(
        "body", F.when(is_rejected, F.col("body"))
    )
    exploded_df = feed.explode_approaches(parsed_df, outer=True).where(
        is_rejected | F.isnotnull("object_pos")
    )
    status = F.when(is_rejected, QUARANTINED).otherwise(LANDED).alias("status")
    columns = (
        "response_id",
        status,
        "date_pos",
        "object_pos",
        *APPROACH_COLUMNS,
        "body",
        "faults",
    )
    return append_to_table(exploded_df.select(*columns), folder, partition_by="status")


def incremental_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the response stream into a copy of the stored table and return the updated copy."""
    table = ApproachTable.scratch(
        spark, read_table(spark, data_dir, "asteroids"), folder
    )
    responses_df = stream_documents(spark, data_dir, "feed_responses")
    refresh_table(responses_df, table, folder or make_unique_path(spark, "refresh"))
    return table.read()


def stream_feed_landing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten the response stream into an append-only table, quarantining invalid responses."""
    responses_df = stream_documents(spark, data_dir, "feed_responses")
    return land_rows(responses_df, folder or make_unique_path(spark, "landing")).drop(
        "body", "faults"
    )
