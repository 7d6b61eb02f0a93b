"""Incremental updates to the price report from a stream of sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.sales.prices import (
    compute_code_totals,
    filter_reported_sales,
    street_totals,
)
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.runs import next_delivery
from skyledger.workspace import make_unique_path, save


def track_price_totals(
    sales_df: DataFrame, codes_df: DataFrame, folder: str
) -> DataFrame:
    """Write the running pair count and total price for each area code to ``<folder>/result``.

    Each run reads only its own delivery and the previous totals (one row per code), regardless of
    history size. Totals are versioned by delivery number, so replays are not double-counted.
    """
    with next_delivery(
        filter_reported_sales(sales_df).select("street", "price", "type"), folder
    ) as delivery:
        totals_df = compute_code_totals(street_totals(delivery.new_rows), codes_df)
        if delivery.number:
            reader = sales_df.sparkSession.read.schema(totals_df.schema)
            combined_df = totals_df.union(
                reader.parquet(f"{folder}/totals/{delivery.number - 1}")
            )
            totals_df = combined_df.groupBy("code").agg(
                *(F.sum(c).alias(c) for c in totals_df.columns[1:])
            )
        totals_df = save(totals_df, f"{folder}/totals/{delivery.number}")
    return save(totals_df, f"{folder}/result")


def stream_price_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the price totals for flats and terraced houses per area code."""
    sales_df = stream_table(spark, data_dir, "price_paid")
    codes_df = read_table(spark, data_dir, "area_codes")
    return track_price_totals(
        sales_df, codes_df, folder or make_unique_path(spark, "price_totals")
    )
