"""Intermediate steps of the resort and price reports, before sorting."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.resorts.listings import deduplicate_listings, with_state_count
from skyledger.plans.sales import prices
from skyledger.sources.tables import read_table


def distinct_resorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resorts by name and state."""
    return deduplicate_listings(read_table(spark, data_dir, "resorts"))


def counted_resorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct resorts with the count of named resorts in their state."""
    return with_state_count(distinct_resorts(spark, data_dir))


def flats_and_terraces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sales to the property types covered by the price report."""
    return prices.filter_reported_sales(read_table(spark, data_dir, "price_paid"))


def street_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported sales by street. The price reports build on this subquery."""
    return prices.street_totals(read_table(spark, data_dir, "price_paid"))


def sales_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reported sales to area codes on street, returning one row per matching code row."""
    sales, codes = (
        read_table(spark, data_dir, name) for name in ("price_paid", "area_codes")
    )
    return prices.coded_sales(sales, codes).select("sale_id", "street", "price", "code")


def code_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total price per code."""
    codes = read_table(spark, data_dir, "area_codes")
    return prices.compute_code_totals(street_prices(spark, data_dir), codes).drop(
        "pair_count"
    )
