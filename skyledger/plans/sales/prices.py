"""Price reports for flats and terraced houses by area code.

Sales join to the code table on an exact street name match, so a street with multiple code rows
fans out. The reports avoid materializing this fan-out by pre-aggregating sales by street and code
rows by name. This also removes skew: a street with a third of all sales is one row in the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.text import plain_name
from skyledger.operators.joins import lookup_join
from skyledger.sources.tables import named_view, read_table
from skyledger.workspace import resolve_output_path, save

REPORTED_TYPES = ("flat", "terraced")


def filter_reported_sales(
    sales: DataFrame, types: Sequence[str] = REPORTED_TYPES
) -> DataFrame:
    """Return the sales whose type exactly matches one of ``types``."""
    return sales.where(F.col("type").isin(*types))


def street_totals(sales: DataFrame, types: Sequence[str] = REPORTED_TYPES) -> DataFrame:
    """Compute ``sale_count`` and ``price_sum`` (null if all prices are null) per street."""
    sales_by_street = filter_reported_sales(sales, types).groupBy("street")
    return sales_by_street.agg(
        F.count("*").alias("sale_count"), F.sum("price").alias("price_sum")
    )


def count_street_code_pairs(codes: DataFrame) -> DataFrame:
    """Count the code table rows per ``street`` and ``code`` as ``copies``."""
    return codes.groupBy(F.col("name").alias("street"), "code").agg(
        F.count("*").alias("copies")
    )


def compute_code_totals(streets: DataFrame, codes: DataFrame) -> DataFrame:
    """Roll up ``street_totals`` output to the sale-code pair count and total price per code."""
    joined = streets.join(count_street_code_pairs(codes), "street")
    return joined.groupBy("code").agg(
        _sum_weighted_by_copies("sale_count").alias("pair_count"),
        _sum_weighted_by_copies("price_sum").alias("total_price"),
    )


def coded_sales(sales: DataFrame, codes: DataFrame) -> DataFrame:
    """Join reported sales to code rows on street, keeping duplicates.

    No downstream step depends on the join's partitioning, so Spark can split skewed streets
    across tasks.
    """
    joined = filter_reported_sales(sales).join(
        codes.select(F.col("name").alias("street"), "code"), "street"
    )
    return joined.select("code", "sale_id", "sale_date", "type", "street", "price")


def build_price_report(
    spark: SparkSession,
    sales_table: str,
    codes_table: str,
    types: Sequence[str] = REPORTED_TYPES,
) -> DataFrame:
    """Return the total price per code, descending. Table names may be database-qualified."""
    totals = compute_code_totals(
        street_totals(spark.table(sales_table), types), spark.table(codes_table)
    )
    return totals.select("code", "total_price").orderBy(
        F.desc_nulls_last("total_price"), "code"
    )


def audit_join(sales: DataFrame, codes: DataFrame) -> DataFrame:
    """Return streets with zero or multiple code rows, and the price they under- or overcount."""
    streets = (
        street_totals(sales).join(_count_code_rows(codes), "street", "left").fillna(0)
    )
    excess_price = (F.col("price_sum") * (F.col("code_rows") - 1)).alias("excess_price")
    return streets.where(F.col("code_rows") != 1).select(
        "street", "code_rows", "sale_count", "price_sum", excess_price
    )


def find_spelling_mismatches(sales: DataFrame, codes: DataFrame) -> DataFrame:
    """Return totals for streets that fail to match a code only because of case or whitespace.

    ``code_name`` is the spelling in the code table. If there are several, the one with the most
    code rows is used.
    """
    name_counts = _count_code_rows(codes).where(F.trim("street") != "")
    normalized_name = plain_name("street").alias("plain_name")
    most_common_name = F.min(F.struct(-F.col("code_rows"), "street"))["street"].alias(
        "code_name"
    )
    unmatched = (
        street_totals(sales)
        .join(name_counts, "street", "left_anti")
        .select("*", normalized_name)
    )
    matched = lookup_join(
        unmatched,
        name_counts.groupBy(normalized_name).agg(most_common_name),
        ["plain_name"],
    )
    return matched.select("street", "code_name", "sale_count", "price_sum").fillna(0)


def allocate_prices(sales: DataFrame, codes: DataFrame) -> DataFrame:
    """Sum prices per code, splitting each sale evenly across its street's distinct codes.

    Unmatched sales are allocated to the null code.
    """
    street_codes = count_street_code_pairs(codes).dropna()
    code_counts = street_codes.groupBy("street").agg(F.count("*").alias("sharers"))
    streets = (
        street_totals(sales)
        .dropna(subset="price_sum")
        .join(code_counts, "street", "left")
    )
    price_per_code = F.col("price_sum") / F.coalesce("sharers", F.lit(1))
    joined = streets.join(street_codes, "street", "left")
    return joined.groupBy("code").agg(F.sum(price_per_code).alias("allocated_price"))


def compute_yearly_prices(sales: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute totals per code, year and type, with the relative year-over-year change."""
    valid_sales = filter_reported_sales(sales).dropna(subset=["sale_date", "price"])
    price_columns = {
        f"{property_type}_price": F.when(
            F.col("type") == property_type, F.col("price")
        ).otherwise(0)
        for property_type in REPORTED_TYPES
    }
    streets = valid_sales.groupBy("street", F.year("sale_date").alias("sale_year")).agg(
        *(F.sum(price).alias(column) for column, price in price_columns.items())
    )
    yearly_totals = (
        streets.join(count_street_code_pairs(codes), "street")
        .groupBy("code", "sale_year")
        .agg(
            *(_sum_weighted_by_copies(column).alias(column) for column in price_columns)
        )
        .withColumn("total_price", sum(map(F.col, price_columns)))
    )
    prev_year_window = (
        Window.partitionBy("code").orderBy("sale_year").rangeBetween(-1, -1)
    )
    prev_total = F.max("total_price").over(prev_year_window)
    return yearly_totals.withColumn(
        "year_change", F.try_divide(F.col("total_price") - prev_total, prev_total)
    )


def get_top_streets(sales: DataFrame, codes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` streets by total price per code, with their share of its total."""
    joined = (
        street_totals(sales)
        .dropna(subset="price_sum")
        .join(count_street_code_pairs(codes), "street")
    )
    totals = joined.withColumn("total_price", F.col("price_sum") * F.col("copies"))
    code_totals = totals.groupBy("code").agg(F.sum("total_price").alias("code_price"))
    # Filtering on row_number lets Spark keep only each task's top N streets before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("code").orderBy(F.desc("total_price"), "street")
    )
    top_streets = totals.withColumn("place", rank).where(F.col("place") <= top_n)
    top_streets = lookup_join(top_streets, code_totals, ["code"])
    share = F.try_divide("total_price", "code_price").alias("code_share")
    return top_streets.select("code", "place", "street", "total_price", share)


def _count_code_rows(codes: DataFrame) -> DataFrame:
    return codes.groupBy(F.col("name").alias("street")).agg(
        F.count("*").alias("code_rows")
    )


def _sum_weighted_by_copies(column: str) -> Column:
    return F.sum(F.col(column) * F.col("copies"))


def _read_sales_and_codes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_paid"), read_table(
        spark, data_dir, "area_codes"
    )


def total_price_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total price of flats and terraced houses per area code, in descending order."""
    with (
        named_view(spark, data_dir, "price_paid") as sales_view,
        named_view(spark, data_dir, "area_codes") as codes_view,
    ):
        return build_price_report(spark, sales_view, codes_view)


def coded_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales joined to their area codes as a table, then read it back and return it."""
    joined = coded_sales(*_read_sales_and_codes(spark, data_dir))
    return save(joined, resolve_output_path(spark, output_dir, "coded_sales"))


def code_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streets that the price report drops as unmatched or counts more than once."""
    return audit_join(*_read_sales_and_codes(spark, data_dir))


def street_spelling_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streets dropped from the price report that would match after normalization."""
    return find_spelling_mismatches(*_read_sales_and_codes(spark, data_dir))


def allocated_price_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price totals per code, counting each sale exactly once."""
    return allocate_prices(*_read_sales_and_codes(spark, data_dir))


def yearly_price_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price report by year, with separate columns for flats and terraced houses."""
    return compute_yearly_prices(*_read_sales_and_codes(spark, data_dir))


def top_streets_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five streets by total price for each code."""
    return get_top_streets(*_read_sales_and_codes(spark, data_dir))
