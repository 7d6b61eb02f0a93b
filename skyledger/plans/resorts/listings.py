"""Resorts per state. Null is treated as a distinct name or state, and states may be skewed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import plain_name
from skyledger.operators.joins import lookup_join
from skyledger.sources.tables import named_view, read_table


def deduplicate_listings(resorts: DataFrame) -> DataFrame:
    """Return the distinct pairs of resort name and state, using exact matching."""
    return resorts.select("resort_name", "state").distinct()


def with_state_count(listings: DataFrame) -> DataFrame:
    """Add the number of listings with a non-null name in each row's state.

    A window count would process each state in a single task, so the counts are joined back instead.
    """
    state_counts = listings.groupBy("state").agg(
        F.count("resort_name").alias("resort_count_per_state")
    )
    return lookup_join(listings, state_counts, ["state"])


def build_resort_report(spark: SparkSession, resorts_table: str) -> DataFrame:
    """Return each distinct resort with its state's resort count, sorted by count descending.

    The table name may optionally be qualified with a database.
    """
    return with_state_count(deduplicate_listings(spark.table(resorts_table))).orderBy(
        F.desc("resort_count_per_state"),
        F.asc_nulls_last("resort_name"),
        F.asc_nulls_last("state"),
    )


def find_name_variants(resorts: DataFrame) -> DataFrame:
    """Find resort names within a state that differ only in case or spacing."""
    named_resorts = resorts.where(F.trim("resort_name") != "")
    variant_counts = named_resorts.groupBy("state", "resort_name").agg(
        F.count("*").alias("listings")
    )
    most_common_name = F.min(F.struct(-F.col("listings"), "resort_name"))["resort_name"]
    name_groups = variant_counts.groupBy(
        "state", plain_name("resort_name").alias("plain_name")
    ).agg(
        F.count("*").alias("variant_count"),
        F.sum("listings").alias("listing_count"),
        most_common_name.alias("usual_name"),
    )
    return name_groups.where(F.col("variant_count") > 1)


def resort_count_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct resort with the number of resorts in its state."""
    with named_view(spark, data_dir, "resorts") as view_name:
        return build_resort_report(spark, view_name)


def resort_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resorts that are counted more than once per state because of spelling variants."""
    return find_name_variants(read_table(spark, data_dir, "resorts"))
