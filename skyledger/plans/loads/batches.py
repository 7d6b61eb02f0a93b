"""Profiling of incoming batches. All rows are included, even those the table would reject."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.numbers import finite, is_finite
from skyledger.operators.loads import is_name_too_long, has_null_key
from skyledger.schemas import HAZARDOUS, KEY_COLUMNS, MEASURE_COLUMNS
from skyledger.sources.tables import read_table


def compute_metrics_per_batch(loads: DataFrame) -> DataFrame:
    """Compute each batch's row count and metrics. Ties for largest object go to the first row."""
    summaries = loads.groupBy("batch_id").agg(
        *metrics.summary_aggregates(F.col("row_no"))
    )
    return summaries.select("batch_id", "row_count", *metrics.report())


def count_constraint_violations(loads: DataFrame) -> DataFrame:
    """Count ``null_key``, ``long_name`` and ``duplicate_key`` violations per batch."""
    key_counts = loads.groupBy("batch_id", *KEY_COLUMNS).agg(
        F.count("*").alias("rows"), F.count_if(is_name_too_long()).alias("long_names")
    )
    violation_counts = key_counts.groupBy("batch_id").agg(
        F.sum(F.when(has_null_key(), F.col("rows"))).alias("null_key"),
        F.sum("long_names").alias("long_name"),
        F.sum(F.when(~has_null_key(), F.col("rows") - 1)).alias("duplicate_key"),
    )
    return violation_counts.unpivot("batch_id", None, "rule", "n").where(F.col("n") > 0)


def count_by_hazard_flag(loads: DataFrame) -> DataFrame:
    """Count rows per non-null value of the hazard flag."""
    return (
        loads.dropna(subset=HAZARDOUS).groupBy(HAZARDOUS).agg(F.count("*").alias("n"))
    )


def profile_measures(loads: DataFrame) -> DataFrame:
    """Count null and invalid values and summarize finite values, per load date and measure."""

    def build_profile(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(measure)).alias("null_count"),
            F.count_if(~is_finite(measure)).alias("non_finite_count"),
            F.count_if(finite(measure) <= 0).alias("non_positive_count"),
            F.min(finite(measure)).alias("min_value"),
            F.max(finite(measure)).alias("max_value"),
            F.avg(finite(measure)).alias("mean_value"),
        )

    by_load_date = loads.groupBy(F.col("loaded_at").cast("date").alias("load_date"))
    profiles = by_load_date.agg(
        F.array(*map(build_profile, MEASURE_COLUMNS)).alias("profiles")
    )
    return profiles.select("load_date", F.inline("profiles"))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three summary metrics for each batch before it is loaded."""
    return compute_metrics_per_batch(read_table(spark, data_dir, "approach_loads"))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and names over the length limit in each batch."""
    return count_constraint_violations(read_table(spark, data_dir, "approach_loads"))


def hazard_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows by hazard flag."""
    return count_by_hazard_flag(read_table(spark, data_dir, "approach_loads"))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measures by day to detect nulls, NaNs, zeros and inconsistent units."""
    return profile_measures(read_table(spark, data_dir, "approach_loads"))
