"""Distribution of sales by price and street."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.quantiles import compute_exact_quantiles
from skyledger.operators.sketches import ITEM_COUNT_ERROR, find_frequent_items
from skyledger.plans.sales.prices import filter_reported_sales
from skyledger.sources.tables import read_table

QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}

MIN_FREQUENT_SHARE = 0.005


def compute_town_quartiles(sales: DataFrame) -> DataFrame:
    """Compute exact price quartiles per town and reported property type."""
    quartiles = compute_exact_quantiles(
        filter_reported_sales(sales), ["town", "type"], "price", QUARTILES
    )
    return quartiles.withColumnRenamed("value_count", "sale_count")


def find_frequent_streets(
    sales: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find streets with at least ``min_share`` of all sales, in one pass with bounded memory.

    There are no false negatives, but streets up to twice ``ITEM_COUNT_ERROR`` below ``min_share``
    may also be returned.
    """
    if min_share <= 2 * ITEM_COUNT_ERROR:
        raise ValueError(
            f"the sketch cannot tell a share up to {2 * ITEM_COUNT_ERROR} from none"
        )
    threshold = min_share - ITEM_COUNT_ERROR
    candidates = find_frequent_items(sales, "street")
    return candidates.where(F.col("approx_count") >= F.col("total") * threshold).drop(
        "total"
    )


def price_quartiles_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price quartiles per town. Unlike totals, they are robust to outliers."""
    return compute_town_quartiles(read_table(spark, data_dir, "price_paid"))


def frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streets with a large share of all sales, which skew the area code join."""
    return find_frequent_streets(read_table(spark, data_dir, "price_paid"))
