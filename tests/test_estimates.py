"""Tests that estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import sketches
from skyledger.plans.approaches import estimates
from skyledger.plans.sales.distribution import find_frequent_streets, frequent_streets
from skyledger.session import session_settings
from skyledger.sources.tables import read_table
from tests.helpers import arrow_to_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def columns(spark, data_dir, table_name, *column_names):
    return arrow_to_rows(
        read_table(spark, data_dir, table_name).select(*column_names).toArrow()
    )


def test_distinct_objects_per_window(spark, data_dir):
    ids_by_window = defaultdict(list)
    for id, approach_date in columns(
        spark, data_dir, "approach_loads", "id", "searching_date"
    ):
        if None not in (id, approach_date):
            for offset_days in range(4):
                ids_by_window[approach_date + timedelta(offset_days)].append(id)
    actual = estimates.approx_distinct_objects(spark, data_dir).collect()
    assert {row.run_date: row.row_count for row in actual} == {
        d: len(ids) for d, ids in ids_by_window.items()
    }
    for row in actual:
        exact = len(set(ids_by_window[row.run_date]))
        assert abs(row.approx_objects - exact) <= max(2, 0.05 * exact)


def test_distance_percentiles(spark, data_dir):
    distances_by_month = defaultdict(list)
    for approach_date, km in columns(
        spark, data_dir, "asteroids", "searching_date", "miss_distance_km"
    ):
        if km is not None and math.isfinite(km):
            distances_by_month[approach_date.replace(day=1)].append(km)
    actual = estimates.approx_distance_quantiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in actual}) == len(actual) == 5 * len(distances_by_month)
    )
    for month, percentile, count, km in actual:
        assert (
            count == len(distances_by_month[month]) and km in distances_by_month[month]
        )
        assert (
            sum(value < km for value in distances_by_month[month])
            <= count * (percentile + 0.5) / 100
        )
        assert (
            sum(value <= km for value in distances_by_month[month])
            >= count * (percentile - 0.5) / 100
        )


def test_range_counts(spark, data_dir):
    exact = {
        id: count
        for id, count, _ in arrow_to_rows(run_sql("range_request_counts", data_dir))
    }
    counts_by_date = Counter(
        day for (day,) in columns(spark, data_dir, "asteroids", "searching_date")
    )
    requests = columns(
        spark, data_dir, "range_requests", "request_id", "start_date", "end_date"
    )
    date_range_counts = {
        id: sum(
            count
            for day, count in counts_by_date.items()
            if start and end and start <= day < end
        )
        for id, start, end in requests
    }
    actual = estimates.approx_range_counts(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(date_range_counts.items())
    for id, date_range_count, estimate in actual:
        assert 0 <= estimate <= date_range_count
        assert abs(estimate - exact[id]) <= math.ceil(date_range_count / 100)


def assert_frequency_estimates(estimated_counts, exact_counts):
    total = exact_counts.total()
    assert {
        street for street, n in exact_counts.items() if n >= 0.005 * total
    } <= estimated_counts.keys()
    for street, estimate in estimated_counts.items():
        assert exact_counts[street] >= 0.004 * total
        assert abs(estimate - exact_counts[street]) <= math.ceil(total / 1000)


def test_frequent_streets(spark, data_dir):
    streets = [
        s for (s,) in columns(spark, data_dir, "price_paid", "street") if s is not None
    ]
    assert_frequency_estimates(
        dict(frequent_streets(spark, data_dir).collect()), Counter(streets)
    )


def test_frequent_streets_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 2000
    street = (
        F.when(bucket < 10, "just frequent")
        .when(bucket < 17, "too rare")
        .when(bucket < 700, "")
        .otherwise(F.col("id").cast("string"))
    )
    sales_df = spark.range(0, 600_000, 1, 16).select(street.alias("street"))
    exact_counts = Counter(sales_df.toArrow()["street"].to_pylist())
    assert_frequency_estimates(
        dict(find_frequent_streets(sales_df).collect()), exact_counts
    )


def test_frequent_streets_with_skewed_values_and_empty_partitions(spark):
    row_id = F.col("id")
    is_skewed_street = (row_id < 2900) | (row_id % 5000 == 0)
    street = F.when(is_skewed_street, "scattered").otherwise(row_id.cast("string"))
    sales_df = (
        spark.range(0, 800_000, 1, 8)
        .where(row_id < 600_000)
        .select(street.alias("street"))
    )
    exact_counts = Counter(sales_df.toArrow()["street"].to_pylist())
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_frequency_estimates(
            dict(find_frequent_streets(sales_df).collect()), exact_counts
        )


def test_quantile_sketches_stay_within_rank_error_on_skewed_partitions(spark):
    row_id = F.col("id")
    group = (
        F.when(row_id % 9973 == 0, "rare")
        .when(row_id % 7 == 0, "ties")
        .when(row_id % 11 == 0, "no values")
    )
    value = F.when(group == "ties", row_id % 3).when(
        ~group.eqNullSafe("no values"), row_id * row_id % 50_021 + row_id
    )
    skewed_df = spark.range(0, 300_000, 1, 70).where(
        (row_id < 90_000) | (row_id % 5 == 0)
    )
    input_df = skewed_df.select(
        group.alias("group"), value.cast("double").alias("value")
    )
    values_by_group = defaultdict(list)
    for key, number in arrow_to_rows(input_df.toArrow()):
        values_by_group[key].append(number)

    actual = sketches.build_quantile_sketches(input_df, ["group"], "value").collect()
    assert {row.group: row.row_count for row in actual} == {
        k: len(v) for k, v in values_by_group.items()
    }
    for key, _, value_count, quantiles in actual:
        values = sorted(number for number in values_by_group[key] if number is not None)
        assert value_count == len(values) and len(quantiles) == (
            sketches.NUM_QUANTILE_POINTS if values else 0
        )
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
        for side in ("left", "right"):
            exact_ranks = np.searchsorted(values, values, side) / len(values)
            estimated_ranks = (
                np.searchsorted(quantiles, values, side) / sketches.NUM_QUANTILE_POINTS
            )
            assert (abs(estimated_ranks - exact_ranks) <= sketches.RANK_ERROR).all()


def test_hll_sketch_deduplicates_across_partitions(spark):
    input_df = spark.range(0, 70_000, 1, 70).withColumns(
        {"key": F.lit(1), "n": F.col("id") % 5000}
    )
    sketches_df = sketches.build_hll_sketches(input_df, ["key"], "n")
    [(row_count, estimate)] = sketches_df.select(
        "row_count", F.hll_sketch_estimate("sketch")
    ).collect()
    assert row_count == 70_000 and estimate == pytest.approx(5000, rel=0.03)
