"""Test the generic operators against naive reference implementations."""

import random
from collections import Counter
import statistics
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.functions.arrays import count_less_than
from skyledger.functions.text import plain_name
from skyledger.operators import ordered_groups as ordered
from skyledger.operators.components import connected_components
from skyledger.operators.frontier import pareto_frontier
from skyledger.operators.joins import band_join, lookup_join
from skyledger.operators.quantiles import compute_exact_quantiles
from skyledger.operators.sigma_clip import sigma_clip
from skyledger.plans.approaches.summaries import (
    clipped_velocity_stats,
    compute_clipped_velocity_stats,
)
from skyledger.session import session_settings
from skyledger.sources.tables import read_table
from tests.helpers import INF, NAN, approach, assert_same_rows, table


@pytest.mark.parametrize(
    "slice_rows, max_cuts", [(1, 9999), (7, 9999), (2, 5), (10**9, 9999)]
)
def test_ordered_groups_match_native_window_functions(
    spark, monkeypatch, slice_rows, max_cuts
):
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None, None, *"abc"]
    times = [None, NAN, -INF, INF, -0.0, 0.0, 1.5, 2.5]
    values = [None, *range(9)]
    data = [
        (rng.choice(keys), rng.choice(times), n, rng.choice(values)) for n in range(400)
    ]
    df = spark.createDataFrame(data, "key string, time double, n int, value int")

    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    with session_settings(spark, {ordered.SLICE_ROWS_SETTING: str(slice_rows)}):
        groups = ordered.build_ordered_groups(df, ["key"], ["time", "n"])
    actual = (
        groups.with_columns(
            before=ordered.lag_struct("value"), total=ordered.running_sum("n")
        )
        .where(F.col("n") % 3 > 0)
        .with_columns(
            after=ordered.lead_struct("value"),
            high=ordered.preceding_max("value"),
            low=ordered.preceding_min("value"),
        )
    )

    window = Window.partitionBy("key").orderBy("time", "n")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = (
        df.select("*", F.lag(F.struct("value")).over(window), F.sum("n").over(window))
        .where(F.col("n") % 3 > 0)
        .withColumn("after", F.lead(F.struct("value")).over(window))
        .withColumns(
            {
                "high": F.max("value").over(preceding),
                "low": F.min("value").over(preceding),
            }
        )
    )
    assert_same_rows(actual.rows(), expected_df.collect())


@pytest.mark.parametrize("slice_rows", [4, 10**9])
def test_ordered_groups_shuffle_each_column_once(spark, slice_rows):
    df = spark.range(100).select(
        (F.col("id") % 2).alias("key"), "id", (-F.col("id")).alias("x")
    )
    with session_settings(spark, {ordered.SLICE_ROWS_SETTING: str(slice_rows)}):
        groups = ordered.build_ordered_groups(df, ["key"], ["id", "x"])
    result_df = groups.with_columns(before=ordered.lag_struct("id", "x")).rows()
    node = result_df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert set(node.schema().fieldNames()) - {"_slice"} == {"key", "id", "x"}


@pytest.mark.parametrize("column", [str, F.col], ids=["name", "expression"])
def test_lag_and_lead_distinguish_null_values_from_missing_rows(spark, column):
    df = spark.createDataFrame(
        [(None, None, None), (None, 1, None)], "key int, n int, x string"
    )
    actual = ordered.build_ordered_groups(df, ["key"], ["n"]).with_columns(
        before=ordered.lag_struct(column("x")), after=ordered.lead_struct(column("x"))
    )
    lag_lead_df = actual.rows().select("n", "before", "after", "before.x")
    assert_same_rows(
        lag_lead_df, [(None, None, (None,), None), (1, (None,), None, None)]
    )


def test_ordered_groups_distribute_a_skewed_key_across_partitions(spark):
    df = spark.range(90_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    settings = {
        ordered.SLICE_ROWS_SETTING: "300",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        groups = ordered.build_ordered_groups(df, ["key"], ["id"])
        ranked_df = groups.with_columns(rank=ordered.running_sum(F.lit(1))).rows()
        partition_stats = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("rank"))
            .collect()
        )
    assert max(rank for _, _, rank in partition_stats) == 30_000
    assert max(size for _, size, _ in partition_stats) < 7_000


def test_ordered_groups_split_a_large_group_into_balanced_slices(spark):
    slice_size = ordered.WindowFunction(
        inside=lambda window: F.row_number().over(window),
        summary=F.count("*"),
        between=lambda count, window: count,
        combine=lambda row_number, count: count,
    )
    df = spark.range(300_000).withColumn("key", F.lit(1))
    with session_settings(spark, {ordered.SLICE_ROWS_SETTING: "1000"}):
        groups = ordered.build_ordered_groups(df, ["key"], ["id"])
    assert (
        groups.with_columns(size=slice_size).rows().agg(F.max("size")).first()[0] < 3000
    )


def test_lookup_join_splits_a_hot_key_when_the_lookup_is_too_large_to_broadcast(spark):
    df = spark.range(0, 300_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 < 1, F.col("id"))
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        totals_df = joined_df.agg(F.sum("count"), F.max("id"))
        assert totals_df.collect() == [(200_000**2 + 100_000, 299_999)]
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_band_join_returns_each_pair_within_tolerance_once(spark):
    rng = random.Random(2)
    xs = [n / 10 for n in range(-20, 21)] + [
        -0.0,
        1e15,
        1e15 + 0.125,
        1e308,
        -1e308,
        5e-324,
    ]
    data = [
        (n, rng.randrange(2), rng.choice(xs), rng.randrange(30) * 5.0)
        for n in range(900)
    ]
    df = spark.createDataFrame(data, "n int, key int, x double, y double")
    pairs_df = band_join(df, df, ["key"], {"x": 0.1, "y": 10}).select("a.n", "b.n")
    assert_same_rows(
        pairs_df,
        [
            (a[0], b[0])
            for a, b in product(data, repeat=2)
            if a[1] == b[1] and abs(a[2] - b[2]) <= 0.1 and abs(a[3] - b[3]) <= 10
        ],
    )


def test_band_join_distributes_a_skewed_cell_without_losing_pairs(spark):
    df = spark.range(101).withColumn("x", (F.col("id") == 100).cast("double"))
    pairs_df = band_join(df, df, [], {"x": 0.01}, block_rows=10)
    actual = pairs_df.select("a.id", "b.id", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in actual], [*product(range(100), repeat=2), (100, 100)]
    )
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize("few_tasks", ["true", "false"])
def test_connected_components_handles_long_chains_hubs_and_cycles(spark, few_tasks):
    rng = random.Random(3)
    cycle_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((n, n + 1) for n in range(-150, 150)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
        *((2999, n) for n in range(2000, 2400)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)),
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": few_tasks}
    ):
        roots_df = connected_components(
            spark.createDataFrame(edges * 2, "a bigint, b bigint")
        )
    assert_same_rows(
        roots_df,
        [(n, min(nodes)) for n, nodes in components.items() if n != min(nodes)],
    )


def test_exact_quantiles_match_numpy(spark, small_slices):
    rng = random.Random(4)
    groups = {
        None: [5],
        "pair": [1, 2**40],
        "many": [rng.randrange(-50, 50) for _ in range(501)],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "tenth": 0.1, "half": 0.5, "greatest": 1.0}
    df = spark.createDataFrame(data, "key string, value bigint")
    expected = [
        (k, len(v), *np.quantile(v, [*probabilities.values()]))
        for k, v in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "value", probabilities),
        expected,
        rel=1e-12,
    )


def test_pareto_frontier_matches_brute_force(spark, small_slices):
    rng = random.Random(5)
    lows = [
        rng.choice([-1e300, -1, 0, 1000]) + rng.randrange(40) / 4 for _ in range(600)
    ]
    data = [
        (rng.choice([None, 1]), low, float(rng.randrange(3) + int(low % 2000)))
        for low in lows
    ]

    def is_dominated(row):
        return any(
            o != row and o[0] == row[0] and o[1] <= row[1] and o[2] >= row[2]
            for o in data
        )

    df = spark.createDataFrame(data, "key int, low double, high double")
    frontier_df = pareto_frontier(df, ["key"], "low", "high")
    assert_same_rows(frontier_df, [row for row in data if not is_dominated(row)])


def sigma_clip_reference(values):
    inliers, iterations = values, 0
    while True:
        mean, stddev = statistics.mean(inliers), statistics.pstdev(inliers)
        remaining = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        if len(remaining) == len(inliers):
            return iterations, len(inliers), len(values) - len(inliers), mean, stddev
        inliers, iterations = remaining, iterations + 1


def test_sigma_clip_matches_reference_implementation(spark):
    rng = random.Random(6)
    groups = {
        "single": [3.0],
        "constant": [0.1] * 37,
        "exactly three deviations": [0.0] * 9 + [10.0],
        "constant once clipped": [0.1] * 30 + [1e6],
        "one at a time": [rng.random() for _ in range(40)]
        + [(-9.0) ** n for n in range(1, 14)],
        "long tail": [rng.lognormvariate(0, 1.5) for _ in range(3000)],
    }
    data = [(key, value) for key, values in groups.items() for value in values]
    clipped_df = sigma_clip(
        spark.createDataFrame(data, "period string, x double"), "period", "x"
    )
    assert_same_rows(
        clipped_df, [(k, *sigma_clip_reference(v)) for k, v in groups.items()], rel=1e-9
    )


def test_clipped_velocity_stats_handle_sentinel_dates(spark):
    df = table(spark, "asteroids", [approach(on=date.min), approach(on=date.max)])
    months = (date.min, date.max.replace(day=1))
    assert_same_rows(
        compute_clipped_velocity_stats(df),
        [(month, 0, 1, 0, 10.0, 0.0) for month in months],
    )


def test_clipped_velocity_stats_match_reference_on_sample_data(spark, data_root):
    velocities_by_month = {}
    for row in read_table(spark, f"{data_root}/sf0.01", "asteroids").collect():
        velocity = row.relative_velocity_km_sec
        if velocity is not None and np.isfinite(velocity):
            velocities_by_month.setdefault(
                row.searching_date.replace(day=1), []
            ).append(velocity)
    expected = [
        (month, *sigma_clip_reference(values))
        for month, values in velocities_by_month.items()
    ]
    assert_same_rows(
        clipped_velocity_stats(spark, f"{data_root}/sf0.01"), expected, rel=1e-9
    )


@pytest.mark.parametrize("size", [1, 2, 7, 8])
def test_count_less_than_matches_linear_scan(spark, size):
    sorted_values = [n // 2 for n in range(size)]
    result_df = spark.range(-1, 6).select(
        "id", count_less_than(F.lit(sorted_values), F.col("id"), size)
    )
    assert_same_rows(
        result_df,
        [(n, sum(value < n for value in sorted_values)) for n in range(-1, 6)],
    )


def test_plain_name_lowercases_unicode_and_collapses_only_ascii_spaces(spark):
    names = ["  A   b ", "İI", "ΟΔΟΣ", "É \tX", "ẞ"]
    result_df = spark.createDataFrame(names, "string").select(plain_name("value"))
    assert [name for (name,) in result_df.collect()] == [
        "a b",
        *(name.lower() for name in names[1:]),
    ]
