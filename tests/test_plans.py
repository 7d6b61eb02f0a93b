"""Test output ordering and the physical plan properties that affect scalability."""

import re

import pytest
from skyledger.jobs import all_jobs
from skyledger.plans.resorts.listings import build_resort_report
from skyledger.plans.sales.prices import build_price_report
from skyledger.session import session_settings
from skyledger.sources.tables import read_table
from tests.helpers import arrow_to_rows, day, run_sql

JOBS = all_jobs()


def get_executed_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def get_plan_operators(df):
    """Return the physical plan's operator names, from the root down to the scans."""
    return re.findall(r"^[ :+-]*(\w+)", get_executed_plan(df), re.MULTILINE)


def test_feed_window_scan_pushes_down_date_filters(spark, awkward_dir):
    plan = get_executed_plan(JOBS["feed_window_scan"](spark, awkward_dir))
    assert (
        "LessThanOrEqual(start_date,2024-04-26), GreaterThanOrEqual(end_date,2024-04-23)"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "feed_metrics",
        "feed_window_scan",
        "all_close_approaches",
        "missing_date_requests",
    ],
)
def test_feed_reports_scan_and_parse_once_without_python_udfs(spark, awkward_dir, name):
    plan = get_executed_plan(JOBS[name](spark, awkward_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert plan.count("FileScan") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "closest_approaches_per_day",
        "top_streets_per_code",
        "table_as_of",
        "feed_table_reconcile",
    ],
)
def test_top_n_and_latest_row_jobs_apply_group_limit_before_shuffle(
    spark, awkward_dir, name
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(JOBS[name](spark, awkward_dir)),
    )


def test_sales_are_aggregated_before_the_join_and_no_broadcast_is_forced(
    spark, awkward_dir
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = get_plan_operators(JOBS["total_price_by_code"](spark, awkward_dir))
    assert operators[operators.index("SortMergeJoin") :].count("HashAggregate") == 4


@pytest.mark.parametrize(
    "name",
    [
        "range_request_counts",
        "approx_range_counts",
        "twin_approaches",
        "size_distance_frontier",
    ],
)
def test_range_and_pair_jobs_avoid_cartesian_and_nested_loop_joins(
    spark, awkward_dir, name
):
    operators = get_plan_operators(JOBS[name](spark, awkward_dir))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


@pytest.mark.parametrize("name", ["resort_count_per_state", "total_price_by_code"])
def test_sorted_reports_match_reference_sql_row_order(
    spark, data_root, awkward_dir, name
):
    for data_dir in (f"{data_root}/sf0.01", awkward_dir):
        assert JOBS[name](spark, data_dir).collect() == arrow_to_rows(
            run_sql(name, data_dir)
        )


def test_reports_read_database_qualified_tables(spark, awkward_dir):
    spark.sql("CREATE DATABASE places")
    for name in ("resorts", "price_paid", "area_codes"):
        read_table(spark, awkward_dir, name).write.saveAsTable(f"places.{name}")
    resorts_df = build_resort_report(spark, "places.resorts")
    assert resorts_df.collect() == arrow_to_rows(
        run_sql("resort_count_per_state", awkward_dir)
    )
    prices_df = build_price_report(spark, "places.price_paid", "places.area_codes")
    assert prices_df.collect() == arrow_to_rows(
        run_sql("total_price_by_code", awkward_dir)
    )
