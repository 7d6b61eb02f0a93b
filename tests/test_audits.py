"""Tests for response ingestion and data quality audits. All invalid data is synthetic."""

from datetime import datetime

from skyledger.plans.approaches.repairs import repair_rows
from skyledger.plans.feed.arrivals import compute_lateness, find_duplicate_responses
from skyledger.plans.sales.prices import find_spelling_mismatches
from skyledger.sources.approach_table import ApproachTable
from tests.helpers import DAY, INF, NAN, approach, assert_same_rows, response, table


def test_duplicate_response_references_earliest_fetch(spark):
    rows = [
        response(1, "é", at=5),
        response(2, "é"),
        response(3, "é"),
        response(4, "é "),
    ]
    failed_rows = [
        response(5, "é", at=-1, status=503),
        response(6, None),
        response(7, None),
    ]
    duplicates_df = find_duplicate_responses(
        table(spark, "feed_responses", rows + failed_rows)
    )
    assert_same_rows(duplicates_df, [(1, 2, 3, 2), (3, 2, 3, 2)])


def test_lateness_ignores_dst_transition_and_equal_timestamps(spark):
    timestamps = [datetime(2024, 3, 10, hour) for hour in (4, 4, 1, 5)]
    rows = [
        (n, fetched_at, DAY, DAY, 200, None) for n, fetched_at in enumerate(timestamps)
    ]
    lateness_df = compute_lateness(table(spark, "feed_responses", rows))
    assert_same_rows(lateness_df, [(timestamps[0].date(), 4, 1, 3 * 3600)])


def test_upserting_repairs_leaves_nothing_to_repair(spark):
    ambiguous_rows = [
        approach(3, small=NAN, speed=INF),
        approach(4, speed=1e9),
        approach(5, speed=100.0),
    ]
    repairable_rows = [
        approach(1, small=0.2, large=0.1, speed=36_000.0),
        approach(2, speed=36_000.0),
    ]
    target = ApproachTable.scratch(
        spark, table(spark, "asteroids", repairable_rows + ambiguous_rows)
    )
    repairs_df = repair_rows(target.read())
    expected_repairs = [
        (1, "swapped_diameters,velocity_per_hour"),
        (2, "velocity_per_hour"),
    ]
    assert_same_rows(repairs_df.select("id", "repairs"), expected_repairs)
    target.upsert(repairs_df)
    assert_same_rows(target.read(), [approach(1), approach(2), *ambiguous_rows])
    assert repair_rows(target.read()).isEmpty()


def test_misspelled_street_matches_most_common_spelling(spark):
    streets = ["high  st", "high  st", "HIGH ST", "Low St", " ", None]
    sales_df = table(
        spark, "price_paid", [(1, DAY, 5, "flat", None, s, None) for s in streets]
    )
    area_codes = [
        ("High St", "A"),
        ("High St", "B"),
        ("HIGH ST", "A"),
        ("", "C"),
        (None, "C"),
    ]
    mismatches_df = find_spelling_mismatches(
        sales_df, table(spark, "area_codes", area_codes)
    )
    assert_same_rows(mismatches_df, [("high  st", "High St", 2, 10)])
