"""Test jobs on small input tables against hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from skyledger.jobs import all_jobs
from skyledger.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.helpers import (
    DAY,
    approach,
    assert_same_rows,
    day,
    listed,
    load,
    at_minute,
    response,
)

JOBS = all_jobs()
HOURS = 3e7 / 10 / 3600
LONG_NAME = "n" * 257


def make_sale(price, street="High", year=2020, kind="flat"):
    return (1, date(year, 6, 1), price, kind, False, street, "town")


AREA_CODE_TABLES = {
    "area_codes": [("High", "A"), ("High", "A"), ("High", "B"), (None, "C")]
}
SALES_TABLES = AREA_CODE_TABLES | {
    "price_paid": [
        make_sale(10),
        make_sale(7, kind="other"),
        make_sale(3, "high"),
        make_sale(1, None),
    ]
}

# One record is updated and then reverted, and the reverting row is duplicated.
REVERTED_CHANGE_TABLES = {
    "asteroids": [approach()],
    "approach_loads": [
        load(1, 0),
        load(2, 0, at=1, flag=True, km=1.0),
        *[load(3, 0, at=24 * 60)] * 2,
        load(4, 0, at=2, id=None),
    ],
}
TWO_DAY_TABLES = {
    "asteroids": [
        approach(1, "older", True),
        approach(1, "newer", on=day(1), km=5e7, speed=0.0),
    ],
    "range_requests": [(1, day(0), day(1), 3e7, 5e7), (2, day(0), day(2), 0.0, 3e7)],
}
RERUN_TABLES = {
    "asteroids": [approach(7), approach(1, "stale", km=1.0), approach(8, on=day(9))],
    "feed_responses": [
        response(1, {DAY: [listed(1), listed(2), listed(2)]}, at=1),
        response(2, {DAY: [listed(1)]}, at=0),
        response(3, {DAY: [listed(2)]}, at=2),
        response(4, {DAY: [listed(3, LONG_NAME), listed(4)]}, at=3),
        response(5, {DAY: [listed("bad")]}, at=4),
        response(6, "<html>", at=5),
        response(7, None, start=2, end=5),
    ],
}
FETCH_TABLES = {
    "feed_responses": [
        response(1, None, at=0, status=503),
        response(2, None, at=30, status=None),
        response(3, None, at=61, status=429),
        response(4, None, at=61),
        response(5, None, at=121),
    ]
}
HIGH_STREET_SALE = (1, date(2020, 6, 1), "flat", "High", 10)

EXAMPLES = {
    "total_price_by_code": (SALES_TABLES, [("A", 20), ("B", 10)]),
    "sales_with_codes": (SALES_TABLES, [(1, "High", 10, code) for code in "AAB"]),
    "coded_sales_table": (
        AREA_CODE_TABLES | {"price_paid": [make_sale(10)] * 2},
        [(code, *HIGH_STREET_SALE) for code in "AAAABB"],
    ),
    "allocated_price_by_code": (SALES_TABLES, [("A", 5.0), ("B", 5.0), (None, 4.0)]),
    "yearly_price_by_code": (
        {
            "area_codes": [("High", "A")],
            "price_paid": [
                make_sale(10),
                make_sale(15, year=2021, kind="terraced"),
                make_sale(1, year=2023),
            ],
        },
        [
            ("A", 2020, 10, 0, 10, None),
            ("A", 2021, 0, 15, 15, 0.5),
            ("A", 2023, 1, 0, 1, None),
        ],
    ),
    "resort_count_per_state": (
        {
            "resorts": [
                ("a", "X"),
                ("a", "X"),
                ("A", "X"),
                (None, "X"),
                (None, "Y"),
                ("a", None),
            ]
        },
        [("a", "X", 2), ("A", "X", 2), (None, "X", 2), (None, "Y", 0), ("a", None, 1)],
    ),
    "constraint_check": (
        {
            "approach_loads": [
                *[load(1, 0)] * 3,
                load(2, 0),
                load(2, 1, on=None, name=LONG_NAME),
            ]
        },
        [(1, "duplicate_key", 2), (2, "null_key", 1), (2, "long_name", 1)],
    ),
    "upsert_change_counts": (
        REVERTED_CHANGE_TABLES,
        [(1, "loaded", 0, 0, 1), (2, "loaded", 0, 1, 0), (3, "loaded", 0, 1, 0)]
        + [(4, "refused", 0, 0, 0)],
    ),
    "approach_version_history": (
        REVERTED_CHANGE_TABLES,
        [
            (*approach(), 1, at_minute(0), at_minute(1)),
            (*approach(flag=True, km=1.0), 2, at_minute(1), at_minute(24 * 60)),
            (*approach(), 3, at_minute(24 * 60), None),
        ],
    ),
    "hazard_flag_changes": (
        REVERTED_CHANGE_TABLES,
        [
            (2, 0, 1, at_minute(1), True, at_minute(0)),
            (3, 0, 1, at_minute(24 * 60), False, at_minute(1)),
        ],
    ),
    "revisions_by_age": (
        REVERTED_CHANGE_TABLES,
        [(2, 2, 1, 1, 2 / 3), (3, 1, 0, 1, 1.0)],
    ),
    "table_changes_since": (REVERTED_CHANGE_TABLES, []),
    "metrics_rollup": (
        TWO_DAY_TABLES,
        [
            ("2024-04-24", 1, 1, 1, "older", HOURS),
            ("2024-04-25", 1, 1, 0, "newer", None),
            *(
                (period, 2, 1, 1, "newer", HOURS)
                for period in ("2024-04", "2024", "all")
            ),
        ],
    ),
    "rolling_window_metrics": (
        TWO_DAY_TABLES,
        [
            (day(0), 1, 1, "older", HOURS, 0),
            *((day(n), 2, 1, "newer", HOURS, 1) for n in (1, 2, 3)),
            (day(4), 1, 0, "newer", None, 0),
        ],
    ),
    "range_request_counts": (TWO_DAY_TABLES, [(1, 1, 1), (2, 0, 0)]),
    "missing_date_requests": (
        RERUN_TABLES,
        [
            ("2024-04-23", "2024-04-23", 1),
            ("2024-04-25", "2024-04-28", 4),
            ("2024-04-29", "2024-04-29", 1),
        ],
    ),
    "feed_table_reconcile": (
        RERUN_TABLES,
        [
            (1, DAY, "differs", "name,miss_distance_km"),
            *((id, DAY, "feed_only", None) for id in (2, 3, 4)),
            (7, DAY, "table_only", None),
        ],
    ),
    "fetch_and_load": (
        RERUN_TABLES,
        [
            (day(-1), day(2), 6, 2, 5, 4, 2, 3),
            (day(2), day(5), 1, 1, None, None, None, 0),
        ],
    ),
    "landing_compaction": (
        RERUN_TABLES,
        [
            (1, "kept", 2, 1),
            (2, "superseded", 1, 0),
            (3, "kept", 1, 1),
            *((id, "unloadable", None, None) for id in (4, 5, 6, 7)),
        ],
    ),
    # A gap of exactly 30 minutes extends an outage; a gap of 31 minutes starts a new one.
    "stream_fetch_outages": (
        FETCH_TABLES,
        [
            (day(-1), day(2), at_minute(0), at_minute(30), 2),
            (day(-1), day(2), at_minute(61), at_minute(61), 1),
        ],
    ),
    # A success counts as a recovery only if it is strictly after the failure and at most 60 minutes later.
    "stream_retry_recovery": (
        FETCH_TABLES,
        [
            (1, at_minute(0), None, None),
            (2, at_minute(30), 4, at_minute(61)),
            (3, at_minute(61), 5, at_minute(121)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by job name."""

    def run_job(name, data_dir):
        return JOBS[name](spark.newSession(), data_dir).collect()

    selected_items = (
        item for item in request.session.items if item.originalname == "test_example"
    )
    job_names = [item.callspec.params["name"] for item in selected_items]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), EXAMPLES[name][0])
        for name in job_names
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])


def test_compaction_overwrites_the_target_and_is_idempotent(spark, tmp_path):
    compact = JOBS["landing_compaction"]
    source_dir = write_tables(tmp_path, RERUN_TABLES)
    target_dir = f"{tmp_path}/out"
    for _ in range(2):
        compact(spark, source_dir, target_dir)
    expected = [row for row in RERUN_TABLES["feed_responses"] if row[0] in (1, 3)]
    assert_same_rows(read_table(spark, target_dir, "feed_responses"), expected)
    assert_same_rows(compact(spark, target_dir), [(1, "kept", 2, 1), (3, "kept", 1, 1)])
    with pytest.raises(ValueError, match="overlap"):
        compact(spark, source_dir, source_dir)
