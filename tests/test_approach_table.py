"""Tests for ApproachTable and the jobs that load it. All malformed inputs are synthetic."""

import json
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from skyledger.operators.loads import with_load_position
from skyledger.plans.etl.archives import replay_snapshots, restore_table
from skyledger.plans.etl.backfill import etl_backfill
from skyledger.plans.etl.daily import daily_etl_run
from skyledger.plans.etl.fetch_runs import fetch_and_load
from skyledger.plans.loads.changes import table_as_of, table_changes_since
from skyledger.sources.approach_table import ApproachTable
from skyledger.sources.tables import read_table
from skyledger.streaming.responses import incremental_refresh
from tests.awkward_tables import write_tables
from tests.helpers import (
    approach,
    assert_same_rows,
    day,
    listed,
    load,
    at_minute,
    response,
    table,
)

STORED_APPROACHES = [
    approach(1, "old"),
    approach(2, "kept"),
    approach(1, "other day", on=day(1)),
]


class SimulatedFailure(Exception):
    pass


def make_batch(spark, *rows):
    return with_load_position(table(spark, "approach_loads", list(rows)))


def test_upsert_preserves_unmatched_rows_with_duplicate_or_null_keys(spark):
    unmatched_rows = [approach(2), approach(2), approach(None), approach(3, on=None)]
    target = ApproachTable.scratch(
        spark, table(spark, "asteroids", [approach(1), approach(1), *unmatched_rows])
    )
    target.upsert(make_batch(spark))
    target.upsert(make_batch(spark, load(1, 0, name=""), load(1, 0, name="")))
    assert_same_rows(target.read(), [approach(1, ""), *unmatched_rows])


@pytest.mark.parametrize(
    "job", [daily_etl_run, etl_backfill, incremental_refresh, fetch_and_load]
)
def test_load_job_writes_updated_and_unchanged_rows(spark, tmp_path, job):
    tables = {
        "asteroids": STORED_APPROACHES,
        "approach_loads": [load(1, 0, name="new")],
        "feed_responses": [response(1, {day(0): [listed(1, "new")]})],
    }
    job(spark, write_tables(tmp_path, tables), folder=f"{tmp_path}/out")
    written_df = read_table(spark, f"{tmp_path}/out", "asteroids")
    assert_same_rows(written_df, [approach(1, "new"), *STORED_APPROACHES[1:]])


def test_replay_reports_refused_and_rejected_snapshots(spark, tmp_path):
    def make_snapshot(file_id, minute, name):
        return (
            file_id,
            at_minute(minute),
            json.dumps({str(day(0)): [listed(name=name)]}),
        )

    files = [
        make_snapshot(1, 5, "newer"),
        make_snapshot(2, 0, "older"),
        make_snapshot(3, 9, "n" * 257),
    ]
    target = ApproachTable.scratch(spark)
    snapshots_df = table(spark, "snapshot_files", [*files, (4, at_minute(9), None)])
    skipped_df = replay_snapshots(snapshots_df, target, str(tmp_path))
    assert_same_rows(
        skipped_df.select("file_id", "status"), [(3, "refused"), (4, "rejected")]
    )
    assert_same_rows(target.read(), [approach(name="newer")])


def test_restore_prefers_latest_source_and_breaks_ties_by_completeness(spark):
    def make_export(file_id, minute, *ids):
        lines = [f"{id},export,False,0.1,0.2,10,3e7,{day(0)}" for id in ids]
        return (file_id, at_minute(minute), "\n".join([*lines, "5,cut"]))

    def make_date_map(name, *ids):
        return {str(day(0)): [listed(id, name) for id in ids]}

    exports = [make_export(8, 0, 1, 2, 3), make_export(9, 1, 4)]
    snapshots = [
        (5, at_minute(0), json.dumps(make_date_map("snapshot", 2, 3, 4))),
        (6, at_minute(9), "{"),
    ]
    responses = [
        response(1, make_date_map("response", 3, 4)),
        response(2, make_date_map("n" * 257, 1), at=9),
    ]
    target = ApproachTable.scratch(spark)
    restore_table(
        table(spark, "export_files", exports),
        table(spark, "snapshot_files", snapshots),
        table(spark, "feed_responses", responses),
        target,
    )
    expected_sources = ["export", "snapshot", "response", "export"]
    assert_same_rows(
        target.read(),
        [approach(id, name) for id, name in enumerate(expected_sources, 1)],
    )
