"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

import os
import random
import shutil

import pytest
from skyledger.sources.approach_table import ApproachTable
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming import fetch_health, loads, responses, sales
from skyledger.streaming.runs import next_delivery
from skyledger.workspace import make_unique_name
from tests.awkward_tables import generate_edge_case_tables, write_parquet
from tests.helpers import (
    DAY,
    approach,
    assert_matches_sql,
    assert_same_rows,
    day,
    listed,
    load,
    response,
)

STREAMS = [
    (responses.stream_feed_landing, "feed_responses"),
    (fetch_health.stream_fetch_outages, "feed_responses"),
    (fetch_health.stream_retry_recovery, "feed_responses"),
    (loads.stream_date_metrics, "approach_loads"),
    (loads.stream_sliding_loads, "approach_loads"),
    (loads.stream_range_watch, "approach_loads"),
    (sales.stream_price_totals, "price_paid"),
]


class LandingZone:
    """A data directory with static tables and one streaming source table that receives new files."""

    def __init__(self, tmp_path, name):
        self.name = name
        self.folder = tmp_path / "data" / f"{name}.parquet"
        self.folder.mkdir(parents=True)
        self.data_dir = str(self.folder.parent)
        for static_table in ("area_codes", "asteroids", "snapshot_files"):
            write_parquet(
                f"{self.data_dir}/{static_table}.parquet",
                static_table,
                generate_edge_case_tables()[static_table],
            )

    def deliver(self, rows):
        path = self.folder / f"{make_unique_name('part')}.parquet"
        write_parquet(path, self.name, rows)
        return path

    def stream(self, spark):
        return stream_table(spark, self.data_dir, self.name, files_per_batch=1)


def split_shuffled_rows(name, num_batches=3):
    rows = generate_edge_case_tables()[name]
    random.Random(2).shuffle(rows)
    return [rows[n::num_batches] for n in range(num_batches)]


def delete_last_commit(state_dir):
    """Delete the latest checkpoint commit to simulate a crash between processing and committing a batch."""
    commits_dir = state_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_refresh_matches_batch_result_after_a_failed_upsert(
    spark, tmp_path, monkeypatch
):
    def fail_upsert(*_):
        raise RuntimeError("stopped")

    landing = LandingZone(tmp_path, "feed_responses")
    state_dir = str(tmp_path / "state")
    table = ApproachTable.scratch(
        spark, read_table(spark, landing.data_dir, "asteroids")
    )
    first_batch, second_batch, *remaining_batches = split_shuffled_rows(
        "feed_responses", 4
    )
    landing.deliver(first_batch)
    responses.refresh_table(landing.stream(spark), table, state_dir)
    landing.deliver(second_batch)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(ApproachTable, "upsert", fail_upsert)
        responses.refresh_table(landing.stream(spark), table, state_dir)
    for batch in remaining_batches:
        landing.deliver(batch)
    responses.refresh_table(landing.stream(spark), table, state_dir)
    assert_matches_sql(table.read(), "incremental_refresh", landing.data_dir)


def test_refresh_ignores_stale_updates_and_is_a_noop_without_input(spark, tmp_path):
    def refresh():
        table = ApproachTable.create(
            spark, make_unique_name("live"), str(tmp_path / "table")
        )
        responses.refresh_table(landing.stream(spark), table, str(tmp_path / "state"))
        return table.read()

    landing = LandingZone(tmp_path, "feed_responses")
    assert refresh().collect() == []
    landing.deliver([response(1, {DAY: [listed(1, "newer")]}, at=9), response(2, None)])
    refresh()
    landing.deliver(
        [response(3, {DAY: [listed(1, "older"), listed(2, "older")]}, at=1)]
    )
    assert_same_rows(refresh(), [approach(1, "newer"), approach(2, "older")])

    files_before = sorted((tmp_path / "table").rglob("*.parquet"))
    refresh()
    assert sorted((tmp_path / "table").rglob("*.parquet")) == files_before
    quarantine_df = spark.read.parquet(
        str(tmp_path / "state" / "deliveries" / "0" / "quarantine")
    )
    assert_same_rows(quarantine_df.select("response_id", "status"), [(2, "rejected")])


def test_committed_delivery_is_not_reprocessed(spark, tmp_path):
    landing = LandingZone(tmp_path, "resorts")
    deliveries = []
    for rows in ([("a", "X")], None, [("b", "X")]):
        if rows:
            landing.deliver(rows)
        with next_delivery(landing.stream(spark), str(tmp_path / "state")) as delivery:
            deliveries.append((delivery.number, delivery.new_rows.collect()))
    assert deliveries == [(0, [("a", "X")]), (1, []), (1, [("b", "X")])]


def test_late_data_does_not_restore_a_row_removed_by_a_correction(spark, tmp_path):
    def process_batch(*rows):
        landing.deliver(rows)
        in_range_df = loads.track_range(landing.stream(spark), str(tmp_path / "state"))
        return [row.name for row in in_range_df.collect()]

    landing = LandingZone(tmp_path, "approach_loads")
    assert process_batch(load(1, 0, at=1, name="added")) == ["added"]
    assert process_batch(load(2, 0, at=2, name="updated")) == ["updated"]
    assert process_batch(load(3, 0, at=4, km=5e7)) == []
    assert process_batch(load(4, 0, at=3, name="late")) == []


def test_load_windows_read_only_changed_bitmap_words(spark, tmp_path, monkeypatch):
    def publish_spy(update, output_dir):
        word_counts.append(update.rows.count())
        return original_publish(update, output_dir)

    landing = LandingZone(tmp_path, "approach_loads")
    word_counts = []
    original_publish = loads._publish_days
    monkeypatch.setattr(loads, "_publish_days", publish_spy)
    for rows in (
        [load(n, 0, at=n * 24 * 60) for n in range(3)],
        [load(0, 0), load(0, 1)],
    ):
        landing.deliver(rows)
        windows_df = loads.track_load_windows(
            landing.stream(spark), str(tmp_path / "state")
        )
    assert word_counts == [3, 1]
    assert [row.row_count for row in sorted(windows_df.collect())] == [2, 3, 4, 4, 2, 1]


def test_price_totals_read_only_new_sales(spark, tmp_path, monkeypatch):
    def street_totals_spy(df):
        row_counts.append(df.count())
        return original_street_totals(df)

    landing = LandingZone(tmp_path, "price_paid")
    row_counts = []
    original_street_totals = sales.street_totals
    monkeypatch.setattr(sales, "street_totals", street_totals_spy)
    for batch_size in (50, 1, 0):
        landing.deliver([(1, DAY, 10, "flat", False, "0", "town")] * batch_size)
        totals_df = sales.stream_price_totals(
            spark, landing.data_dir, str(tmp_path / "state")
        )
    assert row_counts == [50, 1, 0]
    assert totals_df.collect() == [("Z", 51, 510)]
