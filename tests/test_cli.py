"""End-to-end CLI tests. The feed URL and API key are dummy values."""

import json
import os
from functools import partial

import pytest

from skyledger import cli
from skyledger.functions.csv_lines import HEADER
from skyledger.sources.http_feed import FeedEndpoint
from skyledger.sources.tables import read_table
from skyledger.workspace import make_unique_name
from tests.helpers import (
    DAY,
    approach,
    assert_matches_sql,
    assert_same_rows,
    body,
    day,
    listed,
)


def run(command_line):
    cli.main(command_line.split())


@pytest.fixture
def fetch(spark, tmp_path, monkeypatch):
    """Stub the feed to always list one object on one date, and return the fetch command."""
    entry = listed(name="(2024 XY)", flag=True, km=36e6)

    def transport(url, timeout):
        return 200, json.dumps({"near_earth_objects": {"2024-04-23": [entry]}})

    monkeypatch.setenv(cli.API_KEY_VARIABLE, "made-up")
    monkeypatch.setattr(cli, "FeedEndpoint", partial(FeedEndpoint, transport=transport))
    return f"fetch --url https://feed.invalid --data {tmp_path}"


def get_landed_windows(spark, data_dir):
    landed_rows = spark.read.parquet(f"{data_dir}/feed_responses.parquet").collect()
    return sorted((row.start_date.day, row.end_date.day) for row in landed_rows)


def test_fetch_missing_retries_undelivered_dates_on_each_run(spark, tmp_path, fetch):
    run(f"{fetch} --run-date 2024-04-26")
    for _ in range(2):
        run(f"{fetch} --missing")
    assert get_landed_windows(spark, tmp_path) == [(23, 26), (24, 26), (24, 26)]


def test_fetch_backfills_earlier_run_dates(spark, tmp_path, fetch):
    run(f"{fetch} --run-date 2024-04-25")
    run(f"{fetch} --run-date 2024-04-26 --since 2024-04-24")
    assert get_landed_windows(spark, tmp_path) == [(21, 24), (22, 25), (23, 26)]


@pytest.mark.parametrize(
    "command, statement",
    [("replay", "snapshot_replay"), ("backfill", None), ("load", None)],
)
def test_load_commands_populate_table(spark, tmp_path, awkward_dir, command, statement):
    table_name = make_unique_name("sky")
    table_args = f"--table {table_name} --location {tmp_path}/table"
    run(f"{command} --data {awkward_dir} {table_args} --output {tmp_path}/out")
    assert not spark.table(table_name).isEmpty()
    if statement:
        assert_matches_sql(spark.table(table_name), statement, awkward_dir)


def test_report_reads_refreshed_table_in_data_dir(spark, tmp_path, fetch):
    table_args = (
        f"--table {make_unique_name('sky')} --location {tmp_path}/asteroids.parquet"
    )
    run(f"{fetch} --run-date 2024-04-26")
    run(f"refresh --data {tmp_path} {table_args} --output {tmp_path}/out")
    run(f"report hazardous_watch_list --data {tmp_path} --save {tmp_path}/list")
    assert spark.read.parquet(f"{tmp_path}/list").first().collision_hours == 1000


def test_files_option_replays_json_by_mtime_and_imports_csv(spark, tmp_path):
    for name, mtime in (("newer", 2_000), ("older", 1_000)):
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"2024-01-01": [listed(name=name)]})
        )
        os.utime(tmp_path / f"{name}.json", (mtime, mtime))
    table_name = make_unique_name("sky")
    target_args = (
        f"--table {table_name} --location {tmp_path}/table --output {tmp_path}/out"
    )
    run(f"replay --files {tmp_path}/*.json {target_args}")
    assert spark.table(table_name).first().name == "newer"

    (tmp_path / "export.csv").write_text("7,Côte,True,1,2,3,4,2024-01-01\ncut")
    run(f"import-csv --files {tmp_path}/*.csv --output {tmp_path}/imported")
    assert spark.read.parquet(f"{tmp_path}/imported/approaches").first().name == "Côte"
    assert (
        spark.read.parquet(f"{tmp_path}/imported/quarantine")
        .first()
        .path.endswith("export.csv")
    )


def test_report_passes_arguments_to_the_job(spark, tmp_path, awkward_dir):
    range_args = "--set dates=2000-01-01..2100-01-01 --set distances=9e7..inf"
    run(
        f"report names_in_range --data {awkward_dir} {range_args} --save {tmp_path}/names"
    )
    expected_df = (
        read_table(spark, awkward_dir, "asteroids")
        .where("miss_distance_km = 9e7")
        .select("name")
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/names"), expected_df.collect())
    with pytest.raises(SystemExit, match="takes dates, distances"):
        run(f"report names_in_range --data {awkward_dir} --set speed=1")


def test_restore_populates_new_table(spark, tmp_path, awkward_dir):
    table_name = make_unique_name("sky")
    run(f"restore --data {awkward_dir} --table {table_name} --location {tmp_path}")
    assert not spark.table(table_name).isEmpty()


def test_list_prints_job_descriptions(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.all_jobs()) and all(
        len(line.split()) > 3 for line in lines
    )


def test_run_refetches_and_preserves_outputs_on_fetch_failure(
    spark, tmp_path, monkeypatch
):
    def run_with_response(response_body):
        endpoint = partial(
            FeedEndpoint, transport=lambda url, timeout: (200, response_body)
        )
        monkeypatch.setattr(cli, "FeedEndpoint", endpoint)
        path_args = (
            f"--data {tmp_path} --location {tmp_path}/table --output {tmp_path}/out"
        )
        run(
            f"run --url https://feed.invalid --table {table_name} {path_args} --run-date 2024-04-26"
        )

    def read_output(kind):
        (path,) = (tmp_path / "out" / kind / "window=2024-04-23_2024-04-26").glob(
            "part-*"
        )
        return path.read_text()

    table_name = make_unique_name("sky")
    monkeypatch.setenv(cli.API_KEY_VARIABLE, "made-up")
    run_with_response(body({DAY: [listed(1, "first"), listed(2)]}))
    run_with_response(body({day(1): [], DAY: [listed(1, 'a "b",\nc')]}))
    with pytest.raises(SystemExit, match="1 runs got no well-formed answer"):
        run_with_response("<html>")
    assert (
        read_output("export")
        == f'{HEADER}\n1,"a ""b"",\nc",false,0.1,0.2,10.0,3.0E7,{DAY}\n'
    )
    assert json.loads(read_output("snapshot"))["snapshot"][str(DAY)] == [
        listed(1, 'a "b",\nc')
    ]
    assert_same_rows(spark.table(table_name), [approach(1, 'a "b",\nc'), approach(2)])
    run_with_response(body({}))
    assert read_output("export") == f"{HEADER}\n"


def test_report_writes_all_rows_by_default(
    spark, tmp_path, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "RESULTS_FOLDER", str(tmp_path))
    run(f"report stored_names --data {awkward_dir}")
    row_count, (output_dir,) = (
        read_table(spark, awkward_dir, "asteroids").count(),
        tmp_path.iterdir(),
    )
    assert spark.read.parquet(str(output_dir)).count() == row_count > 20
    assert f"all {row_count} rows are in file:{output_dir}" in capsys.readouterr().out
