"""Fetch the near-earth-object feed, keep the approach table current, and run reports."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.dates import LOOKBACK_DAYS
from skyledger.functions.ranges import WATCHED_DISTANCES, Range
from skyledger.jobs import all_jobs, parse_arguments
from skyledger.plans.etl.archives import (
    ARCHIVE_TABLES,
    import_exports,
    replay_snapshots,
    restore_table,
)
from skyledger.plans.etl.backfill import run_backfill
from skyledger.plans.etl.daily import run_daily
from skyledger.plans.etl.fetch_runs import make_remote_feed, run_windows
from skyledger.plans.etl.table_loads import load_batches
from skyledger.plans.feed.audits import find_windows_to_refetch
from skyledger.schemas import INPUT_SCHEMAS, NAME
from skyledger.session import build_session, session_settings, get_shuffle_settings
from skyledger.sources.approach_table import ApproachStore, ApproachTable
from skyledger.sources.database import Database, DatabaseTable
from skyledger.sources.files import read_archive
from skyledger.sources.http_feed import (
    FeedEndpoint,
    FetchFailed,
    build_daily_windows,
    fetch_windows,
    land_windows,
)
from skyledger.sources.tables import (
    read_documents,
    read_table,
    stream_documents,
    table_path,
)
from skyledger.streaming.responses import refresh_table
from skyledger.workspace import SharedPath, make_unique_name

# Secrets come from the environment, so that they stay out of process lists and shell histories.
API_KEY_VARIABLE = "SKYLEDGER_API_KEY"
LOGIN_VARIABLES = {"user": "SKYLEDGER_DB_USER", "password": "SKYLEDGER_DB_PASSWORD"}

RESULTS_FOLDER = "skyledger-results"

Options = argparse.Namespace


def fetch(spark: SparkSession, options: Options) -> None:
    """Fetch a run date's window, or all missing dates, into the feed_responses table."""
    if options.missing:
        windows = find_windows_to_refetch(
            read_documents(spark, options.data, "feed_responses")
        )
    else:
        windows = _load_windows(spark, options)
    # A missing date's window may well have been answered before, only with a bad body.
    land = fetch_windows if options.missing or options.again else land_windows
    land(windows, _endpoint(options), table_path(options.data, "feed_responses"))


def run(spark: SparkSession, options: Options) -> None:
    """Do it all: fetch a run date's window again, write its files and load the table."""
    ask = make_remote_feed(
        _endpoint(options), table_path(options.data, "feed_responses")
    )
    windows = _load_windows(spark, options)
    table = _open_table(spark, options)
    result = run_windows(ask, windows, table, options.output, _distance_range(options))
    _preview(result.report, f"{options.output}/report")
    result.raise_for_failures()


def daily(spark: SparkSession, options: Options) -> None:
    """Snapshot, export, summarise and load one run date's responses, then select names."""
    result = run_daily(
        read_documents(spark, options.data, "feed_responses"),
        _open_table(spark, options),
        options.output,
        options.run_date,
        options.lookback_days,
        _distance_range(options),
    )
    result.metrics.show(truncate=False, vertical=True)
    _preview(result.names, f"{options.output}/names")


def backfill(spark: SparkSession, options: Options) -> None:
    """Load all responses in fetch order and report on each as if it had been a daily run."""
    responses = read_documents(spark, options.data, "feed_responses")
    runs = run_backfill(
        responses, _open_table(spark, options), options.output, _distance_range(options)
    )
    runs.groupBy("status").count().show()


def refresh(spark: SparkSession, options: Options) -> None:
    """Load the responses that have landed since the last refresh with the same output folder."""
    if not options.location:
        raise SystemExit("refresh needs a Parquet table: pass --location")
    table = ApproachTable.create(spark, options.table, options.location)
    refresh_table(
        stream_documents(spark, options.data, "feed_responses"), table, options.output
    )


def load(spark: SparkSession, options: Options) -> None:
    """Upsert the flat batches in approach_loads, and show those that are refused."""
    loads = read_table(spark, options.data, "approach_loads")
    refused = load_batches(loads, _open_table(spark, options), options.output)
    _preview(refused, f"{options.output}/quarantine")


def replay(spark: SparkSession, options: Options) -> None:
    """Upsert the archived JSON snapshots, given as loose files or as snapshot_files."""
    snapshots = _read_archive(spark, options, "snapshot_files")
    replay_snapshots(snapshots, _open_table(spark, options), options.output)


def import_csv(spark: SparkSession, options: Options) -> None:
    """Turn CSV exports, given as loose files or as export_files, into a table and a quarantine."""
    import_exports(_read_archive(spark, options, "export_files"), options.output)


def restore(spark: SparkSession, options: Options) -> None:
    """Refill a lost table from export_files, snapshot_files and feed_responses together."""
    archives = (read_documents(spark, options.data, name) for name in ARCHIVE_TABLES)
    restore_table(*archives, _open_table(spark, options))


def names(spark: SparkSession, options: Options) -> None:
    """Select the names of the stored approaches in a date range and a distance range."""
    dates = Range(options.start, options.end)
    rows = _open_table(spark, options, to_write=False).read_range(
        dates, _distance_range(options)
    )
    _output_result(rows.select(NAME), options)


def report(spark: SparkSession, options: Options) -> None:
    """Run any of the listed jobs on the data folder, which it leaves unchanged."""
    jobs = all_jobs()
    if options.job not in jobs:
        raise SystemExit(f"there is no job named {options.job}; see 'skyledger list'")
    try:
        arguments = parse_arguments(jobs[options.job], options.set)
    except ValueError as error:
        raise SystemExit(f"bad --set: {error}") from error
    _output_result(jobs[options.job](spark, options.data, **arguments), options)


def _endpoint(options: Options) -> FeedEndpoint:
    if API_KEY_VARIABLE not in os.environ:
        raise SystemExit(f"set {API_KEY_VARIABLE} to the key for the feed")
    return FeedEndpoint(options.url, os.environ[API_KEY_VARIABLE])


def _load_windows(spark: SparkSession, options: Options) -> DataFrame:
    first_run = options.since or options.run_date
    return build_daily_windows(
        spark, first_run, options.run_date, options.lookback_days
    )


def _open_table(
    spark: SparkSession, options: Options, to_write: bool = True
) -> ApproachStore:
    if options.location:
        open_table = ApproachTable.create if to_write else ApproachTable.open
        return open_table(spark, options.table, options.location)
    login = {
        key: os.environ[name]
        for key, name in LOGIN_VARIABLES.items()
        if name in os.environ
    }
    return DatabaseTable.create(spark, Database(options.jdbc_url, login), options.table)


def _read_archive(spark: SparkSession, options: Options, name: str) -> DataFrame:
    if options.files:
        return read_archive(spark, options.files)
    return read_documents(spark, options.data, name)


def _distance_range(options: Options) -> Range:
    return Range(options.from_km, options.to_km)


def _output_result(result: DataFrame, options: Options) -> None:
    path = options.save or f"{RESULTS_FOLDER}/{make_unique_name(options.run.__name__)}"
    result.write.parquet(path)
    _preview(result.sparkSession.read.schema(result.schema).parquet(path), path)


def _preview(written: DataFrame, path: str) -> None:
    written.show(truncate=60)
    print(f"all {written.count()} rows are in {SharedPath(written.sparkSession, path)}")


def _largest_input_bytes(spark: SparkSession, options: Options) -> int:
    data_dir = getattr(options, "data", None)
    location = getattr(options, "location", None)
    tables = [table_path(data_dir, name) for name in INPUT_SCHEMAS] if data_dir else []
    return max(
        (SharedPath(spark, path).size() for path in (*tables, location) if path),
        default=0,
    )


def _parser() -> argparse.ArgumentParser:
    data, archive, output, table, window, distances, save = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    data.add_argument(
        "--data", required=True, help="folder of input tables, each NAME.parquet"
    )
    source = archive.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of input tables, each NAME.parquet")
    source.add_argument("--files", help="folder or pattern of loose files")
    output.add_argument(
        "--output", required=True, help="folder for the job's outputs and progress"
    )
    table.add_argument(
        "--table", default="asteroids", help="name of the approach table"
    )
    where = table.add_mutually_exclusive_group(required=True)
    where.add_argument(
        "--location", help="folder of the table, if it is kept as Parquet"
    )
    where.add_argument("--jdbc-url", help="database of the table, if it is kept in one")
    window.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    window.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    distances.add_argument(
        "--from-km", type=float, help="least miss distance, included"
    )
    distances.add_argument(
        "--to-km", type=float, help="greatest miss distance, left out"
    )
    distances.set_defaults(from_km=WATCHED_DISTANCES.start, to_km=WATCHED_DISTANCES.end)
    save.add_argument(
        "--save", help=f"new folder for the result, by default in {RESULTS_FOLDER}"
    )

    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=command)
        return added

    running = add(run, data, table, output, window, distances)
    running.add_argument("--url", required=True, help="address of the feed")
    running.add_argument(
        "--since", type=date.fromisoformat, help="do every run date from this on"
    )
    fetching = add(fetch, data, window)
    fetching.add_argument("--url", required=True, help="address of the feed")
    fetching.add_argument(
        "--again", action="store_true", help="also ask for answered windows"
    )
    which = fetching.add_mutually_exclusive_group()
    which.add_argument(
        "--since", type=date.fromisoformat, help="fetch every run date from this on"
    )
    which.add_argument(
        "--missing", action="store_true", help="fetch the dates never delivered"
    )
    add(daily, data, table, output, window, distances)
    add(backfill, data, table, output, distances)
    add(refresh, data, table, output)
    add(load, data, table, output)
    add(replay, archive, table, output)
    add(import_csv, archive, output)
    add(restore, data, table)
    selecting = add(names, table, distances, save)
    selecting.add_argument(
        "--start", type=date.fromisoformat, required=True, help="included"
    )
    selecting.add_argument(
        "--end", type=date.fromisoformat, required=True, help="left out"
    )
    reporting = add(report, data, save)
    reporting.add_argument("job")
    reporting.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    commands.add_parser("list", help="List the jobs that report can run.").set_defaults(
        run=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command in ``arguments``, which default to those of the process."""
    options = _parser().parse_args(arguments)
    if options.run is None:
        for name, job in all_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with session_settings(
        spark, get_shuffle_settings(spark, _largest_input_bytes(spark, options))
    ):
        try:
            options.run(spark, options)
        except FetchFailed as failure:
            raise SystemExit(str(failure)) from failure
