"""End-to-end ETL job: fetch date windows from the feed, write their files and load the table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.metrics import METRIC_COLUMNS
from skyledger.functions.ranges import WATCHED_DISTANCES, Range
from skyledger.operators import feed
from skyledger.operators.range_sums import explode_date_ranges
from skyledger.schemas import DATE, DISTANCE, WINDOW_COLUMNS
from skyledger.session import run_concurrently
from skyledger.sources import window_files
from skyledger.sources.approach_table import ApproachStore, ApproachTable
from skyledger.sources.files import write_quarantine
from skyledger.sources.http_feed import (
    FeedEndpoint,
    FetchFailed,
    get_distinct_windows,
    fetch_windows,
)
from skyledger.sources.tables import read_documents, read_table
from skyledger.workspace import materialize, make_unique_path, save

# Maps a DataFrame of windows to their responses, with one response per run.
Feed = Callable[[DataFrame], DataFrame]

REPORT_COLUMNS = (
    *WINDOW_COLUMNS,
    "run_count",
    "failed_count",
    "snapshot_response_id",
    "export_response_id",
    "export_row_count",
    "selected_count",
)


@dataclass(frozen=True)
class FetchResult:
    """A per-window ``report`` that includes export metrics, and the quarantined responses."""

    report: DataFrame
    quarantine: DataFrame

    def raise_for_failures(self) -> None:
        """Raise ``FetchFailed`` if any run has got no well-formed answer."""
        if failed_count := self.report.agg(F.sum("failed_count")).first()[0]:
            raise FetchFailed(
                f"{failed_count} runs got no well-formed answer and kept their old exports"
            )


def make_remote_feed(endpoint: FeedEndpoint, landing_path: str) -> Feed:
    """Create a feed that requests each window, persists all attempts and returns the last one."""

    def fetch_responses(windows: DataFrame) -> DataFrame:
        return _get_latest_per_window(fetch_windows(windows, endpoint, landing_path))

    return fetch_responses


def make_archived_feed(responses: DataFrame) -> Feed:
    """Create a feed that replays each landed response as one run for its window."""
    return lambda windows: responses.join(
        get_distinct_windows(windows), list(WINDOW_COLUMNS), "left_semi"
    )


def run_windows(
    fetch_responses: Feed,
    windows: DataFrame,
    table: ApproachStore,
    output_dir: str,
    distances: Range = WATCHED_DISTANCES,
) -> FetchResult:
    """Fetch all windows, even previously fetched ones, and apply the responses in fetch order.

    A response with a date map overwrites its window's snapshot. A malformed response fails its run
    and changes nothing else. A well-formed one overwrites the window's export and metrics, and is
    upserted if the table accepts its names. Report counts are computed from the written output.
    """
    responses = fetch_responses(windows)
    parsed = materialize(feed.parse_documents(responses), "parsed_responses")
    is_rejected = F.col("status") == feed.REJECTED

    def replace_snapshots() -> None:
        latest_ids = _get_latest_per_window(parsed.where(feed.has_date_map())).select(
            "response_id"
        )
        window_files.replace_snapshots(
            responses.join(latest_ids, "response_id", "left_semi"), output_dir
        )

    def replace_exports() -> None:
        window_files.replace_exports(
            _get_latest_per_window(parsed.where(~is_rejected)), output_dir
        )

    quarantine, *_ = run_concurrently(
        windows.sparkSession,
        lambda: write_quarantine(feed.get_rejected_documents(parsed), output_dir),
        lambda: table.upsert(feed.explode_approaches(feed.filter_loadable(parsed))),
        replace_snapshots,
        replace_exports,
    )
    run_counts = parsed.groupBy(*WINDOW_COLUMNS).agg(
        F.count("*").alias("run_count"), F.count_if(is_rejected).alias("failed_count")
    )
    selected_counts = _count_selected_rows(
        get_distinct_windows(parsed), table, distances
    )
    report = window_files.describe_files(run_counts, output_dir).join(
        selected_counts, list(WINDOW_COLUMNS), "left"
    )
    report = report.fillna({"selected_count": 0}).select(
        *REPORT_COLUMNS, *METRIC_COLUMNS
    )
    return FetchResult(save(report, f"{output_dir}/report"), quarantine)


def _get_latest_per_window(responses: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy(*WINDOW_COLUMNS).orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    ranked = responses.withColumn("_recency", F.row_number().over(latest_first))
    return ranked.where(F.col("_recency") == 1).drop("_recency")


def _count_selected_rows(
    windows: DataFrame, table: ApproachStore, distances: Range
) -> DataFrame:
    """Count the stored rows within ``distances`` for each window, excluding its end date."""
    min_date, max_date = windows.agg(F.min("start_date"), F.max("end_date")).first()
    rows = table.read().where(
        F.col(DATE).between(min_date, max_date) & distances.contains(DISTANCE)
    )
    daily_counts = rows.groupBy(DATE).count()
    joined = explode_date_ranges(windows, daily_counts).join(daily_counts, DATE)
    return joined.groupBy(*WINDOW_COLUMNS).agg(F.sum("count").alias("selected_count"))


def fetch_and_load(
    spark: SparkSession,
    data_dir: str,
    distances: Range = WATCHED_DISTANCES,
    folder: str | None = None,
) -> DataFrame:
    """Replay all landed responses on a copy of the table and report each window's final state."""
    table = ApproachTable.scratch(
        spark, read_table(spark, data_dir, "asteroids"), folder
    )
    archived_feed = make_archived_feed(
        read_documents(spark, data_dir, "feed_responses")
    )
    windows = read_table(spark, data_dir, "feed_responses").select(*WINDOW_COLUMNS)
    result = run_windows(
        archived_feed,
        windows,
        table,
        folder or make_unique_path(spark, "runs"),
        distances,
    )
    return result.report.select(*REPORT_COLUMNS)
