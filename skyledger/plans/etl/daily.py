"""Daily ETL job that processes one run date's responses into exports, metrics and the stored table."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.dates import DEFAULT_RUN_DATE, LOOKBACK_DAYS, lookback_start
from skyledger.functions.ranges import WATCHED_DISTANCES, Range
from skyledger.operators import feed
from skyledger.plans.feed.extraction import compute_row_metrics
from skyledger.schemas import NAME
from skyledger.session import run_concurrently
from skyledger.sources.approach_table import ApproachStore, ApproachTable
from skyledger.sources.files import write_csv, write_quarantine, write_snapshots
from skyledger.sources.http_feed import FetchFailed
from skyledger.sources.tables import read_documents, read_table
from skyledger.workspace import materialize, make_unique_path, save

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyResult:
    """Output tables of a daily run, read back from storage."""

    metrics: DataFrame
    names: DataFrame
    quarantine: DataFrame

    def report(self) -> DataFrame:
        """Return one row of kind ``metrics``, plus one of kind ``selected`` for each name."""
        summary = self.metrics.withColumn("kind", F.lit("metrics"))
        selected = self.names.withColumn("kind", F.lit("selected"))
        combined = summary.unionByName(selected, allowMissingColumns=True)
        return combined.select("kind", NAME, *metrics.METRIC_COLUMNS)


def run_daily(
    responses: DataFrame,
    table: ApproachStore,
    output_dir: str,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    distances: Range = WATCHED_DISTANCES,
    require_answer: bool = True,
) -> DailyResult:
    """Process the responses that were fetched for the window ending on ``run_date``.

    Overwrites ``snapshot``, ``quarantine``, ``export``, ``metrics`` and ``names`` under
    ``output_dir`` and upserts the rows into ``table``. An interrupted run is safe to retry.
    If ``require_answer`` is set and no response is well-formed, overwrites only the quarantine
    and raises ``FetchFailed``.

    The metrics cover the incoming rows, including the run date. The names are selected from the
    table after the upsert and exclude the run date because that day is incomplete.
    """
    start_date = lookback_start(run_date, lookback_days)
    log.info("daily run for %s to %s", start_date, run_date)
    run_responses = responses.where(
        (F.col("start_date") == start_date) & (F.col("end_date") == run_date)
    )
    parsed = materialize(feed.parse_documents(run_responses), "parsed_responses")
    if require_answer and parsed.where(F.col("status") != feed.REJECTED).isEmpty():
        write_quarantine(feed.get_rejected_documents(parsed), output_dir)
        raise FetchFailed(
            f"there is no well-formed response for {start_date} to {run_date}"
        )
    approaches = feed.explode_approaches(parsed)

    def upsert_and_save_names() -> DataFrame:
        table.upsert(feed.filter_loadable(approaches))
        selected = table.read_range(Range(start_date, run_date), distances)
        return save(selected.select(NAME), f"{output_dir}/names")

    summary, names, quarantine, *_ = run_concurrently(
        responses.sparkSession,
        lambda: save(compute_row_metrics(approaches), f"{output_dir}/metrics"),
        upsert_and_save_names,
        lambda: write_quarantine(feed.get_rejected_documents(parsed), output_dir),
        lambda: write_snapshots(run_responses, output_dir),
        lambda: write_csv(approaches, output_dir),
    )
    return DailyResult(summary, names, quarantine)


def daily_etl_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    lookback_days: int = LOOKBACK_DAYS,
    distances: Range = WATCHED_DISTANCES,
    folder: str | None = None,
) -> DataFrame:
    """Run the daily job on a copy of the stored table and report its metrics and selected names."""
    table = ApproachTable.scratch(
        spark, read_table(spark, data_dir, "asteroids"), folder
    )
    responses = read_documents(spark, data_dir, "feed_responses")
    output_dir = folder or make_unique_path(spark, "daily")
    return run_daily(
        responses,
        table,
        output_dir,
        run_date,
        lookback_days,
        distances,
        require_answer=False,
    ).report()
