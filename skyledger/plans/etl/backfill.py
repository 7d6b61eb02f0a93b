"""Backfill that replays each landed response as a daily run, all in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.ranges import WATCHED_DISTANCES, Range
from skyledger.operators import feed
from skyledger.operators.ordered_groups import build_ordered_groups, lag_struct
from skyledger.operators.range_sums import compute_prefix_sums_by_date
from skyledger.schemas import APPROACH_COLUMNS, DATE, DISTANCE, KEY_COLUMNS, POSITION
from skyledger.session import run_concurrently
from skyledger.sources.approach_table import ApproachStore, ApproachTable
from skyledger.sources.files import write_quarantine
from skyledger.sources.tables import read_documents, read_table
from skyledger.workspace import (
    SharedPath,
    materialize,
    make_unique_path,
    save,
    save_once,
)

RUN_ORDER = ("fetched_at", "response_id")


def run_backfill(
    responses: DataFrame,
    table: ApproachStore,
    output_dir: str,
    distances: Range = WATCHED_DISTANCES,
) -> DataFrame:
    """Load all responses in fetch order and return a report with one row per run.

    The report gives each response's status and metrics, and how many names its run would have
    selected from the table immediately after that run. This depends on the table's initial state,
    so the keys initially within ``distances`` are saved in ``output_dir`` and a restart with the
    same directory produces the same report. Use a new directory for each new backfill.
    """
    initial_keys = _snapshot_initial_selection(table, output_dir, distances)
    parsed = materialize(feed.parse_documents(responses), "parsed_responses")
    exploded = feed.explode_approaches(parsed).select(
        "response_id", "status", POSITION, *APPROACH_COLUMNS
    )
    approaches = materialize(exploded, "feed_rows")
    report, *_ = run_concurrently(
        responses.sparkSession,
        lambda: save(
            report_runs(parsed, approaches, initial_keys, distances),
            f"{output_dir}/runs",
        ),
        lambda: table.upsert(feed.filter_loadable(approaches)),
        lambda: write_quarantine(feed.get_rejected_documents(parsed), output_dir),
    )
    return report


def _snapshot_initial_selection(
    table: ApproachStore, output_dir: str, distances: Range
) -> DataFrame:
    keys = table.read().where(distances.contains(DISTANCE)).select(*KEY_COLUMNS)
    folder = SharedPath(keys.sparkSession, output_dir) / "selected_before"
    bounds = f"{float(distances.start)}_to_{float(distances.end)}"
    if folder.children() not in ([], [bounds]):
        raise ValueError(f"{output_dir} belongs to a backfill with other distances")
    return save_once(keys, str(folder / bounds))


def report_runs(
    parsed: DataFrame, approaches: DataFrame, initial_keys: DataFrame, distances: Range
) -> DataFrame:
    """Report each run's metrics and selected count, with ``initial_keys`` as the starting selection."""
    summaries = approaches.groupBy("response_id").agg(
        *metrics.summary_aggregates(F.col(POSITION))
    )

    is_valid = F.col("status") != feed.REJECTED
    runs = parsed.where(is_valid).select(*RUN_ORDER, "start_date", "end_date")
    deltas = materialize(
        _compute_selection_deltas(
            feed.filter_loadable(approaches), initial_keys, distances
        ),
        "changes",
    )
    prefix_sums = compute_prefix_sums_by_date(
        deltas, runs, RUN_ORDER, ["change"], inclusive=True
    )
    selected_counts = prefix_sums.groupBy("response_id").agg(
        F.sum("change").alias("selected_count")
    )

    report = parsed.select("response_id", "status").join(
        summaries, "response_id", "left"
    )
    report = report.join(selected_counts, "response_id", "left")
    count_columns = ("row_count", "hazardous", "selected_count")
    report = report.withColumns(
        {c: F.when(is_valid, F.coalesce(c, F.lit(0))) for c in count_columns}
    )
    return report.select(
        "response_id", "status", "row_count", *metrics.report(), "selected_count"
    )


def _compute_selection_deltas(
    approaches: DataFrame, initial_keys: DataFrame, distances: Range
) -> DataFrame:
    """Compute the change in the number of rows within ``distances`` per run and date.

    Summing these deltas avoids querying the table after every run. Existing rows are treated as
    a run with null ordering columns, which sorts first.
    """
    selected_flag = distances.contains(DISTANCE).eqNullSafe(True).cast("int")
    by_key_and_run = approaches.groupBy(
        *KEY_COLUMNS, F.col(POSITION)["sent_at"].alias("fetched_at"), "response_id"
    )
    incoming = by_key_and_run.agg(
        F.max_by(selected_flag, F.col(POSITION)["row_no"]).alias("selected")
    )
    stored = initial_keys.withColumn("selected", F.lit(1))

    versions = build_ordered_groups(
        incoming.unionByName(stored, allowMissingColumns=True), KEY_COLUMNS, RUN_ORDER
    )
    transitions = versions.with_columns(previous=lag_struct("selected")).rows()
    delta = F.col("selected") - F.coalesce("previous.selected", F.lit(0))
    return (
        transitions.where(delta != 0)
        .groupBy(DATE, *RUN_ORDER)
        .agg(F.sum(delta).alias("change"))
    )


def etl_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill a copy of the stored table from all responses and report on each run."""
    table = ApproachTable.scratch(
        spark, read_table(spark, data_dir, "asteroids"), folder
    )
    responses = read_documents(spark, data_dir, "feed_responses")
    return run_backfill(responses, table, folder or make_unique_path(spark, "backfill"))
