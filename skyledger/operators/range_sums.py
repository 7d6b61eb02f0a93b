"""Batch range queries using prefix sums, without joining each query to the rows it covers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ordered_groups import build_ordered_groups, running_sum
from skyledger.schemas import DATE
from skyledger.session import SHUFFLE_PARTITIONS

_SHORT_RANGE_DAYS = 31


def explode_date_ranges(ranges_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Explode deduplicated ``ranges_df`` into one row per date, ``start_date <= date < end_date``.

    Long ranges skip dates missing from ``dates_df``, so the data bounds their cost even if they
    span centuries. This sends the date list to every task, with at most one entry per calendar day.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    available_dates = (
        dates_df.select(DATE).distinct().agg(F.collect_list(DATE)).scalar()
    )
    short_range_dates = F.when(
        F.datediff(end, start) <= _SHORT_RANGE_DAYS, F.sequence(start, end - 1)
    )
    range_dates = short_range_dates.otherwise(
        F.filter("_dates", lambda day: (start <= day) & (day < end))
    )
    # Repartition first because Spark sizes tasks by their input, not the larger exploded output.
    num_partitions = int(ranges_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    repartitioned_df = ranges_df.where(start < end).repartition(
        num_partitions, F.xxhash64(*ranges_df.columns)
    )
    with_dates_df = repartitioned_df.withColumn("_dates", available_dates)
    return with_dates_df.select(*ranges_df.columns, F.explode(range_dates).alias(DATE))


def compute_prefix_sums_by_date(
    events_df: DataFrame,
    probes_df: DataFrame,
    order_by: Sequence[str],
    weight_cols: Sequence[str],
    inclusive: bool,
) -> DataFrame:
    """For each probe and date in its range, sum the weights of that date's preceding events.

    ``events_df`` has a date, the ``order_by`` columns and non-null ``weight_cols``; ``probes_df``
    has ``start_date``, ``end_date`` and the ``order_by`` columns. Events that tie with a probe count
    if ``inclusive`` is set. Probes are sorted together with the events and take their result from a
    running sum, so the cost scales with events plus probes rather than with their product.
    """

    def add_tie_breakers(df: DataFrame, is_probe: bool) -> DataFrame:
        # The hash allows a long run of equal sort keys to be split across slices.
        return df.withColumns(
            {
                "_sorts_last": F.lit(is_probe == inclusive),
                "_tie": F.xxhash64(*df.columns),
            }
        )

    daily_probes_df = explode_date_ranges(probes_df, events_df).withColumns(
        dict.fromkeys(weight_cols, F.lit(0))
    )
    event_weights_df = add_tie_breakers(events_df, is_probe=False).select(
        DATE, *order_by, *weight_cols, "_sorts_last", "_tie"
    )
    combined_df = event_weights_df.unionByName(
        add_tie_breakers(daily_probes_df, is_probe=True), allowMissingColumns=True
    )
    groups = build_ordered_groups(
        combined_df, [DATE], [*order_by, "_sorts_last", "_tie"]
    )
    prefix_sums_df = groups.with_columns(
        **{column: running_sum(column) for column in weight_cols}
    ).rows()
    return prefix_sums_df.where(F.col("_sorts_last") == inclusive).select(
        *probes_df.columns, DATE, *weight_cols
    )
