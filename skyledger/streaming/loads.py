"""Streaming monitors for batches of flattened rows. Each writes its table to ``<folder>/result``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.dates import LOOKBACK_DAYS, date_in
from skyledger.functions.numbers import finite
from skyledger.functions.ranges import WATCHED_DISTANCES, Range
from skyledger.operators.loads import LOAD_ORDER, has_null_key, load_position
from skyledger.schemas import DATE, DISTANCE, HAZARDOUS, KEY_COLUMNS, NAME
from skyledger.sources.files import write_by_date
from skyledger.sources.tables import stream_table
from skyledger.streaming.runs import AggregateUpdate, next_update, update_aggregate
from skyledger.workspace import materialize, make_unique_path, save

_TRACKED_COLUMNS = (NAME, DISTANCE, "loaded_at")
_BITS = ("seen", "hazardous")


def track_date_metrics(loads_df: DataFrame, folder: str) -> DataFrame:
    """Maintain the row count and three metrics per date over all rows received so far."""
    summaries_df = loads_df.groupBy(DATE).agg(
        *metrics.summary_aggregates(load_position())
    )
    metrics_df = update_aggregate(summaries_df, folder).select(
        DATE, "row_count", *metrics.report()
    )
    return save(metrics_df, f"{folder}/result")


def track_load_windows(
    loads_df: DataFrame, folder: str, days: int = LOOKBACK_DAYS + 1
) -> DataFrame:
    """Aggregate by load time over sliding windows of ``days`` days that start every midnight.

    Duplicate rows are counted once, however late they arrive. The stream tracks rows in bitmaps,
    one per 64 consecutive rows of a batch. Setting a bit is idempotent and, unlike
    ``dropDuplicates``, needs no per-row state and allows partial aggregation before the shuffle.

    Each run reads only the changed bitmaps and recomputes totals only for the affected days.
    """
    row_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod("row_no", F.lit(64))
    )
    day = F.col("loaded_at").cast("date")
    word_index = F.floor(F.col("row_no") / 64)
    bitmaps_df = loads_df.groupBy(
        day.alias("day"), "batch_id", word_index.alias("word")
    ).agg(
        F.bit_or(row_mask).alias("seen"),
        F.bit_or(F.when(F.col(HAZARDOUS), row_mask).otherwise(0)).alias("hazardous"),
        F.min(finite(DISTANCE)).alias("closest_km"),
    )
    with next_update(bitmaps_df, folder, edition="days") as update:
        totals_df = _publish_days(update, folder)
    windows_df = totals_df.groupBy(
        F.window(F.col("day").cast("timestamp_ntz"), f"{days} days", "1 day")
    ).agg(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.sum("seen").alias("row_count"),
        F.sum("hazardous").alias("potentially_hazardous_count"),
        F.min("closest_km").alias("closest_km"),
    )
    return save(windows_df.drop("window"), f"{folder}/result")


def _publish_days(update: AggregateUpdate, folder: str) -> DataFrame:
    """Merge changed bitmaps into their date partitions, then save and return all daily totals."""
    spark = update.rows.sparkSession
    bitmaps_path = f"{folder}/words"
    totals_path = f"{folder}/days"
    bitmaps_df = materialize(update.rows, "changed_words")
    min_distance = F.min("closest_km").alias("closest_km")
    if not update.complete:
        is_changed_day = date_in("day", _collect_distinct_dates(bitmaps_df, "day"))
        combined_df = bitmaps_df.unionByName(
            spark.read.schema(bitmaps_df.schema)
            .parquet(bitmaps_path)
            .where(is_changed_day)
        )
        bitmap_aggs = (F.bit_or(name).alias(name) for name in _BITS)
        bitmaps_df = materialize(
            combined_df.groupBy("day", "batch_id", "word").agg(
                *bitmap_aggs, min_distance
            ),
            "words",
        )
    totals_df = bitmaps_df.groupBy("day").agg(
        *(F.sum(F.bit_count(c)).alias(c) for c in _BITS), min_distance
    )
    if not update.complete:
        unchanged_df = (
            spark.read.schema(totals_df.schema)
            .parquet(totals_path)
            .where(~is_changed_day)
        )
        totals_df = materialize(totals_df.union(unchanged_df), "days")
    write_by_date(bitmaps_df, "day", bitmaps_path, keep_other_dates=not update.complete)
    return save(totals_df, totals_path)


def _collect_distinct_dates(df: DataFrame, column: str) -> list[str]:
    return [
        day for (day,) in df.select(F.col(column).cast("string")).distinct().collect()
    ]


def track_range(
    loads_df: DataFrame, folder: str, distance_range: Range = WATCHED_DISTANCES
) -> DataFrame:
    """Maintain a table of the approaches whose latest record is within ``distance_range``.

    Out-of-range keys also stay in state, so a late-arriving older record cannot restore them.

    Each run reads only the changed keys and overwrites only their date partitions. Removed entries
    remain in the output table as tombstones (``listed`` is false) until their partition is next
    overwritten.
    """
    spark = loads_df.sparkSession
    path = f"{folder}/result"
    latest_record = F.max(F.struct(*LOAD_ORDER, NAME, DISTANCE)).alias("latest")
    latest_df = loads_df.where(~has_null_key()).groupBy(*KEY_COLUMNS).agg(latest_record)
    with next_update(
        latest_df, folder, edition=f"{distance_range.start}_{distance_range.end}"
    ) as update:
        entries_df = update.rows.select(
            *KEY_COLUMNS, *(f"latest.{column}" for column in _TRACKED_COLUMNS)
        )
        entries_df = entries_df.withColumn(
            "listed", distance_range.contains(DISTANCE).eqNullSafe(True)
        )
        reader = spark.read.schema(entries_df.schema)
        if update.complete:
            write_by_date(
                entries_df.where("listed"), DATE, path, keep_other_dates=False
            )
        else:
            write_by_date(
                _rebuild_changed_dates(reader.parquet(path), entries_df), DATE, path
            )
    return reader.parquet(path).where("listed").select(*KEY_COLUMNS, *_TRACKED_COLUMNS)


def _rebuild_changed_dates(published_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge the changes with the published entries and return the rows of each affected date.

    Tombstones ensure that a partition is overwritten even if all its entries were removed.
    """
    entry = F.struct(*_TRACKED_COLUMNS, "listed")
    active_df = published_df.where(
        F.col("listed") & date_in(DATE, _collect_distinct_dates(changes_df, DATE))
    )
    old_df = active_df.select(*KEY_COLUMNS, entry.alias("old"))
    new_df = changes_df.select(*KEY_COLUMNS, entry.alias("new"))
    joined_df = old_df.join(new_df, list(KEY_COLUMNS), "full").where(
        F.isnotnull("old") | F.col("new.listed")
    )
    return joined_df.withColumn("entry", F.coalesce("new", "old")).select(
        *KEY_COLUMNS, "entry.*"
    )


def stream_date_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the three metrics for each date as batches arrive."""
    loads_df = stream_table(spark, data_dir, "approach_loads")
    return track_date_metrics(
        loads_df, folder or make_unique_path(spark, "date_metrics")
    )


def stream_sliding_loads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate incoming rows and aggregate them over sliding four-day windows."""
    loads_df = stream_table(spark, data_dir, "approach_loads")
    return track_load_windows(
        loads_df, folder or make_unique_path(spark, "load_windows")
    )


def stream_range_watch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the approaches in the watched distance range, applying corrections as they arrive."""
    loads_df = stream_table(spark, data_dir, "approach_loads")
    return track_range(loads_df, folder or make_unique_path(spark, "range_watch"))
