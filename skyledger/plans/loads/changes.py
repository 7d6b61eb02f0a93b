"""Change history reconstructed from the batches, since the upsert does not retain old values.

Values are compared exactly: null equals only null, and NaN only NaN. The data may be heavily skewed
towards one object or key, so histories are processed with ``build_ordered_groups``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import timestamp_ntz_literal
from skyledger.operators.loads import (
    LOAD_ORDER,
    get_accepted_rows,
    has_null_key,
    get_latest_per_key,
    refused_batches,
)
from skyledger.operators.ordered_groups import (
    lead_struct,
    build_ordered_groups,
    lag_struct,
    running_sum,
)
from skyledger.schemas import (
    APPROACH_COLUMNS,
    DATE,
    DISTANCE,
    HAZARDOUS,
    ID,
    KEY_COLUMNS,
    POSITION,
    VALUE_COLUMNS,
    VELOCITY,
)
from skyledger.sources.tables import read_table
from skyledger.workspace import materialize, resolve_output_path, save

DEFAULT_CUTOFF = datetime(2024, 4, 1)

# Ids of objects whose flag changes are hashed into this many buckets to bound the broadcast size.
ID_BUCKETS = 2**18


def count_changes(approaches: DataFrame, loads: DataFrame) -> DataFrame:
    """Count the inserted, updated and unchanged rows in each batch."""
    rejected_batches = materialize(refused_batches(loads), "refused_batches")
    incoming = _sent_once(get_accepted_rows(loads, rejected_batches), *APPROACH_COLUMNS)
    # Stored rows have a null load order, so they sort first.
    versions = incoming.unionByName(approaches, allowMissingColumns=True)
    history = build_ordered_groups(versions, KEY_COLUMNS, LOAD_ORDER)
    rows = (
        history.with_columns(previous=lag_struct(*VALUE_COLUMNS))
        .rows()
        .dropna(subset="batch_id")
    )

    loaded_summary = rows.groupBy("batch_id", F.lit("loaded").alias("status")).agg(
        F.count_if(F.isnull("previous")).alias("inserted"),
        F.count_if(
            F.isnotnull("previous") & _differs_from_previous(*VALUE_COLUMNS)
        ).alias("updated"),
        F.count_if(~_differs_from_previous(*VALUE_COLUMNS)).alias("unchanged"),
    )
    rejected_summary = rejected_batches.select(
        "batch_id", F.lit("refused").alias("status")
    )
    return loaded_summary.unionByName(
        rejected_summary, allowMissingColumns=True
    ).fillna(0)


def build_version_history(loads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 approach history, with each version valid until the next is loaded."""
    history = build_ordered_groups(
        _sent_once(get_accepted_rows(loads), *APPROACH_COLUMNS), KEY_COLUMNS, LOAD_ORDER
    )
    versions = (
        history.with_columns(previous=lag_struct(*VALUE_COLUMNS))
        .where(_differs_from_previous(*VALUE_COLUMNS))
        .with_columns(version=running_sum(F.lit(1)), next=lead_struct("loaded_at"))
    )
    return versions.rows().select(
        *APPROACH_COLUMNS,
        F.col("version").cast("int"),
        F.col("loaded_at").alias("valid_from"),
        F.col("next.loaded_at").alias("valid_to"),
    )


def get_state_as_of(
    approaches: DataFrame, loads: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the table state after applying the batches loaded before ``cutoff``."""
    earlier_loads = get_accepted_rows(loads).where(
        F.col("loaded_at") < timestamp_ntz_literal(cutoff)
    )
    versions = earlier_loads.unionByName(approaches, allowMissingColumns=True)
    return get_latest_per_key(versions).select(*APPROACH_COLUMNS)


def compute_net_changes(
    approaches: DataFrame, loads: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the rows to upsert into a snapshot taken at ``cutoff`` to bring it up to date."""
    rows = get_accepted_rows(loads).unionByName(approaches, allowMissingColumns=True)
    version = F.struct(POSITION, F.struct(*VALUE_COLUMNS).alias("values"))
    in_snapshot = F.isnull("loaded_at") | (
        F.col("loaded_at") < timestamp_ntz_literal(cutoff)
    )
    states = rows.groupBy(*KEY_COLUMNS).agg(
        F.max(F.when(in_snapshot, version))["values"].alias("old"),
        F.max(version)["values"].alias("new"),
    )
    return states.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        ID,
        "new.*",
        DATE,
        F.when(F.isnull("old"), "insert").otherwise("update").alias("change_type"),
        F.col("old")[DISTANCE].alias("old_miss_distance_km"),
    )


def find_flag_changes(loads: DataFrame) -> DataFrame:
    """Return the rows whose hazard flag differs from the previous one for the same object."""
    candidates = _sent_once(
        _filter_flag_change_candidates(loads.dropna(subset=[ID, HAZARDOUS])),
        ID,
        HAZARDOUS,
    )
    history = build_ordered_groups(candidates, [ID], LOAD_ORDER)
    rows = history.with_columns(previous=lag_struct(HAZARDOUS, "loaded_at")).rows()
    return rows.where(F.col(HAZARDOUS) != F.col("previous")[HAZARDOUS]).select(
        "batch_id",
        "row_no",
        ID,
        "loaded_at",
        F.col(HAZARDOUS).alias("now_hazardous"),
        F.col("previous.loaded_at").alias("previous_loaded_at"),
    )


def compute_revision_ages(loads: DataFrame) -> DataFrame:
    """Count new and revised rows by the number of days from approach date to load date.

    ``caught_share`` is the cumulative share of those rows that a lookback of that many days covers.
    """
    deduplicated = _sent_once(
        loads.where(~has_null_key()), *KEY_COLUMNS, VELOCITY, DISTANCE
    )
    history = build_ordered_groups(deduplicated, KEY_COLUMNS, LOAD_ORDER)
    rows = history.with_columns(previous=lag_struct(VELOCITY, DISTANCE)).rows()
    counts_by_age = rows.groupBy(
        F.datediff(F.col("loaded_at").cast("date"), DATE).alias("age_days")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("previous")).alias("new_count"),
        F.count_if(
            F.isnotnull("previous") & _differs_from_previous(VELOCITY, DISTANCE)
        ).alias("revised_count"),
    )
    # Unpartitioned windows are safe here because there is only one row per age_days value.
    change_count = F.sum(F.col("new_count") + F.col("revised_count"))
    cumulative_share = change_count.over(
        Window.orderBy("age_days")
    ) / change_count.over(Window.partitionBy())
    return counts_by_age.withColumn("caught_share", cumulative_share)


def _filter_flag_change_candidates(loads: DataFrame) -> DataFrame:
    """Keep the rows of objects seen with both flag values, and of others in the same hash buckets.

    Unlike the ids, the buckets are few enough to broadcast, so rows are filtered without a shuffle.
    """
    bucket = F.pmod(F.xxhash64(ID), F.lit(ID_BUCKETS))
    has_both_flags = (F.min(HAZARDOUS) != F.max(HAZARDOUS)).alias("both_flags")
    changed_ids = loads.groupBy(ID).agg(has_both_flags).where("both_flags")
    buckets = materialize(
        changed_ids.select(bucket.alias("bucket")).distinct(), "changing_buckets"
    )
    return loads.join(F.broadcast(buckets), bucket == F.col("bucket"), "left_semi")


def _sent_once(loads: DataFrame, *columns: str) -> DataFrame:
    """Select the load order and ``columns``, and deduplicate redelivered rows."""
    return loads.select(*LOAD_ORDER, *columns).distinct()


def _differs_from_previous(*columns: str) -> Column:
    return ~F.struct(*columns).eqNullSafe(F.col("previous"))


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's load status and its inserted, updated and unchanged row counts."""
    approaches = read_table(spark, data_dir, "asteroids")
    return count_changes(approaches, read_table(spark, data_dir, "approach_loads"))


def approach_version_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the history table for all approaches, then read it back and return it."""
    history = build_version_history(read_table(spark, data_dir, "approach_loads"))
    return save(history, resolve_output_path(spark, folder, "history"))


def table_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the stored table as of ``cutoff``, to reproduce a report or seed a downstream copy."""
    approaches = read_table(spark, data_dir, "asteroids")
    return get_state_as_of(
        approaches, read_table(spark, data_dir, "approach_loads"), cutoff
    )


def table_changes_since(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the net inserts and updates to the stored table since ``cutoff``."""
    approaches = read_table(spark, data_dir, "asteroids")
    return compute_net_changes(
        approaches, read_table(spark, data_dir, "approach_loads"), cutoff
    )


def hazard_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every change to an object's potentially hazardous flag."""
    return find_flag_changes(read_table(spark, data_dir, "approach_loads"))


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late new rows and revisions arrive, to check that the lookback is long enough."""
    return compute_revision_ages(read_table(spark, data_dir, "approach_loads"))
