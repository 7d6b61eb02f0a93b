"""Validation and deduplication rules for loading flat batches into the approach table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.schemas import (
    DATE,
    ID,
    KEY_COLUMNS,
    MAX_NAME_LENGTH,
    NAME,
    POSITION,
    POSITION_TYPE,
    VALUE_COLUMNS,
)
from skyledger.workspace import materialize

LOAD_ORDER = ("loaded_at", "batch_id", "row_no")


def load_position() -> Column:
    """Return a sortable struct giving a row's position in load order."""
    return F.struct(*LOAD_ORDER).cast(POSITION_TYPE)


def with_load_position(loads_df: DataFrame) -> DataFrame:
    """Add the position column to flat batches."""
    return loads_df.withColumn(POSITION, load_position())


def has_null_key() -> Column:
    """Return whether any of a row's key columns is null."""
    return F.col(ID).isNull() | F.col(DATE).isNull()


def is_name_too_long() -> Column:
    """Return whether a row's name exceeds the table's length limit, or null for a null name."""
    return F.length(NAME) > MAX_NAME_LENGTH


def refused_batches(loads_df: DataFrame) -> DataFrame:
    """Return rejected batches with their invalid row counts. One invalid row rejects a batch."""
    invalid_df = loads_df.where(has_null_key() | is_name_too_long())
    return invalid_df.groupBy("batch_id").agg(
        F.count_if(has_null_key()).alias("null_keys"),
        F.count_if(is_name_too_long()).alias("long_names"),
    )


def get_accepted_rows(
    loads_df: DataFrame, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows of accepted batches with their load position.

    Pass ``rejected_df`` if the rejected batches are already materialized. Materializing them tells
    Spark their size, so it can broadcast them when small instead of shuffling the loads.
    """
    if rejected_df is None:
        rejected_df = materialize(refused_batches(loads_df), "refused_batches")
    return with_load_position(
        lookup_join(loads_df, rejected_df.select("batch_id"), ["batch_id"], "left_anti")
    )


def get_latest_per_key(df: DataFrame) -> DataFrame:
    """Return the latest row per key by load position, treating a null position as oldest.

    Spark keeps only the latest row per key in each task before shuffling, so heavily duplicated
    keys do not cause skew. Value columns break ties so that a retried task picks the same row.
    """
    newest_first = Window.partitionBy(*KEY_COLUMNS).orderBy(
        *map(F.desc, (POSITION, *VALUE_COLUMNS))
    )
    ranked_df = df.withColumn("_recency", F.row_number().over(newest_first))
    return ranked_df.where(F.col("_recency") == 1).select(
        *KEY_COLUMNS, POSITION, *VALUE_COLUMNS
    )
