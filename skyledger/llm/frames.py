"""DataFrame steps that several corpus operators share."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import INITIAL_PARTITIONS, SHUFFLE_PARTITIONS, session_settings
from skyledger.workspace import (
    SharedPath,
    materialize,
    save,
    create_scratch_folder,
    scratch_scope,
    make_unique_name,
)

_COMPLETE = "_COMPLETE"

_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def select_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and a non-null ``text`` for every row that has an id."""
    named = docs.where(F.col("doc_id").isNotNull())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return named.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    )


def filter_by_doc_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each ``doc_id`` in ``chosen``."""
    kept = docs.join(chosen.select("doc_id"), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(*column_list(docs))


def column_list(rows: DataFrame) -> list[Column]:
    """The columns of ``rows`` by name, whatever characters the names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and release the shuffle files that led to them."""
    with session_settings(rows.sparkSession, _STAGING_CONF):
        return materialize(rows, label)


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function ``stage`` its result, and release the tables that it staged on the way."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result = create_scratch_folder(rows.sparkSession, operator.__name__.strip("_"))
        with scratch_scope(), session_settings(rows.sparkSession, _STAGING_CONF):
            return save(operator(rows, *args, **kwargs), result)

    return run


def get_or_create_stage(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """The table that an earlier call has completed in ``folder``, or else what ``build`` returns.

    Each attempt writes to a subfolder of its own, so what a stopped one leaves is never read.
    """
    parent = SharedPath(spark, folder)
    attempts = (parent / name for name in parent.children())
    table = next(
        (attempt for attempt in attempts if (attempt / _COMPLETE).exists()), None
    )
    if table is None:
        table = parent / make_unique_name("attempt")
        with scratch_scope(), session_settings(spark, _STAGING_CONF):
            build().write.parquet(str(table))
        (table / _COMPLETE).touch()
    return spark.read.parquet(str(table))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions with which the session starts a shuffle."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salted_by: str,
    **totals: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Add to each row totals over all rows with its non-null ``key``, however many they are.

    A total is ``name=(function, column)``, where the function is ``sum``, ``min`` or ``max``. Rows
    are salted by the column ``salted_by``, so a key only ever gathers one summary row per salt.
    """
    salt = F.pmod(
        F.xxhash64(salted_by), F.lit(get_shuffle_partitions(rows.sparkSession))
    )
    salted = rows.withColumn("_salt", salt)
    parts = salted.groupBy(key, "_salt").agg(
        *(total(column).alias(name) for name, (total, column) in totals.items())
    )
    group = Window.partitionBy(key)
    whole = parts.withColumns(
        {name: total(name).over(group) for name, (total, _) in totals.items()}
    )
    return salted.join(whole, [key, "_salt"]).drop("_salt")
