"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import INPUT_SCHEMAS
from skyledger.workspace import make_unique_name


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, either a single file or a directory, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of JSON or CSV documents, partitioned to use all cores."""
    documents_df = read_table(spark, data_dir, name)
    return _repartition_if_needed(documents_df, documents_df)


def stream_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Streaming equivalent of ``read_documents``."""
    return _repartition_if_needed(
        stream_table(spark, data_dir, name), read_table(spark, data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # By default Spark skips files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming source only accepts a single file if its path is a glob pattern.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", data_dir)
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))


@contextmanager
def named_view(spark: SparkSession, data_dir: str, name: str) -> Iterator[str]:
    """Register an input table as a temporary view, yield its name and drop it on exit."""
    view_name = make_unique_name(name)
    read_table(spark, data_dir, name).createTempView(view_name)
    try:
        yield view_name
    finally:
        spark.catalog.dropTempView(view_name)


def _repartition_if_needed(documents_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition the documents only if ``source_df`` has fewer partitions than there are cores.

    These documents compress so well that a table worth parsing in parallel can fit in one split.
    """
    parallelism = source_df.sparkSession.sparkContext.defaultParallelism
    if source_df.rdd.getNumPartitions() >= parallelism:
        return documents_df
    return documents_df.repartition(parallelism, documents_df.columns[0])
