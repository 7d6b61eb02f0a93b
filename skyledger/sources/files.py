"""Readers and writers for job output files: CSV exports, JSON snapshots and quarantined records.

Each output type has its own subdirectory under a job's ``output_dir``. A write overwrites only
that subdirectory.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.csv_lines import QUOTING
from skyledger.functions.dates import DATE_FORMAT
from skyledger.functions.feed_json import extract_date_map_json
from skyledger.functions.numbers import nan_to_null
from skyledger.schemas import APPROACH_COLUMNS, APPROACH_SCHEMA, MEASURE_COLUMNS, NAME
from skyledger.session import session_settings
from skyledger.workspace import save

log = logging.getLogger(__name__)

# Disable whitespace trimming so that names round-trip unchanged.
CSV_OPTIONS = {
    **QUOTING,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
}
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "multiLine": "true",
}

# Names may contain line breaks, so the files are not splittable. This keeps each near 100 MB.
ROWS_PER_CSV_FILE = 1_000_000

# Small partitioned writes are dominated by opening a file per date, so spread them over all cores.
SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Overwrite the CSV ``export``. Nulls, NaNs and empty names are written as empty fields."""
    writer = df.select(*get_export_columns()).write.mode("overwrite")
    writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE)
    writer.csv(f"{output_dir}/export", header=True, lineSep="\n")


def get_export_columns() -> list[Column]:
    """Return the eight approach columns with NaNs and empty names converted to null.

    The CSV export cannot distinguish these values from null.
    """
    normalized = {measure: nan_to_null(measure) for measure in MEASURE_COLUMNS}
    normalized[NAME] = F.nullif(F.col(NAME), F.lit(""))
    return [normalized.get(name, F.col(name)).alias(name) for name in APPROACH_COLUMNS]


def read_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a CSV export, failing on malformed lines. ``plans.etl.archives`` quarantines them."""
    reader = spark.read.schema(APPROACH_SCHEMA).options(
        **CSV_READ_OPTIONS, mode="FAILFAST"
    )
    return reader.csv(f"{output_dir}/export")


def write_snapshots(responses: DataFrame, output_dir: str) -> None:
    """Overwrite the ``snapshot`` directory with one JSON line per response that has a date map.

    Each line is ``{"response_id": ..., "snapshot": <date map>}``. The date map is not validated and
    keeps all its fields, so that a replay can still use those that flattening drops.
    """
    build_snapshot_lines(responses).write.mode("overwrite").text(
        f"{output_dir}/snapshot"
    )


def build_snapshot_lines(responses: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build a JSON ``line`` for each response that has a date map."""
    line = F.concat(
        F.lit('{"response_id":'),
        F.col("response_id").cast("string"),
        F.lit(',"snapshot":'),
        extract_date_map_json(F.col("body")),
        F.lit("}"),
    )
    # Drop null lines with explode, since a filter would parse each body a second time.
    return responses.select(
        F.explode(F.array_compact(F.array(line))).alias("line"), *extra_columns
    )


def read_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read snapshots as ``response_id`` and ``snapshot`` (the date map as a JSON string)."""
    reader = spark.read.schema("response_id bigint, snapshot string")
    return reader.json(f"{output_dir}/snapshot", mode="FAILFAST")


def write_bodies(documents: DataFrame, output_dir: str) -> None:
    """Overwrite the ``documents`` directory with one feed ``body`` per line."""
    documents.select("body").write.mode("overwrite").text(f"{output_dir}/documents")


def read_archive(spark: SparkSession, pattern: str) -> DataFrame:
    """Read raw snapshot or export files into the ``snapshot_files`` schema, plus their ``path``.

    ``file_id`` is a hash of the path, and ``written_at`` is the file's modification time in UTC.
    """
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("written_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
        "path",
    )


def write_by_date(
    df: DataFrame, date_column: str, path: str, keep_other_dates: bool = True
) -> None:
    """Write Parquet partitioned by ``date_column``, overwriting the partitions present in ``df``.

    If ``keep_other_dates`` is false, the whole table is overwritten.
    """
    writer = (
        df.hint("rebalance", date_column)
        .write.partitionBy(date_column)
        .mode("overwrite")
    )
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_dates else "static"
    )
    with session_settings(df.sparkSession, SMALL_WRITE_SETTINGS):
        writer.parquet(path)


def write_quarantine(rejected_records: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``quarantine`` directory with rejected records and return the saved data."""
    path = f"{output_dir}/quarantine"
    # Bad records are sparse, so rebalance to avoid writing one small file per task.
    quarantine = save(rejected_records.hint("rebalance"), path)
    if count := quarantine.count():
        log.warning("%d records were set aside in %s", count, path)
    return quarantine
