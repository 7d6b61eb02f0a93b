"""Import and restore data from the JSON snapshots and CSV exports archived by earlier runs."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import csv_lines
from skyledger.operators import feed
from skyledger.operators.loads import has_null_key, get_latest_per_key
from skyledger.schemas import APPROACH_COLUMNS, POSITION, POSITION_TYPE, VALUE_COLUMNS
from skyledger.sources.approach_table import ApproachStore, ApproachTable
from skyledger.sources.files import write_quarantine
from skyledger.sources.tables import read_documents
from skyledger.workspace import materialize, make_unique_path, save

ARCHIVE_TABLES = ("export_files", "snapshot_files", "feed_responses")


def replay_snapshots(
    snapshots: DataFrame, table: ApproachStore, output_dir: str
) -> DataFrame:
    """Upsert archived snapshots in the order they were written and return the quarantined ones."""
    parsed = materialize(
        feed.parse_documents(snapshots, feed.SNAPSHOTS), "parsed_snapshots"
    )
    quarantine = write_quarantine(feed.get_rejected_documents(parsed), output_dir)
    table.upsert(feed.explode_approaches(feed.filter_loadable(parsed), feed.SNAPSHOTS))
    return quarantine


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse archived CSV files into one row per data line, with a validation ``status``.

    ``ok`` rows populate the approach columns. ``bad_shape`` rows (not eight fields) and
    ``bad_value`` rows (a field of the wrong type, or an empty key) keep the raw ``line`` instead.
    """
    metadata_columns = exports.drop("content").columns
    numbered_lines = F.posexplode(F.split("content", r"\r?\n")).alias("n", "line")
    lines = exports.select(*metadata_columns, numbered_lines)
    line = F.col("line")
    fields = F.when(
        csv_lines.has_expected_field_count(line), csv_lines.parse_csv_fields(line)
    )
    lines = lines.where(~line.isin("", csv_lines.HEADER)).withColumn("fields", fields)
    lines = lines.withColumns(csv_lines.cast_fields(F.col("fields")))

    cast_checks = [
        F.col("fields")[name].isNull() | F.col(name).isNotNull()
        for name in VALUE_COLUMNS
    ]
    is_valid = reduce(and_, cast_checks, ~has_null_key())
    status = (
        F.when(F.col("fields").isNull(), "bad_shape")
        .when(is_valid, "ok")
        .otherwise("bad_value")
    )
    return lines.select(
        *metadata_columns,
        (F.col("n") + 1).alias("line_no"),
        status.alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in APPROACH_COLUMNS),
        F.when(~is_valid, line).alias("line"),
    )


def import_exports(exports: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the tables ``approaches`` and ``quarantine`` under ``output_dir``."""
    lines = materialize(parse_exports(exports), "csv_lines")
    is_valid = F.col("status") == "ok"
    invalid_df = lines.where(~is_valid).drop(*APPROACH_COLUMNS)
    return (
        save(lines.where(is_valid).drop("line"), f"{output_dir}/approaches"),
        write_quarantine(invalid_df, output_dir),
    )


def restore_table(
    exports: DataFrame, snapshots: DataFrame, responses: DataFrame, table: ApproachStore
) -> None:
    """Upsert the latest valid record for each key across all archives.

    On timestamp ties, responses take precedence over snapshots and snapshots over exports,
    because exports cannot distinguish NaN or an empty name from null.
    """
    export_position = F.struct("written_at", "file_id", "line_no").cast(POSITION_TYPE)
    sources = [
        parse_exports(exports)
        .where(F.col("status") == "ok")
        .withColumn(POSITION, export_position),
        feed.extract_loadable_rows(snapshots, feed.SNAPSHOTS),
        feed.extract_loadable_rows(responses, feed.RESPONSES),
    ]
    ranked_sources = []
    for priority, source_df in enumerate(sources):
        ranked_position = F.col(POSITION).withField(
            "source_id", F.lit(priority).cast("bigint")
        )
        ranked_sources.append(
            get_latest_per_key(source_df).withColumn(POSITION, ranked_position)
        )
    table.upsert(
        materialize(reduce(DataFrame.unionByName, ranked_sources), "archived_rows")
    )


def snapshot_replay(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the approach table from the archived snapshots alone and return its contents."""
    table = ApproachTable.scratch(spark, folder=folder)
    snapshots = read_documents(spark, data_dir, "snapshot_files")
    replay_snapshots(snapshots, table, folder or make_unique_path(spark, "replay"))
    return table.read()


def csv_archive_import(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Import the archived CSV exports and return both the valid and the quarantined rows."""
    exports = read_documents(spark, data_dir, "export_files")
    valid_df, invalid_df = import_exports(
        exports, folder or make_unique_path(spark, "csv_import")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).drop(
        "written_at", "line"
    )


def archive_restore(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Restore a lost approach table from the combined CSV exports, snapshots and responses."""
    table = ApproachTable.scratch(spark, folder=folder)
    restore_table(
        *(read_documents(spark, data_dir, name) for name in ARCHIVE_TABLES), table
    )
    return table.read()
