"""Snapshots, exports and export metrics, partitioned by date window and overwritten per partition.

They are stored in ``<output_dir>/<kind>/window=<start date>_<end date>``, in the formats defined
by ``files``.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.csv_lines import HEADER
from skyledger.operators import feed
from skyledger.schemas import APPROACH_SCHEMA, POSITION, WINDOW_COLUMNS
from skyledger.sources import files
from skyledger.workspace import SharedPath


def replace_snapshots(responses_df: DataFrame, output_dir: str) -> None:
    """Overwrite the snapshot partition for each response's date window."""
    _build_partitioned_writer(
        files.build_snapshot_lines(responses_df, _window_name())
    ).text(f"{output_dir}/snapshot")


def replace_exports(parsed_df: DataFrame, output_dir: str) -> None:
    """Overwrite the export and metrics for each well-formed response's window, even if empty."""
    approaches_df = feed.explode_approaches(parsed_df, outer=True).select(
        "*", _window_name()
    )
    # Write the header as a regular line so that an empty export still produces a file.
    is_first = F.coalesce(F.greatest("date_pos", "object_pos"), F.lit(0)) == 0
    csv_record = F.to_csv(F.struct(*files.get_export_columns()), files.CSV_OPTIONS)
    line = F.concat_ws(
        "\n", F.when(is_first, HEADER), F.when(F.isnotnull("object_pos"), csv_record)
    )
    sorted_df = approaches_df.sortWithinPartitions("window", "date_pos", "object_pos")
    lines_df = sorted_df.where(is_first | F.isnotnull("object_pos")).select(
        line, "window"
    )
    _build_partitioned_writer(lines_df).text(f"{output_dir}/export")

    summaries_df = approaches_df.groupBy("window", "response_id").agg(
        *metrics.summary_aggregates(F.col(POSITION))
    )
    metrics_df = summaries_df.select("window", "response_id", *metrics.report())
    _build_partitioned_writer(metrics_df).parquet(f"{output_dir}/metrics")


def describe_files(windows_df: DataFrame, output_dir: str) -> DataFrame:
    """Join each window to a summary read back from its files, with nulls for missing files.

    Adds ``snapshot_response_id``, ``export_response_id``, ``export_row_count`` and the three
    export metrics.
    """
    spark = windows_df.sparkSession

    def read_output(
        kind: str, file_format: str, schema: str, **options: object
    ) -> DataFrame:
        SharedPath(spark, f"{output_dir}/{kind}").make_folder()
        reader = spark.read.schema(f"{schema}, window string").options(
            mode="FAILFAST", **options
        )
        return reader.load(f"{output_dir}/{kind}", file_format)

    snapshots_df = read_output("snapshot", "json", "response_id bigint").toDF(
        "snapshot_response_id", "window"
    )
    metrics_df = read_output(
        "metrics", "parquet", f"response_id bigint, {metrics.METRIC_SCHEMA}"
    )
    exports_df = read_output("export", "csv", APPROACH_SCHEMA, **files.CSV_READ_OPTIONS)
    row_count = F.when(F.isnotnull("export_response_id"), F.coalesce("count", F.lit(0)))
    return (
        windows_df.select("*", _window_name())
        .join(snapshots_df, "window", "left")
        .join(
            metrics_df.withColumnRenamed("response_id", "export_response_id"),
            "window",
            "left",
        )
        .join(exports_df.groupBy("window").count(), "window", "left")
        .withColumn("export_row_count", row_count)
        .drop("window", "count")
    )


def _window_name() -> Column:
    return F.concat_ws("_", *WINDOW_COLUMNS).alias("window")


def _build_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.partitionBy("window").mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")
