"""Exports for downstream systems: CSV, raw snapshots and JSON documents in the feed format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import format_date
from skyledger.functions.feed_json import ENVELOPE_MEMBER, listed_object_text
from skyledger.functions.numbers import is_finite
from skyledger.operators.loads import has_null_key
from skyledger.schemas import DATE, ID, MEASURE_COLUMNS, VALUE_COLUMNS
from skyledger.sources.files import (
    read_csv,
    read_snapshots,
    write_bodies,
    write_csv,
    write_snapshots,
)
from skyledger.sources.tables import read_documents, read_table
from skyledger.workspace import materialize, make_unique_path

# Batches are sorted and serialised in chunks of this many rows to spread large ones across tasks.
ROWS_PER_FRAGMENT = 1024

# Maximum rows per written document (about 25 MB), so that consumers can load it into memory.
ROWS_PER_WRITTEN_DOCUMENT = 64 * ROWS_PER_FRAGMENT


def build_feed_documents(
    loads: DataFrame, rows_per_document: int | None = None
) -> DataFrame:
    """Serialise each batch as a nested feed ``body``, with dates descending and rows in order.

    Rows the feed could not have sent (a null key or non-finite measure) are dropped, and exact
    duplicates are removed. A body is a single value and must fit in memory. For larger batches,
    set ``rows_per_document`` to split each into documents numbered by ``page``.
    """
    return _assemble_documents(_build_fragments(loads, rows_per_document))


def _assemble_documents(fragments: DataFrame) -> DataFrame:
    documents = fragments.groupBy("batch_id", "page").agg(
        F.sum("object_count").alias("object_count"),
        F.sort_array(F.collect_list(F.struct("age", "run", "text"))).alias("entries"),
    )
    return documents.select(
        "batch_id",
        "page",
        F.size(F.array_distinct("entries.age")).alias("date_count"),
        "object_count",
        _build_body(F.col("entries")).alias("body"),
    )


def _build_fragments(loads: DataFrame, rows_per_document: int | None) -> DataFrame:
    """Serialise sorted, distinct rows into one JSON array fragment per batch, page, date and chunk."""
    page = (
        F.floor(F.col("row_no") / rows_per_document) if rows_per_document else F.lit(0)
    )
    valid_df = loads.where(~has_null_key() & is_finite(*MEASURE_COLUMNS)).withColumn(
        "page", page.cast("int")
    )
    date_sort_key = (-F.unix_date(DATE)).alias("age")
    chunk_id = F.floor(F.col("row_no") / ROWS_PER_FRAGMENT).alias("run")
    chunks = valid_df.groupBy("batch_id", "page", date_sort_key, chunk_id).agg(
        F.sort_array(F.collect_set(F.struct("row_no", ID, *VALUE_COLUMNS))).alias(
            "rows"
        )
    )
    json_text = F.array_join(F.transform("rows", listed_object_text), ",")
    return chunks.withColumns({"object_count": F.size("rows"), "text": json_text}).drop(
        "rows"
    )


def _build_body(fragments: Column) -> Column:
    """Concatenate sorted fragments into a feed body, starting a new JSON array for each date."""

    def render_fragment(fragment: Column, index: Column) -> Column:
        date_key = format_date(F.date_from_unix_date(-fragment["age"]))
        array_start = F.concat(F.lit('"'), date_key, F.lit('":['))
        prefix = (
            F.when(index == 0, array_start)
            .when(F.get(fragments, index - 1)["age"] == fragment["age"], ",")
            .otherwise(F.concat(F.lit("],"), array_start))
        )
        return F.concat(prefix, fragment["text"])

    date_arrays = F.array_join(F.transform(fragments, render_fragment), "")
    return F.concat(F.lit(f'{{"{ENVELOPE_MEMBER}":{{'), date_arrays, F.lit("]}}"))


def nest_approaches_to_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the batches as paginated feed-format JSON lines and return one full document per batch."""
    loads = read_table(spark, data_dir, "approach_loads")
    fragments = materialize(
        _build_fragments(loads, ROWS_PER_WRITTEN_DOCUMENT), "fragments"
    )
    write_bodies(
        _assemble_documents(fragments), folder or make_unique_path(spark, "nested")
    )
    return _assemble_documents(fragments.withColumn("page", F.lit(0))).drop("page")


def csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the rows of all batches as CSV, then read back and return the export."""
    output_dir = folder or make_unique_path(spark, "csv")
    write_csv(read_table(spark, data_dir, "approach_loads"), output_dir)
    return read_csv(spark, output_dir)


def raw_snapshot_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save each response's date map as a JSON snapshot, then read back and return the snapshots."""
    output_dir = folder or make_unique_path(spark, "snapshots")
    write_snapshots(read_documents(spark, data_dir, "feed_responses"), output_dir)
    date_count = F.size(F.array_distinct(F.json_object_keys("snapshot"))).alias(
        "date_count"
    )
    return read_snapshots(spark, output_dir).select(
        "response_id", date_count, "snapshot"
    )
