"""Intermediate steps for flattening responses into approach rows and serializing them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import feed_json
from skyledger.functions.dates import parse_date
from skyledger.functions.numbers import nan_to_null, parse_long
from skyledger.operators import feed
from skyledger.plans.feed.extraction import OBJECT_KEY
from skyledger.schemas import APPROACH_COLUMNS, DATE, ID, MEASURE_COLUMNS
from skyledger.sources.tables import read_documents, read_table


def unwrapped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each response's date map as a JSON string, or null if it is missing."""
    date_map = feed_json.extract_date_map_json(F.col("body")).alias("date_map")
    return read_documents(spark, data_dir, "feed_responses").select(
        "response_id", date_map
    )


def parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's status and, if well-formed, its date map as a typed nested column."""
    return _read_parsed_responses(spark, data_dir).select(
        "response_id", "status", "days"
    )


def listed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date keys of well-formed responses, with the object count for each."""
    days = feed.explode_days(_read_parsed_responses(spark, data_dir))
    return days.select(
        "response_id", "date_pos", "key", F.size("objects").alias("object_count")
    )


def listed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and close approach count of each object in the well-formed responses."""
    objects = feed.explode_objects(_read_parsed_responses(spark, data_dir))
    approach_count = F.size("listed.approaches").alias("approach_count")
    return objects.select(*OBJECT_KEY, f"listed.{ID}", approach_count)


def first_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed object's first close approach, which is used to build its approach row."""
    objects = feed.explode_objects(_read_parsed_responses(spark, data_dir))
    return objects.withColumn("first", F.get("listed.approaches", 0)).select(
        *OBJECT_KEY, "first.*"
    )


def approach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight approach columns from each feed object."""
    return feed.explode_approaches(_read_parsed_responses(spark, data_dir)).select(
        *APPROACH_COLUMNS
    )


def date_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw date key to its parsed date or null. Includes rejected responses."""
    key_counts = (
        _read_raw_days(spark, data_dir).groupBy("key").agg(F.count("*").alias("n"))
    )
    return key_counts.withColumn(DATE, parse_date(F.col("key")))


def id_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw id to its parsed integer or null. Includes rejected responses."""
    objects = _read_raw_days(spark, data_dir).select(F.inline("value"))
    id_counts = objects.groupBy(F.col(ID).alias("text")).agg(F.count("*").alias("n"))
    return id_counts.withColumn(ID, parse_long(F.col("text")))


def measure_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric value count, min and max per measure. Includes rejected responses."""
    first_approach = F.get("close_approach_data", 0)
    objects = _read_raw_days(spark, data_dir).select(F.inline("value"))
    raw_measures = objects.select(
        "estimated_diameter.kilometers.*",
        first_approach["relative_velocity"]["kilometers_per_second"],
        first_approach["miss_distance"]["kilometers"],
    ).toDF(*MEASURE_COLUMNS)
    parsed_value = feed_json.parse_measure(F.col("text"))
    return (
        raw_measures.unpivot([], None, "measure", "text")
        .groupBy("measure")
        .agg(
            F.count("*").alias("object_count"),
            F.count(parsed_value).alias("number_count"),
            F.min(nan_to_null(parsed_value)).alias("min_value"),
            F.max(nan_to_null(parsed_value)).alias("max_value"),
        )
    )


def serialized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ``approach_loads`` row as a JSON object in the feed's format."""
    object_json = feed_json.listed_object_text(F.struct(*APPROACH_COLUMNS)).alias(
        "listed"
    )
    return read_table(spark, data_dir, "approach_loads").select(
        "batch_id", "row_no", object_json
    )


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_documents(read_documents(spark, data_dir, "feed_responses"))


def _read_raw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    days = feed_json.parse_raw_document(F.col("body"))["days"]
    return read_documents(spark, data_dir, "feed_responses").select(F.inline(days))
