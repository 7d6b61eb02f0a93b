"""Inventory of observed feed fields, to detect schema drift and data that flattening discards."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.feed_json import ENVELOPE_MEMBER
from skyledger.operators import feed
from skyledger.session import session_settings
from skyledger.sources.tables import read_documents
from skyledger.workspace import materialize

# Typical nesting depth of the feed's objects. Deeper values require additional passes.
_LEVELS_PER_PASS = 4

_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps a variant schema prefix to its JSON type. All other schemas are numeric.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}
_CONTAINER_TYPES = ("object", "array")


def build_field_inventory(responses: DataFrame) -> DataFrame:
    """Count the values inside the listed objects of well-formed responses by path and JSON type.

    Paths look like ``close_approach_data[].miss_distance.kilometers``, and may have any depth.
    """
    with session_settings(responses.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTINGS):
        parsed = feed.parse_documents(responses.withColumn("text", F.col("body")))
        date_map = F.variant_get(
            F.try_parse_json("text"), f"$.{ENVELOPE_MEMBER}", "variant"
        )
        well_formed = parsed.where(F.col("status") != feed.REJECTED)
        date_maps = well_formed.select("fetched_at", date_map.alias("value"))
        containers = _explode_variant(_explode_variant(date_maps)).withColumn(
            "path", F.lit(None).cast("string")
        )
        partial_counts = []
        while True:
            leaves = _flatten_levels(containers)
            partial_counts.append(
                materialize(_count_by_path_and_type(leaves), "field_counts")
            )
            if partial_counts[-1].where("goes_deeper").isEmpty():
                break
            nested = leaves.where(F.col("json_type").isin(*_CONTAINER_TYPES))
            containers = materialize(
                nested.select("fetched_at", "path", "value"), "deep_values"
            )
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy("path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _explode_variant(df: DataFrame) -> DataFrame:
    """Explode ``value`` into ``pos``, ``key`` and ``value``, with nulls if it has no children."""
    parents = df.drop("pos", "key").withColumnRenamed("value", "container")
    children = df.sparkSession.tvf.variant_explode_outer(F.col("container").outer())
    return parents.lateralJoin(children).drop("container")


def _flatten_levels(containers: DataFrame) -> DataFrame:
    """Explode ``_LEVELS_PER_PASS`` levels, recording each parent only on its first descendant row."""
    df = containers
    for level in range(_LEVELS_PER_PASS):
        element_path = F.when(F.isnull("key"), F.concat("path", F.lit("[]")))
        path = element_path.otherwise(F.concat_ws(".", "path", "key"))
        df = _explode_variant(df).withColumns({"path": path, "json_type": _json_type()})
        is_first = F.coalesce("pos", F.lit(0)) == 0
        level_columns = {
            f"level_{i}": F.when(is_first, F.col(f"level_{i}")) for i in range(level)
        }
        level_columns[f"level_{level}"] = F.when(
            F.isnotnull("pos"), F.struct("path", "json_type")
        )
        df = df.withColumns(level_columns)
    return df


def _count_by_path_and_type(leaves: DataFrame) -> DataFrame:
    levels = F.array(*(f"level_{level}" for level in range(_LEVELS_PER_PASS)))
    values = leaves.select("fetched_at", F.posexplode(levels).alias("level", "noted"))
    needs_next_pass = (F.col("level") == _LEVELS_PER_PASS - 1) & F.col(
        "noted.json_type"
    ).isin(*_CONTAINER_TYPES)
    return (
        values.where(F.isnotnull("noted"))
        .groupBy("noted.path", "noted.json_type", needs_next_pass.alias("goes_deeper"))
        .agg(
            F.count("*").alias("value_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _json_type() -> Column:
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    type_name = F.try_element_at(
        type_map, F.substring(F.schema_of_variant("value"), 1, 3)
    )
    return F.coalesce(type_name, F.lit("number"))


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and first and last seen times of each JSON path and type in feed objects."""
    return build_field_inventory(read_documents(spark, data_dir, "feed_responses"))
