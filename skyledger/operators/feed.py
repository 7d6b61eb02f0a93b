"""Parse, validate and flatten feed documents into approach rows.

All transformations are row-wise, so they need no shuffle and also work on streaming DataFrames.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arrays import let
from skyledger.functions.feed_json import parse_document
from skyledger.schemas import (
    DATE,
    DIAMETER_MAX,
    DIAMETER_MIN,
    DISTANCE,
    HAZARDOUS,
    ID,
    MAX_NAME_LENGTH,
    NAME,
    POSITION,
    POSITION_TYPE,
    VELOCITY,
)

# Document statuses. Rejected documents are malformed. Refused documents are well-formed and count
# in reports, but contain a name that is too long for the table.
LOADED = "loaded"
REFUSED = "refused"
REJECTED = "rejected"


@dataclass(frozen=True)
class DocumentKind:
    """The column names of a document table, and whether its JSON is wrapped in an envelope."""

    id_column: str
    time_column: str
    text_column: str
    envelope: bool


RESPONSES = DocumentKind("response_id", "fetched_at", "body", envelope=True)
SNAPSHOTS = DocumentKind("file_id", "written_at", "content", envelope=False)


def parse_documents(
    documents_df: DataFrame, kind: DocumentKind = RESPONSES
) -> DataFrame:
    """Parse and validate each document, adding ``days``, ``faults`` and ``status``.

    ``faults`` is an array of ``struct<reason, n>``, empty for a well-formed document. Any
    validation error rejects the whole document and sets ``days`` to null. The raw text is kept only
    for documents that won't load, so that they can be quarantined.
    """
    # Unlike a projection, a generator stops filter pushdown from duplicating the parse expression.
    parsed_df = documents_df.select(
        "*", F.inline(F.array(_cached_validation_column(kind)))
    )
    quarantine_text = F.when(F.col("status") != LOADED, F.col(kind.text_column))
    return parsed_df.withColumn(kind.text_column, quarantine_text)


def filter_loadable(parsed_df: DataFrame) -> DataFrame:
    """Keep the documents, or their exploded rows, that can be loaded into the approach table."""
    return parsed_df.where(F.col("status") == LOADED)


def has_date_map() -> Column:
    """Check whether a parsed document is valid JSON with a date map, regardless of other errors."""
    return ~F.exists(
        "faults", lambda error: error["reason"].isin("bad_json", "no_envelope")
    )


def get_rejected_documents(parsed_df: DataFrame) -> DataFrame:
    """Return rejected and refused documents with their raw text, status and validation errors."""
    return parsed_df.where(F.col("status") != LOADED).drop("days")


def explode_days(parsed_df: DataFrame, outer: bool = False) -> DataFrame:
    """Explode well-formed documents to one row per date key, with ``date_pos`` and ``objects``."""
    days_df = _posexplode_column(parsed_df, "days", "date_pos", "day", outer)
    return days_df.select("*", "day.*").drop("day")


def explode_objects(parsed_df: DataFrame, outer: bool = False) -> DataFrame:
    """Explode well-formed documents to one row per ``listed`` object, with ``object_pos``."""
    return _posexplode_column(
        explode_days(parsed_df, outer), "objects", "object_pos", "listed", outer
    )


def explode_approaches(
    parsed_df: DataFrame, kind: DocumentKind = RESPONSES, outer: bool = False
) -> DataFrame:
    """Flatten well-formed documents into approach rows, without filtering or deduplicating.

    The date is the key that an object is listed under, and velocity and distance come from its
    first close approach. With ``outer``, a document or date without objects yields a row of nulls.
    """
    obj = F.col("listed")
    first_approach = F.get(obj["approaches"], 0)
    packed_pos = F.shiftleft(F.col("date_pos").cast("bigint"), 32) + F.col("object_pos")
    columns = {
        **{
            name: obj[name]
            for name in (ID, NAME, HAZARDOUS, DIAMETER_MIN, DIAMETER_MAX)
        },
        **{name: first_approach[name] for name in (VELOCITY, DISTANCE)},
        POSITION: F.struct(kind.time_column, kind.id_column, packed_pos).cast(
            POSITION_TYPE
        ),
    }
    return explode_objects(parsed_df, outer).withColumns(columns).drop("listed")


def extract_loadable_rows(documents_df: DataFrame, kind: DocumentKind) -> DataFrame:
    """Parse and validate documents, then flatten the loadable ones into approach rows."""
    return explode_approaches(
        filter_loadable(parse_documents(documents_df, kind)), kind
    )


def object_count(days: Column) -> Column:
    """Count the objects in a well-formed document."""
    return F.aggregate(
        days, F.lit(0).cast("bigint"), lambda acc, day: acc + F.size(day["objects"])
    )


def _posexplode_column(
    df: DataFrame, array_col: str, pos_col: str, value_col: str, outer: bool
) -> DataFrame:
    explode = F.posexplode_outer if outer else F.posexplode
    return df.select("*", explode(array_col).alias(pos_col, value_col)).drop(array_col)


@cache
def _cached_validation_column(kind: DocumentKind) -> Column:
    """Build the validation expression once, as that takes longer than running it on a day's data."""
    return let(
        parse_document(F.col(kind.text_column), kind.envelope), _validate_document
    )


def _validate_document(document: Column) -> Column:
    days = document["days"]

    def has_long_name(day: Column) -> Column:
        return F.exists(
            day["objects"], lambda obj: F.length(obj[NAME]) > MAX_NAME_LENGTH
        )

    def build_result(reasons: Column) -> Column:
        has_errors = F.size(reasons) > 0
        status = F.when(has_errors, REJECTED).when(
            F.exists(days, has_long_name), REFUSED
        )
        return F.struct(
            F.when(~has_errors, days).alias("days"),
            _count_reasons(reasons).alias("faults"),
            status.otherwise(LOADED).alias("status"),
        )

    reasons = (
        F.when(~document["is_json"], F.array(F.lit("bad_json")))
        .when(days.isNull(), F.array(F.lit("no_envelope")))
        .otherwise(
            F.array_compact(
                F.concat(_validate_date_keys(days), _validate_objects(days))
            )
        )
    )
    return let(reasons, build_result)


def _validate_date_keys(days: Column) -> Column:
    def get_first_error(keys: Column, day: Column, index: Column) -> Column:
        return (
            F.when(F.array_position(keys, day["key"]) <= index, "repeated_date")
            .when(day[DATE].isNull(), "bad_date")
            .when(day["objects"].isNull(), "bad_list")
        )

    return let(
        days["key"],
        lambda keys: F.transform(days, lambda day, i: get_first_error(keys, day, i)),
    )


def _validate_objects(days: Column) -> Column:
    def get_first_error(obj: Column) -> Column:
        first_approach = F.get(obj["approaches"], 0)
        measures = F.array(
            obj[DIAMETER_MIN],
            obj[DIAMETER_MAX],
            first_approach[VELOCITY],
            first_approach[DISTANCE],
        )
        return (
            F.when(obj[ID].isNull(), "bad_id")
            .when(first_approach.isNull(), "no_approach")
            .when(F.exists(measures, lambda measure: measure.isNull()), "bad_measure")
        )

    return F.transform(F.flatten(F.array_compact(days["objects"])), get_first_error)


def _count_reasons(reasons: Column) -> Column:
    def count_reason(reason: Column) -> Column:
        n = F.size(F.filter(reasons, lambda other: other == reason))
        return F.struct(reason.alias("reason"), n.cast("bigint").alias("n"))

    return F.transform(F.array_distinct(reasons), count_reason)
