"""Parse and serialize the feed's JSON format with Spark's built-in JSON functions.

A response is an envelope whose member ``near_earth_objects`` is the *date map*: an object that
maps each date to the array of objects passing Earth that day. A snapshot is just the date map.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arrays import let
from skyledger.functions.dates import parse_date
from skyledger.functions.numbers import parse_double, parse_long
from skyledger.schemas import (
    DATE,
    DIAMETER_MAX,
    DIAMETER_MIN,
    DISTANCE,
    HAZARDOUS,
    ID,
    NAME,
    VELOCITY,
)

ENVELOPE_MEMBER = "near_earth_objects"

# Schemas of the fields to read. Leaves are strings because the feed quotes only some numbers.
CLOSE_APPROACH_TYPE = """struct<
    orbiting_body: string,
    relative_velocity: struct<kilometers_per_second: string>,
    miss_distance: struct<kilometers: string>>"""
_OBJECT_BASE_FIELDS = """
    id: string,
    name: string,
    is_potentially_hazardous_asteroid: string,
    estimated_diameter: struct<
        kilometers: struct<estimated_diameter_min: string, estimated_diameter_max: string>>"""
_OBJECT_TYPE = (
    f"struct<{_OBJECT_BASE_FIELDS}, close_approach_data: array<{CLOSE_APPROACH_TYPE}>>"
)
DATE_MAP_TYPE = f"map<string, array<{_OBJECT_TYPE}>>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = _STRING + r'|[\[\]{},:]|[^\[\]{},:"\s]++'

# A string that starts like an object. In valid JSON this pattern cannot match at a closing quote.
_OBJECT_LIKE_STRING = r'"(?:\{|\\u007[bB])'


def parse_document(text: Column, envelope: bool = True) -> Column:
    """Parse a response, or a snapshot if ``envelope`` is false, into ``struct<is_json, days>``.

    ``days`` is null if there is no date map. Otherwise it has one entry per key, in source order
    and including duplicates, with the ``key``, its ``searching_date`` and its typed ``objects``.
    Missing values and values of the wrong type become null.
    """
    return let(
        parse_raw_document(text, envelope),
        lambda raw: raw.withField("days", F.transform(raw["days"], _cast_day)),
    )


def parse_raw_document(text: Column, envelope: bool = True) -> Column:
    """Parse like ``parse_document``, but leave ``days`` as raw ``DATE_MAP_TYPE`` entries.

    A single typed parse handles most documents. Spark abandons the rest of an array after an
    element of the wrong type, so a schema mismatch falls back to parsing one level at a time.
    """
    document_type = (
        f"struct<{ENVELOPE_MEMBER}: {DATE_MAP_TYPE}>" if envelope else DATE_MAP_TYPE
    )

    def build_document(parsed: Column) -> Column:
        date_map = parsed["value"][ENVELOPE_MEMBER] if envelope else parsed["value"]
        document = F.struct(
            F.lit(True).alias("is_json"), F.map_entries(date_map).alias("days")
        )
        return F.when(parsed["fits"], document).otherwise(
            _parse_by_level(text, envelope)
        )

    return let(_parse_strict_json(text, document_type), build_document)


def parse_measure(text: Column) -> Column:
    """Parse a numeric feed field as a double, accepting a quoted NaN. Return null if invalid."""
    # Spark returns an unquoted number that overflows a double as "Infinity", quotes included.
    is_non_finite = text.isin("NaN", '"Infinity"', '"-Infinity"')
    unquoted = F.replace(text, F.lit('"')).try_cast("double")
    return F.coalesce(parse_double(text), F.when(is_non_finite, unquoted))


def extract_date_map_json(body: Column) -> Column:
    """Extract a response's date map, with all fields, as single-line JSON, or null if absent."""

    def object_or_null(text: Column) -> Column:
        return F.when(text.startswith("{"), text)

    def resolve_date_map(text: Column) -> Column:
        # Spark strips a string's quotes and rewrites numbers that overflow a double as "Infinity".
        is_ambiguous = body.rlike(_OBJECT_LIKE_STRING) | text.contains('Infinity"')
        raw_json = let(_get_raw_member(body, ENVELOPE_MEMBER), object_or_null)
        return F.when(
            text.startswith("{"), F.when(is_ambiguous, raw_json).otherwise(text)
        )

    parsed = _parse_strict_json(body, f"struct<{ENVELOPE_MEMBER}: string>")
    return let(parsed["value"][ENVELOPE_MEMBER], resolve_date_map)


def listed_object_text(row: Column) -> Column:
    """Serialize an approach struct as a feed JSON object, with id, velocity and distance quoted."""
    diameters = F.struct(
        row[DIAMETER_MIN].alias("estimated_diameter_min"),
        row[DIAMETER_MAX].alias("estimated_diameter_max"),
    )
    velocity = F.struct(row[VELOCITY].cast("string").alias("kilometers_per_second"))
    distance = F.struct(row[DISTANCE].cast("string").alias("kilometers"))
    approach = F.struct(
        velocity.alias("relative_velocity"), distance.alias("miss_distance")
    )
    feed_object = F.struct(
        row[ID].cast("string").alias(ID),
        row[NAME].alias(NAME),
        row[HAZARDOUS].alias(HAZARDOUS),
        F.struct(diameters.alias("kilometers")).alias("estimated_diameter"),
        F.array(approach).alias("close_approach_data"),
    )
    return F.to_json(feed_object, {"ignoreNullFields": "false"})


def _parse_strict_json(text: Column, value_type: str) -> Column:
    """Return ``struct<fits, value>``; ``fits`` means ``text`` is one JSON value of ``value_type``.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an object with a sentinel key, which only parses intact if there is none.
    """
    wrapped = F.concat(F.lit('{"frame":{"text":['), text, F.lit('],"end of text":[]}}'))
    schema = f"frame map<string, array<{value_type}>>, unreadable string"

    def unwrap(parsed: Column) -> Column:
        values = parsed["frame"]["text"]
        has_expected_keys = F.map_keys(parsed["frame"]) == F.array(
            F.lit("text"), F.lit("end of text")
        )
        is_valid = (
            parsed["unreadable"].isNull() & has_expected_keys & (F.size(values) == 1)
        ).eqNullSafe(True)
        return F.struct(
            is_valid.alias("fits"), F.when(is_valid, values[0]).alias("value")
        )

    return let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def _parse_by_level(text: Column, envelope: bool) -> Column:
    def parse_feed_object(entry: Column) -> Column:
        raw_approaches = _parse_array_elements(
            _get_member(entry, "close_approach_data")
        )
        approaches = F.transform(
            raw_approaches, lambda approach: F.from_json(approach, CLOSE_APPROACH_TYPE)
        )
        return F.from_json(entry, f"struct<{_OBJECT_BASE_FIELDS}>").withField(
            "close_approach_data", approaches
        )

    def parse_day(entry: Column) -> Column:
        return entry.withField(
            "value",
            F.transform(_parse_array_elements(entry["value"]), parse_feed_object),
        )

    def build_document(is_json: Column) -> Column:
        valid_json = F.when(is_json, text)
        days = F.transform(
            _parse_object_members(
                _get_member(valid_json, ENVELOPE_MEMBER) if envelope else valid_json
            ),
            parse_day,
        )
        return F.struct(is_json.alias("is_json"), days.alias("days"))

    return let(_parse_strict_json(text, "string")["fits"], build_document)


def _container_flags(text: Column) -> Column:
    """Flag which elements of a JSON array, or keys and values of an object, are arrays or objects.

    Parsed as strings, the array ``[]`` and the string ``"[]"`` are identical, and Spark's variant
    type rejects duplicate keys. Types are therefore inferred from an array-only, string-free copy.
    """
    structure = F.translate(F.regexp_replace(text, _STRING, "0"), "{:}", "[,]")
    return F.transform(
        F.from_json(structure, "array<string>"), lambda element: element.startswith("[")
    )


def _parse_array_elements(text: Column) -> Column:
    """Return a JSON array's elements as JSON strings, with scalars replaced by null."""

    def extract_elements(text: Column) -> Column:
        elements = F.from_json(text, "array<string>")
        return F.zip_with(
            _container_flags(text),
            elements,
            lambda is_container, entry: F.when(is_container, entry),
        )

    return let(text, extract_elements)


def _parse_object_members(text: Column) -> Column:
    """Return a JSON object's key/value entries, keeping duplicates. Scalar values become null."""

    def extract_members(text: Column) -> Column:
        value_container_flags = F.filter(
            _container_flags(text), lambda _, index: index % 2 == 1
        )
        return F.zip_with(
            value_container_flags,
            F.map_entries(F.from_json(text, "map<string, string>")),
            lambda is_container, entry: entry.withField(
                "value", F.when(is_container, entry["value"])
            ),
        )

    return let(text, extract_members)


def _get_member(text: Column, name: str) -> Column:
    matches = F.filter(_parse_object_members(text), lambda entry: entry["key"] == name)
    return F.try_element_at(matches, F.lit(-1))["value"]


def _get_raw_member(text: Column, name: str) -> Column:
    """Return the raw JSON of the last member called ``name``, without whitespace between tokens."""

    def make_state(position: Column, depth: Column, delimiters: Column) -> Column:
        return F.struct(
            position.alias("seen"), depth.alias("depth"), delimiters.alias("cuts")
        )

    def scan_token(state: Column, token: Column) -> Column:
        position = state["seen"] + 1
        depth = state["depth"]
        delimiters = state["cuts"]
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        is_delimiter = (depth == 1) & token.isin(":", ",", "}")
        return make_state(
            position,
            depth + depth_delta,
            F.when(is_delimiter, F.array_append(delimiters, position)).otherwise(
                delimiters
            ),
        )

    def extract_value(tokens: Column) -> Column:
        index_from_end = F.array_position(
            F.reverse(F.json_object_keys(text)), name
        ).cast("int")

        def join_value_tokens(final_state: Column) -> Column:
            colon_pos, end_pos = (
                F.element_at(final_state["cuts"], offset - 2 * index_from_end)
                for offset in (0, 1)
            )
            return F.array_join(
                F.slice(tokens, colon_pos + 1, end_pos - colon_pos - 1), ""
            )

        initial_state = make_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
        return F.aggregate(tokens, initial_state, scan_token, join_value_tokens)

    return let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), extract_value)


def _cast_day(entry: Column) -> Column:
    return F.struct(
        entry["key"].alias("key"),
        parse_date(entry["key"]).alias(DATE),
        F.transform(entry["value"], _cast_object).alias("objects"),
    )


def _cast_object(listed: Column) -> Column:
    diameters = listed["estimated_diameter"]["kilometers"]
    return F.struct(
        parse_long(listed[ID]).alias(ID),
        listed[NAME].alias(NAME),
        listed[HAZARDOUS].try_cast("boolean").alias(HAZARDOUS),
        parse_measure(diameters["estimated_diameter_min"]).alias(DIAMETER_MIN),
        parse_measure(diameters["estimated_diameter_max"]).alias(DIAMETER_MAX),
        F.transform(listed["close_approach_data"], _cast_approach).alias("approaches"),
    )


def _cast_approach(entry: Column) -> Column:
    return F.struct(
        entry["orbiting_body"].alias("orbiting_body"),
        parse_measure(entry["relative_velocity"]["kilometers_per_second"]).alias(
            VELOCITY
        ),
        parse_measure(entry["miss_distance"]["kilometers"]).alias(DISTANCE),
    )
