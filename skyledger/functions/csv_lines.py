"""Line-by-line parsing of archived CSV exports, so a malformed line cannot affect the others."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.arrays import let
from skyledger.functions.dates import parse_date
from skyledger.functions.numbers import parse_double, parse_long
from skyledger.schemas import (
    APPROACH_COLUMNS,
    DATE,
    HAZARDOUS,
    ID,
    MEASURE_COLUMNS,
    NAME,
)

HEADER = ",".join(APPROACH_COLUMNS)

# Quotes are doubled, as in RFC 4180. Without the second option, the reader drops NUL characters.
QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# A field may start with a quoted part, which must be closed. Later quotes are literal characters.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))([^,]*+)'
_APPROACH_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD}){{{len(APPROACH_COLUMNS) - 1}}}\z"


def has_expected_field_count(line: Column) -> Column:
    """Check that the line has exactly eight fields. ``from_csv`` would pad, truncate or guess."""
    return line.rlike(_APPROACH_LINE_PATTERN)


def parse_csv_fields(line: Column) -> Column:
    """Parse a well-formed line into a struct of strings. Empty fields become null."""
    terminated_line = F.concat(line, F.lit(","))
    pattern = F.lit(f"{_FIELD},")
    field_values = F.zip_with(
        F.regexp_extract_all(terminated_line, pattern, 1),
        F.regexp_extract_all(terminated_line, pattern, 2),
        lambda quoted, unquoted: F.concat(
            F.replace(quoted, F.lit('""'), F.lit('"')), unquoted
        ),
    )

    def to_struct(values: Column) -> Column:
        fields = ((name, values[index]) for index, name in enumerate(APPROACH_COLUMNS))
        return F.struct(
            *(F.when(value != "", value).alias(name) for name, value in fields)
        )

    return let(field_values, to_struct)


def cast_fields(fields: Column) -> dict[str, Column]:
    """Cast each field to its approach column type. Empty or invalid values become null."""
    hazardous_flag = F.lower(fields[HAZARDOUS])
    return {
        ID: parse_long(fields[ID]),
        NAME: fields[NAME],
        HAZARDOUS: F.when(
            hazardous_flag.isin("true", "false"), hazardous_flag == "true"
        ),
        **{measure: parse_double(fields[measure]) for measure in MEASURE_COLUMNS},
        DATE: parse_date(fields[DATE], padded=True),
    }
