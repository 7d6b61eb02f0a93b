"""Test data builders and assertion helpers."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from skyledger.schemas import APPROACH_COLUMNS, INPUT_SCHEMAS
from skyledger.sources.tables import table_path
from skyledger.statements import load_sql

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NAN, INF = math.nan, math.inf
DAY = date(2024, 4, 24)
NOON = datetime(2024, 4, 26, 12)


def day(offset):
    return DAY + timedelta(days=offset)


def at_minute(offset):
    return NOON + timedelta(minutes=offset)


def approach(
    id=1, name="a", flag=False, small=0.1, large=0.2, speed=10.0, km=3e7, on=DAY
):
    return (id, name, flag, small, large, speed, km, on)


def load(batch_id, row, at=0, **overrides):
    return (batch_id, row, at_minute(at), *approach(**overrides))


def listed(
    id=1,
    name="a",
    flag=False,
    small=0.1,
    large=0.2,
    speed="10",
    km="3e7",
    **extra_fields,
):
    """Build a near-Earth object record in the feed's JSON structure."""
    return {
        "id": id,
        "name": name,
        "is_potentially_hazardous_asteroid": flag,
        "estimated_diameter": {
            "kilometers": {
                "estimated_diameter_min": small,
                "estimated_diameter_max": large,
            }
        },
        "close_approach_data": [
            {
                "relative_velocity": {"kilometers_per_second": speed},
                "miss_distance": {"kilometers": km},
            }
        ],
        **extra_fields,
    }


def body(date_map):
    return json.dumps(
        {"near_earth_objects": {str(key): value for key, value in date_map.items()}}
    )


def response(id, payload, at=0, status=200, start=-1, end=2):
    payload = body(payload) if isinstance(payload, dict) else payload
    return (id, at_minute(at), day(start), day(end), status, payload)


def make_arrow_table(name, rows):
    columns = [column.split() for column in INPUT_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def collect_approach_rows(df):
    return df.select(*APPROACH_COLUMNS).collect()


def run_sql(name, data_dir):
    """Run a job's reference SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for input_name in INPUT_SCHEMAS:
            path = Path(table_path(str(data_dir), input_name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {input_name} AS FROM '{file_pattern}'")
        return connection.sql(load_sql(name)).to_arrow_table()


def arrow_to_rows(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual, expected, rel=0.0):
    """Assert that rows are equal, ignoring order. ``rel`` is the relative tolerance for doubles."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(_normalize_nans, rows), key=_order) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    for actual_row, expected_row in zip(actual, expected):
        if rel:
            expected_row = tuple(
                pytest.approx(v, rel) if isinstance(v, float) else v
                for v in expected_row
            )
        assert actual_row == expected_row


def assert_matches_sql(df, name, data_dir):
    assert_same_table(df.toArrow(), run_sql(name, data_dir))


def assert_same_table(actual, expected, rel=0.0):
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected), rel)


def _normalize_nans(row):
    return tuple("NaN!" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _order(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]
