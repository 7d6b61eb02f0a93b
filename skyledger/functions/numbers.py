"""Strict number parsing, and guards against NaN and infinity."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone is too permissive: it also accepts "1.5d", "0x1p3" and surrounding whitespace.
INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_long(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if invalid."""
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double in decimal or scientific notation, returning null if invalid."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(*columns: str) -> Column:
    """Check that no column is NaN or infinite. Null values evaluate to null, not true."""
    return reduce(and_, (F.abs(column) < float("inf") for column in columns))


def is_positive_finite(*columns: str) -> Column:
    """Check that all columns are positive and finite, and so have a finite logarithm."""
    return reduce(and_, (F.col(column) > 0 for column in columns), is_finite(*columns))


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), F.col(column))
