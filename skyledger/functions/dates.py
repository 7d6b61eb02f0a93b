"""Date parsing and formatting for the feed and exports, plus lookback window helpers."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
PADDED_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ANY_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Number of days a run looks back from its run date.
LOOKBACK_DAYS = 3

# Default run date for reports. Fixed rather than read from the clock, so runs are reproducible.
DEFAULT_RUN_DATE = date(2024, 4, 26)


def parse_date(text: Column, padded: bool = False) -> Column:
    """Parse ``text`` as a year-month-day date, returning null if it is not a valid date."""
    return F.when(
        text.rlike(PADDED_DATE if padded else ANY_DATE), text.try_cast("date")
    )


def format_date(date_col: Column | str) -> Column:
    """Format a date in the feed's zero-padded format."""
    return F.date_format(date_col, DATE_FORMAT)


def date_in(column: str, date_strings: Collection[str]) -> Column:
    """Build an IN predicate over ``date_strings`` that allows partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(date_strings))
    return F.expr(f"{column} IN ({date_literals})") if date_strings else F.lit(False)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(date_col, "month").alias("month_start")


def lookback_start(run_date: date, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the start date of a run's window. Both the start and the run date are inclusive."""
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    return run_date - timedelta(days=lookback_days)


def run_dates_covering(
    date_col: Column | str, lookback_days: int = LOOKBACK_DAYS
) -> Column:
    """Return the array of run dates whose lookback window includes ``date_col``."""
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    return F.sequence(date_col, F.date_add(date_col, lookback_days))
