"""Fetch date windows from the remote feed in parallel on the executors."""

import logging
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import (
    LOOKBACK_DAYS,
    timestamp_ntz_literal,
    lookback_start,
)
from skyledger.schemas import INPUT_SCHEMAS, WINDOW_COLUMNS
from skyledger.workspace import SharedPath

log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REDACTED = "REDACTED"

_HTTP_OK = HTTPStatus.OK.value

# Shorter API keys could occur in the data by chance, so they are only redacted after "api_key=".
_DISTINCTIVE_KEY_LENGTH = 16

# Takes a URL and a timeout in seconds; returns the status and the body, or raises OSError.
Transport = Callable[[str, float], tuple[int, str | None]]

_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, start_date date, end_date date, http_status int, body string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us")),
        ("start_date", pa.date32()),
        ("end_date", pa.date32()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)


class FetchFailed(RuntimeError):
    """Raised when the feed has not returned a well-formed response for a date window."""


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP error responses are returned, not raised."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class FeedEndpoint:
    """Feed connection and retry settings. ``parallel_requests`` caps the load on the service."""

    url: str
    api_key: str = field(repr=False)
    parallel_requests: int = 8
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    transport: Transport = http_get

    def answers(self, start_date: date, end_date: date) -> Iterator[dict]:
        """Request one date window, retrying transient failures, and yield a record per attempt."""
        window = {"start_date": start_date, "end_date": end_date}
        query = urlencode({**window, "api_key": self.api_key})
        url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            try:
                status, body = self.transport(url, self.timeout_seconds)
            except (OSError, HTTPException, ValueError) as error:
                log.warning(
                    "no answer for %s: %s", window, self._without_key(repr(error))
                )
                status, body = None, None
            body = body and self._without_key(body)
            yield {
                "fetched_at": fetched_at,
                **window,
                "http_status": status,
                "body": body,
            }
            if not _is_retryable(status):
                return

    def _without_key(self, text: str) -> str:
        """Redact the API key, which is echoed in the feed's links and in some error messages."""
        if not self.api_key:
            return text
        prefix = "api_key=" if len(self.api_key) < _DISTINCTIVE_KEY_LENGTH else ""
        for key_variant in (quote_plus(self.api_key), self.api_key):
            text = text.replace(prefix + key_variant, prefix + REDACTED)
        return text


def build_daily_windows(
    spark: SparkSession,
    first_run: date,
    last_run: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build the lookback window for each daily run from ``first_run`` through ``last_run``."""
    offset = F.col("id").cast("int")
    return spark.range((last_run - first_run).days + 1).select(
        F.date_add(F.lit(lookback_start(first_run, lookback_days)), offset).alias(
            "start_date"
        ),
        F.date_add(F.lit(first_run), offset).alias("end_date"),
    )


def land_windows(
    windows: DataFrame,
    endpoint: FeedEndpoint,
    landing: str,
    fresh_since: datetime | None = None,
) -> DataFrame:
    """Fetch missing date windows, append the responses to ``landing`` and return the full table.

    Failed attempts are also stored, as a record of outages. Windows that already have an HTTP 200
    response (since ``fresh_since``, if given) are skipped, so a rerun only fills the gaps. Output
    from lost or retried task attempts is never committed, so no response is written twice.
    """
    successful = _read_landed_responses(windows.sparkSession, landing).where(
        F.col("http_status") == _HTTP_OK
    )
    if fresh_since:
        successful = successful.where(
            F.col("fetched_at") >= timestamp_ntz_literal(fresh_since)
        )
    fetch_windows(
        get_distinct_windows(windows).subtract(get_distinct_windows(successful)),
        endpoint,
        landing,
    )
    return _read_landed_responses(windows.sparkSession, landing)


def fetch_windows(
    windows: DataFrame, endpoint: FeedEndpoint, landing: str
) -> DataFrame:
    """Fetch all windows, even if fetched before, append to ``landing`` and return the new rows."""
    spark = windows.sparkSession
    distinct_windows = get_distinct_windows(windows)
    next_id = F.coalesce(F.max("response_id") + 1, F.lit(0))
    first_id = _read_landed_responses(spark, landing).agg(next_id).first()[0]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in batch.to_pylist():
                responses = list(endpoint.answers(**window))
                yield pa.RecordBatch.from_pylist(responses, _RESPONSE_ARROW_SCHEMA)

    fetched = distinct_windows.repartition(endpoint.parallel_requests).mapInArrow(
        fetch_partition, _RESPONSE_SCHEMA
    )
    response_id = (F.monotonically_increasing_id() + first_id).alias("response_id")
    fetched.select(response_id, "*").write.mode("append").parquet(landing)
    return _read_landed_responses(spark, landing).where(
        F.col("response_id") >= first_id
    )


def get_distinct_windows(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``start_date`` and ``end_date`` pairs."""
    return (
        df.select(*(F.col(bound).cast("date") for bound in WINDOW_COLUMNS))
        .dropna()
        .distinct()
    )


def _read_landed_responses(spark: SparkSession, landing: str) -> DataFrame:
    if not SharedPath(spark, landing).exists():
        return spark.createDataFrame([], INPUT_SCHEMAS["feed_responses"])
    return spark.read.schema(INPUT_SCHEMAS["feed_responses"]).parquet(landing)


def _is_retryable(status: int | None) -> bool:
    return status in (None, HTTPStatus.TOO_MANY_REQUESTS) or status >= 500
