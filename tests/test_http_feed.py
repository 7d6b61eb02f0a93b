"""Tests for fetching from the HTTP feed. The URL, API key and responses are dummy values."""

import io
from datetime import datetime
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from skyledger.sources import http_feed
from skyledger.sources.http_feed import FeedEndpoint, land_windows
from tests.helpers import day

URL = "https://feed.invalid/window"
KEY = "made up/key"


def make_endpoint(transport, **options):
    return FeedEndpoint(URL, KEY, backoff_seconds=0, transport=transport, **options)


def make_stub_transport(*statuses):
    remaining_statuses = iter(statuses)

    def transport(url, timeout):
        status = next(remaining_statuses)
        if status is None:
            raise TimeoutError(f"no answer from {url}")
        return status, f'{{"self": "{url}"}}'

    return transport


def test_request_includes_date_window_and_api_key():
    captured_requests = []

    def transport(url, timeout):
        captured_requests.append((dict(parse_qsl(urlsplit(url).query)), timeout))
        return 200, "{}"

    list(make_endpoint(transport, timeout_seconds=7).answers(day(-20), day(0)))
    assert captured_requests == [
        ({"start_date": "2024-04-04", "end_date": "2024-04-24", "api_key": KEY}, 7)
    ]


@pytest.mark.parametrize(
    "statuses", [[200], [403], [None, 200], [429, 503, 200], [503, None, 502]], ids=str
)
def test_retries_only_transient_failures_and_records_every_attempt(statuses):
    responses = make_endpoint(make_stub_transport(*statuses, 200)).answers(
        day(0), day(3)
    )
    assert [response["http_status"] for response in responses] == statuses


def test_api_key_is_redacted_from_responses_and_logs(caplog):
    endpoint = make_endpoint(make_stub_transport(None, 200))
    output = f"{endpoint} {list(endpoint.answers(day(0), day(3)))} {caplog.text}"
    assert output.count("api_key=REDACTED") == 2 and "made" not in output


@pytest.mark.parametrize("key, landed", [("7", "id 7"), ("7" * 40, "id REDACTED")])
def test_bare_api_key_in_body_is_redacted_only_when_long(key, landed):
    endpoint = FeedEndpoint(URL, key, transport=lambda url, timeout: (200, f"id {key}"))
    assert next(endpoint.answers(day(0), day(3)))["body"] == landed


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(http_feed, "urlopen", raise_rate_limit_error)
    assert http_feed.http_get(URL, 1) == (429, "später")


def test_rerun_fetches_only_missing_or_stale_windows(spark, tmp_path):
    def partial_outage_transport(url, timeout):
        return (503, "") if "start_date=2024-04-24" in url else (200, "{}")

    def healthy_transport(url, timeout):
        return 200, "{}"

    def land_and_get_statuses(transport, **options):
        endpoint = make_endpoint(transport, attempts=2)
        landed_rows = land_windows(
            windows_df, endpoint, landing_dir, **options
        ).collect()
        assert len({row.response_id for row in landed_rows}) == len(landed_rows)
        return sorted(row.http_status for row in landed_rows)

    landing_dir = str(tmp_path / "landing")
    requests = [(day(n), day(n + 3)) for n in (0, 1, 2, 2)]
    windows_df = spark.createDataFrame(requests, "start_date date, end_date date")
    assert land_and_get_statuses(partial_outage_transport) == [200, 200, 503, 503]
    assert land_and_get_statuses(healthy_transport) == [200, 200, 200, 503, 503]
    assert land_and_get_statuses(healthy_transport) == [200, 200, 200, 503, 503]
    assert land_and_get_statuses(
        healthy_transport, fresh_since=datetime(2999, 1, 1)
    ) == [200] * 6 + [503, 503]
