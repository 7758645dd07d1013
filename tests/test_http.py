"""Tests for the HTTP crawler using a fake clock and transport. No connections are opened."""

import io
import json
import urllib.error
from collections import Counter
from datetime import date, datetime
from functools import partial
from itertools import pairwise
from unittest import mock

import pytest

from navledger.plans import crawling, daily
from navledger.plans.rankings import top_returns
from navledger.sources import http_client, service
from navledger.sources.http_client import (
    HttpSettings,
    RateLimitedClient,
    Reply,
    http_get,
)
from navledger.sources.store import Store
from tests.support import collect_rows

URL = "https://prices.invalid"
OK_RESPONSE = Reply(200, "{}")


class FakeClock:
    now = 0.0

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr(http_client, "time", FakeClock())
    return http_client.time


def make_stub_client(
    clock: FakeClock, responses: list[Reply], **options
) -> tuple[RateLimitedClient, list[float]]:
    """Return a client stubbed with the given responses and a list that records request times."""
    request_times = []

    def fake_get(url: str, timeout_seconds: float) -> Reply:
        request_times.append(clock.now)
        return responses[len(request_times) - 1]

    return RateLimitedClient(HttpSettings(URL, get=fake_get, **options)), request_times


def test_per_connection_rate_limit_includes_retries(clock):
    responses = [OK_RESPONSE, Reply(500), OK_RESPONSE, OK_RESPONSE]
    client, request_times = make_stub_client(
        clock, responses, requests_per_second=2, connections=8
    )
    for _ in range(3):
        client.request("/mf/1")
    assert [later - earlier for earlier, later in pairwise(request_times)] == [4, 4, 4]


@pytest.mark.parametrize(
    "failure", [Reply(None), Reply(429), Reply(503), Reply(200, '{"da')]
)
def test_transient_failures_are_retried_up_to_max_attempts(clock, failure):
    client, request_times = make_stub_client(clock, [failure] * 9, max_attempts=4)
    assert client.request("/mf/1")[1] == failure
    assert request_times == [0, 1, 3, 7]


def test_404_is_not_retried(clock):
    client, request_times = make_stub_client(clock, [Reply(404), OK_RESPONSE])
    assert client.request("/mf/1")[1].status == 404
    assert len(request_times) == 1


def test_retry_after_is_respected_up_to_max_delay(clock):
    client, request_times = make_stub_client(
        clock, [Reply(429, None, 20), Reply(429, None, 9999), OK_RESPONSE]
    )
    assert client.request("/mf/1")[1] == OK_RESPONSE
    assert request_times == [0, 20, 80]


@pytest.mark.parametrize(
    "options", [{"base_url": "file:///"}, {"base_url": URL, "connections": 0}]
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        HttpSettings(**options)


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (FakeResponse('\ufeff["निधि"]'.encode()), Reply(200, '["निधि"]')),
        (
            urllib.error.HTTPError(URL, 429, "", {"Retry-After": "7"}, None),
            Reply(429, None, 7),
        ),
        (
            urllib.error.HTTPError(URL, 503, "", {"Retry-After": "soon"}, None),
            Reply(503),
        ),
        (urllib.error.URLError("unknown host"), Reply(None)),
        (TimeoutError(), Reply(None)),
    ],
)
def test_http_get_reports_failures_without_raising(outcome, expected):
    with mock.patch("urllib.request.urlopen", side_effect=[outcome]) as mock_urlopen:
        assert http_get(URL, 5) == expected
    assert mock_urlopen.call_args.kwargs == {"timeout": 5}


def test_http_get_times_out_on_unbounded_response_body(clock):
    class SlowResponse(FakeResponse):
        def read1(self, size: int) -> bytes:
            clock.sleep(1)
            return b" "

    with mock.patch("urllib.request.urlopen", return_value=SlowResponse()):
        assert http_get(URL, 5) == Reply(None)


@pytest.fixture
def made_up_service(monkeypatch, tmp_path):
    """Stub the API for jobs that take a service URL, serving two schemes, one without prices.

    Return the path of the file that logs every GET request.
    """
    log_path = tmp_path / "requests.log"

    def make_price_payload(*points: tuple[str, int]) -> dict:
        return {
            "meta": {"scheme_code": 1},
            "data": [{"date": d, "nav": nav} for d, nav in points],
        }

    payloads = {
        f"{URL}/mf": [{"schemeCode": 1, "schemeName": "Alder"}, {"schemeCode": 2}],
        f"{URL}/mf/1": make_price_payload(("3-1-2025", 15), ("2-1-2020", 10)),
        f"{URL}/mf/1/latest": make_price_payload(("6-1-2025", 20)),
    }

    def fake_get(url: str, timeout_seconds: float) -> Reply:
        with log_path.open("a") as log_file:
            log_file.write(f"{url}\n")
        return Reply(200, json.dumps(payloads[url])) if url in payloads else Reply(404)

    for module in (service, daily):
        monkeypatch.setattr(module, "HttpSettings", partial(HttpSettings, get=fake_get))
    return log_path


@pytest.mark.usefixtures("made_up_service")
def test_empty_store_is_populated_from_service_and_supports_ranking(spark, store_dir):
    with mock.patch.object(
        daily, "today", side_effect=[date(2025, 1, 6), date(2025, 1, 7)]
    ):
        first_run_rows = collect_rows(daily.refresh_from_service(spark, store_dir, URL))
        second_run_rows = collect_rows(
            daily.refresh_from_service(spark, store_dir, f"{URL}/")
        )

    failed_row = (2, True, "failed", 0, None)
    assert first_run_rows == Counter(
        [(1, True, "loaded", 2, date(2025, 1, 3)), failed_row]
    )
    assert second_run_rows == Counter(
        [(1, False, "loaded", 3, date(2025, 1, 6)), failed_row]
    )
    assert collect_rows(Store(spark, store_dir).rejects.read(), "reason") == {
        ("http_404",): 2
    }
    assert collect_rows(top_returns(spark, store_dir)) == {(1, "Alder", 100.0): 1}


def test_three_day_backlog_is_deduplicated_and_uses_current_date(
    spark, tables, store_dir, made_up_service
):
    tasks = [(code, datetime(2025, 1, day)) for code in (1, 2) for day in (6, 7, 8)]
    messages = [
        (n, sent_at, f'{{"scheme_code": {code}}}')
        for n, (code, sent_at) in enumerate(tasks)
    ]
    with mock.patch.object(service, "today", return_value=date(2025, 1, 9)):
        outcomes_df = crawling.crawl_live_service(
            spark, tables(crawl_messages=messages), URL, store_dir
        )

    store = Store(spark, store_dir)
    requested_urls = sorted(made_up_service.read_text().split())
    assert requested_urls == [f"{URL}/mf", f"{URL}/mf/1/latest", f"{URL}/mf/2/latest"]
    assert collect_rows(outcomes_df, "scheme_code", "outcome") == {
        (1, "landed"): 3,
        (2, "failed"): 3,
    }
    assert collect_rows(store.landing(), "file_name") == {
        ("1_2025-01-09.live.json",): 1
    }
    assert collect_rows(store.read("schemes")) == Counter([(1, "Alder"), (2, None)])
