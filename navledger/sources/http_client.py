"""Executor-side HTTP client: rate-limited GET requests with timeouts and retries."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa

from navledger.session import register_module_by_value

register_module_by_value(__name__)

ATTEMPT_COLUMNS = "requested_at TIMESTAMP_NTZ, http_status INT, body STRING"

# Maximum responses per Arrow batch returned to Spark, to bound worker memory usage.
_REPLIES_PER_BATCH = 64


class Reply(NamedTuple):
    """The result of a GET request. ``status`` is None on a timeout or network error."""

    status: int | None
    body: str | None = None
    retry_after_seconds: float = 0.0


def http_get(url: str, timeout_seconds: float) -> Reply:
    """GET a URL. The timeout also covers slow response bodies; network errors don't raise."""
    deadline = time.monotonic() + timeout_seconds
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            content = bytearray()
            while chunk := response.read1(1 << 16):
                if time.monotonic() > deadline:
                    return Reply(None)
                content += chunk
            return Reply(response.status, content.decode("utf-8-sig", errors="replace"))
    except urllib.error.HTTPError as error:
        with error:
            delay = error.headers.get("Retry-After", "")
            return Reply(
                error.code,
                retry_after_seconds=float(delay) if delay.isdecimal() else 0.0,
            )
    except (OSError, HTTPException):
        return Reply(None)


@dataclass(frozen=True)
class HttpSettings:
    """Base URL, rate limit and retry policy for the service.

    Requests are distributed across ``connections`` tasks, each limited to its share of
    ``requests_per_second``, including retries. Timeouts, throttling, server errors and truncated
    JSON are retried, up to ``max_attempts`` attempts in total, with exponential backoff or the
    service's ``Retry-After`` delay if that is longer.
    """

    base_url: str
    timeout_seconds: float = 30.0
    max_attempts: int = 3
    first_pause_seconds: float = 1.0
    max_pause_seconds: float = 60.0
    requests_per_second: float = 10.0
    connections: int = 8
    get: Callable[[str, float], Reply] = http_get

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP address: {self.base_url!r}")
        if min(self.max_attempts, self.connections, self.requests_per_second) <= 0:
            raise ValueError("attempts, connections and request rate must be positive")


def _is_retryable(reply: Reply) -> bool:
    if reply.status != 200:
        return reply.status in (None, 408, 429) or reply.status >= 500
    try:
        json.loads(reply.body or "")
    except (ValueError, RecursionError):
        return True
    return False


class RateLimitedClient:
    """A per-task HTTP client that sends sequential requests within its share of the rate limit."""

    def __init__(self, settings: HttpSettings):
        self.settings = settings
        self.spacing = settings.connections / settings.requests_per_second
        self.not_before = time.monotonic()

    def request(self, url_path: str) -> tuple[datetime, Reply]:
        """Fetch ``url_path`` with retries and return the last attempt's UTC timestamp and reply."""
        settings = self.settings
        for attempt in range(settings.max_attempts):
            if (delay := self.not_before - time.monotonic()) > 0:
                time.sleep(delay)
            self.not_before = time.monotonic() + self.spacing
            requested_at = datetime.now(UTC).replace(tzinfo=None)
            reply = settings.get(
                settings.base_url.rstrip("/") + url_path, settings.timeout_seconds
            )
            if not _is_retryable(reply):
                break
            backoff = max(
                settings.first_pause_seconds * 2**attempt, reply.retry_after_seconds
            )
            retry_at = time.monotonic() + min(backoff, settings.max_pause_seconds)
            self.not_before = max(self.not_before, retry_at)
        return requested_at, reply


def answer_requests(
    settings: HttpSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch each ``url_path`` in a partition and append the ``ATTEMPT_COLUMNS``."""
    client = RateLimitedClient(settings)
    for batch in batches:
        for offset in range(0, len(batch), _REPLIES_PER_BATCH):
            requests = batch.slice(offset, _REPLIES_PER_BATCH)
            attempts = [
                client.request(path) for path in requests["url_path"].to_pylist()
            ]
            timestamps, replies = zip(*attempts, strict=True)
            yield (
                requests.append_column(
                    "requested_at", pa.array(timestamps, pa.timestamp("us"))
                )
                .append_column(
                    "http_status", pa.array([r.status for r in replies], pa.int32())
                )
                .append_column("body", pa.array([r.body for r in replies], pa.string()))
            )
