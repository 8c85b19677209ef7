"""The HTTP client that executors use to fetch pages of candles, and its retry policy.

This module uses only the standard library, and is shipped to executors together with the task.
"""

import json
import socket
import time
from collections.abc import Callable, Generator, Iterable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

# The public market-data endpoint for candles.
PUBLIC_CANDLES_URL = "https://data-api.binance.vision/api/v3/klines"

# Maximum number of candles the API returns per request.
CANDLES_PER_PAGE = 1000

# Maximum attempts per page. After attempt k fails, the client backs off for 2^k seconds on a
# timeout or a status below (200 with an invalid payload, or rate limited), otherwise one second.
MAX_ATTEMPTS = 5
EXPONENTIAL_BACKOFF_STATUSES = (200, 429)

# Supported candle intervals and their durations in minutes.
CANDLE_MINUTES = {
    "1m": 1,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "1h": 60,
    "4h": 240,
    "1d": 1440,
}

Page = tuple[str, int, int]
Attempt = tuple[str, int, int, int, int | None, str | None]


class UnknownHostError(OSError):
    """DNS resolution failed, so the request never reached the service."""


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET `url` and return the status and body. Raises OSError if no complete response arrives."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as http_error:
        return http_error.code, http_error.read().decode(errors="replace")
    except OSError as error:
        if isinstance(getattr(error, "reason", None), socket.gaierror):
            raise UnknownHostError(url) from error
        raise


def _is_candle_payload(body: str) -> bool:
    try:
        rows = json.loads(body)
    except ValueError:
        return False
    return isinstance(rows, list) and all(isinstance(row, list) for row in rows)


@dataclass(frozen=True)
class RateClient:
    """Fetches pages sequentially. `transport` and `sleep` can be injected, e.g. in tests."""

    url: str = PUBLIC_CANDLES_URL
    interval: str = "1h"
    timeout_seconds: float = 20.0
    pause_seconds: float = 0.5
    transport: Callable[[str, float], tuple[int, str]] = http_get
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, pages: Iterable[Page]) -> Iterator[Attempt]:
        """Fetch every (symbol, start_ms, end_ms) page, yielding each attempt as a log row.

        Pages that fail DNS resolution are deferred until the others have been tried, then retried
        after one shared backoff. A transient failure therefore loses no data, and a run without
        network access ends after 30 seconds regardless of the number of pages.
        """
        pending = [(page, 1) for page in pages]
        while pending:
            batch, pending = pending, []
            for page, attempt in batch:
                if next_attempt := (yield from self._try_page(page, attempt)):
                    pending.append((page, next_attempt))
            if pending:
                self.sleep(2 ** max(attempt - 1 for _, attempt in pending))

    def _try_page(
        self, page: Page, first_attempt: int
    ) -> Generator[Attempt, None, int | None]:
        """Yield a page's attempts. Return the next attempt number if the page is deferred."""
        symbol, start_ms, end_ms = page
        query = {
            "symbol": symbol,
            "interval": self.interval,
            "startTime": start_ms,
            "endTime": end_ms,
            "limit": CANDLES_PER_PAGE,
        }
        url = f"{self.url}?{urlencode(query)}"
        for attempt in range(first_attempt, MAX_ATTEMPTS + 1):
            try:
                status, body = self.transport(url, self.timeout_seconds)
            except UnknownHostError:
                yield *page, attempt, None, None
                return attempt + 1 if attempt < MAX_ATTEMPTS else None
            except (OSError, HTTPException):
                status, body = None, None
            yield *page, attempt, status, body
            if status == 200 and _is_candle_payload(body):
                self.sleep(self.pause_seconds)
                break
            self.sleep(
                2 ** attempt if status in (None, *EXPONENTIAL_BACKOFF_STATUSES) else 1
            )
        return None
