"""API client for the code host. This module runs inside Spark tasks; ``fetching`` distributes the work.

The transport, clock and credentials are injectable, so the same pagination and retry logic runs against
the live host and in tests.
"""

import json
import logging
import os
import re
import secrets
import time
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from email.message import Message
from http.client import HTTPException
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from starloom.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR
from starloom.sources.listing import (
    ANONYMOUS_HOURLY_RATE_LIMIT,
    HOURLY_RATE_LIMIT,
    LAST_PAGE_PATTERN,
    OK,
    PAGE_CAP,
    PAGE_SIZE,
    RATE_LIMITED,
    UNAUTHORIZED,
)

log = logging.getLogger(__name__)

# The public listing endpoint, and the headers that make it include each star's timestamp.
LISTING_URL = "https://api.github.com/repos/{repo}/stargazers"
LISTING_HEADERS = {
    "Accept": "application/vnd.github.star+json",
    "X-GitHub-Api-Version": "2022-11-28",
}

# In seconds: the request timeout, the retry delay when no rate limit reset is given, and the margin added to each delay.
REQUEST_TIMEOUT = 30
DEFAULT_WAIT_SECONDS = 60
WAIT_MARGIN_SECONDS = 5


@dataclass(frozen=True)
class PageRequest:
    """A request for one page. The token is excluded from ``repr`` to keep it out of logs and tracebacks."""

    repo: str
    page: int
    token: str | None = field(repr=False)
    per_page: int = PAGE_SIZE


class Response(NamedTuple):
    """The stored fields of an API response. ``fetched_at`` is in microseconds since the Unix epoch."""

    response_id: int
    status: int
    link: str | None
    rate_limit_reset: int | None
    body: str | None
    fetched_at: int


class Transport(Protocol):
    def send(self, request: PageRequest) -> Response | None:
        """Return the response regardless of status. If none arrives, return None or raise ``OSError`` (e.g. a timeout)."""


class Clock(Protocol):
    def now(self) -> float:
        """Return the current time in seconds since the Unix epoch."""

    def sleep(self, seconds: float) -> None:
        """Wait for the given number of seconds."""


class SystemClock:
    """A clock backed by system time."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


class SimulatedClock:
    """A clock that accumulates wait time without sleeping."""

    def __init__(self, start: float = 0.0) -> None:
        self._start = start
        self.waited = 0.0

    def now(self) -> float:
        return self._start + self.waited

    def sleep(self, seconds: float) -> None:
        self.waited += seconds


@dataclass(frozen=True)
class EnvironmentCredentials:
    """Reads tokens from each executor's environment, so they never appear in a query plan, row or event log.

    The shared token is ``STARLOOM_TOKEN``; the one named ``team-a`` is ``STARLOOM_TOKEN_TEAM_A``.
    """

    variable: str = "STARLOOM_TOKEN"

    def __call__(self, token_name: str | None) -> str | None:
        suffix = (
            "" if token_name is None else "_" + re.sub(r"\W", "_", token_name).upper()
        )
        return os.environ.get(self.variable + suffix) or None


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for the live host.

    The host returns 403 both when a rate limit is exceeded and when a credential lacks access to a repo. The latter
    is not retryable, so it is reported as 401.
    """

    listing_url: str = LISTING_URL

    def send(self, request: PageRequest) -> Response | None:
        url = self.listing_url.format(repo=quote(request.repo))
        http_request = Request(
            f"{url}?per_page={request.per_page}&page={request.page}",
            headers=LISTING_HEADERS,
        )
        if request.token:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {request.token.strip()}"
            )
        try:
            with self._open(http_request) as http_response:
                reset_header = http_response.headers.get("X-RateLimit-Reset", "")
                body = http_response.read().decode("utf-8", errors="replace")
                is_access_denied = http_response.status == 403 and not _is_rate_limited(
                    http_response.headers, body
                )
                return Response(
                    response_id=secrets.randbits(63),
                    status=UNAUTHORIZED if is_access_denied else http_response.status,
                    link=http_response.headers.get("Link"),
                    rate_limit_reset=(
                        int(reset_header) if reset_header.isdecimal() else None
                    ),
                    body=body,
                    fetched_at=time.time_ns() // 1_000,
                )
        except (OSError, HTTPException) as error:
            log.warning("No reply to %s: %s", request, type(error).__name__)
            return None

    @staticmethod
    def _open(http_request: Request):
        try:
            return urlopen(http_request, timeout=REQUEST_TIMEOUT)
        except HTTPError as error_response:
            return error_response


class HourlyRateLimiter:
    """Sliding-window limiter allowing ``limit`` requests per hour, starting with ``spent`` counted as just sent."""

    def __init__(self, limit: int, clock: Clock, spent: int = 0):
        self._clock = clock
        self._sent = deque([clock.now()] * min(spent, limit), maxlen=limit)

    def spend(self) -> None:
        if len(self._sent) == self._sent.maxlen:
            self._clock.sleep(
                max(self._sent[0] + SECONDS_PER_HOUR - self._clock.now(), 0)
            )
        self._sent.append(self._clock.now())


@dataclass(frozen=True)
class RateLimitPolicy:
    """Keeps each credential within its hourly rate limit.

    A credential's repos are partitioned into ``lanes`` that run in parallel, each with an equal share of the
    quota. A few lanes are enough to use the full quota, since the bottleneck is the host rather than the cluster.
    """

    hourly_budget: int = HOURLY_RATE_LIMIT
    anonymous_budget: int = ANONYMOUS_HOURLY_RATE_LIMIT
    lanes: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.lanes <= min(self.hourly_budget, self.anonymous_budget):
            raise ValueError("Every lane needs at least one request per hour")

    def lane_budget(self, token: str | None) -> int:
        return (self.hourly_budget if token else self.anonymous_budget) // self.lanes


@dataclass(frozen=True)
class Client:
    """Fetches listings, handling credential selection, throttling and retry delays.

    Rate-limited requests are retried indefinitely. A rejected credential ends the listing with an error.
    """

    credentials: Callable[[str | None], str | None] = EnvironmentCredentials()
    clock: Clock = field(default_factory=SystemClock)
    pacing: RateLimitPolicy | None = RateLimitPolicy()

    @classmethod
    def for_replay(cls, pacing: RateLimitPolicy | None = None) -> "Client":
        """Create a client that tracks wait time without sleeping."""
        return cls(clock=SimulatedClock(time.time()), pacing=pacing)

    def work_through(
        self,
        queue: Iterator[dict],
        transport_factory: Callable[[Iterator[dict]], Transport],
        repeated: bool = False,
    ) -> Iterator[dict]:
        """Fetch the listings for a queue sorted by ``token_name, lane, repo``, yielding one row per request.

        ``transport_factory`` takes a repo's queue rows and returns its transport. Each row's ``spent`` is the number of
        requests its lane made in the last hour. Set ``repeated`` when retrying a lost task: its requests were never
        recorded, so the quota is assumed to be exhausted.
        """
        warned = False
        for (token_name, lane, spent), lane_rows in groupby(
            queue, itemgetter("token_name", "lane", "spent")
        ):
            token = self.credentials(token_name) or self.credentials(None)
            if not token and not warned:
                log.warning(
                    "No credential is set; the host allows %d requests an hour",
                    ANONYMOUS_HOURLY_RATE_LIMIT,
                )
                warned = True
            limit = self.pacing and self.pacing.lane_budget(token)
            rate_limiter = limit and HourlyRateLimiter(
                limit, self.clock, limit if repeated else spent
            )
            for repo, repo_rows in groupby(lane_rows, itemgetter("repo")):
                for row in self._read_listing(
                    repo, token, transport_factory(repo_rows), rate_limiter
                ):
                    yield row | {"token_name": token_name, "lane": lane}

    def _read_listing(
        self,
        repo: str,
        token: str | None,
        transport: Transport,
        rate_limiter: HourlyRateLimiter | None,
    ) -> Iterator[dict]:
        page, last_page = 1, 1
        while page <= last_page:
            if rate_limiter:
                rate_limiter.spend()
            response = _send_request(transport, PageRequest(repo, page, token))
            wait_seconds = (
                _retry_delay_seconds(response)
                if response and response.status in RATE_LIMITED
                else 0
            )
            yield {
                "repo": repo,
                "page": page,
                "wait_seconds": wait_seconds,
                **(response._asdict() if response else {}),
            }
            if wait_seconds:
                self.clock.sleep(wait_seconds)
            elif response and _has_items(response):
                if page == 1 and (
                    last_page_match := re.search(LAST_PAGE_PATTERN, response.link or "")
                ):
                    last_page = min(int(last_page_match[1]), PAGE_CAP)
                page += 1
            else:
                return


def _send_request(transport: Transport, request: PageRequest) -> Response | None:
    try:
        response = transport.send(request)
    except OSError as error:
        log.warning("No reply to %s: %s", request, type(error).__name__)
        return None
    if response and response.status == UNAUTHORIZED:
        log.error("The host rejected the credential for %s", request.repo)
    return response


def _is_rate_limited(headers: Message, body: str) -> bool:
    return (
        headers.get("X-RateLimit-Remaining") == "0"
        or "Retry-After" in headers
        or "rate limit" in body.lower()
    )


def _retry_delay_seconds(response: Response) -> int:
    if response.rate_limit_reset is None:
        return DEFAULT_WAIT_SECONDS + WAIT_MARGIN_SECONDS
    return (
        max(response.rate_limit_reset - response.fetched_at // MICROS_PER_SECOND, 0)
        + WAIT_MARGIN_SECONDS
    )


def _has_items(response: Response) -> bool:
    if response.status != OK:
        return False
    try:
        # int() rejects NaN and Infinity, which Python's parser would otherwise accept as valid JSON.
        items = json.loads(response.body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return False
    return isinstance(items, list) and len(items) > 0
