"""Tests for the paginated API source, without network access. All tokens are fake."""

import io
import json
import logging
from collections import Counter
from email.message import Message
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql.functions import unix_micros

from starloom.jobs.ingestion import fetch_live_listing
from starloom.jobs.ingestion_sql import LISTING_OUTCOMES
from starloom.sources import host
from starloom.sources.fetching import fetch, listing_outcomes, replay
from starloom.sources.host import (
    Client,
    SimulatedClock,
    EnvironmentCredentials,
    HttpTransport,
    RateLimitPolicy,
    PageRequest,
    Response,
)
from starloom.sources.inputs import read_inputs
from tests.builders import (
    make_input_df,
    make_api_item,
    collect_sorted_rows,
    source,
    write_inputs,
)
from tests.comparison import assert_matches_sql

PAGE_BODY = json.dumps([make_api_item(1)])


class ScriptedHost:
    """Fake transport that returns responses in order, repeating the last, and records each request and its time."""

    def __init__(self, *replies: Response | None):
        self.replies = replies
        self.requests = []
        self.times = []
        self.clock = SimulatedClock()

    def send(self, request: PageRequest) -> Response | None:
        self.requests.append(request)
        self.times.append(self.clock.now())
        return self.replies[min(len(self.requests), len(self.replies)) - 1]

    def serve(
        self, token_names=(None,), spent=0, repeated=False, **overrides
    ) -> list[dict]:
        lane = {"lane": 0, "spent": spent}
        queue = [
            lane | {"token_name": name, "repo": f"o/{index}"}
            for index, name in enumerate(token_names)
        ]
        client = Client(
            **{"credentials": {None: "shared"}.get, "clock": self.clock, "pacing": None}
            | overrides
        )
        return list(client.work_through(iter(queue), lambda _: self, repeated))


def make_reply(status=200, last_page=None, reset=None, body=PAGE_BODY) -> Response:
    return Response(
        1,
        status,
        last_page and f'<u?page={last_page}>; rel="last"',
        reset,
        body,
        fetched_at=1_000_900_000,
    )


def test_rate_limited_requests_back_off_using_injected_clock():
    transport = ScriptedHost(
        make_reply(429, reset=1_010),
        make_reply(403),
        make_reply(403, reset=5),
        make_reply(),
    )
    assert [row["wait_seconds"] for row in transport.serve()] == [15, 65, 5, 0]
    assert transport.times == [0, 15, 80, 85]


def test_rate_limited_requests_are_retried_indefinitely():
    assert (
        ScriptedHost(*[make_reply(403)] * 500, make_reply()).serve()[-1]["status"]
        == 200
    )


def test_rejected_credential_stops_pagination_and_logs_error(caplog):
    assert len(ScriptedHost(make_reply(401)).serve()) == 1
    assert [record.levelno for record in caplog.records] == [logging.ERROR]


@pytest.mark.parametrize(
    ("body", "status"),
    [(b"API rate limit exceeded", 403), (b"Resource not accessible", 401)],
)
def test_access_denied_is_distinguished_from_rate_limit(monkeypatch, body, status):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, 403, "forbidden", Message(), io.BytesIO(body))

    monkeypatch.setattr(host, "urlopen", raise_http_error)
    assert (
        HttpTransport("https://example.org/{repo}")
        .send(PageRequest("o/a", 1, None))
        .status
        == status
    )


def test_fetches_pages_of_100_up_to_page_limit():
    transport = ScriptedHost(make_reply(last_page=450), make_reply(last_page=2))
    transport.serve()
    assert [(request.page, request.per_page) for request in transport.requests] == [
        (page, 100) for page in range(1, 401)
    ]


@pytest.mark.parametrize(
    "ending",
    [
        None,
        make_reply(422),
        make_reply(502),
        make_reply(body="[]"),
        make_reply(body="{}"),
        make_reply(body="[NaN]"),
    ],
)
def test_pagination_stops_at_page_without_items(ending):
    assert [
        row["page"] for row in ScriptedHost(make_reply(last_page=5), ending).serve()
    ] == [1, 2]


def test_named_credential_overrides_shared_and_neither_leaks(caplog):
    transport = ScriptedHost(make_reply())
    rows = transport.serve(
        ["own", "unset", None], credentials={"own": "secret-1", None: "secret-2"}.get
    )
    assert [request.token for request in transport.requests] == [
        "secret-1",
        "secret-2",
        "secret-2",
    ]
    assert "secret" not in f"{rows} {transport.requests} {caplog.text}"


def test_missing_credential_logs_warning(caplog):
    transport = ScriptedHost(make_reply())
    transport.serve(credentials={}.get)
    assert transport.requests[0].token is None
    assert [record.levelno for record in caplog.records] == [logging.WARNING]


def test_credentials_are_read_from_environment(monkeypatch):
    monkeypatch.setenv("STARLOOM_TOKEN", "shared")
    monkeypatch.setenv("STARLOOM_TOKEN_TEAM_A", "own")
    assert [EnvironmentCredentials()(name) for name in (None, "team-a", "team-b")] == [
        "shared",
        "own",
        None,
    ]


def test_lane_is_throttled_to_its_share_of_hourly_budget():
    transport = ScriptedHost(make_reply(last_page=4))
    transport.serve([None, None], pacing=RateLimitPolicy(hourly_budget=6, lanes=2))
    assert transport.times == [0] * 3 + [3_600] * 3 + [7_200] * 2


@pytest.mark.parametrize(
    ("earlier", "at_once"), [({"spent": 2}, 1), ({"repeated": True}, 0)]
)
def test_requests_from_previous_group_or_failed_task_count_against_budget(
    earlier, at_once
):
    transport = ScriptedHost(make_reply(last_page=3))
    transport.serve(pacing=RateLimitPolicy(hourly_budget=6, lanes=2), **earlier)
    assert transport.times == [0] * at_once + [3_600] * (3 - at_once)


def test_http_transport_sends_bearer_token_and_returns_error_responses(monkeypatch):
    requests, headers = [], Message()
    headers["X-RateLimit-Reset"] = "1234"

    def raise_http_error(request, timeout):
        requests.append(request)
        raise HTTPError(request.full_url, 429, "slow down", headers, io.BytesIO(b"{}"))

    monkeypatch.setattr(host, "urlopen", raise_http_error)
    response = HttpTransport("https://example.org/{repo}/stars").send(
        PageRequest("o/a", 3, "secret")
    )
    assert requests[0].full_url == "https://example.org/o/a/stars?per_page=100&page=3"
    assert requests[0].get_header("Authorization") == "Bearer secret"
    assert (response.status, response.rate_limit_reset, response.body) == (
        429,
        1234,
        "{}",
    )


def test_http_transport_returns_none_for_unreachable_host(monkeypatch):
    def raise_url_error(request, timeout):
        raise URLError("no route")

    monkeypatch.setattr(host, "urlopen", raise_url_error)
    assert (
        HttpTransport("https://example.org/{repo}").send(PageRequest("o/a", 1, None))
        is None
    )


def test_repos_falling_back_to_shared_credential_share_its_budget(spark):
    clock = SimulatedClock()

    class TimestampingTransport:
        def send(self, request):
            return Response(
                1,
                200,
                '<u?page=2>; rel="last"',
                None,
                PAGE_BODY,
                int(clock.now() * 1e6),
            )

    repos_df = make_input_df(
        spark,
        "tracked_repos",
        [source(f"o/{index}", f"unset{index}") for index in range(12)],
    )
    client = Client(
        credentials={None: "shared"}.get,
        clock=clock,
        pacing=RateLimitPolicy(hourly_budget=4, lanes=2),
    )
    fetch_log_df = fetch(repos_df, TimestampingTransport(), client)
    assert (
        max(
            request_count
            for _, request_count in collect_sorted_rows(
                fetch_log_df.groupBy("fetched_at").count()
            )
        )
        <= 4
    )
    assert (
        collect_sorted_rows(listing_outcomes(fetch_log_df), "pages", "last_status")
        == [(2, 200)] * 12
    )


def test_throttling_does_not_change_outcomes(spark, awkward_dir):
    repos_df, responses_df = read_inputs(
        spark, awkward_dir, "tracked_repos", "api_responses"
    )
    fetch_log_df = replay(
        repos_df,
        responses_df,
        Client.for_replay(RateLimitPolicy(hourly_budget=4, anonymous_budget=4)),
    )
    assert_matches_sql(listing_outcomes(fetch_log_df), awkward_dir, LISTING_OUTCOMES)


def test_replay_matches_client_fetch_log_without_python_workers(
    spark, on_both_datasets
):
    def check(data_dir):
        repos_df, responses_df = read_inputs(
            spark, data_dir, "tracked_repos", "api_responses"
        )
        responses_by_page = {}
        responses_micros_df = responses_df.distinct().withColumn(
            "fetched_at", unix_micros("fetched_at")
        )
        for row in responses_micros_df.orderBy("fetched_at", "response_id").collect():
            responses_by_page.setdefault((row.repo, row.page), []).append(
                [row[name] for name in Response._fields]
            )

        class ReplayTransport:
            def send(self, request):
                pending = responses_by_page.get((request.repo, request.page))
                return Response(*pending.pop(0)) if pending else None

        fetch_log_df = replay(repos_df, responses_df, Client.for_replay())
        assert "MapInArrow" not in fetch_log_df._jdf.queryExecution().toString()
        assert Counter(fetch_log_df.collect()) == Counter(
            fetch(repos_df, ReplayTransport(), Client.for_replay()).collect()
        )

    on_both_datasets(check)


def test_live_fetch_reports_repos_with_no_response(spark, tmp_path):
    # An unknown scheme fails in the executors' HTTP transport before any connection is made.
    data_dir = write_inputs(tmp_path, tracked_repos=[source("o/a")])
    assert collect_sorted_rows(
        fetch_live_listing(spark, data_dir, listing_url="nowhere://{repo}")
    ) == [("o/a", 1, None, 0, 0)]
