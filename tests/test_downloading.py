"""Tests for fetching and loading in a single job. All hosts are fakes, so no network requests are made."""

import json
from datetime import date
from pathlib import Path

import pytest

from starloom.jobs import ingestion, monitoring, publishing
from starloom.plans import loading
from starloom.plans.building import ChecksFailedError
from starloom.plans.downloading import DownloadRun, fetch_and_load
from starloom.sources.fetching import FETCH_LOG, LiveHost, RecordedHost
from starloom.sources.host import Client, SimulatedClock, RateLimitPolicy, Response
from starloom.sources.listing import decode_items
from starloom.sources.raw_store import RawStore
from tests.builders import (
    utc_timestamp,
    make_input_df,
    make_api_item,
    make_api_response,
    collect_sorted_rows,
    source,
    make_star,
    write_inputs,
)


def make_flaky_host(
    log_dir: Path,
    failures_by_repo: dict[str, list],
    rate_limit: RateLimitPolicy | None = None,
) -> LiveHost:
    """Create a host that replays each repo's failures in order, then returns one star. Requests are logged in ``log_dir``."""
    body = json.dumps([make_api_item(1)])
    clock = SimulatedClock()
    log_dir.mkdir()

    class FakeTransport:
        def send(self, request):
            with (log_dir / request.repo).open("a") as request_log:
                failure = dict(enumerate(failures_by_repo.get(request.repo, []))).get(
                    request_log.tell()
                )
                request_log.write("x")
            if failure is TimeoutError:
                raise TimeoutError
            return Response(1, failure or 200, None, None, body, int(clock.now() * 1e6))

    return LiveHost(FakeTransport(), Client({None: "shared"}.get, clock, rate_limit))


def count_requests_by_repo(log_dir: Path) -> dict[str, int]:
    return {path.name: path.stat().st_size for path in log_dir.iterdir()}


def test_retries_only_failed_repos_after_five_minutes(spark, tmp_path, warehouse):
    failures_by_repo = {
        "fine": [],
        "flaky": [502],
        "slow": [TimeoutError, 429],
        "locked": [401, 401],
    }
    host = make_flaky_host(tmp_path / "journal", failures_by_repo)
    sources_df = make_input_df(
        spark, "tracked_repos", list(map(source, failures_by_repo))
    )
    attempts_df = fetch_and_load(
        RawStore(warehouse), sources_df, DownloadRun(warehouse, host)
    )
    assert collect_sorted_rows(
        attempts_df, "repo", "attempt", "succeeded", "wait_seconds", "row_count"
    ) == [
        ("fine", 1, True, 0, 1),
        ("flaky", 1, False, 0, 0),
        ("flaky", 2, True, 300, 1),
        ("locked", 1, False, 0, 0),
        ("locked", 2, False, 300, 0),
        ("slow", 1, False, 0, 0),
        ("slow", 2, True, 365, 1),
    ]
    assert count_requests_by_repo(tmp_path / "journal") == {
        "fine": 1,
        "flaky": 2,
        "slow": 3,
        "locked": 2,
    }
    assert host.client.clock.now() == 300
    failures_df = warehouse.read(loading.LOAD_REPORT).filter("failure IS NOT NULL")
    assert collect_sorted_rows(failures_df, "repo", "failure") == [
        ("locked", "page 1: credential rejected")
    ]


def test_retries_download_after_load_exception(spark, tmp_path, warehouse):
    class FlakyStore(RawStore):
        errors = [OSError("storage is away")]

        def replace(self, repos, stars_df):
            if self.errors:
                raise self.errors.pop()
            super().replace(repos, stars_df)

    download = DownloadRun(warehouse, make_flaky_host(tmp_path / "journal", {}))
    attempts_df = fetch_and_load(
        FlakyStore(warehouse),
        make_input_df(spark, "tracked_repos", [source("a")]),
        download,
    )
    assert collect_sorted_rows(attempts_df, "attempt", "succeeded", "row_count") == [
        (1, False, 0),
        (2, True, 1),
    ]


def test_interrupted_download_resumes_after_last_batch_within_rate_limit(
    spark, tmp_path, warehouse
):
    host = make_flaky_host(
        tmp_path / "journal", {}, RateLimitPolicy(hourly_budget=9, lanes=1)
    )
    sources_df = make_input_df(
        spark, "tracked_repos", [source(f"repo{i}") for i in range(12)]
    )

    class InterruptingHost(LiveHost):
        def fetch(self, sources_df, previous_responses_df):
            if not previous_responses_df.isEmpty():
                raise InterruptedError
            return super().fetch(sources_df, previous_responses_df)

    with pytest.raises(InterruptedError):
        DownloadRun(
            warehouse, InterruptingHost(host.transport, host.client, group_size=6)
        ).land(sources_df)
    assert 0 < len(count_requests_by_repo(tmp_path / "journal")) <= 9
    landed_df = DownloadRun(warehouse, host, resume=True).land(sources_df)
    assert list(count_requests_by_repo(tmp_path / "journal").values()) == [1] * 12
    assert collect_sorted_rows(landed_df.groupBy("fetched_at").count()) == [
        (utc_timestamp("1970-01-01"), 9),
        (utc_timestamp("1970-01-01", hours=1), 3),
    ]


def test_new_run_overwrites_previously_landed_responses(spark, warehouse):
    sources_df = make_input_df(spark, "tracked_repos", [source("o/a")])
    for responses in (
        [
            make_api_response("o/a", 1, [1], last_page=2),
            make_api_response("o/a", 2, [2]),
        ],
        [make_api_response("o/a", 1, [3])],
    ):
        DownloadRun(
            warehouse,
            RecordedHost(
                make_input_df(spark, "api_responses", responses), Client.for_replay()
            ),
        ).land(sources_df)
    assert collect_sorted_rows(warehouse.read(FETCH_LOG), "run", "page") == [(2, 1)]


def test_resumed_run_appends_new_repo_and_reads_run_number_from_log_rows(
    spark, warehouse
):
    responses_df = make_input_df(
        spark,
        "api_responses",
        [make_api_response("o/a", 1, [1]), make_api_response("o/b", 1, [2])],
    )
    host = RecordedHost(responses_df, Client.for_replay())
    for repo, resume in (("o/a", False), ("o/b", True)):
        DownloadRun(warehouse, host, resume).land(
            make_input_df(spark, "tracked_repos", [source(repo)])
        )
    assert collect_sorted_rows(warehouse.read(FETCH_LOG), "repo", "run") == [
        ("o/a", 1),
        ("o/b", 1),
    ]
    assert not warehouse.table(FETCH_LOG).last_tag()


def test_on_demand_refresh_output_is_visible_to_other_jobs(spark, tmp_path):
    responses = [
        make_api_response("o/a", 1, [1, 2]),
        make_api_response("o/a", 1, [9]),
        make_api_response("o/b", 1, [3]),
    ]
    tables = {
        "tracked_repos": [source("o/a"), source("o/b")],
        "raw_stars": [make_star(7, "o/a"), make_star(8, "o/b")],
    }
    data_dir = write_inputs(tmp_path, api_responses=responses, **tables)
    assert publishing.refresh_repo_on_demand(spark, data_dir, "O/A", data_dir).isEmpty()
    assert not (tmp_path / "raw_stars").exists()

    series_df = publishing.refresh_repo_on_demand(
        spark, data_dir, "o/a", data_dir, run_date=date(2024, 1, 2)
    )
    assert collect_sorted_rows(series_df) == [
        ("o/a", date(2024, 1, 1), 2, 2, True),
        ("o/a", date(2024, 1, 2), 0, 2, True),
    ]
    assert collect_sorted_rows(
        monitoring.token_hourly_usage(spark, data_dir).groupBy().sum("requests")
    ) == [(2,)]
    row_counts_df = ingestion.extract_load_one_repo(spark, data_dir, "o/a")
    assert collect_sorted_rows(row_counts_df, "repo", "row_count") == [
        ("o/a", 2),
        ("o/b", 1),
    ]


def test_nightly_refresh_recovers_from_transient_error_but_fails_on_persistent_error(
    spark, tmp_path, warehouse
):
    responses = [
        make_api_response("o/a", 1, status=502),
        make_api_response("o/a", 1, [1, 2], last_page=2),
        make_api_response("o/a", 2, [3]),
    ]
    data_dir = write_inputs(
        tmp_path, tracked_repos=[source("o/a")], api_responses=responses
    )
    tasks_df = publishing.nightly_refresh(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(tasks_df.groupBy("status").count()) == [("success", 7)]

    write_inputs(tmp_path, tracked_repos=[source("o/gone")])
    with pytest.raises(ChecksFailedError, match="7 tasks"):
        publishing.nightly_refresh(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(warehouse.read("stars_per_repo")) == [("o/a", 3)]


def test_daily_refresh_decodes_each_page_once(spark, tmp_path, monkeypatch):
    decode_calls = []
    monkeypatch.setattr(
        loading,
        "decode_items",
        lambda pages_df: decode_calls.append(pages_df) or decode_items(pages_df),
    )
    tables = {
        "tracked_repos": [source("o/a"), source("o/gone")],
        "api_responses": [make_api_response("o/a", 1, [1])],
    }
    tasks_df = publishing.daily_refresh(spark, write_inputs(tmp_path, **tables))
    assert len(decode_calls) == 1
    assert collect_sorted_rows(
        tasks_df.filter("run = 'healthy'").groupBy("status").count()
    ) == [("success", 7)]
