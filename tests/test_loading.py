import json
from datetime import date
from pathlib import Path

import pytest

from starloom.jobs.publishing import stars_per_repo
from starloom.plans.loading import (
    extract,
    load_repo,
    load_snapshots,
    load_sources,
    preview_load,
    resume_nightly_refresh,
)
from starloom.sources.raw_store import RawStore, UnknownSourceError
from tests.builders import (
    utc_timestamp,
    make_input_df,
    make_api_item,
    make_api_response,
    collect_sorted_rows,
    make_extract_run,
    source,
    make_star,
)


@pytest.fixture
def sources(spark):
    return make_input_df(
        spark, "tracked_repos", [source("o/a"), source("o/b"), source("o/c")]
    )


@pytest.fixture
def store(spark, warehouse) -> RawStore:
    """Return a raw store seeded with one star from user 0 for each repo."""
    raw_store = RawStore(warehouse)
    raw_store.table.overwrite(
        make_input_df(
            spark,
            "raw_stars",
            [make_star(0, repo) for repo in ("o/a", "o/b", "o/c", "un/tracked")],
        )
    )
    return raw_store


def test_extract_detects_end_of_pagination_and_reports_failures(spark):
    def make_pages(repo, **second_page_overrides):
        return [
            make_api_response(repo, 1, [1], last_page=3),
            make_api_response(repo, 2, [2]) | second_page_overrides,
            make_api_response(repo, 3, [3]),
            make_api_response(repo, 4, [4]),
        ]

    # The malformed response bodies are synthetic.
    cases = {
        "whole": ({}, None, [1, 2, 3]),
        "empty page": ({"body": "[]"}, None, [1]),
        "end of data": ({"status": 422}, None, [1]),
        "untimed": ({"body": json.dumps([make_api_item(2, None)])}, None, [1, 2, 3]),
        "refused": ({"status": 429}, "page 2: no reply", []),
        "error": ({"status": 502}, "page 2: status 502", []),
        "cut short": ({"body": "[{"}, "page 2: bad body", []),
        "no user": ({"body": "[{}]"}, "page 2: bad user", []),
        "junk time": (
            {"body": json.dumps([make_api_item(2, "soon")])},
            "page 2: bad time",
            [],
        ),
    }
    responses = [
        page
        for repo, (second_page_overrides, *_) in cases.items()
        for page in make_pages(repo, **second_page_overrides)
    ]
    extraction = extract(
        make_input_df(spark, "tracked_repos", list(map(source, cases))),
        make_input_df(spark, "api_responses", responses),
    )
    assert dict(collect_sorted_rows(extraction.outcomes, "repo", "failure")) == {
        repo: case[1] for repo, case in cases.items()
    }
    assert collect_sorted_rows(extraction.stars, "repo", "user_id") == sorted(
        (repo, user) for repo in cases for user in cases[repo][2]
    )


def test_page_cap_truncates_extraction_and_is_reported(spark, store, sources):
    responses_df = make_input_df(
        spark,
        "api_responses",
        [
            make_api_response("o/a", page, [page], last_page=450)
            for page in range(1, 420)
        ],
    )
    assert collect_sorted_rows(extract(sources, responses_df).stars, "user_id") == [
        (page,) for page in range(1, 401)
    ]
    report_df = load_sources(store, sources, responses_df)
    assert collect_sorted_rows(report_df, "capped", "row_count") == [
        (False, 1),
        (False, 1),
        (True, 400),
    ]


def test_load_overwrites_truncates_or_preserves_each_raw_table(spark, store, sources):
    responses_df = make_input_df(
        spark,
        "api_responses",
        [
            make_api_response("o/a", 1, [1, 1]),
            make_api_response("o/b", 1, []),
            make_api_response("o/c", 1, status=404),
        ],
    )
    for _ in range(2):
        report_df = load_sources(store, sources, responses_df)
        assert collect_sorted_rows(store.read(), "repo", "user_id") == [
            ("o/a", 1),
            ("o/a", 1),
            ("o/c", 0),
            ("un/tracked", 0),
        ]
    assert collect_sorted_rows(report_df, "raw_table", "failure", "row_count") == [
        ("raw_o__a", None, 2),
        ("raw_o__b", None, 0),
        ("raw_o__c", "page 1: status 404", 1),
    ]
    truncated_df = store.read_raw_table(sources, "raw_o__b")
    assert truncated_df.isEmpty() and truncated_df.dtypes == store.read().dtypes
    assert collect_sorted_rows(stars_per_repo(spark, store.warehouse.root)) == [
        ("o/a", 2),
        ("o/c", 1),
        ("un/tracked", 1),
    ]


def test_preview_reports_expected_load_results(spark, store, sources):
    responses = [
        make_api_response("o/a", 1, [1, 2], last_page=2),
        make_api_response("o/a", 2, [3]),
        make_api_response("o/b", 1, []),
    ]
    assert collect_sorted_rows(
        preview_load(
            sources, make_input_df(spark, "api_responses", responses), store.read()
        )
    ) == [
        ("o/a", 2, None, 1, 3),
        ("o/b", 0, None, 1, 0),
        ("o/c", 0, "page 1: no reply", 1, 1),
    ]


def test_load_repo_does_not_rewrite_other_repos(spark, store, sources):
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(store.table.path).rglob("*.parquet")
    }
    load_repo(
        store,
        sources,
        make_input_df(
            spark,
            "api_responses",
            [make_api_response("o/a", 1, [1]), make_api_response("o/b", 1, [2])],
        ),
        "o/a",
    )
    assert collect_sorted_rows(store.table.last_written(), "repo", "user_id") == [
        ("o/a", 1)
    ]
    assert original_mtimes == {
        file: file.stat().st_mtime_ns for file in original_mtimes
    }


def test_untracked_repo_is_rejected_before_pages_are_read(store, sources):
    with pytest.raises(UnknownSourceError):
        load_repo(store, sources, replies=None, repo="O/A")


def test_snapshot_load_preserves_existing_rows_on_input_failure(spark, store):
    original_rows = collect_sorted_rows(store.read())
    snapshots_df = store.read().selectExpr(
        "* EXCEPT (user_id)",
        "1L AS run_id",
        "bigint(raise_error('lost input')) AS user_id",
    )
    with pytest.raises(Exception, match="lost input"):
        load_snapshots(
            store,
            make_input_df(
                spark,
                "extract_runs",
                [make_extract_run(1, "o/a", utc_timestamp("2025-07-02"))],
            ),
            snapshots_df,
        )
    assert collect_sorted_rows(store.read()) == original_rows


def test_repeated_resume_retries_only_failed_repos(spark, store, sources):
    runs_df = make_input_df(
        spark,
        "extract_runs",
        [
            make_extract_run(1, "o/a", utc_timestamp("2025-07-04")),
            make_extract_run(2, "o/b", utc_timestamp("2025-07-04"), "running"),
        ],
    )
    snapshots_df = make_input_df(
        spark,
        "star_snapshots",
        [make_star(1, "o/a", run_id=1), make_star(7, "o/b", run_id=2)],
    )

    def resume(*responses):
        outcomes_df = resume_nightly_refresh(
            store,
            sources,
            runs_df,
            snapshots_df,
            make_input_df(spark, "api_responses", responses),
            date(2025, 7, 4),
        )
        return collect_sorted_rows(
            outcomes_df.join(store.read(), "repo"), "repo", "outcome", "user_id"
        )

    completed_rows = [("o/a", "done_before", 1), ("o/b", "loaded", 2)]
    assert resume(
        make_api_response("o/a", 1, [8]), make_api_response("o/b", 1, [2])
    ) == [*completed_rows, ("o/c", "failed", 0)]
    assert resume(
        make_api_response("o/b", 1, [9]), make_api_response("o/c", 1, [3])
    ) == [*completed_rows, ("o/c", "loaded", 3)]
