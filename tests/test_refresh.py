import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starloom.jobs.publishing import daily_refresh
from starloom.plans.loading import extract
from starloom.plans.refresh import healthy_sources
from tests.builders import (
    make_input_df,
    make_api_item,
    corrupt_parquet_rows,
    make_api_response,
    collect_sorted_rows,
    source,
    make_star,
    write_inputs,
)

RUN_DATE = date(2024, 1, 9)
BODY_WITHOUT_TIMESTAMP = json.dumps([make_api_item(7, None)])


@pytest.fixture
def listings(spark):
    """Return sources (one duplicated, one unnamed) and their API responses. The defects are synthetic."""
    responses = [
        make_api_response("ok/twice", 1, [1, 1]),
        make_api_response("ok/empty", 1, []),
        make_api_response("ok/ends-early", 1, [1], last_page=3),
        make_api_response("ok/ends-early", 2, []),
        make_api_response("ok/ends-early", 3, body=BODY_WITHOUT_TIMESTAMP),
        make_api_response("ok/stale-page", 1, [1]),
        make_api_response("ok/stale-page", 2, body=BODY_WITHOUT_TIMESTAMP),
        make_api_response("bad/untimed", 1, [1], last_page=2),
        make_api_response("bad/untimed", 2, body=BODY_WITHOUT_TIMESTAMP),
        make_api_response("bad/anonymous", 1, [1, None]),
        make_api_response("bad/error", 1, status=502),
    ]
    repos = [*{response["repo"] for response in responses}, "ok/twice", "bad/silent"]
    sources_df = make_input_df(
        spark, "tracked_repos", [*map(source, repos), {"raw_table": "raw_nameless"}]
    )
    return sources_df, make_input_df(spark, "api_responses", responses)


def test_source_health_depends_only_on_loaded_pages(listings):
    sources_df, responses_df = listings
    assert collect_sorted_rows(
        healthy_sources(sources_df, extract(sources_df, responses_df)), "repo"
    ) == [
        ("ok/empty",),
        ("ok/ends-early",),
        ("ok/stale-page",),
        ("ok/twice",),
        ("ok/twice",),
    ]


def test_healthy_sources_does_not_rescan_stars(listings):
    sources_df, responses_df = listings
    extraction = extract(sources_df, responses_df)
    star_file, *_ = set(extraction.stars.inputFiles()) - set(
        extraction.outcomes.inputFiles()
    )
    corrupt_parquet_rows(Path(urlparse(star_file).path).parent)
    assert healthy_sources(sources_df, extraction).count() == 5


def test_daily_refresh_does_not_read_replaced_rows(spark, tmp_path, warehouse):
    data_dir = write_inputs(
        tmp_path,
        tracked_repos=[source("o/a"), source("o/emptied")],
        raw_stars=[
            make_star(0, repo) for repo in ("o/a", "o/emptied", "un/tracked", None)
        ],
        api_responses=[
            make_api_response("o/a", 1, [1, 1, 2]),
            make_api_response("o/emptied", 1, []),
        ],
    )
    corrupt_parquet_rows(tmp_path / "raw_stars.parquet")
    for _ in range(2):
        tasks_df = daily_refresh(spark, data_dir, warehouse.root, RUN_DATE)
        assert collect_sorted_rows(tasks_df.groupBy("run", "status").count()) == [
            ("all", "success", 8),
            ("healthy", "success", 8),
        ]
        for run in ("all", "healthy"):
            assert collect_sorted_rows(
                warehouse.section(run).read("star_facts"), "user_id"
            ) == [(1,), (1,), (2,)]
