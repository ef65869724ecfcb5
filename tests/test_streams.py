"""Streams give the batch answer whatever the order of arrival, and across stops and replayed batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom.jobs import streams, streams_sql
from starloom.sources.inputs import stream_input
from starloom.sources.tables import StoredTable
from starloom.streaming import pages, quality, repos, users
from starloom.streaming.runner import STATE_SETTINGS, Streams
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    utc_timestamp,
    make_change_event,
    corrupt_parquet_rows,
    make_api_response,
    collect_sorted_rows,
    make_star,
    write_inputs,
)
from tests.comparison import assert_matches_sql

TABLES = generate_edge_case_tables(seed=3)

# Each job's streamed input, the table it keeps and the statement of that table.
STREAM_CASES = {
    streams.stream_decode_pages: (
        "api_responses",
        pages.STREAMED_STARS,
        streams_sql.STREAMED_STARS,
    ),
    streams.stream_daily_star_counts: (
        "star_changes",
        repos.DAILY_STAR_COUNTS,
        streams_sql.DAILY_STAR_COUNTS,
    ),
    streams.stream_live_repo_totals: (
        "star_changes",
        repos.LIVE_REPO_TOTALS,
        streams_sql.LIVE_REPO_TOTALS,
    ),
    streams.stream_star_bursts: (
        "star_changes",
        repos.STAR_BURSTS,
        streams_sql.STAR_BURSTS,
    ),
    streams.stream_user_activity: (
        "raw_stars",
        users.LIVE_USER_ACTIVITY,
        streams_sql.LIVE_USER_ACTIVITY,
    ),
    streams.stream_binge_sessions: (
        "star_changes",
        users.LIVE_BINGES,
        streams_sql.LIVE_BINGES,
    ),
    streams.stream_quick_unstars: (
        "star_changes",
        users.QUICK_UNSTARS,
        streams_sql.QUICK_UNSTARS,
    ),
    streams.stream_quality_checks: (
        "star_changes",
        quality.FEED_CHECK_REPORT,
        streams_sql.FEED_CHECK_REPORT,
    ),
}


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_stream_resumes_after_dying_between_a_write_and_its_commit(
    spark, tmp_path, warehouse, monkeypatch, job
):
    streamed, kept, statement = STREAM_CASES[job]
    rows = TABLES[streamed]
    data_dir = write_inputs(tmp_path, **TABLES | {streamed: rows[::2]})
    job(spark, data_dir, warehouse.root)

    write = StoredTable._write

    def write_then_die(table, *arguments):
        write(table, *arguments)
        if Path(table.path).name == kept.name:
            raise InterruptedError

    write_inputs(tmp_path, **{streamed: rows[1::2]})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_write", write_then_die)
        job(spark, data_dir, warehouse.root)

    assert_matches_sql(job(spark, data_dir, warehouse.root), data_dir, statement)
    assert not spark.streams.active
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_late_star_bridges_two_sessions_of_a_running_stream(spark, tmp_path, warehouse):
    def deliver(*hours):
        changes = [
            make_change_event(
                "starred", 1, f"o/{hour}", utc_timestamp("2025-07-01", hours=hour)
            )
            for hour in hours
        ]
        return write_inputs(tmp_path, star_changes=changes)

    running = Streams(warehouse, interval="100 milliseconds")
    users.detect_binges(
        running, stream_input(spark, deliver(0, 1, 49, 50), "star_changes")
    )
    [query] = running.queries
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(warehouse.read(users.LIVE_BINGES), "stars") == [
            (2,),
            (2,),
        ]
        deliver(25)
        query.processAllAvailable()
        assert collect_sorted_rows(
            warehouse.read(users.LIVE_BINGES), "session_start", "stars"
        ) == [(utc_timestamp("2025-07-01"), 5)]
    finally:
        query.stop()


def test_a_new_star_extends_a_long_binge_without_reading_older_history(
    spark, tmp_path, warehouse
):
    def deliver(days):
        changes = [
            make_change_event(
                "starred", 1, f"o/{day}", utc_timestamp("2025-01-01", days=day)
            )
            for day in days
        ]
        return streams.stream_binge_sessions(
            spark, write_inputs(tmp_path, star_changes=changes), warehouse.root
        )

    deliver([0, 1])
    corrupt_parquet_rows(Path(warehouse.table(users.GIVEN_STARS).path))
    deliver(range(100, 109))
    assert collect_sorted_rows(deliver([109]), "session_start", "stars") == [
        (utc_timestamp("2025-01-01"), 2),
        (utc_timestamp("2025-04-11"), 10),
    ]


def test_a_change_updates_the_totals_without_reading_other_pairs(
    spark, tmp_path, warehouse
):
    def deliver(change_type, user_id, day):
        delivered = make_change_event(
            change_type, user_id, "o/a", utc_timestamp("2025-07-01", days=day)
        )
        data_dir = write_inputs(tmp_path, star_changes=[delivered])
        return collect_sorted_rows(
            streams.stream_live_repo_totals(spark, data_dir, warehouse.root)
        )

    write_inputs(
        tmp_path, raw_stars=[make_star(user_id, "o/a") for user_id in (1, 2, 3)]
    )
    assert deliver("starred", 4, 1) == [("o/a", 3, 1, 0, 4)]
    for spec in (repos.STARTING_PAIRS, repos.PAIR_STATES):
        corrupt_parquet_rows(Path(warehouse.table(spec).path))
    assert deliver("unstarred", 1, 2) == [("o/a", 3, 1, 1, 3)]
    assert deliver("starred", 1, 3) == [("o/a", 3, 1, 0, 4)]


def test_late_and_untimed_changes_go_to_the_side_table(spark, tmp_path, warehouse):
    in_time, late = (
        make_change_event(
            "starred",
            1,
            "o/a",
            utc_timestamp("2025-07-01"),
            received_at=utc_timestamp("2025-07-02", seconds=extra),
        )
        for extra in (0, 1)
    )
    data_dir = write_inputs(
        tmp_path,
        star_changes=[
            in_time,
            late,
            late,
            make_change_event("starred", 1, "o/a", None),
        ],
    )
    assert collect_sorted_rows(
        streams.stream_daily_star_counts(spark, data_dir, warehouse.root), "gained"
    ) == [(1,)]
    assert collect_sorted_rows(warehouse.read(repos.UNCOUNTED_CHANGES), "reason") == [
        ("late",),
        ("untimed",),
    ]


def test_broken_replies_are_quarantined(spark, tmp_path, warehouse):
    # The broken bodies are made up for the test.
    bodies = ["[]", "<html>", '[{"user": {"id": 1}}, {"user": {}}]']
    data_dir = write_inputs(
        tmp_path,
        api_responses=[
            make_api_response("o/a", page, body=body)
            for page, body in enumerate(bodies, 1)
        ],
    )
    assert collect_sorted_rows(
        streams.stream_decode_pages(spark, data_dir, warehouse.root),
        "user_id",
        "user_login",
    ) == [(1, None)]
    assert collect_sorted_rows(
        warehouse.read(pages.STREAMED_REJECTS), "page", "item_position", "reason"
    ) == [(2, 0, "bad_body"), (3, 2, "no_id")]
