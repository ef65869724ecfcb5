"""Tests that stored tables reach the same state after a single load, incremental batches, reruns or crash recovery."""

from contextlib import contextmanager
from datetime import date

import pytest

from starloom.jobs import incremental, incremental_sql
from starloom.jobs.ingestion import raw_full_refresh
from starloom.jobs.pinned import LAST_LOGGED_NIGHT, REPORT_DATE
from starloom.jobs.shared_sql import REFRESHED_STARS, build_daily_series_sql
from starloom.models.series import daily_series
from starloom.plans.history import STAR_HISTORY
from starloom.plans.increments import (
    APPENDED_STARS,
    LATEST_LOADED,
    STARS_OVER_TIME,
    update_series,
)
from starloom.plans.merging import MERGED_STARS, INVALID_CHANGES, USER_ACTIVITY
from starloom.sources.tables import StoredTable
from starloom.sources.warehouse import TableSpec, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    utc_timestamp,
    make_input_df,
    corrupt_parquet_rows,
    collect_sorted_rows,
    make_extract_run,
    make_star,
    write_inputs,
)
from tests.comparison import assert_matches_sql

TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes the input tables, with optional overrides, to a new directory."""
    return lambda **overrides: write_inputs(
        tmp_path_factory.mktemp("inputs"), **TABLES | overrides
    )


@contextmanager
def crash_when_writing(spec: TableSpec):
    """Inject a failure just before the first write to the given table and assert that the block raises it."""
    original_write = StoredTable._write

    def write_or_crash(table, *args):
        if table.path.endswith(f"/{spec.name}"):
            raise InterruptedError
        original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", write_or_crash)
        yield


def get_runs_through(day: str) -> list[dict]:
    return [
        row for row in TABLES["extract_runs"] if row["started_at"] <= utc_timestamp(day)
    ]


def test_nightly_history_merge_recovers_from_crash_and_is_idempotent(
    spark, warehouse, inputs
):
    incremental.star_history(
        spark, inputs(extract_runs=get_runs_through("2025-07-02")), warehouse.root
    )
    with crash_when_writing(STAR_HISTORY):
        incremental.star_history(
            spark, inputs(extract_runs=get_runs_through("2025-07-03")), warehouse.root
        )
    full_data_dir = inputs()
    for _ in range(2):
        assert_matches_sql(
            incremental.star_history(spark, full_data_dir, warehouse.root),
            full_data_dir,
            incremental_sql.STAR_PERIODS,
        )


def test_history_is_independent_of_run_completion_order(spark, warehouse, inputs):
    runs = sorted(TABLES["extract_runs"], key=lambda row: row["started_at"])
    for unfinished_runs in (
        runs[: len(runs) * 2 // 3],
        runs[: len(runs) * 2 // 3 : 2],
        [],
    ):
        data_dir = inputs(
            extract_runs=[
                row | {"run_state": "running"} if row in unfinished_runs else row
                for row in runs
            ]
        )
        history_df = incremental.star_history(spark, data_dir, warehouse.root)
        assert_matches_sql(history_df, data_dir, incremental_sql.STAR_PERIODS)


def test_late_arriving_run_splits_existing_validity_period(spark, warehouse, inputs):
    tables = {
        "raw_stars": [make_star(1, "o/a")],
        "star_snapshots": [
            make_star(2, "o/a", run_id=1),
            make_star(1, "o/a", run_id=2),
        ],
    }
    for state in ("running", "success"):
        runs = [
            make_extract_run(1, "o/a", utc_timestamp("2025-07-02"), state),
            make_extract_run(2, "o/a", utc_timestamp("2025-07-03")),
        ]
        history_df = incremental.star_history(
            spark, inputs(extract_runs=runs, **tables), warehouse.root
        )
    assert collect_sorted_rows(history_df.drop("repo")) == [
        (1, 1, None, utc_timestamp("2025-07-02")),
        (1, 2, utc_timestamp("2025-07-03"), None),
        (2, 1, utc_timestamp("2025-07-02"), utc_timestamp("2025-07-03")),
    ]


def test_restarted_append_writes_no_duplicates(spark, warehouse, inputs):
    older_stars = [
        row
        for row in TABLES["raw_stars"]
        if row["starred_at"] and row["starred_at"] < utc_timestamp("2020-01-01")
    ]
    all_runs_dir = inputs(raw_stars=older_stars)
    incremental.incremental_append_load(
        spark,
        inputs(raw_stars=older_stars, extract_runs=get_runs_through("2025-07-02")),
        warehouse.root,
    )
    with crash_when_writing(LATEST_LOADED):
        incremental.incremental_append_load(spark, all_runs_dir, warehouse.root)
    assert incremental.incremental_append_load(
        spark, all_runs_dir, warehouse.root
    ).isEmpty()
    assert_matches_sql(
        warehouse.read(APPENDED_STARS).filter("run_id IS NOT NULL"),
        all_runs_dir,
        incremental_sql.APPENDED_STARS,
    )


def test_append_starts_from_full_refresh_output_in_same_directory(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_stars=[make_star(1, "o/a", utc_timestamp("2024-01-01"))],
        extract_runs=[make_extract_run(1, "o/a", utc_timestamp("2025-07-02"))],
        star_snapshots=[
            make_star(2, "o/a", utc_timestamp("2024-01-02"), run_id=1),
            make_star(3, "o/a", utc_timestamp("2024-01-03"), run_id=2),
        ],
    )
    raw_full_refresh(spark, data_dir, data_dir)
    write_inputs(
        tmp_path, extract_runs=[make_extract_run(2, "o/a", utc_timestamp("2025-07-03"))]
    )
    incremental.incremental_append_load(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        Warehouse(spark, data_dir).read(APPENDED_STARS.name), "user_id", "run_id"
    ) == [(2, None), (3, 2)]


def test_change_feed_merge_handles_overlapping_out_of_order_batches(
    spark, warehouse, inputs
):
    changes = TABLES["star_changes"]
    first_batch_dir = inputs(star_changes=changes[:500])
    second_batch_dir = inputs(star_changes=changes[300:])
    incremental.merge_star_changes(spark, second_batch_dir, warehouse.root)
    with crash_when_writing(MERGED_STARS):
        incremental.merge_star_changes(spark, first_batch_dir, warehouse.root)
    assert_matches_sql(
        incremental.merge_star_changes(spark, first_batch_dir, warehouse.root),
        inputs(),
        incremental_sql.MERGED_STARS,
    )

    invalid_change_ids = {
        (c["change_id"],)
        for c in changes
        if None in (c["user_id"], c["changed_at"]) or c["change_type"] == "Starred"
    }
    assert collect_sorted_rows(warehouse.read(INVALID_CHANGES), "change_id") == sorted(
        invalid_change_ids
    )


def test_incremental_user_activity_updates_only_affected_users(
    spark, warehouse, inputs
):
    changes = [
        change for change in TABLES["star_changes"] if change["user_id"] in range(20)
    ]
    incremental.incremental_user_activity(
        spark, inputs(star_changes=[]), warehouse.root
    )
    before_df = warehouse.read(USER_ACTIVITY)
    updated_user_ids = set()
    for batch in (changes[:200], changes[100:], changes[100:]):
        updated_df = incremental.incremental_user_activity(
            spark, inputs(star_changes=batch), warehouse.root
        )
        updated_user_ids.update(
            user_id for (user_id,) in collect_sorted_rows(updated_df, "user_id")
        )

    after_df = warehouse.read(USER_ACTIVITY)
    is_updated = f"coalesce(user_id IN {tuple(updated_user_ids)}, false)"
    assert_matches_sql(
        after_df.filter(is_updated),
        inputs(star_changes=changes),
        incremental_sql.UPDATED_USER_ACTIVITY,
    )
    assert collect_sorted_rows(
        after_df.filter(f"NOT {is_updated}")
    ) == collect_sorted_rows(before_df.filter(f"NOT {is_updated}"))


def test_series_update_matches_full_rebuild_and_is_idempotent(spark, warehouse, inputs):
    full_data_dir = inputs()
    incremental.incremental_stars_over_time(
        spark, full_data_dir, warehouse.root, LAST_LOGGED_NIGHT, REPORT_DATE
    )
    assert incremental.incremental_stars_over_time(
        spark, full_data_dir, warehouse.root, LAST_LOGGED_NIGHT
    ).isEmpty()
    assert_matches_sql(
        warehouse.read(STARS_OVER_TIME),
        full_data_dir,
        "FROM " + build_daily_series_sql(REFRESHED_STARS, "DATE '2025-07-04'"),
    )


def test_series_can_be_rolled_back_to_an_earlier_day(spark, warehouse):
    stars_df = make_input_df(
        spark, "raw_stars", [make_star(1, "o/a", utc_timestamp("2024-01-01"))]
    )
    table = warehouse.table(STARS_OVER_TIME).start_with(
        lambda: daily_series(stars_df, date(2024, 1, 3))
    )
    changes_df = update_series(
        table, stars_df, refreshed=stars_df.limit(0), through=date(2024, 1, 2)
    )
    assert collect_sorted_rows(changes_df) == [
        ("o/a", date(2024, 1, 3), "delete", None, None)
    ]
    assert table.read().count() == 2
    assert not table.last_tag()


def test_extending_series_does_not_scan_historical_stars(spark, tmp_path, warehouse):
    data_dir = write_inputs(
        tmp_path,
        raw_stars=[make_star(1, "o/a"), make_star(2, "o/a")],
        extract_runs=[],
        star_snapshots=[],
    )
    incremental.incremental_stars_over_time(
        spark, data_dir, warehouse.root, date(2024, 1, 5)
    )
    corrupt_parquet_rows(tmp_path / "raw_stars.parquet")
    write_inputs(
        tmp_path,
        raw_stars=[
            make_star(3, repo, utc_timestamp("2024-01-07")) for repo in ("o/a", "o/new")
        ],
    )
    assert collect_sorted_rows(
        incremental.incremental_stars_over_time(
            spark, data_dir, warehouse.root, date(2024, 1, 7)
        )
    ) == [
        ("o/a", date(2024, 1, 6), "insert", 0, 2),
        ("o/a", date(2024, 1, 7), "insert", 1, 3),
        ("o/new", date(2024, 1, 7), "insert", 1, 1),
    ]
