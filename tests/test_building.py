from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from starloom.jobs import publishing
from starloom.jobs.dashboard import dashboard_report
from starloom.models.catalog import AGGREGATES, PUBLISHED_TABLES
from starloom.plans.building import (
    CHECK_REPORT,
    INCOMPLETE_STARS,
    ChecksFailedError,
    CurrentTables,
    build_and_check,
    check_tables,
    finalize_check_report,
    publish_views,
    quarantine_incomplete,
)
from starloom.sources.warehouse import Warehouse
from tests.builders import (
    utc_timestamp,
    make_input_df,
    corrupt_parquet_rows,
    collect_sorted_rows,
    source,
    make_star,
    write_inputs,
)

RUN_DATE = date(2024, 1, 9)
VALID_STARS = [make_star(1, "o/a"), make_star(1, "o/b"), make_star(2, "o/a")]


@pytest.fixture
def sources(spark):
    return make_input_df(
        spark, "tracked_repos", [source(f"o/{name}") for name in "abcde"]
    )


@pytest.fixture
def build(spark, warehouse, sources):
    """Provide a function that builds from star rows and returns the status of each unsuccessful model."""

    def run_build(stars, retries=0) -> dict[str, str]:
        statuses_df = build_and_check(
            warehouse,
            make_input_df(spark, "raw_stars", stars),
            sources,
            RUN_DATE,
            retries,
        )
        return dict(
            collect_sorted_rows(
                statuses_df.filter("status <> 'success'"), "model", "status"
            )
        )

    return run_build


def test_staging_failure_skips_downstream_models_and_keeps_previous_versions(
    warehouse, build
):
    assert build(VALID_STARS) == {}
    assert collect_sorted_rows(
        warehouse.read(CHECK_REPORT).groupBy("test", "passed").count()
    ) == [("not_null", True, 50), ("unique", True, 4)]

    skipped = dict.fromkeys(["star_union", "star_facts", *AGGREGATES], "skipped")
    assert (
        build([*VALID_STARS, make_star(3, "o/b", None)])
        == {"staging:o/b": "failed"} | skipped
    )
    assert collect_sorted_rows(warehouse.read("stars_per_repo")) == [
        ("o/a", 2),
        ("o/b", 1),
    ]
    assert collect_sorted_rows(warehouse.read(CHECK_REPORT).filter("NOT passed")) == [
        ("staging:o/b", "starred_at", "not_null", 1, False)
    ]


def test_renamed_user_fails_only_user_activity_and_checks_are_read_only(
    spark, warehouse, sources, build
):
    stars = [*VALID_STARS, make_star(2, "o/c", user_login="renamed")]
    assert build(stars) == {"user_activity": "failed"}

    loads_before = [warehouse.table(name).loads() for name in PUBLISHED_TABLES]
    raw_df = make_input_df(spark, "raw_stars", stars)
    with pytest.raises(ChecksFailedError, match="1 of 54"):
        finalize_check_report(
            check_tables(CurrentTables(warehouse, raw_df, RUN_DATE), raw_df, sources),
            strict=True,
        )
    assert [warehouse.table(name).loads() for name in PUBLISHED_TABLES] == loads_before


def test_retries_model_build_after_exception(build, monkeypatch):
    model = AGGREGATES["stars_per_repo"]
    attempts = [
        lambda stars_df, _: stars_df.select(
            raise_error("repo").cast("int").alias("lost")
        ),
        model.build,
    ]
    monkeypatch.setitem(
        AGGREGATES,
        "stars_per_repo",
        model._replace(build=lambda *inputs: attempts.pop(0)(*inputs)),
    )
    assert build(VALID_STARS, retries=1) == {}
    assert not attempts


def test_time_series_is_checked_without_rereading_published_table(
    spark, warehouse, sources, monkeypatch
):
    def publish_unreadable_series(name, df):
        published = Warehouse.publish(warehouse, name, df)
        if name == "stars_over_time":
            corrupt_parquet_rows(Path(warehouse.table(name).path))
        return published

    monkeypatch.setattr(warehouse, "publish", publish_unreadable_series)
    statuses_df = build_and_check(
        warehouse, make_input_df(spark, "raw_stars", VALID_STARS), sources, RUN_DATE
    )
    assert ("stars_over_time", "success", 0, 18) in collect_sorted_rows(statuses_df)


@pytest.mark.parametrize(
    "stars, failures",
    [(VALID_STARS * 2, [1, 2, 9]), ([], [])],
    ids=["repeated rows", "no rows"],
)
def test_build_report_matches_standalone_table_checks(
    spark, warehouse, sources, build, monkeypatch, stars, failures
):
    def inject_defect(name, transform):
        model = AGGREGATES[name]
        monkeypatch.setitem(
            AGGREGATES,
            name,
            model._replace(build=lambda *inputs: transform(model.build(*inputs))),
        )

    # Inject synthetic defects to trigger data quality failures.
    inject_defect(
        "stars_over_time", lambda df: df.withColumn("repo", expr("nullif(repo, 'o/b')"))
    )
    inject_defect(
        "stars_per_repo",
        lambda df: df.selectExpr("'o/a' AS repo", "bigint(NULL) AS total_stars"),
    )
    build(stars)

    raw_df = make_input_df(spark, "raw_stars", stars)
    report_df = warehouse.read(CHECK_REPORT)
    assert collect_sorted_rows(report_df.filter("NOT passed"), "failures") == [
        (count,) for count in failures
    ]
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        check_tables(CurrentTables(warehouse, raw_df, RUN_DATE), raw_df, sources)
    )


def test_quarantines_incomplete_rows_from_tracked_repos(spark, warehouse, sources):
    raw_df = make_input_df(
        spark,
        "raw_stars",
        [
            *VALID_STARS,
            make_star(3, "o/a", None),
            make_star(None, "o/b"),
            make_star(4, "un/tracked", None),
        ],
    )
    assert quarantine_incomplete(warehouse, raw_df, sources).count() == len(VALID_STARS)
    assert collect_sorted_rows(warehouse.read(INCOMPLETE_STARS), "user_id") == [
        (3,),
        (None,),
    ]


def test_staging_views_cast_strings_to_timestamps(spark, sources):
    raw_df = make_input_df(
        spark, "raw_stars", [*VALID_STARS, make_star(4, "un/tracked")]
    )
    publish_views(
        raw_df.withColumn("starred_at", lit("2024-01-05T10:00:00+02:00")), sources
    )
    assert (
        collect_sorted_rows(spark.table("star_union"), "starred_at")
        == [(utc_timestamp("2024-01-05 08:00"),)] * 3
    )
    assert spark.sql("SELECT * FROM staging WHERE raw_table = 'raw_o__a'").count() == 2


@pytest.mark.parametrize(
    "earlier",
    [None, publishing.star_facts, publishing.stars_over_time, publishing.build_models],
)
def test_dashboard_and_checks_are_read_only_in_any_warehouse_state(
    spark, tmp_path, warehouse, earlier
):
    data_dir = write_inputs(
        tmp_path, raw_stars=VALID_STARS, tracked_repos=[source("o/a"), source("o/b")]
    )
    if earlier:
        earlier(spark, data_dir, warehouse.root)
    loads_before = {
        name: warehouse.table(name).loads() for name in warehouse.table_names()
    }

    assert collect_sorted_rows(
        dashboard_report(spark, data_dir, warehouse.root),
        "total_users",
        "multi_repo_users",
    ) == [(2, 1)]
    assert collect_sorted_rows(spark.table("dashboard_repo_totals")) == [
        ("o/a", 2),
        ("o/b", 1),
    ]
    assert (
        publishing.check_models(spark, data_dir, warehouse.root, strict=True).count()
        == 42
    )
    assert {
        name: warehouse.table(name).loads() for name in warehouse.table_names()
    } == loads_before


def test_time_series_end_date_defaults_to_today(spark, tmp_path):
    now = datetime.now(timezone.utc)
    series_df = publishing.stars_over_time(
        spark,
        write_inputs(
            tmp_path, raw_stars=[make_star(1, "o/a"), make_star(2, "o/a", now)]
        ),
    )
    last_day, total = max(
        collect_sorted_rows(series_df, "starred_date", "cumulative_stars")
    )
    assert total == 2 and now.date() <= last_day <= datetime.now(timezone.utc).date()
