"""Jobs that incrementally update stored tables from new extract runs or the change feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import utc_today
from starloom.models.snapshots import (
    latest_runs,
    diff_latest_snapshots,
    apply_latest_snapshots,
)
from starloom.plans.history import update_history
from starloom.plans.increments import (
    APPENDED_STARS,
    STARS_OVER_TIME,
    append_newer_stars,
    initialize_series,
    update_series,
)
from starloom.plans.merging import MERGED_STARS, merge_changes, update_user_activity
from starloom.sources.inputs import read_input, read_inputs, initialize_from_input
from starloom.sources.warehouse import Warehouse


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stars that a full refresh would add, remove or update with a new timestamp."""
    return diff_latest_snapshots(*_read_stars_and_runs(spark, data_dir))


def star_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new runs into the SCD Type 2 star history and return all validity periods."""
    return update_history(
        Warehouse(spark, output_dir), *_read_stars_and_runs(spark, data_dir)
    )


def incremental_append_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append stars newer than each repo's high-water mark and return the appended rows."""
    warehouse = Warehouse(spark, output_dir)
    initialize_from_input(warehouse.table(APPENDED_STARS), data_dir, "raw_stars")
    return append_newer_stars(
        warehouse, *read_inputs(spark, data_dir, "extract_runs", "star_snapshots")
    )


def incremental_stars_over_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    first_run_date: date | None = None,
) -> DataFrame:
    """Update the stored daily time series after repos are refreshed and return the changed rows.

    If the series does not exist, it is initialized from the raw rows through ``first_run_date``, which
    defaults to the run date.
    """
    stars, runs, snapshots = _read_stars_and_runs(spark, data_dir)
    series_table = Warehouse(spark, output_dir).table(STARS_OVER_TIME)
    run_date = run_date or utc_today()
    initialize_series(series_table, stars, first_run_date or run_date)
    return update_series(
        series_table,
        apply_latest_snapshots(stars, runs, snapshots),
        latest_runs(runs),
        run_date,
    )


def merge_star_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge star and unstar events from the change feed into the stored star table and return all its rows."""
    warehouse = Warehouse(spark, output_dir)
    initialize_from_input(warehouse.table(MERGED_STARS), data_dir, "raw_stars")
    return merge_changes(warehouse, read_input(spark, data_dir, "star_changes"))


def incremental_user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the user activity table with new stars from the change feed and return the affected users' rows."""
    stars, changes = read_inputs(spark, data_dir, "raw_stars", "star_changes")
    return update_user_activity(Warehouse(spark, output_dir), stars, changes)


def _read_stars_and_runs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "raw_stars", "extract_runs", "star_snapshots")
