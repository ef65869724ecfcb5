"""Incrementally apply new extraction runs to stored tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from starloom.models.calendar import CALENDAR_START
from starloom.models.series import (
    daily_series,
    expand_intervals,
    build_intervals_after,
    with_day_attributes,
)
from starloom.models.snapshots import RUN_ORDER, snapshots_for_runs, successful_runs
from starloom.operators.joins import lookup, filter_by_keys
from starloom.sources.inputs import SCHEMAS
from starloom.sources.scratch import materialize
from starloom.sources.tables import StoredTable
from starloom.sources.warehouse import TableSpec, Warehouse

APPENDED_STARS = TableSpec("appended_stars", SCHEMAS["star_snapshots"])
LATEST_LOADED = TableSpec(
    "latest_loaded", "repo string, latest_starred_at timestamp", key=("repo",)
)
STARS_OVER_TIME = TableSpec("stars_over_time", key=("repo", "starred_date"))


def append_newer_stars(
    warehouse: Warehouse, runs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Append each successful run's stars that are newer than the repo's watermark, and return the appended rows.

    After a run, the watermark is the later of its previous value and the run's newest star, regardless of what
    was appended. Each run's threshold can therefore be derived from per-run aggregates, so all runs load in one pass.
    """
    stars = warehouse.table(APPENDED_STARS)
    watermarks = warehouse.table(LATEST_LOADED)
    _advance_watermarks(watermarks, stars)

    prior_runs_window = (
        Window.partitionBy("repo")
        .orderBy(*RUN_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds = materialize(
        snapshots.groupBy("run_id", "repo")
        .agg(F.max("starred_at").alias("newest"))
        .join(successful_runs(runs), ["run_id", "repo"])
        .join(watermarks.read(), "repo", "left")
        .select(
            "run_id",
            "repo",
            greatest(
                "latest_starred_at", F.max("newest").over(prior_runs_window)
            ).alias("held"),
        )
    )
    candidates = snapshots_for_runs(
        snapshots.filter("starred_at IS NOT NULL"), thresholds
    )
    stars.append(candidates.filter("held IS NULL OR starred_at > held").drop("held"))
    _advance_watermarks(watermarks, stars)
    return stars.last_written()


def initialize_series(series: StoredTable, stars: DataFrame, through: date) -> None:
    """Write the daily series of ``stars`` up to and including ``through``, unless the table already exists."""
    series.start_with(lambda: daily_series(stars, through))


def update_series(
    series: StoredTable, stars: DataFrame, refreshed: DataFrame, through: date
) -> DataFrame:
    """Sync the stored daily series with ``stars`` up to and including ``through``, and return the changed rows.

    Assumes that only the ``refreshed`` repos differ from the data the series was built from, so only they are
    diffed day by day. Other repos are extended from their last cumulative total, reading only their later stars.
    """
    stored = series.read()
    last_stored_date = stored.agg(F.max("starred_date")).first()[0]
    if last_stored_date is None or not CALENDAR_START <= last_stored_date <= through:
        changes = _diff_series(stored, daily_series(stars, through))
    else:
        refreshed_repos = materialize(refreshed.select("repo"))
        rebuilt = daily_series(filter_by_keys(stars, refreshed_repos, "repo"), through)
        changes = _diff_series(filter_by_keys(stored, refreshed_repos, "repo"), rebuilt)
        if last_stored_date < through:
            last_rows = stored.filter(col("starred_date") == last_stored_date)
            intervals = lookup(
                build_intervals_after(last_rows, stars, last_stored_date, through),
                refreshed_repos,
                "repo",
                "left_anti",
            )
            new_days = expand_intervals(intervals).withColumn(
                "change_kind", lit("insert")
            )
            changes = changes.unionByName(new_days.select(changes.columns))

    changes = materialize(changes)
    series.replace(
        changes, with_day_attributes(changes.filter("change_kind <> 'delete'"))
    )
    return changes


def _advance_watermarks(watermarks: StoredTable, stars: StoredTable) -> None:
    """Advance each repo's watermark from any unprocessed loads, such as one written just before a crash."""
    last_processed_load = int(watermarks.last_tag() or 0)
    pending_loads = [
        load for load in stars.loads() if load.number > last_processed_load
    ]
    if pending_loads:
        timestamps = stars.read_loads(pending_loads).selectExpr(
            "repo", "starred_at AS latest_starred_at"
        )
        max_starred_at = F.max("latest_starred_at").alias("latest_starred_at")
        watermarks.overwrite(
            timestamps.unionByName(watermarks.read())
            .groupBy("repo")
            .agg(max_starred_at),
            tag=str(pending_loads[-1].number),
        )


def _diff_series(old: DataFrame, new: DataFrame) -> DataFrame:
    old_counts = old.selectExpr(
        "repo",
        "starred_date",
        "stars_on_day AS old_on_day",
        "cumulative_stars AS old_cumulative",
    )
    change_kind = """CASE
        WHEN old_on_day IS NULL THEN 'insert'
        WHEN stars_on_day IS NULL THEN 'delete'
        WHEN stars_on_day <> old_on_day OR cumulative_stars <> old_cumulative THEN 'update'
    END AS change_kind"""
    return (
        old_counts.join(new, ["repo", "starred_date"], "full")
        .selectExpr(
            "repo", "starred_date", change_kind, "stars_on_day", "cumulative_stars"
        )
        .filter("change_kind IS NOT NULL")
    )
