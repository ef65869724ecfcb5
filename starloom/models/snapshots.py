"""Extraction runs and their snapshots. Only a successful run has a complete snapshot of a repo."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from starloom.operators.joins import lookup
from starloom.operators.ordering import first_per_group
from starloom.sources.inputs import STAR_COLUMNS

RUN_ORDER = ("started_at", "run_id")


def successful_runs(runs: DataFrame) -> DataFrame:
    """Return ``repo, run_id, started_at`` for each successful run."""
    return runs.filter("run_state = 'success'").select("repo", "run_id", "started_at")


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return each repo's latest successful run."""
    return first_per_group(
        successful_runs(runs), ["repo"], [desc(column) for column in RUN_ORDER]
    )


def snapshots_for_runs(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner join snapshot rows to ``runs`` on run id and repo."""
    return lookup(snapshots, runs, ["run_id", "repo"])


def apply_latest_snapshots(
    stars: DataFrame, runs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Replace each repo's rows in ``stars`` with its latest complete snapshot, if it has one."""
    latest = latest_runs(runs)
    unmatched_stars = lookup(stars, latest.select("repo"), "repo", "left_anti")
    return unmatched_stars.unionByName(
        snapshots_for_runs(snapshots, latest).select(*STAR_COLUMNS)
    )


def diff_latest_snapshots(
    stars: DataFrame, runs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the stars that were added, removed or changed timestamp in each repo's latest complete snapshot.

    Rows are deduplicated per user and repo to the earliest non-null timestamp. Login and URL changes are ignored.
    """
    latest = latest_runs(runs)
    diff_columns = ["repo", "user_id", "starred_at"]
    old = lookup(stars, latest.select("repo"), "repo", "left_semi").selectExpr(
        *diff_columns, "false AS is_new"
    )
    new = snapshots_for_runs(snapshots, latest).selectExpr(
        *diff_columns, "true AS is_new"
    )
    comparison = (
        old.unionByName(new)
        .filter("user_id IS NOT NULL")
        .groupBy("repo", "user_id")
        .agg(
            expr("bool_or(NOT is_new) AS in_old"),
            expr("bool_or(is_new) AS in_new"),
            expr("min(starred_at) FILTER (WHERE NOT is_new) AS old_starred_at"),
            expr("min(starred_at) FILTER (WHERE is_new) AS new_starred_at"),
        )
    )
    change_kind = """CASE
        WHEN NOT in_old THEN 'added'
        WHEN NOT in_new THEN 'removed'
        WHEN old_starred_at <> new_starred_at THEN 'restarred'
    END AS change_kind"""
    changes = comparison.selectExpr(
        "repo", "user_id", change_kind, "old_starred_at", "new_starred_at"
    )
    return changes.filter("change_kind IS NOT NULL")
