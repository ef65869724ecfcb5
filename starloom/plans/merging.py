"""Apply the change feed (CDC) to stored tables. Changes may arrive in batches, out of order and more than once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starloom.models.activity import activity_for_users, activity_per_user
from starloom.models.changes import (
    IS_VALID_CHANGE,
    as_star_rows,
    filter_starred_changes,
    filter_valid_changes,
)
from starloom.operators.joins import lookup
from starloom.operators.ordering import first_per_group
from starloom.session import run_concurrently
from starloom.sources.inputs import SCHEMAS, STAR_SCHEMA
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import TableSpec, Warehouse

USER_REPO_KEY = ("user_id", "repo")

MERGED_STARS = TableSpec("merged_stars", STAR_SCHEMA, key=USER_REPO_KEY)
LATEST_CHANGES = TableSpec(
    "deciding_changes", SCHEMAS["star_changes"], key=USER_REPO_KEY
)
INVALID_CHANGES = TableSpec(
    "quarantine_unusable_changes", SCHEMAS["star_changes"], key=("change_id",)
)
CANDIDATE_STARS = TableSpec(
    "offered_stars", SCHEMAS["star_changes"], key=("change_id",)
)
USER_ACTIVITY = TableSpec("user_activity", key=("user_id",))


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply the latest valid change per user and repo as an insert, update or delete, and return all stars.

    The latest change per key is persisted before the stars are written, so late-arriving changes cannot
    overwrite newer ones, and a merge interrupted between the two writes can be completed by rerunning it.
    """
    stars = warehouse.table(MERGED_STARS)
    latest_changes_table = warehouse.table(LATEST_CHANGES)

    candidates = filter_valid_changes(changes)
    if latest_changes_table.exists():
        existing_changes = lookup(
            latest_changes_table.read(),
            candidates.select(*USER_REPO_KEY).distinct(),
            USER_REPO_KEY,
            "left_semi",
        )
        candidates = candidates.unionByName(existing_changes)
    latest_changes = first_per_group(
        candidates, USER_REPO_KEY, [desc("changed_at"), desc("change_id")]
    )
    invalid_changes = changes.filter(f"NOT ({IS_VALID_CHANGE})").distinct()
    run_concurrently(
        warehouse.spark,
        {
            "decide": partial(latest_changes_table.upsert, latest_changes),
            "set aside": partial(
                warehouse.table(INVALID_CHANGES).upsert, invalid_changes
            ),
        },
    )

    changes_to_apply = latest_changes_table.last_written()
    stars.replace(
        changes_to_apply, as_star_rows(filter_starred_changes(changes_to_apply))
    )
    return stars.read()


def update_user_activity(
    warehouse: Warehouse, stars: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply the feed's new stars to the user activity table built from ``stars``; return the affected users' rows.

    A star is new if its user and repo pair is not in ``stars``. It may predate a stored star or have a new login,
    so affected users are recomputed from all their stars, including those added by earlier feeds. Other
    users' rows are not rewritten.
    """
    activity = warehouse.table(USER_ACTIVITY)
    candidates = warehouse.table(CANDIDATE_STARS)
    run_concurrently(
        warehouse.spark,
        {
            "start": partial(activity.start_with, lambda: activity_per_user(stars)),
            "record": partial(
                candidates.upsert, filter_starred_changes(changes).distinct()
            ),
        },
    )

    existing_keys = materialize(
        lookup(
            stars, candidates.read().select(*USER_REPO_KEY), USER_REPO_KEY, "left_semi"
        )
        .select(*USER_REPO_KEY)
        .distinct()
    )
    all_new_stars = lookup(candidates.read(), existing_keys, USER_REPO_KEY, "left_anti")
    batch_new_stars = lookup(
        candidates.last_written(), existing_keys, USER_REPO_KEY, "left_anti"
    )
    activity.upsert(
        activity_for_users(
            stars.unionByName(as_star_rows(all_new_stars)), users=batch_new_stars
        )
    )
    return activity.last_written()
