"""Streaming per-repo metrics from the change feed: daily counts, audience sizes and bursts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, window, zeroifnull

from starloom.functions.dates import utc_day
from starloom.models.changes import (
    IS_KNOWN_TYPE,
    IS_LATE,
    filter_starred_changes,
    filter_valid_changes,
)
from starloom.models.stars import distinct_user_repo_pairs
from starloom.operators.joins import filter_by_keys
from starloom.sources.inputs import SCHEMAS
from starloom.sources.warehouse import TableSpec
from starloom.streaming.runner import Streams

DAILY_STAR_COUNTS = TableSpec(
    "daily_star_counts",
    "repo string, change_date date, gained bigint, lost bigint, net bigint",
    key=("repo", "change_date"),
)
UNCOUNTED_CHANGES = TableSpec(
    "uncounted_changes", f"{SCHEMAS['star_changes']}, reason string", key=("change_id",)
)
STARTING_PAIRS = TableSpec("live_starting_pairs", "user_id bigint, repo string")
PAIR_STATES = TableSpec(
    "live_pair_verdicts",
    "user_id bigint, repo string, present boolean, first_touch bigint, last_touch bigint",
)
LIVE_REPO_TOTALS = TableSpec(
    "live_repo_totals",
    "repo string, starting_users bigint, gained bigint, lost bigint, current_users bigint",
    key=("repo",),
)
STAR_BURSTS = TableSpec(
    "star_bursts",
    "repo string, window_start timestamp, window_end timestamp, users bigint",
    key=("repo", "window_start"),
)


def count_daily_changes(runner: Streams, changes_df: DataFrame) -> None:
    """Count stars gained and lost per repo and UTC day. Quarantine late, null-timestamp and unknown-type events."""
    on_time_df = changes_df.filter(f"{IS_KNOWN_TYPE} AND NOT ({IS_LATE})").select(
        "change_id",
        "repo",
        utc_day("changed_at").alias("change_date"),
        expr("change_type = 'starred' AS gains"),
    )
    counts_df = (
        on_time_df.dropDuplicates(["change_id"])
        .groupBy("repo", "change_date")
        .agg(expr("count_if(gains) AS gained"), expr("count_if(NOT gains) AS lost"))
    )
    runner.upsert_into(
        DAILY_STAR_COUNTS, counts_df.selectExpr("*", "gained - lost AS net")
    )

    reason_expr = f"""CASE
        WHEN changed_at IS NULL THEN 'untimed'
        WHEN {IS_LATE} THEN 'late'
        WHEN NOT {IS_KNOWN_TYPE} THEN 'unknown_type'
    END"""
    rejected_df = changes_df.withColumn("reason", expr(reason_expr)).filter(
        "reason IS NOT NULL"
    )
    quarantine_table = runner.warehouse.table(UNCOUNTED_CHANGES)
    runner.for_each_batch(
        UNCOUNTED_CHANGES.name,
        rejected_df,
        lambda batch_df, _: quarantine_table.upsert(batch_df.distinct()),
    )


def track_audiences(
    runner: Streams, baseline_stars_df: DataFrame, changes_df: DataFrame
) -> None:
    """Maintain each repo's audience size from ``baseline_stars_df`` and the latest change per user-repo pair.

    Baseline pairs are persisted on the first run, so later loads don't change the baseline of a resumed
    stream, and they seed the streaming state once. Each batch then applies only its own deltas to the totals. For a
    pair already seen in the feed, the previous state is read only from the files that may contain it.
    """
    pair_keys = ["user_id", "repo"]
    baseline_table = runner.warehouse.table(STARTING_PAIRS).start_with(
        lambda: distinct_user_repo_pairs(baseline_stars_df)
    )
    baseline_counts_df = baseline_table.read().selectExpr(
        "repo", "1 AS starting_users", "0 AS gained", "0 AS lost"
    )
    totals_table = runner.warehouse.table(LIVE_REPO_TOTALS).start_with(
        lambda: _audience_totals(baseline_counts_df)
    )
    state_table = runner.warehouse.table(PAIR_STATES)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        seen_pairs_df = batch_df.filter("first_touch < last_touch")
        previous_states_df = (
            filter_by_keys(state_table.read(), seen_pairs_df, "first_touch")
            .join(seen_pairs_df, pair_keys, "left_semi")
            .groupBy(pair_keys)
            .agg(max_by("present", "last_touch").alias("was_present"))
        )
        deltas_df = (
            batch_df.join(previous_states_df, pair_keys, "left")
            .withColumn(
                "step", expr("int(present) - int(coalesce(was_present, at_start))")
            )
            .selectExpr(
                "repo",
                "IF(at_start, 0, step) AS gained",
                "IF(at_start, -step, 0) AS lost",
            )
        )
        previous_totals_df = filter_by_keys(totals_table.read(), batch_df, "repo")
        # Write the totals first: a replayed batch that hasn't committed them still needs the previous pair states.
        totals_table.upsert(
            _audience_totals(
                previous_totals_df.unionByName(deltas_df, allowMissingColumns=True)
            ),
            tag,
        )
        state_table.append(
            batch_df.drop("at_start").sortWithinPartitions("first_touch"), tag
        )

    batch_time_expr = "unix_micros(current_timestamp()) AS touch"
    events_df = filter_valid_changes(changes_df).selectExpr(
        *pair_keys, "changed_at", "change_id", "change_type", batch_time_expr
    )
    latest_change_expr = (
        "max(struct(changed_at, change_id, change_type = 'starred' AS present))"
    )
    pair_states_df = (
        events_df.unionByName(baseline_table.stream(), allowMissingColumns=True)
        .groupBy(pair_keys)
        .agg(
            expr(f"{latest_change_expr}.present AS present"),
            expr("bool_or(touch IS NULL) AS at_start"),
            expr("min(touch) AS first_touch"),
            expr("max(touch) AS last_touch"),
        )
    )
    runner.for_each_batch(
        LIVE_REPO_TOTALS.name,
        pair_states_df.filter("present IS NOT NULL"),
        write_batch,
        "update",
    )


def alert_on_bursts(
    runner: Streams,
    changes_df: DataFrame,
    min_users: int = 5,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> None:
    """Upsert one alert per repo and sliding window in which at least ``min_users`` distinct users starred it."""
    windowed_stars_df = (
        filter_starred_changes(changes_df)
        .select(
            "repo", "user_id", window("changed_at", window_duration, slide_duration)
        )
        .selectExpr(
            "repo",
            "user_id",
            "window.start AS window_start",
            "window.end AS window_end",
        )
    )
    counts_df = (
        windowed_stars_df.dropDuplicates(["repo", "user_id", "window_start"])
        .groupBy("repo", "window_start", "window_end")
        .agg(count("*").alias("users"))
    )
    runner.upsert_into(STAR_BURSTS, counts_df.filter(f"users >= {min_users}"))


def _audience_totals(partial_counts_df: DataFrame) -> DataFrame:
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("starting_users", "gained", "lost")
    )
    return (
        partial_counts_df.groupBy("repo")
        .agg(*sum_exprs)
        .withColumn("current_users", expr("starting_users + gained - lost"))
    )
