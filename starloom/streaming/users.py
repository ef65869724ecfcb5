"""Streaming per-user metrics: activity summaries, binge sessions and quick unstars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, try_divide

from starloom.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    elapsed_micros,
    time_slot,
)
from starloom.models.changes import filter_starred_changes, filter_valid_changes
from starloom.operators.joins import lookup
from starloom.operators.sequences import sessionize
from starloom.sources.scratch import materialize_with_metrics, materialized, release
from starloom.sources.warehouse import TableSpec
from starloom.streaming.runner import Streams

LIVE_USER_ACTIVITY = TableSpec(
    "live_user_activity",
    "user_id bigint, user_login string, repos_starred_count bigint, first_starred_at timestamp, "
    "last_starred_at timestamp, avg_days_between_stars double",
    key=("user_id",),
)
GIVEN_STARS = TableSpec(
    "given_stars", "user_id bigint, repo string, changed_at timestamp, slot bigint"
)
LIVE_BINGES = TableSpec(
    "live_binges",
    "user_id bigint, session_start timestamp, session_end timestamp, stars bigint, repos bigint",
    key=("user_id", "session_start"),
)
QUICK_UNSTARS = TableSpec(
    "quick_unstars",
    "star_change_id bigint, unstar_change_id bigint, user_id bigint, repo string, starred_at timestamp, "
    "unstarred_at timestamp, held_seconds double",
)


def summarize_users(runner: Streams, stars_df: DataFrame) -> None:
    """Maintain one activity row per user id, using the most recently extracted login.

    The aggregation state per user has a fixed size: repos are deduplicated before counting, and the mean gap between
    consecutive stars is derived from the min, max and count of the timestamps, regardless of arrival order.
    """
    valid_stars_df = stars_df.filter("user_id IS NOT NULL")
    distinct_pairs_df = valid_stars_df.select("user_id", "repo").dropDuplicates()
    latest_login_expr = "min(struct(-unix_micros(extracted_at), user_login)) FILTER (WHERE user_login IS NOT NULL)"
    summaries_df = (
        valid_stars_df.select("user_id", "user_login", "starred_at", "extracted_at")
        .unionByName(distinct_pairs_df, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            expr(f"({latest_login_expr}).user_login AS user_login"),
            expr("count(repo) AS repos_starred_count"),
            expr("min(starred_at) AS first_starred_at"),
            expr("max(starred_at) AS last_starred_at"),
            expr("count(starred_at) - 1 AS gaps"),
        )
    )
    mean_gap_days = (
        try_divide(elapsed_micros("first_starred_at", "last_starred_at"), "gaps")
        / MICROS_PER_DAY
    )
    runner.upsert_into(
        LIVE_USER_ACTIVITY,
        summaries_df.withColumn("avg_days_between_stars", mean_gap_days).drop("gaps"),
    )


def detect_binges(
    runner: Streams, changes_df: DataFrame, gap_seconds: int = SECONDS_PER_DAY
) -> None:
    """Maintain the sessions in which a user starred at least two repos, including open sessions.

    Spark's session windows can't retract a row, but a late event may merge two sessions that are already
    stored. Each batch therefore recomputes its affected sessions from a star event log, and replaces
    every stored session that starts at one of their events.
    """
    star_log = runner.warehouse.table(GIVEN_STARS)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        star_log.append(
            batch_df.repartitionByRange("slot", "user_id").sortWithinPartitions("slot"),
            tag,
        )
        session_stars_df = _get_affected_session_stars(
            star_log.read(), batch_df, gap_seconds
        )
        sessions_df = session_stars_df.groupBy("user_id", "session_start").agg(
            expr("max(changed_at) AS session_end"),
            expr("count(*) AS stars"),
            expr("count(DISTINCT repo) AS repos"),
        )
        replaced_keys_df = session_stars_df.selectExpr(
            "user_id", "changed_at AS session_start"
        ).distinct()
        runner.warehouse.table(LIVE_BINGES).replace(
            replaced_keys_df, sessions_df.filter("repos > 1")
        )
        release(session_stars_df)

    stars_df = (
        filter_starred_changes(changes_df)
        .select("change_id", "user_id", "repo", "changed_at")
        .dropDuplicates(["change_id"])
    )
    stars_with_slot_df = stars_df.drop("change_id").withColumn(
        "slot", time_slot("changed_at", gap_seconds)
    )
    runner.for_each_batch(LIVE_BINGES.name, stars_with_slot_df, write_batch)


def _get_affected_session_stars(
    star_log_df: DataFrame, batch_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Materialize and return the logged stars, with ``session_start``, of sessions containing a star from the batch.

    Reads only the time slots near the batch, widening the range while an affected session reaches its boundary.
    """
    # Safe to collect to the driver: the number of slots is bounded by the date range divided by the session gap.
    slots_to_expand, scan_slots, radius = (
        {row.slot for row in batch_df.select("slot").distinct().collect()},
        set(),
        2,
    )
    users_df = batch_df.select("user_id").distinct()
    while True:
        scan_slots |= {
            slot + offset
            for slot in slots_to_expand
            for offset in range(-radius, radius + 1)
        }
        candidates_df = lookup(
            star_log_df.filter(col("slot").isin(scan_slots)),
            users_df,
            "user_id",
            "left_semi",
        )
        with materialized(
            sessionize(
                candidates_df, "user_id", "changed_at", gap_seconds, min_events=2
            )
        ) as sessionized_df:
            affected_keys_df = lookup(
                sessionized_df, batch_df, ["user_id", "changed_at"], "left_semi"
            ).select(*LIVE_BINGES.key)
            session_stars_df, metrics = materialize_with_metrics(
                lookup(
                    sessionized_df,
                    affected_keys_df.distinct(),
                    LIVE_BINGES.key,
                    "left_semi",
                ),
                slots=collect_set("slot"),
            )
        slots_to_expand = {
            slot for slot in metrics["slots"] if not {slot - 1, slot + 1} <= scan_slots
        }
        if not slots_to_expand:
            return session_stars_df
        release(session_stars_df)
        radius *= 2


def match_quick_unstars(
    runner: Streams, changes_df: DataFrame, within_seconds: int = SECONDS_PER_DAY
) -> None:
    """Append each pair of a star and an unstar up to ``within_seconds`` after it, regardless of arrival order.

    The time slot is part of the join key, which limits fan-out for a user who toggles the same star for years.
    """

    def build_join_side(
        change_type: str, id_column: str, time_column: str
    ) -> DataFrame:
        events_df = filter_valid_changes(changes_df).filter(
            col("change_type") == change_type
        )
        renamed_df = events_df.selectExpr(
            f"change_id AS {id_column}",
            "user_id",
            "repo",
            f"changed_at AS {time_column}",
        )
        return renamed_df.dropDuplicates([id_column]).withColumn(
            "slot", time_slot(time_column, within_seconds)
        )

    stars_df = build_join_side("starred", "star_change_id", "starred_at")
    unstars_df = build_join_side("unstarred", "unstar_change_id", "unstarred_at")
    exploded_unstars_df = unstars_df.withColumn(
        "slot", expr("explode(array(slot - 1, slot))")
    )
    matches_df = (
        stars_df.join(exploded_unstars_df, ["user_id", "repo", "slot"])
        .select(
            "star_change_id",
            "unstar_change_id",
            "user_id",
            "repo",
            "starred_at",
            "unstarred_at",
        )
        .withColumn(
            "held_seconds",
            elapsed_micros("starred_at", "unstarred_at") / MICROS_PER_SECOND,
        )
        .filter(f"held_seconds BETWEEN 0 AND {within_seconds}")
    )
    runner.for_each_batch(
        QUICK_UNSTARS.name, matches_df, runner.warehouse.table(QUICK_UNSTARS).append
    )
