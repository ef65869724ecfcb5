"""DuckDB SQL queries for the final output of each streaming job after all input is processed."""

from starloom.jobs.ingestion_sql import DECODED_ITEMS
from starloom.jobs.shared_sql import (
    LINKS,
    STAR_COLUMNS,
    VALID_CHANGES,
    build_sessions_sql,
)

_STAR_EVENTS = f"(FROM {VALID_CHANGES} WHERE change_type = 'starred')"
_DELAY_MICROS = "epoch_us(received_at) - epoch_us(changed_at)"

STREAMED_STARS = f"SELECT response_id, item_position, {STAR_COLUMNS} FROM {DECODED_ITEMS} WHERE user_id IS NOT NULL"

DAILY_STAR_COUNTS = f"""
SELECT repo, (changed_at AT TIME ZONE 'UTC')::DATE AS change_date, count(*) FILTER (change_type = 'starred') AS gained,
    count(*) FILTER (change_type = 'unstarred') AS lost, gained - lost AS net
FROM (SELECT DISTINCT * FROM star_changes)
WHERE change_type IN ('starred', 'unstarred') AND {_DELAY_MICROS} <= 86400000000 GROUP BY repo, change_date
"""

LIVE_REPO_TOTALS = f"""
WITH latest AS (
    SELECT user_id, repo, change_type FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY user_id, repo ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT repo, count(at_start) AS starting_users,
    count(*) FILTER (at_start IS NULL AND change_type = 'starred') AS gained,
    count(*) FILTER (at_start AND change_type = 'unstarred') AS lost, starting_users + gained - lost AS current_users
FROM (SELECT *, true AS at_start FROM {LINKS}) FULL JOIN latest USING (user_id, repo) GROUP BY repo
"""

STAR_BURSTS = f"""
SELECT repo, to_timestamp(quarter * 900) AS window_start, to_timestamp(quarter * 900 + 3600) AS window_end,
    count(DISTINCT user_id) AS users
FROM (SELECT *, epoch_us(changed_at) // 900000000 - unnest([0, 1, 2, 3]) AS quarter FROM {_STAR_EVENTS})
GROUP BY repo, quarter HAVING users >= 5
"""

LIVE_USER_ACTIVITY = """
SELECT user_id, first(user_login ORDER BY extracted_at DESC, user_login) FILTER (user_login IS NOT NULL) AS user_login,
    count(DISTINCT repo) AS repos_starred_count,
    min(starred_at) AS first_starred_at, max(starred_at) AS last_starred_at,
    sum(gap)::DOUBLE / count(gap) / 86400e6 AS avg_days_between_stars
FROM (
    SELECT *, epoch_us(starred_at) - lag(epoch_us(starred_at)) OVER (PARTITION BY user_id ORDER BY starred_at) AS gap
    FROM raw_stars WHERE user_id IS NOT NULL
)
GROUP BY user_id
"""

LIVE_BINGES = f"""
SELECT user_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS stars,
    count(DISTINCT repo) AS repos
FROM {build_sessions_sql(_STAR_EVENTS, "changed_at")} GROUP BY user_id, session HAVING repos > 1
"""

QUICK_UNSTARS = f"""
SELECT s.change_id AS star_change_id, u.change_id AS unstar_change_id, user_id, repo, s.changed_at AS starred_at,
    u.changed_at AS unstarred_at, (epoch_us(u.changed_at) - epoch_us(s.changed_at)) / 1e6 AS held_seconds
FROM {_STAR_EVENTS} s JOIN {VALID_CHANGES} u USING (user_id, repo)
WHERE u.change_type = 'unstarred' AND held_seconds BETWEEN 0 AND 86400
"""

FEED_CHECK_REPORT = f"""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date, sum(copies)::BIGINT AS deliveries, count(*) AS changes,
    count(*) FILTER (copies > 1) AS repeated_ids, count(*) - count(user_login) AS null_logins,
    count(*) - count(user_id) AS null_user_ids, count(*) - count(changed_at) AS null_times,
    count(*) FILTER (change_type NOT IN ('starred', 'unstarred')) AS unknown_types,
    count(*) FILTER ({_DELAY_MICROS} > 86400000000) AS late_changes
FROM (SELECT *, count(*) AS copies FROM star_changes GROUP BY ALL) GROUP BY received_date
"""
