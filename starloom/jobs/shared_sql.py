"""Shared SQL fragments for the ``*_sql`` modules, which define each job's expected output in DuckDB SQL.

These reference queries favour readability over performance. They document the jobs, and the tests compare each
job's output with its query. Input tables must be registered as views of the same name.
"""

STAR_COLUMNS = (
    "user_login, user_id, repo, starred_at, avatar_url, html_url, extracted_at"
)

DATED_STARS = "(SELECT *, (starred_at AT TIME ZONE 'UTC')::DATE AS day FROM raw_stars WHERE starred_at IS NOT NULL)"

DAILY_COUNTS = f"(SELECT repo, day, count(*) AS stars FROM {DATED_STARS} GROUP BY ALL)"

LINKS = "(SELECT DISTINCT user_id, repo FROM raw_stars WHERE user_id IS NOT NULL)"

DISTINCT_STARS = """(
    SELECT user_id, repo, min(starred_at) AS starred_at FROM raw_stars
    WHERE user_id IS NOT NULL AND starred_at IS NOT NULL GROUP BY ALL
)"""

VALID_CHANGES = """(
    SELECT DISTINCT * FROM star_changes
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('starred', 'unstarred')
)"""

LATEST_RUNS = """(
    SELECT run_id, repo FROM extract_runs WHERE run_state = 'success'
    QUALIFY row_number() OVER (PARTITION BY repo ORDER BY started_at DESC, run_id DESC) = 1
)"""

REFRESHED_STARS = f"""(
    SELECT {STAR_COLUMNS} FROM raw_stars WHERE repo NOT IN (SELECT repo FROM {LATEST_RUNS})
    UNION ALL
    SELECT {STAR_COLUMNS} FROM star_snapshots JOIN {LATEST_RUNS} USING (run_id, repo)
)"""


def days(end_date: str) -> str:
    """Build SQL for a date spine with one ``date_day`` per day from 2013-01-01 through ``end_date``."""
    return f"(SELECT unnest(generate_series(DATE '2013-01-01', {end_date}, INTERVAL 1 DAY))::DATE AS date_day)"


def build_daily_series_sql(stars: str, end_date: str) -> str:
    """Build SQL for each repo's gap-filled daily and cumulative counts from the ``stars`` relation."""
    return f"""(
    WITH daily AS (
        SELECT repo, (starred_at AT TIME ZONE 'UTC')::DATE AS date_day, count(*) AS stars FROM {stars} GROUP BY ALL
    )
    SELECT repo, date_day AS starred_date, dayname(date_day) AS day_name,
        dayofweek(date_day) IN (0, 6) AS is_weekend, dayofweek(date_day) NOT IN (0, 6) AS is_weekday,
        coalesce(stars, 0) AS stars_on_day,
        (sum(coalesce(stars, 0)) OVER (PARTITION BY repo ORDER BY date_day))::BIGINT AS cumulative_stars
    FROM (SELECT repo, min(date_day) AS first_day FROM daily GROUP BY repo)
    JOIN {days(end_date)} ON date_day >= first_day
    LEFT JOIN daily USING (repo, date_day)
)"""


def build_overlap_sql(stars: str) -> str:
    """Build SQL that counts users by their number of distinct repos in the ``stars`` relation."""
    return f"""(
    SELECT repos_starred_count, count(*) AS user_count
    FROM (SELECT count(DISTINCT repo) AS repos_starred_count FROM {stars} GROUP BY user_id) GROUP BY ALL
)"""


def build_activity_sql(stars: str) -> str:
    """Build SQL that aggregates user activity from the ``stars`` relation."""
    return f"""(
    SELECT user_login, user_id, count(DISTINCT repo) AS repos_starred_count,
        array_to_string(list_sort(list(DISTINCT repo)), ', ') AS repos_starred,
        min(starred_at) AS first_starred_at, max(starred_at) AS last_starred_at,
        sum(gap)::DOUBLE / count(gap) / 86400e6 AS avg_days_between_stars
    FROM (
        SELECT *, epoch_us(starred_at) - lag(epoch_us(starred_at)) OVER (
            PARTITION BY user_id ORDER BY starred_at NULLS LAST, repo, user_login NULLS LAST
        ) AS gap
        FROM {stars}
    )
    GROUP BY user_login, user_id
)"""


def build_sessions_sql(events: str, time_col: str) -> str:
    """Build SQL that sessionizes events per user, incrementing ``session`` after each gap of more than 24 hours."""
    return f"""(
    SELECT *, count(*) FILTER (pause > 86400e6) OVER (PARTITION BY user_id ORDER BY {time_col}) AS session
    FROM (
        SELECT *, epoch_us({time_col}) - lag(epoch_us({time_col})) OVER (PARTITION BY user_id ORDER BY {time_col}) AS pause
        FROM {events}
    )
)"""
