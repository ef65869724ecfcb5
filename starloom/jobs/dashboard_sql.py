"""DuckDB reference queries for the dashboard jobs."""

from starloom.jobs.shared_sql import build_activity_sql

_ACTIVITY = build_activity_sql("raw_stars")
_SERVING_ORDER = "repos_starred_count DESC, first_starred_at NULLS LAST, user_id NULLS LAST, user_login NULLS LAST"
_ROUNDED_GAP = "round_even(avg_days_between_stars * 10, 0) / 10"

_LOGIN_CARDS = f"""(
    SELECT user_login, user_id, repos_starred_count,
        (first_starred_at AT TIME ZONE 'UTC')::DATE AS first_star_date, avg_days_between_stars
    FROM {_ACTIVITY} WHERE user_login IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_login ORDER BY {_SERVING_ORDER}) = 1 AND repos_starred_count > 1
)"""

HEADLINE_METRICS = f"""
SELECT *,
    coalesce(strftime(last_updated AT TIME ZONE 'America/New_York', '%B %d, %Y %H:%M ET'), 'unknown') AS updated_label,
    format('{{:,}}', total_users) AS users_label,
    round_even(median_gap_days, 0)::BIGINT::VARCHAR AS median_label
FROM (
    SELECT (SELECT max(extracted_at) FROM raw_stars) AS last_updated,
        count(*) AS total_users,
        count(*) FILTER (repos_starred_count > 1) AS multi_repo_users,
        count(*) FILTER (repos_starred_count = 5) AS five_repo_users,
        median(avg_days_between_stars) FILTER (repos_starred_count > 1) AS median_gap_days,
        count(*) FILTER (repos_starred_count > 1 AND avg_days_between_stars <= 1) AS binge_users
    FROM {_ACTIVITY}
)
"""

GAP_HISTOGRAM = f"""
SELECT floor(round(avg_days_between_stars * 86400e6) * 60 / (730 * 86400e6))::INT AS bin,
    bin * 730 / 60 AS bin_start, (bin + 1) * 730 / 60 AS bin_end, count(*) AS user_count
FROM {_ACTIVITY} WHERE repos_starred_count > 1 AND avg_days_between_stars < 730 GROUP BY bin
"""

LEADERBOARD = f"""
SELECT (row_number() OVER (ORDER BY {_SERVING_ORDER}))::INT AS position,
    user_login, repos_starred_count, repos_starred,
    (first_starred_at AT TIME ZONE 'UTC')::DATE AS first_starred_at,
    (last_starred_at AT TIME ZONE 'UTC')::DATE AS last_starred_at,
    {_ROUNDED_GAP} AS avg_days_between_stars
FROM {_ACTIVITY} WHERE repos_starred_count > 1 QUALIFY position <= 50
"""

LOGIN_CHOICES = f"""
SELECT row_number() OVER (ORDER BY user_login NULLS LAST) AS position, user_login
FROM {_ACTIVITY} WHERE repos_starred_count > 1
"""

DEFAULT_DRILLDOWN = f"""
SELECT row_number() OVER (ORDER BY starred_at NULLS LAST, repo) AS position,
    user_login, repo, starred_at, repos_starred_count, first_star_date,
    if(avg_days_between_stars <> 0, printf('%.1f', {_ROUNDED_GAP}), 'N/A') AS gap_label
FROM raw_stars JOIN (FROM {_LOGIN_CARDS} ORDER BY user_login LIMIT 1) USING (user_login)
"""

ALL_DRILLDOWNS = f"""
SELECT * FROM {_LOGIN_CARDS} JOIN (
    SELECT user_login,
        list(repo ORDER BY starred_at NULLS LAST, repo) AS timeline_repos,
        list(starred_at ORDER BY starred_at NULLS LAST, repo) AS timeline_times
    FROM raw_stars GROUP BY user_login
) USING (user_login)
"""
