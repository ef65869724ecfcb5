"""DuckDB reference queries that compute exact results for the approximate jobs."""

from starloom.jobs.shared_sql import DATED_STARS, LINKS, build_activity_sql, days

EXACT_DISTINCT_USERS = f"""
SELECT repo, year(day)::INT AS star_year, count(*) AS stars, count(DISTINCT user_id) AS users
FROM {DATED_STARS} WHERE user_id IS NOT NULL GROUP BY CUBE (repo, star_year)
"""

EXACT_ROLLING_USERS = f"""
SELECT date_day, count(DISTINCT user_id) FILTER (date_day - day < 7) AS users_7d,
    count(DISTINCT user_id) FILTER (date_day - day < 30) AS users_30d, count(DISTINCT user_id) AS users_365d
FROM {days("DATE '2025-06-30'")} LEFT JOIN {DATED_STARS} ON day BETWEEN date_day - 364 AND date_day GROUP BY date_day
"""

SORTED_COHORT_GAPS = f"""
SELECT avg_days_between_stars AS gap_days FROM {build_activity_sql("raw_stars")}
WHERE repos_starred_count > 1 AND gap_days IS NOT NULL ORDER BY gap_days
"""

EXACT_SHARED_AUDIENCE = f"""
WITH largest AS (SELECT repo, list(user_id) AS users FROM {LINKS} GROUP BY repo ORDER BY count(*) DESC, repo LIMIT 50)
SELECT a.repo AS repo_a, b.repo AS repo_b, len(list_distinct(a.users || b.users)) AS either,
    len(a.users) + len(b.users) - either AS shared
FROM largest a JOIN largest b ON a.repo < b.repo
"""

LOOKALIKE_USERS = f"""
WITH eligible AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {LINKS} QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_repos,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM eligible a JOIN eligible b ON a.repo = b.repo AND a.user_id < b.user_id
GROUP BY user_a, user_b, a.size, b.size HAVING jaccard >= 0.6
"""
