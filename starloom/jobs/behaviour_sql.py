"""DuckDB reference queries for the behaviour jobs."""

from starloom.jobs.shared_sql import DISTINCT_STARS, VALID_CHANGES, build_sessions_sql

TRANSITIONS = f"""
WITH steps AS (
    SELECT lag(repo) OVER in_order AS from_repo, repo AS to_repo,
        (epoch_us(starred_at) - lag(epoch_us(starred_at)) OVER in_order)::DOUBLE AS gap
    FROM {DISTINCT_STARS} WINDOW in_order AS (PARTITION BY user_id ORDER BY starred_at, repo)
)
SELECT from_repo, to_repo, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY from_repo) AS share,
    median(gap) / 86400e6 AS median_gap_days
FROM steps WHERE from_repo IS NOT NULL GROUP BY from_repo, to_repo
"""

AUDIENCE_ORIGINS = f"""
SELECT repo, count(*) AS users, count(*) FILTER (others = 0) AS exclusive_users,
    count(*) FILTER (others > 0 AND place = 1) AS gateway_users, count(*) FILTER (place > 1) AS arriving_users,
    sum(others) / count(*) AS mean_other_repos
FROM (
    SELECT repo, count(*) OVER (PARTITION BY user_id) - 1 AS others,
        row_number() OVER (PARTITION BY user_id ORDER BY starred_at, repo) AS place
    FROM {DISTINCT_STARS}
)
GROUP BY repo
"""

MONTHLY_RETENTION = f"""
WITH months AS (
    SELECT user_id, date_trunc('month', starred_at AT TIME ZONE 'UTC')::DATE AS month FROM {DISTINCT_STARS}
),
cohorts AS (
    SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_users
    FROM months GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM months JOIN cohorts USING (user_id) GROUP BY cohort_month, months_since, cohort_users
"""

MULTI_REPO_SESSIONS = f"""
SELECT user_id, min(starred_at) AS session_start, max(starred_at) AS session_end, count(*) AS stars,
    list(repo ORDER BY starred_at, repo) AS repos
FROM {build_sessions_sql(DISTINCT_STARS, "starred_at")} GROUP BY user_id, session HAVING stars > 1
"""

SURVIVAL_CURVE = f"""
WITH spells AS (
    SELECT change_type, lead(change_type) OVER in_order AS next_type,
        coalesce(lead(epoch_us(changed_at)) OVER in_order, max(epoch_us(changed_at)) OVER ())
            - epoch_us(changed_at) AS micros
    FROM {VALID_CHANGES} WINDOW in_order AS (PARTITION BY user_id, repo ORDER BY changed_at, change_id)
),
ages AS (
    SELECT (micros // 86400000000)::INT AS age_days, (sum(count(*)) OVER (ORDER BY age_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (next_type = 'unstarred') AS removed
    FROM spells WHERE change_type = 'starred' GROUP BY age_days
)
SELECT *, product(1 - removed / at_risk) OVER (ORDER BY age_days) AS survival FROM ages
"""

LOCKSTEP_PAIRS = f"""
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS repos,
    min(least(a.starred_at, b.starred_at)) AS first_at, max(greatest(a.starred_at, b.starred_at)) AS last_at
FROM {DISTINCT_STARS} a JOIN {DISTINCT_STARS} b ON a.repo = b.repo AND a.user_id < b.user_id
WHERE abs(epoch_us(a.starred_at) - epoch_us(b.starred_at)) <= 300000000 GROUP BY ALL HAVING repos >= 3
"""

LOCKSTEP_RINGS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({LOCKSTEP_PAIRS}),
joins AS (SELECT user_a AS user_id, user_b AS other FROM pairs UNION ALL SELECT user_b, user_a FROM pairs),
reached AS (
    SELECT user_id, user_id AS origin FROM joins
    UNION SELECT other, origin FROM reached JOIN joins USING (user_id)
)
SELECT user_id, min(origin) AS ring_id, count(*) AS ring_size FROM reached GROUP BY user_id
"""

RING_TARGETS = f"""
SELECT ring_id, ring_size, repo, count(*) AS ring_stars, min(starred_at) AS first_at, max(starred_at) AS last_at,
    count(*) / stars AS share_of_repo
FROM (SELECT *, count(*) OVER (PARTITION BY repo) AS stars FROM {DISTINCT_STARS})
JOIN ({LOCKSTEP_RINGS}) USING (user_id)
GROUP BY ring_id, ring_size, repo, stars HAVING ring_stars > ring_size / 2
"""

GROWTH_ACCOUNTING = f"""
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', starred_at AT TIME ZONE 'UTC')::DATE AS date_month
    FROM {DISTINCT_STARS}
),
this_month AS (SELECT *, date_month = min(date_month) OVER (PARTITION BY user_id) AS is_new FROM active),
last_month AS (SELECT user_id, last_day(date_month) + 1 AS date_month, true AS was_active FROM active)
SELECT date_month, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
    count(is_new) FILTER (was_active) AS retained_users,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_users,
    count(*) FILTER (is_new IS NULL) AS lapsed_users
FROM this_month FULL JOIN last_month USING (user_id, date_month)
WHERE date_month <= DATE '2025-06-30' GROUP BY date_month
"""
