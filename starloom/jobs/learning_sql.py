"""DuckDB reference queries for the machine learning jobs, covering observed values but not predictions."""

from starloom.jobs.shared_sql import DATED_STARS, DISTINCT_STARS

ACTUAL_MONTHLY_STARS = f"""
SELECT repo, date_month, count(*) FILTER (day BETWEEN date_month AND last_day(date_month)) AS actual_stars
FROM (SELECT *, unnest([DATE '2025-04-01', DATE '2025-05-01', DATE '2025-06-01']) AS date_month FROM {DATED_STARS})
GROUP BY repo, date_month HAVING min(day) < DATE '2025-04-01'
"""

RETURNED_USERS = f"""
SELECT user_id, count(*) FILTER (day < DATE '2024-07-01') AS past_repos,
    bool_or(day BETWEEN DATE '2024-07-01' AND DATE '2025-06-30') AS returned
FROM (SELECT user_id, (starred_at AT TIME ZONE 'UTC')::DATE AS day FROM {DISTINCT_STARS})
GROUP BY user_id HAVING past_repos > 0
"""

SEGMENT_FEATURES = f"""
SELECT user_id, count(*) AS repos, (max(micros) - min(micros)) / 86400e6 AS span_days,
    (max(max(micros)) OVER () - max(micros)) / 86400e6 AS idle_days
FROM (SELECT user_id, epoch_us(starred_at) AS micros FROM {DISTINCT_STARS}) GROUP BY user_id
"""

LABEL_SPLITS = """
SELECT DISTINCT user_id, is_automated,
    if(is_automated IS NULL, 'none', if(user_id % 5 = 0, 'test', 'train')) AS label_use
FROM raw_stars LEFT JOIN account_labels USING (user_id) WHERE user_id IS NOT NULL
"""
