"""DuckDB reference queries for the incremental jobs."""

from starloom.jobs.shared_sql import (
    LATEST_RUNS,
    REFRESHED_STARS,
    STAR_COLUMNS,
    VALID_CHANGES,
    build_activity_sql,
    build_daily_series_sql,
)

_NUMBERED_RUNS = """(
    SELECT run_id, repo, started_at, row_number() OVER (PARTITION BY repo ORDER BY started_at, run_id) AS listing
    FROM extract_runs WHERE run_state = 'success'
)"""

REFRESH_DIFFERENCES = f"""
WITH before AS (
    SELECT repo, user_id, min(starred_at) AS old_starred_at, true AS in_old
    FROM raw_stars SEMI JOIN {LATEST_RUNS} USING (repo) WHERE user_id IS NOT NULL GROUP BY repo, user_id
),
after AS (
    SELECT repo, user_id, min(starred_at) AS new_starred_at, true AS in_new
    FROM star_snapshots JOIN {LATEST_RUNS} USING (run_id, repo) WHERE user_id IS NOT NULL GROUP BY repo, user_id
)
SELECT repo, user_id,
    CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'restarred' END AS change_kind,
    old_starred_at, new_starred_at
FROM before FULL JOIN after USING (repo, user_id)
WHERE in_old IS NULL OR in_new IS NULL OR old_starred_at <> new_starred_at
"""

STAR_PERIODS = f"""
WITH runs AS {_NUMBERED_RUNS},
present AS (
    SELECT repo, user_id, 0 AS listing FROM raw_stars
    UNION SELECT repo, user_id, listing FROM star_snapshots JOIN runs USING (run_id, repo)
),
stretches AS (
    SELECT repo, user_id, min(listing) AS first_listing, max(listing) AS last_listing
    FROM (SELECT *, listing - row_number() OVER (PARTITION BY repo, user_id ORDER BY listing) AS stretch FROM present)
    WHERE user_id IS NOT NULL GROUP BY repo, user_id, stretch
)
SELECT s.repo, user_id, (row_number() OVER (PARTITION BY s.repo, user_id ORDER BY first_listing))::INT AS version,
    opening.started_at AS valid_from, closing.started_at AS valid_to
FROM stretches s
LEFT JOIN runs opening ON opening.repo = s.repo AND opening.listing = first_listing
LEFT JOIN runs closing ON closing.repo = s.repo AND closing.listing = last_listing + 1
"""

APPENDED_STARS = f"""
WITH offered AS (FROM star_snapshots JOIN {_NUMBERED_RUNS} USING (run_id, repo)),
newest AS (
    SELECT repo, 0 AS listing, max(starred_at) AS starred_at FROM raw_stars GROUP BY repo
    UNION ALL SELECT repo, listing, max(starred_at) FROM offered GROUP BY repo, listing
)
SELECT run_id, {STAR_COLUMNS} FROM offered o
WHERE starred_at IS NOT NULL
    AND NOT EXISTS (FROM newest n WHERE n.repo = o.repo AND n.listing < o.listing AND n.starred_at >= o.starred_at)
"""

SERIES_CHANGES = f"""
SELECT repo, starred_date,
    CASE WHEN o.day_name IS NULL THEN 'insert' WHEN n.day_name IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    n.stars_on_day, n.cumulative_stars
FROM {build_daily_series_sql("raw_stars", "DATE '2025-06-30'")} o
FULL JOIN {build_daily_series_sql(REFRESHED_STARS, "DATE '2025-07-04'")} n USING (repo, starred_date)
WHERE o.stars_on_day IS DISTINCT FROM n.stars_on_day OR o.cumulative_stars IS DISTINCT FROM n.cumulative_stars
"""

MERGED_STARS = f"""
WITH deciding AS (
    FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY user_id, repo ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT {STAR_COLUMNS} FROM raw_stars ANTI JOIN deciding USING (user_id, repo)
UNION ALL
SELECT user_login, user_id, repo, changed_at, avatar_url, html_url, received_at
FROM deciding WHERE change_type = 'starred'
"""

UPDATED_USER_ACTIVITY = f"""
WITH added AS (
    SELECT user_login, user_id, repo, changed_at AS starred_at
    FROM {VALID_CHANGES} ANTI JOIN raw_stars USING (user_id, repo) WHERE change_type = 'starred'
),
together AS (FROM added UNION ALL SELECT user_login, user_id, repo, starred_at FROM raw_stars)
SELECT * FROM {build_activity_sql("together")} WHERE user_id IN (SELECT user_id FROM added)
"""
