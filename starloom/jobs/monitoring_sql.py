"""DuckDB reference queries for the monitoring jobs."""

from starloom.jobs.ingestion_sql import EXPECTED_PAGES, LANDED_ITEMS
from starloom.jobs.shared_sql import LATEST_RUNS, LINKS, VALID_CHANGES

PAGE_COVERAGE = f"""
WITH landed AS (SELECT DISTINCT repo, page, true AS is_landed FROM api_responses WHERE status = 200),
announced AS (
    SELECT repo, {EXPECTED_PAGES} AS announced_pages
    FROM tracked_repos LEFT JOIN (FROM api_responses WHERE status = 200 AND page = 1) USING (repo)
    QUALIFY row_number() OVER (PARTITION BY repo ORDER BY fetched_at DESC, response_id DESC) = 1
),
due AS (SELECT repo, unnest(generate_series(1, least(announced_pages, 400))) AS page, true AS is_due FROM announced)
SELECT repo, announced_pages, announced_pages > 400 AS capped,
    count(*) FILTER (is_due AND is_landed) AS landed_pages,
    (min(page) FILTER (is_landed IS NULL))::INT AS first_missing_page,
    count(is_landed) FILTER (is_due IS NULL) AS extra_pages
FROM announced LEFT JOIN (FROM due FULL JOIN landed USING (repo, page)) USING (repo) GROUP BY repo, announced_pages
"""

BUDGET_USAGE = """
SELECT token_name, to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start, count(*) AS requests,
    count(*) FILTER (status IN (403, 429)) AS refusals,
    count(*) FILTER (status NOT IN (200, 403, 422, 429)) AS errors,
    count(DISTINCT repo) AS repos, count(*) / 5000 AS budget_share
FROM (SELECT DISTINCT * FROM api_responses) LEFT JOIN tracked_repos USING (repo) GROUP BY token_name, hour_start
"""

FRESHNESS = """
SELECT repo, row_count, last_extracted_at,
    (max(epoch_us(last_extracted_at)) OVER () - epoch_us(last_extracted_at)) / 3600e6 AS hours_behind,
    CASE
        WHEN raw_table IS NULL THEN 'untracked'
        WHEN row_count = 0 THEN 'empty'
        WHEN hours_behind > 24 THEN 'stale'
        ELSE 'fresh'
    END AS freshness
FROM (
    SELECT repo, raw_table, count(extracted_at) AS row_count, max(extracted_at) AS last_extracted_at
    FROM tracked_repos FULL JOIN raw_stars USING (repo) GROUP BY ALL
)
"""

TOTAL_BREAKDOWN = """
SELECT repo, count(*) AS total_stars,
    count(*) FILTER (day BETWEEN DATE '2013-01-01' AND DATE '2025-06-30') AS in_series,
    count(*) FILTER (day < DATE '2013-01-01') AS before_calendar,
    count(*) FILTER (day > DATE '2025-06-30') AS after_calendar,
    count(*) - count(day) AS untimed,
    count(DISTINCT user_id) AS distinct_users,
    count(user_id) - count(DISTINCT user_id) AS repeat_rows,
    count(*) - count(user_id) AS anonymous_rows
FROM (SELECT *, (starred_at AT TIME ZONE 'UTC')::DATE AS day FROM raw_stars) GROUP BY repo
"""

REFRESH_BUDGET = """
SELECT token_name, count(*) AS repos, count(*) FILTER (stars > 39900) AS repos_at_cap,
    sum(least(greatest((stars + 99) // 100, 1), 400))::BIGINT AS requests, requests / 5000 AS budget_hours
FROM (
    SELECT repo, token_name, count(extracted_at) AS stars
    FROM tracked_repos LEFT JOIN raw_stars USING (repo) GROUP BY ALL
)
GROUP BY token_name
"""

FIELD_PROFILE = f"""
WITH objects AS (
    SELECT fetched_at, unnest(['', 'user.']) AS prefix, unnest([item, item -> '$.user']) AS object FROM {LANDED_ITEMS}
),
fields AS (
    SELECT fetched_at, prefix || key AS field, replace(lower(json_type(object -> key)), 'varchar', 'string') AS kind
    FROM (SELECT *, unnest(json_keys(object)) AS key FROM objects)
)
SELECT field, if(kind IN ('bigint', 'ubigint', 'double'), 'number', kind) AS json_type, count(*) AS items,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM fields GROUP BY ALL
"""

FEED_DRIFT = f"""
WITH deciding AS (
    SELECT user_id, repo, change_type FROM {VALID_CHANGES} JOIN extract_runs USING (repo)
    WHERE run_id IN (SELECT run_id FROM {LATEST_RUNS}) AND changed_at <= started_at
    QUALIFY row_number() OVER (PARTITION BY user_id, repo ORDER BY changed_at DESC, change_id DESC) = 1
),
expected AS (
    SELECT user_id, repo, true AS is_expected FROM {LINKS} FULL JOIN deciding USING (user_id, repo)
    WHERE change_type IS DISTINCT FROM 'unstarred'
),
listed AS (
    SELECT DISTINCT user_id, repo, true AS is_listed
    FROM star_snapshots JOIN {LATEST_RUNS} USING (run_id, repo) WHERE user_id IS NOT NULL
)
SELECT repo, run_id, count(is_expected) AS expected_users, count(is_listed) AS listed_users,
    count(user_id) - expected_users AS missed_stars, count(user_id) - listed_users AS missed_removals
FROM {LATEST_RUNS} LEFT JOIN (FROM expected FULL JOIN listed USING (user_id, repo)) USING (repo) GROUP BY repo, run_id
"""
