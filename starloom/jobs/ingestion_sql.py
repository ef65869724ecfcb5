"""DuckDB reference queries for the ingestion jobs."""

from starloom.jobs.shared_sql import REFRESHED_STARS, STAR_COLUMNS

EXPECTED_PAGES = """coalesce(
    try_cast(regexp_extract(link, '[?&]page=([0-9]+)(&[^>]*)?>; *rel="last"', 1) AS INT), 1
)"""

# Number of items in a response body; null unless the body is a JSON array.
ITEM_COUNT = """CASE WHEN json_valid(body) THEN
    CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END
END"""

LANDED_ITEMS = f"""(
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_position
    FROM (
        SELECT response_id, repo, page, fetched_at, CASE WHEN {ITEM_COUNT} > 0 THEN body -> '$[*]' END AS items
        FROM (SELECT DISTINCT * FROM api_responses WHERE status = 200)
    )
)"""

DECODED_ITEMS = rf"""(
    SELECT response_id, item_position::INT AS item_position, repo, page, fetched_at AS extracted_at,
        CASE WHEN json_type(item, '$.user.login') = 'VARCHAR' THEN item ->> '$.user.login' END AS user_login,
        CASE WHEN json_type(item, '$.user.id') LIKE '%BIGINT'
            THEN try_cast(item ->> '$.user.id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(item, '$.user.avatar_url') = 'VARCHAR' THEN item ->> '$.user.avatar_url' END AS avatar_url,
        CASE WHEN json_type(item, '$.user.html_url') = 'VARCHAR' THEN item ->> '$.user.html_url' END AS html_url,
        item ->> '$.starred_at' AS time_text,
        CASE WHEN regexp_full_match(time_text, '\d+-\d\d-\d\dT[0-9:.]+(Z|[+-][0-9:]+)')
            THEN try_cast(time_text AS TIMESTAMPTZ) END AS starred_at,
        coalesce(
            (user_login IS NOT NULL OR json_type(item, '$.user.login') = 'NULL')
            AND (user_id IS NOT NULL OR json_type(item, '$.user.id') = 'NULL')
            AND (avatar_url IS NOT NULL OR json_type(item, '$.user.avatar_url') = 'NULL')
            AND (html_url IS NOT NULL OR json_type(item, '$.user.html_url') = 'NULL')
            AND (starred_at IS NOT NULL OR time_text IS NULL),
            false
        ) AS loadable
    FROM {LANDED_ITEMS}
)"""

# Defines the CTEs `loaded` (tracked repos extracted without errors) and `extracted` (their rows).
EXTRACTION = f"""
    decoded AS MATERIALIZED {DECODED_ITEMS},
    answers AS (
        SELECT response_id, repo, page, status, {EXPECTED_PAGES} AS announced, {ITEM_COUNT} AS item_count
        FROM api_responses WHERE status NOT IN (403, 429)
        QUALIFY row_number() OVER (PARTITION BY repo, page ORDER BY fetched_at DESC, response_id DESC) = 1
    ),
    due AS (
        SELECT repo, unnest(generate_series(1, least(greatest(announced, 1), 400))) AS page
        FROM tracked_repos LEFT JOIN (SELECT repo, announced FROM answers WHERE page = 1) USING (repo)
    ),
    pages_read AS (
        SELECT * FROM due LEFT JOIN answers USING (repo, page)
        QUALIFY count(*) FILTER (status = 422 OR (status = 200 AND item_count = 0))
            OVER (PARTITION BY repo ORDER BY page) = 0
    ),
    loaded AS (
        SELECT repo FROM tracked_repos
        EXCEPT
        SELECT repo FROM pages_read
        WHERE status IS DISTINCT FROM 200 OR item_count IS NULL
            OR response_id IN (SELECT response_id FROM decoded WHERE NOT loadable)
    ),
    extracted AS (
        SELECT {STAR_COLUMNS} FROM decoded
        WHERE response_id IN (SELECT response_id FROM pages_read JOIN loaded USING (repo))
    )"""

STARS_AFTER_LOADING_ALL = f"""
WITH {EXTRACTION}
SELECT * FROM extracted UNION ALL SELECT {STAR_COLUMNS} FROM raw_stars WHERE repo NOT IN (FROM loaded)
"""

SIZES_AFTER_LOADING_ONE = f"""
WITH {EXTRACTION},
    named AS (SELECT repo FROM loaded WHERE repo = 'vexmorin/quoltdb'),
    stored AS (
        SELECT * FROM extracted WHERE repo IN (FROM named)
        UNION ALL
        SELECT {STAR_COLUMNS} FROM raw_stars WHERE repo NOT IN (FROM named)
    )
SELECT repo, repo IN (FROM named) AS refreshed, row_count, last_extracted_at
FROM (
    SELECT repo, count(extracted_at) AS row_count, max(extracted_at) AS last_extracted_at
    FROM tracked_repos FULL JOIN stored USING (repo) GROUP BY ALL
)
"""

STARS_AFTER_FULL_REFRESH = f"SELECT * FROM {REFRESHED_STARS}"

OUTCOMES_AFTER_RESUMING = f"""
WITH {EXTRACTION},
    finished AS (
        SELECT run_id, repo FROM extract_runs
        WHERE run_state = 'success' AND (started_at AT TIME ZONE 'UTC')::DATE = DATE '2025-07-04'
        QUALIFY row_number() OVER (PARTITION BY repo ORDER BY started_at DESC, run_id DESC) = 1
    ),
    outcomes AS (
        SELECT repo, CASE
            WHEN repo IN (SELECT repo FROM finished) THEN 'done_before'
            WHEN repo IN (FROM loaded) THEN 'loaded'
            ELSE 'failed'
        END AS outcome
        FROM tracked_repos
    ),
    held AS (
        SELECT repo, 'done_before' AS outcome, extracted_at FROM star_snapshots JOIN finished USING (run_id, repo)
        UNION ALL SELECT repo, 'loaded', extracted_at FROM extracted
        UNION ALL SELECT repo, 'failed', extracted_at FROM raw_stars
    )
SELECT repo, outcome, count(extracted_at) AS row_count, max(extracted_at) AS last_extracted_at
FROM outcomes LEFT JOIN held USING (repo, outcome) GROUP BY ALL
"""


def build_page_outcomes_sql(sources: str, responses: str) -> str:
    """Build SQL for the outcome of each page requested in one fetch attempt of ``sources``, replaying ``responses``."""
    return f"""
WITH RECURSIVE
    consumed AS (
        SELECT *, status IN (403, 429) AS refused FROM (SELECT DISTINCT * FROM {responses})
        QUALIFY count(*) FILTER (status NOT IN (403, 429)) OVER (
            PARTITION BY repo, page ORDER BY fetched_at, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) = 0
    ),
    endings AS (
        SELECT repo, page, response_id, status, {EXPECTED_PAGES} AS announced, {ITEM_COUNT} AS item_count
        FROM consumed WHERE NOT refused
    ),
    waits AS (
        SELECT repo, page, count(*) AS refusals, sum(CASE
            WHEN rate_limit_reset IS NULL THEN 65
            ELSE greatest(rate_limit_reset - epoch_us(fetched_at) // 1000000, 0) + 5
        END) AS seconds
        FROM consumed WHERE refused GROUP BY ALL
    ),
    due AS (
        SELECT repo, 1 AS page, NULL::INT AS last_page FROM {sources}
        UNION ALL
        SELECT repo, page + 1, coalesce(last_page, announced) FROM due JOIN endings USING (repo, page)
        WHERE status = 200 AND item_count > 0 AND page < least(coalesce(last_page, announced), 400)
    )
SELECT repo, page, response_id, status, coalesce(refusals, 0) AS refusals, coalesce(seconds, 0)::BIGINT AS wait_seconds
FROM due LEFT JOIN endings USING (repo, page) LEFT JOIN waits USING (repo, page)
"""


PAGE_OUTCOMES = build_page_outcomes_sql("tracked_repos", "api_responses")

# Defines the CTEs `passes` (pages of both attempts), `attempts` (totals per attempt) and `fetched` (rows loaded).
DOWNLOADS = f"""
    decoded AS MATERIALIZED {DECODED_ITEMS},
    sound AS (
        SELECT response_id FROM api_responses WHERE status = 422 OR (status = 200 AND {ITEM_COUNT} IS NOT NULL)
        EXCEPT SELECT response_id FROM decoded WHERE NOT loadable
    ),
    first_pass AS MATERIALIZED ({PAGE_OUTCOMES}),
    retried AS (SELECT DISTINCT repo FROM first_pass ANTI JOIN sound USING (response_id)),
    unconsumed AS (
        SELECT reply.* FROM api_responses reply
        LEFT JOIN first_pass asked USING (repo, page)
        LEFT JOIN api_responses ending ON ending.response_id = asked.response_id
        WHERE asked.repo IS NULL OR reply.fetched_at > ending.fetched_at
            OR (reply.fetched_at = ending.fetched_at AND reply.response_id > ending.response_id)
    ),
    second_pass AS MATERIALIZED ({build_page_outcomes_sql("retried", "unconsumed")}),
    passes AS (SELECT *, 1 AS attempt FROM first_pass UNION ALL SELECT *, 2 FROM second_pass),
    attempts AS (
        SELECT repo, attempt, count(sound.response_id) = count(*) AS succeeded, count(*) AS pages,
            sum(refusals)::BIGINT AS refusals, sum(wait_seconds)::BIGINT + 300 * (attempt - 1) AS wait_seconds
        FROM passes LEFT JOIN sound USING (response_id) GROUP BY repo, attempt
    ),
    fetched AS (
        SELECT attempt, decoded.* FROM attempts JOIN passes USING (repo, attempt) JOIN decoded USING (response_id)
        WHERE succeeded
    )"""

LOAD_ATTEMPTS = f"""
WITH {DOWNLOADS},
    held AS (
        SELECT repo, true AS succeeded, extracted_at FROM fetched
        UNION ALL SELECT repo, false, extracted_at FROM raw_stars
    )
SELECT attempts.*, count(extracted_at) AS row_count, max(extracted_at) AS last_extracted_at
FROM attempts LEFT JOIN held USING (repo, succeeded) GROUP BY ALL
"""

LISTING_OUTCOMES = f"""
SELECT repo, count(*) AS pages, last(status ORDER BY page) AS last_status,
    sum(refusals)::BIGINT AS refusals, sum(wait_seconds)::BIGINT AS wait_seconds
FROM ({PAGE_OUTCOMES}) GROUP BY repo
"""

REJECTED_ITEMS = f"""
SELECT DISTINCT response_id, 0 AS item_position, repo, page, 'bad_body' AS reason
FROM api_responses WHERE status = 200 AND {ITEM_COUNT} IS NULL
UNION ALL
SELECT response_id, item_position, repo, page, CASE
    WHEN user_login IS NULL OR user_id IS NULL THEN 'bad_user'
    WHEN time_text IS NULL THEN 'no_time'
    WHEN starred_at IS NULL THEN 'bad_time'
END AS reason
FROM {DECODED_ITEMS} WHERE reason IS NOT NULL
"""
