"""DuckDB reference queries for the publishing jobs."""

from starloom.jobs.ingestion_sql import DOWNLOADS, EXTRACTION
from starloom.jobs.shared_sql import (
    STAR_COLUMNS,
    build_activity_sql,
    days,
    build_overlap_sql,
    build_daily_series_sql,
)

_REPORT_DATE = "DATE '2025-06-30'"
_REFRESH_DATE = "DATE '2025-07-05'"
_HAS_REQUIRED_FIELDS = (
    "user_login IS NOT NULL AND user_id IS NOT NULL AND starred_at IS NOT NULL"
)

# Maps each relation to (space-separated not-null columns, unique key column or None).
_CHECKS = {
    "star_union": ("user_login user_id repo starred_at", None),
    "star_facts": ("user_login user_id repo starred_at", None),
    "date_series": (
        "date_day date_month date_quarter date_half is_weekend is_weekday",
        "date_day",
    ),
    "stars_per_repo": ("repo total_stars", "repo"),
    "stars_over_time": (
        "repo starred_date stars_on_day cumulative_stars is_weekend is_weekday",
        None,
    ),
    "audience_overlap": ("repos_starred_count user_count", "repos_starred_count"),
    "user_activity": (
        "user_login user_id repos_starred_count repos_starred first_starred_at last_starred_at",
        "user_id",
    ),
}


def _build_calendar_sql(end_date: str) -> str:
    return f"""(
    SELECT date_day, year(date_day)::INT AS year, quarter(date_day)::INT AS quarter, month(date_day)::INT AS month,
        strftime(date_day, '%B') AS month_name, strftime(date_day, '%V')::INT AS week_of_year,
        strftime(date_day, '%w')::INT AS day_of_week, strftime(date_day, '%A') AS day_name,
        make_date(year, month, 1) AS date_month, make_date(year, 3 * quarter - 2, 1) AS date_quarter,
        make_date(year, if(quarter <= 2, 1, 7), 1) AS date_half,
        isodow(date_day) >= 6 AS is_weekend, isodow(date_day) < 6 AS is_weekday
    FROM {days(end_date)}
)"""


def _build_models_sql(stars: str, end_date: str) -> str:
    return f"""
    star_union AS MATERIALIZED (FROM {stars}),
    star_facts AS (FROM star_union),
    date_series AS MATERIALIZED {_build_calendar_sql(end_date)},
    stars_per_repo AS (SELECT repo, count(*) AS total_stars FROM star_facts GROUP BY repo),
    stars_over_time AS MATERIALIZED {build_daily_series_sql("star_facts", end_date)},
    audience_overlap AS MATERIALIZED {build_overlap_sql("star_facts")},
    user_activity AS MATERIALIZED {build_activity_sql("star_facts")}"""


def _build_check_report_sql(stars: str, sources: str, end_date: str) -> str:
    """Build SQL for each check's failure count and the row count of its relation."""
    check_queries = [
        f"""SELECT 'staging:' || source.repo AS relation, '{column}' AS column_name, 'not_null' AS test,
            count(star.extracted_at) - count(star.{column}) AS failures, count(star.extracted_at) AS row_count
        FROM {sources} AS source LEFT JOIN star_union AS star ON star.repo = source.repo GROUP BY source.repo"""
        for column in _CHECKS["star_union"][0].split()
    ]
    for name, (not_null_columns, unique_key) in _CHECKS.items():
        check_queries += [
            f"SELECT '{name}', '{column}', 'not_null', count(*) - count({column}), count(*) FROM {name}"
            for column in not_null_columns.split()
        ]
        if unique_key:
            duplicates_sql = f"SELECT {unique_key} FROM {name} GROUP BY ALL HAVING count({unique_key}) > 1"
            check_queries.append(
                f"SELECT '{name}', '{unique_key}', 'unique', count(*), NULL FROM ({duplicates_sql})"
            )
    return f"(WITH {_build_models_sql(stars, end_date)} {' UNION ALL '.join(check_queries)})"


def _build_model_statuses_sql(stars: str, sources: str, end_date: str) -> str:
    """Build SQL for each model's status. Among upstream models, failures can only originate in staging."""
    return f"""(
    SELECT model, if(skipped, 'skipped', if(failing > 0, 'failed', 'success')) AS status,
        if(skipped, NULL, failing) AS failed_checks, if(skipped, NULL, size) AS row_count
    FROM (
        SELECT relation AS model, count(*) FILTER (failures > 0) AS failing, max(row_count) AS size,
            bool_or(relation LIKE 'staging:%' AND max(failures) > 0) OVER ()
                AND relation NOT LIKE 'staging:%' AND relation <> 'date_series' AS skipped
        FROM {_build_check_report_sql(stars, sources, end_date)} GROUP BY relation
    )
)"""


_TRACKED_STARS = f"(SELECT {STAR_COLUMNS} FROM raw_stars WHERE repo IN (SELECT repo FROM tracked_repos))"

STAR_FACTS = f"SELECT * FROM {_TRACKED_STARS}"

_LAST_EXTRACTION_DAY = (
    "(SELECT (max(extracted_at) AT TIME ZONE 'UTC')::DATE FROM raw_stars)"
)

CALENDAR = f"SELECT * FROM {_build_calendar_sql(_LAST_EXTRACTION_DAY)}"

REPO_TOTALS = "SELECT repo, count(*) AS total_stars FROM raw_stars GROUP BY ALL"

DAILY_SERIES = f"SELECT * FROM {build_daily_series_sql('raw_stars', _REPORT_DATE)}"

USERS_BY_REPO_COUNT = f"SELECT * FROM {build_overlap_sql('raw_stars')}"

USER_ACTIVITY = f"SELECT * FROM {build_activity_sql('raw_stars')}"

CONTROL_TOTALS = f"""
WITH {_build_models_sql(_TRACKED_STARS, _REPORT_DATE)}
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'star_facts' AS table_name, count(*) AS row_count, count(starred_at) AS total FROM star_facts
    UNION ALL SELECT 'date_series', count(*), count(*) FILTER (is_weekend) FROM date_series
    UNION ALL SELECT 'stars_per_repo', count(*), sum(total_stars) FROM stars_per_repo
    UNION ALL SELECT 'stars_over_time', count(*), sum(cumulative_stars) FROM stars_over_time
    UNION ALL SELECT 'audience_overlap', count(*), sum(user_count) FROM audience_overlap
    UNION ALL SELECT 'user_activity', count(*), sum(repos_starred_count) FROM user_activity
)
"""

CHECK_REPORT = f"""
SELECT relation, column_name, test, failures, failures = 0 AS passed
FROM {_build_check_report_sql(_TRACKED_STARS, "tracked_repos", _REPORT_DATE)}
"""

MODEL_STATUSES = f"""
SELECT 'raw' AS run, * FROM {_build_model_statuses_sql(_TRACKED_STARS, "tracked_repos", _REPORT_DATE)}
UNION ALL
SELECT 'quarantined', * FROM {_build_model_statuses_sql(f"(FROM {_TRACKED_STARS} WHERE {_HAS_REQUIRED_FIELDS})", "tracked_repos", _REPORT_DATE)}
"""


def _build_refresh_tasks_sql(sources: str) -> str:
    return f"""(
    SELECT 'load:' || repo AS task, if(repo IN (FROM loaded), 'success', 'failed') AS status, row_count
    FROM (SELECT repo, count(extracted_at) AS row_count FROM {sources} LEFT JOIN stored USING (repo) GROUP BY repo)
    UNION ALL
    SELECT model, if(all_loaded, status, 'skipped'), if(all_loaded, row_count, NULL)
    FROM (
        SELECT *, NOT EXISTS (FROM {sources} ANTI JOIN loaded USING (repo)) AS all_loaded
        FROM {_build_model_statuses_sql(f"(FROM stored SEMI JOIN {sources} USING (repo))", sources, _REFRESH_DATE)}
    )
    WHERE model NOT LIKE 'staging:%' AND model <> 'star_union'
)"""


REFRESH_TASKS = f"""
WITH {EXTRACTION},
    stored AS MATERIALIZED (
        FROM extracted UNION ALL SELECT {STAR_COLUMNS} FROM raw_stars WHERE repo NOT IN (FROM loaded)
    ),
    healthy AS MATERIALIZED (FROM loaded EXCEPT SELECT repo FROM extracted WHERE NOT ({_HAS_REQUIRED_FIELDS}))
SELECT 'all' AS run, * FROM {_build_refresh_tasks_sql("tracked_repos")}
UNION ALL
SELECT 'healthy', * FROM {_build_refresh_tasks_sql("healthy")}
"""

LATEST_STAR_ROWS = f"""
SELECT {STAR_COLUMNS}, count(*) OVER (PARTITION BY user_id, repo) AS copies
FROM raw_stars WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, repo
    ORDER BY extracted_at DESC, starred_at DESC NULLS LAST,
        user_login NULLS LAST, avatar_url NULLS LAST, html_url NULLS LAST
) = 1
"""

LOGIN_VERSIONS = """
WITH seen AS (
    SELECT * FROM (
        SELECT user_id, user_login, extracted_at FROM raw_stars
        UNION SELECT user_id, user_login, extracted_at FROM star_snapshots
    )
    WHERE user_id IS NOT NULL AND user_login IS NOT NULL
),
starts AS (
    SELECT * FROM seen
    QUALIFY user_login IS DISTINCT FROM lag(user_login) OVER (PARTITION BY user_id ORDER BY extracted_at, user_login)
)
SELECT user_id, (row_number() OVER in_order)::INT AS version, user_login, extracted_at AS valid_from,
    lead(extracted_at) OVER in_order AS valid_to,
    user_login IN (SELECT user_login FROM seen GROUP BY ALL HAVING count(DISTINCT user_id) > 1) AS shared_login
FROM starts WINDOW in_order AS (PARTITION BY user_id ORDER BY extracted_at, user_login)
"""

REFRESHED_REPO_SERIES = f"""
WITH {DOWNLOADS},
    named AS (SELECT repo, succeeded AS refreshed FROM attempts WHERE attempt = 1 AND repo = 'vexmorin/quoltdb'),
    stored AS (
        SELECT repo, starred_at FROM fetched JOIN named USING (repo) WHERE refreshed
        UNION ALL SELECT repo, starred_at FROM raw_stars JOIN named USING (repo) WHERE NOT refreshed
    )
SELECT repo, starred_date, stars_on_day, cumulative_stars, refreshed
FROM {build_daily_series_sql("stored", _REFRESH_DATE)} JOIN named USING (repo)
"""
