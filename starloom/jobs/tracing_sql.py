"""DuckDB SQL equivalents of the tracing jobs."""

from starloom.jobs.ingestion_sql import EXTRACTION
from starloom.jobs.shared_sql import DAILY_COUNTS, build_activity_sql

EXTRACTED_STARS = f"WITH {EXTRACTION} SELECT * FROM extracted"

DAILY_STAR_TOTALS = (
    f"SELECT repo, day AS starred_date, stars AS stars_on_day FROM {DAILY_COUNTS}"
)

FIRST_STAR_DATES = """
SELECT repo, (min(starred_at) AT TIME ZONE 'UTC')::DATE AS first_star_date FROM raw_stars GROUP BY repo
"""

USER_REPO_COUNTS = "SELECT user_id, count(DISTINCT repo) AS repos_starred_count FROM raw_stars GROUP BY user_id"

STAR_GAPS = """
SELECT user_login, user_id, repo, starred_at, lag(starred_at) OVER (
    PARTITION BY user_id ORDER BY starred_at NULLS LAST, repo, user_login NULLS LAST
) AS prev_starred_at
FROM raw_stars
"""

GAP_COHORT = f"""
SELECT * EXCLUDE (repos_starred) FROM {build_activity_sql("raw_stars")}
WHERE repos_starred_count > 1 AND avg_days_between_stars IS NOT NULL
"""
