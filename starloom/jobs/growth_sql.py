"""DuckDB reference queries for the growth jobs."""

from starloom.jobs.shared_sql import DAILY_COUNTS, DATED_STARS, days

PERIOD_TOTALS = f"""
WITH totals AS (
    SELECT repo, grain, months, make_date(year(day), (month(day) - 1) // months * months + 1, 1) AS period_start,
        count(*) AS stars
    FROM (
        SELECT *, unnest(['month', 'quarter', 'half', 'year']) AS grain, unnest([1, 3, 6, 12]) AS months
        FROM {DATED_STARS}
    )
    GROUP BY ALL
)
SELECT t.repo, t.grain, t.period_start, t.stars, coalesce(p.stars, 0) AS previous_stars, t.stars / p.stars - 1 AS growth
FROM totals t
LEFT JOIN totals p ON p.repo = t.repo AND p.grain = t.grain AND p.period_start + to_months(p.months) = t.period_start
"""

WEEKDAY_HOURS = f"""
SELECT *, stars / sum(stars) OVER (PARTITION BY repo) AS share
FROM (
    SELECT repo, dayofweek(clock)::INT AS day_of_week, hour(clock)::INT AS hour_of_day,
        isodow(clock) >= 6 AS is_weekend, count(*) AS stars
    FROM (SELECT repo, starred_at AT TIME ZONE 'America/New_York' AS clock FROM {DATED_STARS}) GROUP BY ALL
)
"""

WEEKLY_TOP_REPOS = f"""
SELECT date_day, (row_number() OVER (PARTITION BY date_day ORDER BY week_stars DESC, repo))::INT AS position,
    repo, week_stars, previous_week_stars
FROM (
    SELECT date_day, repo, sum(if(date_day - day < 7, stars, 0))::BIGINT AS week_stars,
        sum(if(date_day - day >= 7, stars, 0))::BIGINT AS previous_week_stars
    FROM {days("DATE '2025-06-30'")} JOIN {DAILY_COUNTS} ON day BETWEEN date_day - 13 AND date_day GROUP BY ALL
)
WHERE week_stars > 0 QUALIFY position <= 10
"""

SPIKES = f"""
SELECT repo, day AS starred_date, stars AS stars_on_day, earlier / 28 AS baseline, stars / nullif(baseline, 0) AS ratio
FROM (
    SELECT d.repo, d.day, d.stars, coalesce(sum(b.stars), 0) AS earlier
    FROM {DAILY_COUNTS} d LEFT JOIN {DAILY_COUNTS} b ON b.repo = d.repo AND b.day BETWEEN d.day - 28 AND d.day - 1
    WHERE d.stars >= 5 GROUP BY ALL
)
WHERE stars * 28 >= 5 * earlier
"""

MILESTONES = f"""
SELECT repo, row_number() OVER in_order AS milestone, starred_at AS reached_at, user_id,
    (epoch_us(starred_at) - min(epoch_us(starred_at)) OVER in_order) / 86400e6 AS days_from_first
FROM {DATED_STARS} WINDOW in_order AS (PARTITION BY repo ORDER BY starred_at, user_id NULLS LAST)
QUALIFY regexp_full_match(milestone::VARCHAR, '10*')
"""

STREAKS = f"""
WITH active AS (
    SELECT repo, day, day - (row_number() OVER by_day)::INT AS run, day - lag(day) OVER by_day - 1 AS drought
    FROM {DAILY_COUNTS} WINDOW by_day AS (PARTITION BY repo ORDER BY day)
),
runs AS (SELECT repo, count(*) AS length, min(day) AS start, max(drought) AS drought FROM active GROUP BY repo, run)
SELECT repo, sum(length)::BIGINT AS active_days, max(length) AS longest_streak_days,
    first(start ORDER BY length DESC, start) AS streak_start, coalesce(max(drought), 0) AS longest_drought_days
FROM runs GROUP BY repo
"""

MONTH_END_RANKS = f"""
WITH totals AS (
    SELECT repo, date_day AS date_month, sum(stars)::BIGINT AS cumulative_stars
    FROM {days("DATE '2025-06-30'")} JOIN {DAILY_COUNTS} ON day BETWEEN DATE '2013-01-01' AND last_day(date_day)
    WHERE dayofmonth(date_day) = 1 GROUP BY ALL
)
SELECT *, lag(repo_rank) OVER (PARTITION BY repo ORDER BY date_month) - repo_rank AS places_gained
FROM (SELECT *, rank() OVER (PARTITION BY date_month ORDER BY cumulative_stars DESC) AS repo_rank FROM totals)
"""

LAUNCH_QUARTILES = f"""
WITH ages AS (
    SELECT repo, launch_day, unnest(generate_series(1, 52))::INT AS age_weeks
    FROM (SELECT repo, min(day) AS launch_day FROM {DAILY_COUNTS} GROUP BY repo)
),
totals AS (
    SELECT repo, year(launch_day)::INT AS launch_year, age_weeks, sum(stars)::DOUBLE AS total
    FROM ages JOIN {DAILY_COUNTS} USING (repo)
    WHERE day < launch_day + 7 * age_weeks AND launch_day + 7 * age_weeks - 1 <= DATE '2025-06-30' GROUP BY ALL
)
SELECT launch_year, age_weeks, count(*) AS repos, quantile_cont(total, 0.25) AS p25_stars,
    quantile_cont(total, 0.5) AS median_stars, quantile_cont(total, 0.75) AS p75_stars
FROM totals GROUP BY ALL
"""
