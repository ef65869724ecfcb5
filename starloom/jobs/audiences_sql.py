"""DuckDB SQL equivalents of the audience jobs."""

from starloom.jobs.shared_sql import LINKS

_AUDIENCE_SIZES = f"(SELECT repo, count(*) AS users FROM {LINKS} GROUP BY repo)"
_TOTAL_USERS = "(SELECT count(DISTINCT user_id) FROM raw_stars)"

_SHARED_USERS = f"""(
    SELECT repo_a, repo_b, shared_users, a.users AS users_a, b.users AS users_b,
        shared_users / (a.users + b.users - shared_users) AS jaccard
    FROM (
        SELECT a.repo AS repo_a, b.repo AS repo_b, count(*) AS shared_users
        FROM {LINKS} a JOIN {LINKS} b ON a.user_id = b.user_id AND a.repo <> b.repo GROUP BY ALL
    )
    JOIN {_AUDIENCE_SIZES} a ON a.repo = repo_a
    JOIN {_AUDIENCE_SIZES} b ON b.repo = repo_b
)"""

OWNER_TOTALS = """
SELECT CASE grouping(owner, repo) WHEN 0 THEN 'repo' WHEN 1 THEN 'owner' ELSE 'all' END AS level, owner, repo,
    count(*) AS stars, count(DISTINCT user_id) AS users, count(DISTINCT repo) AS repos
FROM (SELECT *, split_part(repo, '/', 1) AS owner FROM raw_stars) GROUP BY ROLLUP (owner, repo)
"""

PAIR_OVERLAP = f"""
SELECT *, shared_users * {_TOTAL_USERS} / (users_a * users_b) AS lift FROM {_SHARED_USERS} WHERE repo_a < repo_b
"""

MOST_SIMILAR = f"""
SELECT repo_a AS repo,
    (row_number() OVER (PARTITION BY repo_a ORDER BY jaccard DESC, shared_users DESC, repo_b))::INT AS position,
    repo_b AS similar_repo, shared_users, jaccard
FROM {_SHARED_USERS} QUALIFY position <= 10
"""

ASSOCIATION_RULES = f"""
WITH frequent AS (FROM {_SHARED_USERS} WHERE repo_a < repo_b AND shared_users >= 10),
holders AS MATERIALIZED (
    SELECT a.user_id, repo_a, repo_b, shared_users
    FROM {LINKS} a JOIN {LINKS} b USING (user_id) JOIN frequent ON a.repo = repo_a AND b.repo = repo_b
),
triples AS (
    SELECT repo_a, repo_b, repo, shared_users, count(*) AS together
    FROM holders JOIN {LINKS} USING (user_id) WHERE repo NOT IN (repo_a, repo_b) GROUP BY ALL HAVING together >= 10
)
SELECT repo_a, repo_b, repo AS then_repo, together AS users, together / shared_users AS confidence,
    confidence / (audience.users / {_TOTAL_USERS}) AS lift
FROM triples JOIN {_AUDIENCE_SIZES} audience USING (repo)
"""
