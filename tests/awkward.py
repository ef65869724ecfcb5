"""Small synthetic input tables whose low cardinality produces many ties, nulls, duplicates and boundary cases."""

import json
from datetime import datetime, timedelta
from random import Random

from starloom.jobs.pinned import FEATURED_REPO
from tests.builders import (
    utc_timestamp,
    make_change_event,
    make_api_item,
    make_api_response,
    make_extract_run,
    source,
    make_star,
)

REPOS = [
    FEATURED_REPO,
    "o/a",
    "o/A",
    "o/a ",
    "o/b/c",
    "ownerless",
    "é/ü",
    "z/～",
    "z/\U0001f600",
    "q/it's, 100%",
]

# Near the calendar's start and end, a leap day, both New York DST transitions and a half-year boundary.
_ANCHOR_TIMESTAMPS = [
    "2012-12-28",
    "2013-01-01",
    "2016-02-29",
    "2024-03-10 07:00",
    "2024-07-01",
    "2024-11-03 06:00",
    "2025-06-24",
    "2025-07-01",
]
# Offsets near the lockstep, burst, session gap and lateness thresholds.
_OFFSET_SECONDS = [
    -1,
    0,
    0,
    300,
    301,
    900,
    3_600,
    86_400,
    86_401,
    2 * 86_400,
    8 * 86_400,
]

# Synthetic response bodies that are deliberately malformed.
_MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"message": "later"}',
    '[{"user": {"id"',
    "[] []",
]
_EDGE_CASE_ITEMS = [
    None,
    7,
    {"user": None},
    {"user": {"login": "x", "id": 5}},
    {
        "starred_at": "2024-01-01T00:00:00Z",
        "user": {"login": "x", "id": "5", "avatar_url": None, "html_url": None},
    },
    {
        "starred_at": "2024-01-01T00:00:00Z",
        "user": {"login": None, "id": None, "avatar_url": None, "html_url": None},
    },
    {"user": make_api_item(3)["user"]},
    make_api_item(4, None),
    make_api_item(5, "2024-02-30T00:00:00Z"),
    make_api_item(6, "2024-01-01T00:00:00"),
    make_api_item(2**63 - 1, "2024-01-01T05:30:00.250+05:30"),
    make_api_item(2**63),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    tracked_repos = [*REPOS, *(f"small/{i}" for i in range(40))]
    runs = [
        make_extract_run(
            run_id,
            rng.choice([*REPOS[:7], "small/1"]),
            utc_timestamp("2025-07-02", hours=24 * rng.randrange(3)),
            rng.choice(
                ["success", "success", "success", "failed", "running", "Success"]
            ),
        )
        for run_id in rng.sample(range(100), 36)
    ]
    snapshots = [
        _random_star(rng, rng.choice([run["repo"]] * 9 + REPOS[:1]))
        | {"run_id": run["run_id"]}
        for run in runs
        for _ in range(rng.choice([0, 30, 60]))
    ]
    stars = [_random_star(rng, rng.choice(REPOS)) for _ in range(450)]
    stars += [
        _random_star(rng, repo)
        for repo in [*tracked_repos[10:30], "no/longer-tracked"]
        for _ in range(2)
    ]
    stars += [
        make_star(user_id, repo, utc_timestamp("2020-05-05", seconds=150 * user_id))
        for user_id in range(100, 112)
        for repo in REPOS[:5]
    ]
    return {
        "tracked_repos": [
            source(repo, rng.choice([None, "one", "One"])) for repo in tracked_repos
        ],
        "raw_stars": _with_duplicates(rng, stars),
        "api_responses": _with_duplicates(
            rng,
            [
                row
                for repo in [*tracked_repos, "un/tracked"]
                for row in _random_api_responses(rng, repo)
            ],
        ),
        "extract_runs": runs,
        "star_snapshots": _with_duplicates(rng, snapshots),
        "star_changes": _with_duplicates(rng, [_change(rng) for _ in range(700)]),
        "account_labels": [
            {"user_id": user_id, "is_automated": user_id >= 100}
            for user_id in range(-5, 120, 2)
        ],
    }


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _random_timestamp(rng: Random, anchors: list[str]) -> datetime:
    return utc_timestamp(
        rng.choice(anchors),
        seconds=rng.choice(_OFFSET_SECONDS)
        + rng.choice([0, 0, 0, rng.randrange(10**6)]),
    )


def _random_user(rng: Random) -> dict:
    user_id = rng.choice([*range(-2, 45), 2**40])
    login = rng.choice(
        [f"user{user_id}"] * 20 + [f"User{user_id}", "shared", "shared ", "", "ünï"]
    )
    return {"user_id": _maybe_null(rng, user_id), "user_login": _maybe_null(rng, login)}


def _random_star(rng: Random, repo: str) -> dict:
    return _random_user(rng) | {
        "repo": repo,
        "starred_at": _maybe_null(rng, _random_timestamp(rng, _ANCHOR_TIMESTAMPS)),
        "avatar_url": rng.choice(
            [None, "https://example.org/1", "https://example.org/2"]
        ),
        "html_url": rng.choice([None, "https://example.org/u"]),
        "extracted_at": utc_timestamp(
            "2025-07-01", seconds=-rng.choice(_OFFSET_SECONDS)
        ),
    }


def _change(rng: Random) -> dict:
    changed_at = _random_timestamp(rng, _ANCHOR_TIMESTAMPS[-2:])
    change_type = rng.choice(["starred"] * 6 + ["unstarred"] * 3 + ["Starred"])
    received_at = changed_at + timedelta(seconds=rng.choice(_OFFSET_SECONDS))
    repo = rng.choice([*REPOS[:4], "only/in-feed"])
    return make_change_event(
        change_type, None, repo, _maybe_null(rng, changed_at), received_at=received_at
    ) | _random_user(rng)


def _random_api_responses(rng: Random, repo: str) -> list[dict]:
    last_page = rng.choice([None, 2, 3])
    responses = []
    for page in range(1, 5):
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3])):
            valid_items = [
                make_api_item(rng.randrange(50)) for _ in range(rng.randrange(1, 4))
            ]
            edge_case_overrides = [
                {"status": 403},
                {
                    "status": 429,
                    "rate_limit_reset": int(
                        utc_timestamp(
                            "2025-07-05", seconds=rng.randrange(9)
                        ).timestamp()
                    ),
                },
                {"status": 422},
                {"status": 502},
                {"body": " [ ]\n"},
                {"body": rng.choice(_MALFORMED_BODIES)},
                {
                    "body": json.dumps(
                        [*valid_items, rng.choice(_EDGE_CASE_ITEMS)], indent=1
                    )
                },
                {
                    "body": json.dumps(
                        [rng.choice(_EDGE_CASE_ITEMS), *valid_items], sort_keys=True
                    )
                },
                {"link": None},
            ]
            fetched_at = utc_timestamp(
                "2025-07-05", seconds=rng.choice([-0.5, 0, 0, 3.75])
            )
            base_response = make_api_response(
                repo,
                page,
                last_page=last_page,
                body=json.dumps(valid_items),
                fetched_at=fetched_at,
            )
            responses.append(
                base_response
                | (rng.choice(edge_case_overrides) if rng.random() < 0.4 else {})
            )
    return responses


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
