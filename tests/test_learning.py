"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from starloom.jobs import learning, learning_sql, pinned
from starloom.jobs.pinned import FORECAST_CUTOFF, RECOMMENDATION_CUTOFF, RETURN_CUTOFF
from starloom.jobs.shared_sql import DATED_STARS, DISTINCT_STARS, LINKS
from starloom.learning import automation
from starloom.learning.embeddings import compute_repo_embeddings
from starloom.learning.forecasts import monthly_forecasts
from starloom.learning.logistic import LogisticModel
from starloom.learning.rate_changes import rate_changes
from starloom.learning.recommendations import learn, recommendations
from starloom.learning.returning import return_probabilities
from starloom.learning.segments import cluster_users
from starloom.learning.turning_points import detect_change_points
from starloom.sources.inputs import read_input
from tests.builders import utc_timestamp, make_input_df, collect_sorted_rows, make_star
from tests.comparison import assert_matches_sql, run_sql
from tests.disk import measure_shuffle_megabytes


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def split_stars_at_cutoff(data_dir: str, cutoff: date) -> tuple[dict, dict]:
    """Return two mappings of user to starred repos: before the cutoff, and on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for row in run_sql(data_dir, f"FROM {DISTINCT_STARS}").to_pylist():
        (before if row["starred_at"].date() < cutoff else after)[row["user_id"]].add(
            row["repo"]
        )
    return before, after


def get_validated_recommendations(spark, data_dir: str) -> dict[int, set[str]]:
    train, _ = split_stars_at_cutoff(data_dir, RECOMMENDATION_CUTOFF)
    known_repos = set().union(*train.values())
    recs_by_user = defaultdict(list)
    for user, *entry in collect_sorted_rows(pinned.recommend_repos(spark, data_dir)):
        recs_by_user[user].append(entry)
    assert recs_by_user.keys() == {user for user in train if train[user] != known_repos}
    for user, entries in recs_by_user.items():
        ranks, repos, scores = zip(*entries)
        assert ranks == tuple(range(1, min(10, len(known_repos - train[user])) + 1))
        assert len(set(repos)) == len(repos) and set(repos) <= known_repos - train[user]
        assert list(scores) == sorted(scores, reverse=True)
    return {
        user: {repo for _, repo, _ in entries} for user, entries in recs_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recs_by_user = get_validated_recommendations(spark, sample_dir)
    train, held_out = split_stars_at_cutoff(sample_dir, RECOMMENDATION_CUTOFF)
    star_counts = Counter(repo for repos in train.values() for repo in repos)
    popular_repos = sorted(star_counts, key=lambda repo: (-star_counts[repo], repo))
    eval_users = train.keys() & held_out.keys()
    baseline_hits = sum(
        bool(
            held_out[user]
            & set([repo for repo in popular_repos if repo not in train[user]][:10])
        )
        for user in eval_users
    )
    assert (
        sum(bool(held_out[user] & recs_by_user[user]) for user in eval_users)
        > 1.3 * baseline_hits
    )


@pytest.mark.parametrize("size", [2, 10])
def test_recommendations_match_brute_force_scoring(spark, sample_dir, size):
    stars_df = read_input(spark, sample_dir, "raw_stars")
    model = learn(stars_df, RECOMMENDATION_CUTOFF)
    repos = collect_sorted_rows(model.repos, "candidate", "repo", "bonus")
    weights = {
        (repo, candidate): weight
        for repo, candidate, weight in collect_sorted_rows(model.votes)
    }
    expected = []
    for user, starred_repos in sorted(
        split_stars_at_cutoff(sample_dir, RECOMMENDATION_CUTOFF)[0].items()
    ):
        ranked = sorted(
            (
                -bias
                - sum(
                    weights.get((starred_repo, candidate), 0)
                    for starred_repo in starred_repos
                ),
                candidate,
                repo,
            )
            for candidate, repo, bias in repos
            if repo not in starred_repos
        )
        expected += [
            (user, rank, repo, -neg_score / 1e9)
            for rank, (neg_score, _, repo) in enumerate(ranked[:size], 1)
        ]
    assert (
        collect_sorted_rows(recommendations(stars_df, RECOMMENDATION_CUTOFF, size))
        == expected
    )


def test_recommendations_do_not_shuffle_a_row_per_user_and_candidate(spark):
    # 30,000 users share 100 distinct baskets of repos. User -1 has a basket large enough to span several tiles.
    rng = Random(3)
    baskets = [rng.sample(range(60), 4) for _ in range(100)]
    baskets_by_user = {-1: list(range(30, 700)), **dict(enumerate(baskets))}
    stars_df = make_input_df(
        spark,
        "raw_stars",
        [
            make_star(user, f"o/{repo_id}")
            for user in baskets_by_user
            for repo_id in baskets_by_user[user]
        ],
    )
    stars_df = stars_df.withColumn(
        "user_id", expr("explode(sequence(user_id, IF(user_id < 0, -1, 29999), 100))")
    )
    actual, shuffle_mb = measure_shuffle_megabytes(
        spark,
        lambda: collect_sorted_rows(recommendations(stars_df, RECOMMENDATION_CUTOFF)),
    )

    model = learn(stars_df, RECOMMENDATION_CUTOFF)
    repos = collect_sorted_rows(model.repos, "candidate", "repo", "bonus")
    weights = {
        (repo, candidate): weight
        for repo, candidate, weight in collect_sorted_rows(model.votes)
    }
    expected_by_user = {}
    for user, repo_ids in baskets_by_user.items():
        starred_repos = {f"o/{repo_id}" for repo_id in repo_ids}
        ranked = sorted(
            (
                -bias
                - sum(
                    weights.get((starred_repo, candidate), 0)
                    for starred_repo in starred_repos
                ),
                candidate,
                repo,
            )
            for candidate, repo, bias in repos
            if repo not in starred_repos
        )
        expected_by_user[user] = [
            (rank, repo, -neg_score / 1e9)
            for rank, (neg_score, _, repo) in enumerate(ranked[:10], 1)
        ]
    assert actual == [
        (user, *entry)
        for user in range(-1, 30_000)
        for entry in expected_by_user[min(user, user % 100)]
    ]
    assert shuffle_mb < 15


def test_recommendations_are_complete_on_edge_case_data(spark, awkward_dir):
    get_validated_recommendations(spark, awkward_dir)


def test_recommendations_are_limited_to_known_repos(spark):
    stars_df = make_input_df(
        spark,
        "raw_stars",
        [
            make_star(1, "o/a"),
            make_star(1, "o/b"),
            make_star(2, "o/a"),
            make_star(3, "o/later", utc_timestamp("2025-01-01")),
        ],
    )
    assert collect_sorted_rows(
        recommendations(stars_df, RECOMMENDATION_CUTOFF), "user_id", "repo"
    ) == [(2, "o/b")]


@pytest.mark.parametrize(
    "model, cutoff, columns",
    [
        (
            recommendations,
            RECOMMENDATION_CUTOFF,
            ["user_id", "position", "repo", "score"],
        ),
        (monthly_forecasts, FORECAST_CUTOFF, ["repo", "date_month", "forecast_stars"]),
        (return_probabilities, RETURN_CUTOFF, ["user_id", "past_repos", "probability"]),
    ],
)
def test_post_cutoff_stars_do_not_leak_into_predictions(
    spark, awkward_dir, model, cutoff, columns
):
    stars_df = read_input(spark, awkward_dir, "raw_stars")
    train_df = stars_df.where(
        col("starred_at") < utc_timestamp(cutoff.isoformat())
    ).repartition(3)
    assert collect_sorted_rows(
        model(stars_df, cutoff), *columns
    ) == collect_sorted_rows(model(train_df, cutoff), *columns)


def test_forecasts_beat_last_month_baseline(spark, sample_dir):
    forecasts_df = pinned.forecast_repo_stars(spark, sample_dir)
    assert_matches_sql(
        forecasts_df.drop("forecast_stars"),
        sample_dir,
        learning_sql.ACTUAL_MONTHLY_STARS,
    )
    dated_stars = run_sql(sample_dir, f"FROM {DATED_STARS}").to_pylist()
    march_counts = Counter(
        row["repo"]
        for row in dated_stars
        if row["day"].replace(day=1) == date(2025, 3, 1)
    )
    rows = collect_sorted_rows(forecasts_df, "repo", "actual_stars", "forecast_stars")
    baseline_error = sum(abs(actual - march_counts[repo]) for repo, actual, _ in rows)
    assert sum(abs(actual - forecast) for _, actual, forecast in rows) < baseline_error


def test_return_probabilities_meet_auc_and_calibration_thresholds(spark, sample_dir):
    predictions_df = pinned.predict_returning_users(spark, sample_dir)
    assert_matches_sql(
        predictions_df.drop("probability"), sample_dir, learning_sql.RETURNED_USERS
    )
    users_pdf = predictions_df.toArrow().to_pandas()
    assert area_under_curve(users_pdf.returned, users_pdf.probability) > 0.65
    assert users_pdf.probability.mean() == pytest.approx(
        users_pdf.returned.mean(), rel=0.25
    )


def test_segments_are_compact(spark, sample_dir):
    segments_df = learning.segment_users(spark, sample_dir)
    assert_matches_sql(
        segments_df.drop("segment"), sample_dir, learning_sql.SEGMENT_FEATURES
    )
    users_pdf = segments_df.toArrow().to_pandas()
    features = np.column_stack(
        [
            np.log(users_pdf.repos),
            np.log1p(users_pdf.span_days),
            np.log1p(users_pdf.idle_days),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(users_pdf)), users_pdf.segment].sum()
        <= 0.3 * (features**2).sum()
    )


def test_identical_users_form_one_segment(spark):
    stars_df = make_input_df(
        spark, "raw_stars", [make_star(1, "o/a"), make_star(2, "o/a")]
    )
    assert collect_sorted_rows(cluster_users(stars_df)) == [
        (1, 1, 0.0, 0.0, 0),
        (2, 1, 0.0, 0.0, 0),
    ]


def test_classifies_automated_accounts_without_label_leakage(
    spark, sample_dir, warehouse
):
    users_pdf = (
        learning.classify_automated_accounts(spark, sample_dir, warehouse.root)
        .toArrow()
        .to_pandas()
    )
    held_out_pdf = users_pdf[users_pdf.label_use == "test"]
    assert area_under_curve(held_out_pdf.is_automated, held_out_pdf.probability) > 0.95

    flipped_labels_df = read_input(spark, sample_dir, "account_labels").selectExpr(
        "user_id", "is_automated <> (user_id % 5 = 0) AS is_automated"
    )
    features_df = automation.build_account_features(
        read_input(spark, sample_dir, "raw_stars")
    )
    stored_model = LogisticModel.from_table(warehouse.read(learning.AUTOMATION_MODEL))
    assert (
        automation.train(automation.join_labels(features_df, flipped_labels_df))
        == stored_model
    )


def test_every_account_is_scored_and_stored_model_reproduces_scores(
    spark, awkward_dir, warehouse
):
    scored_df = learning.classify_automated_accounts(spark, awkward_dir, warehouse.root)
    assert_matches_sql(
        scored_df.drop("probability"), awkward_dir, learning_sql.LABEL_SPLITS
    )

    probability_by_user = dict(collect_sorted_rows(scored_df, "user_id", "probability"))
    expected = Counter()
    for row in run_sql(awkward_dir, f"FROM {LINKS}").to_pylist():
        expected[row["repo"]] += 1 - probability_by_user[row["user_id"]]
    organic_audience_df = learning.organic_repo_audience(
        spark, awkward_dir, warehouse.root
    )
    assert dict(
        collect_sorted_rows(organic_audience_df, "repo", "organic_users")
    ) == pytest.approx(expected)


def test_account_without_timestamps_has_no_null_features(spark):
    [features] = collect_sorted_rows(
        automation.build_account_features(
            make_input_df(
                spark, "raw_stars", [make_star(1, "o/a", None, user_login=None)]
            )
        )
    )
    assert None not in features


def test_embeddings_cluster_repos_by_topic(spark):
    rng = Random(1)
    stars = [
        make_star(
            user,
            f"{user % 4 if rng.random() < 0.8 else rng.randrange(4)}/{rng.randrange(8)}",
        )
        for user in range(800)
        for _ in range(3)
    ]
    embeddings = dict(
        collect_sorted_rows(
            compute_repo_embeddings(
                make_input_df(spark, "raw_stars", [*stars, make_star(-1, "all/alone")])
            ),
            "repo",
            "embedding",
        )
    )
    assert embeddings.pop("all/alone") == [0] * 32
    matrix = np.array(list(embeddings.values()))
    topics = np.array([repo[0] for repo in embeddings])
    similarity = matrix @ matrix.T
    same_topic = topics[:, None] == topics
    assert np.diag(similarity) == pytest.approx(1, abs=1e-4)
    assert similarity[same_topic].min() > similarity[~same_topic].max()


def test_change_point_detection_finds_sustained_shifts_and_ignores_spikes(spark):
    weekly_counts = {
        "takes/off": [2] * 40 + [10] * 40,
        "fades/out": [8] * 30 + [0] * 50,
        "goes/viral": [3] * 40 + [300, 60] + [3] * 38,
        "too/young": [0] * 70 + [1] * 5 + [30] * 5,
    }
    stars = [
        make_star(user, repo, utc_timestamp("2024-01-01", weeks=week, days=user % 7))
        for repo, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for user in range(count)
    ]
    change_points_df = detect_change_points(
        make_input_df(spark, "raw_stars", [*stars, make_star(1, "no/time", None)]),
        utc_timestamp("2024-01-03", weeks=80).date(),
    )
    assert collect_sorted_rows(change_points_df) == [
        ("fades/out", utc_timestamp("2024-01-01", weeks=30).date(), "down", 8, 0),
        ("takes/off", utc_timestamp("2024-01-01", weeks=40).date(), "up", 2, 10),
    ]


def test_stationary_noise_yields_few_false_change_points():
    rng = np.random.default_rng(1)
    series = [
        rng.poisson(rate, 400).astype(float)
        for rate in (0.2, 2, 200)
        for _ in range(50)
    ]
    assert sum(bool(rate_changes(counts, 13, 1.5)) for counts in series) <= 3
