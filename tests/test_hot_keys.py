"""Tests that skew handling for hot users, repos and timestamps preserves results and avoids quadratic work."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from starloom.analytics.audiences import association_rules, most_similar
from starloom.analytics.lockstep import lockstep_pairs, rings
from starloom.analytics.lookalikes import lookalike_users
from starloom.jobs import (
    audiences_sql,
    behaviour_sql,
    dashboard,
    dashboard_sql,
    estimates_sql,
)
from starloom.models.stars import star_transitions
from starloom.operators import joins
from starloom.sources import scratch
from starloom.sources.inputs import read_input
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.disk import measure_shuffle_megabytes


@pytest.mark.parametrize(
    "analysis, statement",
    [
        (partial(most_similar, tile_size=2), audiences_sql.MOST_SIMILAR),
        (partial(association_rules, tile_size=2), audiences_sql.ASSOCIATION_RULES),
        (partial(lockstep_pairs, tile_size=2), behaviour_sql.LOCKSTEP_PAIRS),
        (partial(rings, tile_size=1), behaviour_sql.LOCKSTEP_RINGS),
        (partial(lookalike_users, tile_size=2), estimates_sql.LOOKALIKE_USERS),
    ],
    ids=[
        "most_similar",
        "association_rules",
        "lockstep_pairs",
        "rings",
        "lookalike_users",
    ],
)
def test_result_is_unchanged_when_all_keys_are_treated_as_hot(
    spark, on_both_datasets, analysis, statement
):
    def check(data_dir):
        assert_matches_sql(
            analysis(read_input(spark, data_dir, "raw_stars")), data_dir, statement
        )

    on_both_datasets(check)


@pytest.mark.parametrize(
    "job, statement",
    [
        (dashboard.user_drilldown, dashboard_sql.DEFAULT_DRILLDOWN),
        (dashboard.top_users_leaderboard, dashboard_sql.LEADERBOARD),
    ],
    ids=["drilldown", "leaderboard"],
)
class TestJobsAboutFewUsers:
    def test_result_is_unchanged_above_size_thresholds(
        self, spark, awkward_dir, monkeypatch, job, statement
    ):
        monkeypatch.setattr(scratch, "FEW_ROWS", 0)
        monkeypatch.setattr(joins, "PUSHED_KEYS", 0)
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, statement)

    def test_user_rows_are_materialized_once_and_not_shuffled(
        self, spark, sample_dir, job, statement
    ):
        result_df = job(spark, sample_dir)
        result_df.collect()
        assert len({path.rpartition("/")[0] for path in result_df.inputFiles()}) == 1
        assert not any("raw_stars" in path for path in result_df.inputFiles())
        assert (
            "hashpartitioning"
            not in result_df._jdf.queryExecution().executedPlan().toString()
        )


def test_avoids_pair_explosion_for_hot_timestamp_and_repo(spark):
    # 100,000 users star one repo in the same second, and four repos of their own. Users 0 and 1 share theirs.
    stars_df = spark.range(500_000).selectExpr(
        "id DIV 5 AS user_id",
        "IF(id % 5 = 0, 'viral/repo', concat(greatest(id DIV 5, 1), '/', id % 5)) AS repo",
        "timestamp_seconds(1700000000) AS starred_at",
    )
    assert collect_sorted_rows(
        lockstep_pairs(stars_df), "user_a", "user_b", "repos"
    ) == [(0, 1, 5)]
    assert collect_sorted_rows(lookalike_users(stars_df)) == [(0, 1, 5, 1.0)]


def test_avoids_pair_explosion_for_user_who_starred_every_repo(spark):
    # User -1 is the only user that any two of the 30,000 repos have in common.
    stars_df = spark.range(300_000).selectExpr(
        "IF(id % 10 = 0, -1, id) AS user_id",
        "format_string('o/%05d', id DIV 10) AS repo",
    )
    assert association_rules(stars_df).isEmpty()
    top_match_counts_df = (
        most_similar(stars_df, size=1).groupBy("similar_repo", "jaccard").count()
    )
    assert collect_sorted_rows(top_match_counts_df) == [
        ("o/00000", 1 / 19, 29_999),
        ("o/00001", 1 / 19, 1),
    ]


def test_avoids_pair_explosion_for_fifty_hot_users(spark):
    # Each of 50 users stars 20,000 repos, offset by 4,000 per user. A naive self-join would produce ten billion pairs.
    stars_df = spark.range(1_000_000).selectExpr(
        "id % 50 AS user_id",
        "format_string('o/%06d', id % 50 * 4000 + id DIV 50) AS repo",
    )
    assert association_rules(stars_df).isEmpty()
    top_matches_df = most_similar(stars_df, size=1).selectExpr(
        "jaccard",
        "int(right(similar_repo, 6)) - int(right(repo, 6)) DIV 4000 * 4000 AS place",
    )
    assert collect_sorted_rows(top_matches_df.groupBy("jaccard", "place").count()) == [
        (1.0, 0, 54 * 3999),
        (1.0, 1, 54),
    ]


def test_association_rules_do_not_shuffle_a_row_per_user_and_frequent_pair(
    spark, configure
):
    # Each of 100 left repos shares ten users with each of 100 right repos, and every user also stars one hub repo.
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stars_df = spark.range(100_000).selectExpr(
        "id AS user_id",
        "explode(array(concat('left/', id % 100), concat('right/', id DIV 1000), 'the/hub')) AS repo",
    )
    rules, shuffle_mb = measure_shuffle_megabytes(
        spark,
        lambda: collect_sorted_rows(association_rules(stars_df), "users", "confidence"),
    )
    assert Counter(rules) == {(10, 1.0): 10_000, (10, 0.01): 20_000}
    assert shuffle_mb < 40


def test_detects_ring_of_20000_accounts_without_enumerating_pairs(spark):
    # Ring members star five repos, each within a 400-second window. Another 20,000 users star only two of those repos.
    stars_df = spark.range(200_000).selectExpr(
        "id DIV 5 AS user_id",
        "IF(id < 100000 OR id % 5 < 2, concat('o/', id % 5), concat('own/', id)) AS repo",
        "timestamp_seconds(1700000000 + id % 5 * 9000 + pmod(hash(id), 400)) AS starred_at",
    )
    assert collect_sorted_rows(
        rings(stars_df).groupBy("ring_id", "ring_size").count()
    ) == [(0, 20_000, 20_000)]


def test_stars_with_same_user_and_timestamp_are_sorted_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    stars_df = spark.range(20_000).selectExpr(
        "1L AS user_id", "id AS repo", "timestamp_seconds(0) AS starred_at"
    )
    transitions = collect_sorted_rows(
        star_transitions(stars_df).select("repo", "previous_repo", spark_partition_id())
    )
    assert [previous_repo for _, previous_repo, _ in transitions] == [
        None,
        *range(19_999),
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in transitions).values()) < 4_000
    )
