import math
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from starloom.analytics.communities import find_communities, build_weighted_edges
from starloom.analytics.networks import (
    find_bipartite_core,
    compute_personalized_pagerank,
)
from starloom.jobs import audiences, pinned
from starloom.jobs.pinned import FEATURED_REPO
from starloom.models.baskets import user_repo_pairs_with_min_repos, build_user_baskets
from tests import brute_force
from tests.builders import (
    utc_timestamp,
    make_input_df,
    collect_sorted_rows,
    make_star,
    write_inputs,
)
from tests.comparison import run_sql
from tests.disk import measure_shuffle_megabytes


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def stars(request) -> list[dict]:
    """Return the dataset's stars plus a dangling node, an isolated repo and a separate two-repo component."""
    extra_stars = [
        make_star(-7, FEATURED_REPO),
        make_star(-7, "dead/end", utc_timestamp("2025-01-01")),
        make_star(-8, "all/alone"),
        make_star(-9, "x/1"),
        make_star(-9, "x/2"),
    ]
    return (
        run_sql(request.getfixturevalue(request.param), "FROM raw_stars").to_pylist()
        + extra_stars
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, stars) -> str:
    return write_inputs(tmp_path_factory.mktemp("network"), raw_stars=stars)


def test_attention_rank_matches_brute_force(spark, data_dir, stars):
    scores = dict(collect_sorted_rows(audiences.repo_attention_rank(spark, data_dir)))
    assert scores == pytest.approx(brute_force.compute_attention_rank(stars), rel=1e-10)
    assert sum(scores.values()) == pytest.approx(1)


def test_random_walk_matches_brute_force(spark, data_dir, stars):
    scores = dict(collect_sorted_rows(pinned.related_repos_walk(spark, data_dir)))
    assert scores == pytest.approx(
        brute_force.compute_random_walk_scores(
            brute_force.get_user_repo_edges(stars), FEATURED_REPO
        ),
        rel=1e-10,
    )
    assert scores["all/alone"] == 0


def test_bipartite_core_matches_brute_force(spark, data_dir, stars):
    expected = brute_force.compute_bipartite_core(
        brute_force.get_user_repo_edges(stars), 3, 10
    )
    assert collect_sorted_rows(audiences.audience_core(spark, data_dir)) == expected


def test_communities_are_connected_and_close_to_sequential_louvain(
    spark, data_dir, stars
):
    user_repo_edges = brute_force.get_user_repo_edges(stars)
    graph = brute_force.build_repo_graph(user_repo_edges)
    rows = collect_sorted_rows(audiences.repo_communities(spark, data_dir))
    members = defaultdict(set)
    for repo, community, _ in rows:
        members[community].add(repo)

    assert [repo for repo, *_ in rows] == sorted({repo for _, repo in user_repo_edges})
    assert all(
        (community, size) == (min(members[community]), len(members[community]))
        for _, community, size in rows
    )
    assert all(brute_force.is_connected(graph, repos) for repos in members.values())
    modularity = brute_force.modularity(
        brute_force.merge_nodes(graph, {repo: community for repo, community, _ in rows})
    )
    assert modularity >= 0.9 * brute_force.louvain_modularity(graph)


def test_edge_weights_are_exact_for_a_user_with_500_repos(spark):
    stars = [make_star(0, f"o/{n}") for n in range(500)] + [
        make_star(1 + n % 7, f"o/{n * n % 520}") for n in range(60)
    ]
    user_repo_df = user_repo_pairs_with_min_repos(
        build_user_baskets(make_input_df(spark, "raw_stars", stars)), 2
    )
    user_node_df = user_repo_df.selectExpr(
        "*", "1 AS trial", "repo AS node", "1 AS repos"
    )
    edges = collect_sorted_rows(build_weighted_edges(user_node_df).filter("weight > 0"))
    graph = brute_force.build_repo_graph(brute_force.get_user_repo_edges(stars))
    assert len(edges) == sum(map(len, graph.values()))
    assert all(
        math.isclose(weight, graph[node][target]) for node, target, weight in edges
    )


def test_community_detection_avoids_greedy_local_optimum_on_small_graph(spark):
    rng = Random(8)
    baskets = [
        rng.sample(range(8), rng.randrange(2, 5)) for _ in range(rng.randrange(5, 30))
    ]
    stars = [
        make_star(user, f"o/{number}")
        for user, basket in enumerate(baskets)
        for number in basket
    ]
    graph = brute_force.build_repo_graph(brute_force.get_user_repo_edges(stars))
    community_by_repo = dict(
        collect_sorted_rows(
            find_communities(make_input_df(spark, "raw_stars", stars)),
            "repo",
            "community",
        )
    )
    assert brute_force.modularity(
        brute_force.merge_nodes(graph, community_by_repo)
    ) >= 0.9 * brute_force.louvain_modularity(graph)


def test_replicating_user_baskets_does_not_change_communities(spark):
    rng = Random(8)
    baskets = [
        rng.sample(range(8), rng.randrange(2, 5)) for _ in range(rng.randrange(5, 30))
    ]
    base_stars, replicated_stars = (
        [
            make_star(user, f"o/{number}")
            for user, basket in enumerate(baskets * copies)
            for number in basket
        ]
        for copies in (1, 148)
    )
    assert len(replicated_stars) > 5_000
    graph = brute_force.build_repo_graph(
        brute_force.get_user_repo_edges(replicated_stars)
    )
    community_by_repo = dict(
        collect_sorted_rows(
            find_communities(make_input_df(spark, "raw_stars", replicated_stars)),
            "repo",
            "community",
        )
    )
    assert brute_force.modularity(
        brute_force.merge_nodes(graph, community_by_repo)
    ) >= 0.9 * brute_force.louvain_modularity(graph)
    assert community_by_repo == dict(
        collect_sorted_rows(
            find_communities(make_input_df(spark, "raw_stars", base_stars)),
            "repo",
            "community",
        )
    )


def test_user_who_starred_every_repo_does_not_merge_communities(spark):
    repos = [f"{topic}/{number}" for topic in "abc" for number in range(5)]
    stars = [
        make_star(ord(repo[0]) * 10 + user_offset, repo)
        for repo in repos
        for user_offset in range(3)
    ]
    stars += [make_star(0, repo) for repo in repos]
    communities_df = find_communities(
        make_input_df(spark, "raw_stars", stars), tile_size=5
    )
    assert collect_sorted_rows(communities_df) == [
        (repo, f"{repo[0]}/0", 5) for repo in repos
    ]


def test_community_detection_does_not_shuffle_multi_block_graph_per_trial(spark):
    # Each topic has 50 repos and three users. User -1 stars all 300 repos, which produces 90,000 edges.
    stars_df = spark.range(1_200).selectExpr(
        "IF(id < 300, -1, id DIV 50) AS user_id",
        "format_string('%d/%02d', id % 300 DIV 50, id % 50) AS repo",
    )
    communities, shuffle_mb = measure_shuffle_megabytes(
        spark, lambda: collect_sorted_rows(find_communities(stars_df))
    )
    assert communities == [
        (f"{topic}/{number:02}", f"{topic}/00", 50)
        for topic in range(6)
        for number in range(50)
    ]
    assert shuffle_mb < 6


def test_personalized_pagerank_is_empty_when_seed_repo_has_no_known_users(spark):
    assert compute_personalized_pagerank(
        make_input_df(
            spark, "raw_stars", [make_star(None, "o/a"), make_star(1, "o/b")]
        ),
        "o/a",
    ).isEmpty()


def test_bipartite_core_prunes_entire_path_attached_to_cycle(spark):
    repo_path = ["c/1", "c/2", "c/3", "c/1", *(f"tail/{number}" for number in range(6))]
    stars = [
        make_star(user, repo)
        for user, endpoints in enumerate(pairwise(repo_path))
        for repo in endpoints
    ]
    core = collect_sorted_rows(
        find_bipartite_core(
            make_input_df(spark, "raw_stars", stars), min_repos=2, min_users=2
        )
    )
    assert len(core) == 6 and core == brute_force.compute_bipartite_core(
        brute_force.get_user_repo_edges(stars), 2, 2
    )
