"""Jobs for audience overlap between repos and for user-repo graph analytics."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import audiences, communities, networks
from starloom.sources.inputs import read_input


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stars and exact distinct users by repo, by owner and overall."""
    return audiences.compute_owner_totals(read_input(spark, data_dir, "raw_stars"))


def repo_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap for every pair of repos with at least one user in common."""
    return audiences.compute_pair_overlap(read_input(spark, data_dir, "raw_stars"))


def similar_repos(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """List each repo's most similar repos by audience overlap."""
    return audiences.most_similar(read_input(spark, data_dir, "raw_stars"), size)


def repo_association_rules(
    spark: SparkSession, data_dir: str, min_users: int = 10
) -> DataFrame:
    """Mine association rules of the form: users who starred repos A and B also starred C."""
    return audiences.association_rules(
        read_input(spark, data_dir, "raw_stars"), min_users
    )


def repo_attention_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank repos by PageRank over the transitions between each user's consecutive stars."""
    return networks.compute_pagerank(
        read_input(spark, data_dir, "raw_stars"), iterations
    )


def related_repos_walk(
    spark: SparkSession, data_dir: str, origin: str, iterations: int = 10
) -> DataFrame:
    """Score each repo's proximity to an origin repo using personalized PageRank on the user-repo graph."""
    return networks.compute_personalized_pagerank(
        read_input(spark, data_dir, "raw_stars"), origin, iterations
    )


def audience_core(
    spark: SparkSession, data_dir: str, min_repos: int = 3, min_users: int = 10
) -> DataFrame:
    """Find the bipartite core: the largest subgraph in which all users and repos meet their minimum degree."""
    return networks.find_bipartite_core(
        read_input(spark, data_dir, "raw_stars"), min_repos, min_users
    )


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repos that share an audience."""
    return communities.find_communities(read_input(spark, data_dir, "raw_stars"))
