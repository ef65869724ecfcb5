"""Single-machine reference implementations of the graph algorithms, used to verify the distributed versions."""

from collections import Counter, defaultdict
from itertools import pairwise, permutations

Edges = set[tuple[int, str]]
Graph = dict[str, Counter]


def get_user_repo_edges(stars: list[dict]) -> Edges:
    return {
        (star["user_id"], star["repo"]) for star in stars if star["user_id"] is not None
    }


def compute_attention_rank(stars: list[dict]) -> dict[str, float]:
    paths = defaultdict(dict)
    valid_stars = (
        star for star in stars if star["user_id"] is not None and star["starred_at"]
    )
    for star in sorted(
        valid_stars, key=lambda star: (star["starred_at"], star["repo"])
    ):
        paths[star["user_id"]].setdefault(star["repo"])
    successors = {repo: [] for path in paths.values() for repo in path}
    for path in paths.values():
        for src, dst in pairwise(path):
            successors[src].append(dst)

    scores = dict.fromkeys(successors, 1 / len(successors))
    for _ in range(20):
        previous_scores = scores
        scores = dict.fromkeys(scores, 0.15 / len(scores))
        for repo, score in previous_scores.items():
            targets = successors[repo] or list(previous_scores)
            for target in targets:
                scores[target] += 0.85 * score / len(targets)
    return scores


def compute_random_walk_scores(edges: Edges, source_repo: str) -> dict[str, float]:
    user_degrees, repo_degrees = (Counter(nodes) for nodes in zip(*edges))
    scores = {source_repo: 1.0}
    for _ in range(10):
        user_scores = Counter()
        for user, repo in edges:
            user_scores[user] += scores.get(repo, 0) / repo_degrees[repo]
        scores = dict.fromkeys(repo_degrees, 0.0) | {source_repo: 0.15}
        for user, repo in edges:
            scores[repo] += 0.85 * user_scores[user] / user_degrees[user]
    return scores


def compute_bipartite_core(edges: Edges, min_repos: int, min_users: int) -> list[tuple]:
    degrees = Counter(node for edge in edges for node in edge)
    retained_edges = {
        (user, repo)
        for user, repo in edges
        if degrees[user] >= min_repos and degrees[repo] >= min_users
    }
    if retained_edges != edges:
        return compute_bipartite_core(retained_edges, min_repos, min_users)
    return sorted((user, repo, degrees[user], degrees[repo]) for user, repo in edges)


def build_repo_graph(edges: Edges) -> Graph:
    repos_by_user = defaultdict(list)
    graph = defaultdict(Counter)
    for user, repo in edges:
        repos_by_user[user].append(repo)
    for repos in repos_by_user.values():
        for src, dst in permutations(repos, 2):
            graph[src][dst] += 1 / (len(repos) - 1)
    return dict(graph)


def merge_nodes(graph: Graph, community: dict[str, str]) -> Graph:
    community_graph = defaultdict(Counter)
    for node, edges in graph.items():
        for neighbor, weight in edges.items():
            community_graph[community[node]][community[neighbor]] += weight
    return dict(community_graph)


def modularity(community_graph: Graph) -> float:
    """Return the modularity of the partition in which each node is its own community."""
    total_weight = sum(edges.total() for edges in community_graph.values())
    return sum(
        edges[node] / total_weight - (edges.total() / total_weight) ** 2
        for node, edges in community_graph.items()
    )


def louvain_modularity(graph: Graph) -> float:
    """Return the modularity achieved by the sequential Louvain algorithm."""
    degrees = {node: edges.total() for node, edges in graph.items()}
    total_weight = sum(degrees.values())
    volume = dict(degrees)
    community = {node: node for node in graph}
    moved = True
    while moved:
        moved = False
        for node in sorted(graph):
            previous_community = community[node]
            volume[previous_community] -= degrees[node]
            community_weights = Counter({previous_community: 1e-9})
            for neighbor in sorted(graph[node].keys() - {node}):
                community_weights[community[neighbor]] += graph[node][neighbor]
            modularity_gains = {
                label: weight - degrees[node] * volume[label] / total_weight
                for label, weight in community_weights.items()
            }
            community[node] = max(modularity_gains, key=modularity_gains.get)
            volume[community[node]] += degrees[node]
            moved |= community[node] != previous_community
    community_graph = merge_nodes(graph, community)
    return (
        modularity(graph)
        if len(community_graph) == len(graph)
        else louvain_modularity(community_graph)
    )


def is_connected(graph: Graph, nodes: set[str]) -> bool:
    visited, frontier = set(), {min(nodes)}
    while frontier:
        visited |= frontier
        frontier = {
            neighbor for node in frontier for neighbor in graph.get(node, ())
        } & nodes - visited
    return visited == nodes
