"""Per-task community detection on a graph block: its nodes' ``edges`` and their endpoints' communities (``ends``).

Weights are normalized by the graph's total weight. Rows are sorted first, so input order never affects tie-breaking.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sweep(
    edges: pa.Table,
    ends: pa.Table,
    *,
    blocks: int,
    trials: int,
    move_share: float,
    tolerance: float,
    seed: int
) -> pa.Table:
    """Return each node's label and modularity term, and its proposed label (``wish``) and ``gain`` in the best trial."""
    block = _Block(edges, ends, blocks)
    rng = np.random.default_rng([seed, edges["block"][0].as_py()])
    results = (
        block.search(rng, move_share if blocks > 1 else 1, tolerance)
        for _ in range(trials)
    )
    gain, proposed = max(results, key=lambda result: result[0].sum())
    local_nodes = block.own
    current = block.group[block.own]
    is_internal = block.group[block.sources] == block.group[block.targets]
    internal_weight = np.bincount(block.sources, block.weights * is_internal)[
        local_nodes
    ]
    return pa.table(
        {
            "node": block.nodes[local_nodes],
            "degree": block.degree,
            "label": block.labels[current],
            "modularity": internal_weight - block.degree * block.volume[current],
            "wish": block.labels[proposed],
            "gain": gain,
        }
    )


def merge_edges(edges: pa.Table, ends: pa.Table) -> pa.Table:
    """Sum the block's edge weights by source and target community."""
    block = _Block(edges, ends)
    pair_ids = (
        block.group[block.sources] * len(block.labels) + block.group[block.targets]
    )
    unique_pair_ids, pair_index = np.unique(pair_ids, return_inverse=True)
    node, target = np.divmod(unique_pair_ids, len(block.labels))
    weight = np.bincount(pair_index, block.weights)
    return pa.table(
        {"node": block.labels[node], "target": block.labels[target], "weight": weight}
    )


class _Block:
    """A block whose nodes and communities are indices into ``nodes`` and ``labels``. Only local (``own``) nodes move."""

    def __init__(self, edges: pa.Table, ends: pa.Table, blocks: int = 1):
        ends = ends.sort_by("node")
        self.blocks = blocks
        self.nodes = ends["node"].to_numpy()
        self.labels, first, self.group = np.unique(
            ends["label"].to_numpy(), return_index=True, return_inverse=True
        )
        self.volume = ends["volume"].to_numpy()[first].astype(float)
        self.size = ends["size"].to_numpy()[first]

        sources, targets = (
            np.searchsorted(self.nodes, edges[column].to_numpy())
            for column in ("node", "target")
        )
        order = np.argsort(sources * len(self.nodes) + targets)
        self.sources = sources[order]
        self.targets = targets[order]
        self.weights = edges["weight"].to_numpy()[order].astype(float)
        self.own, offsets = np.unique(self.sources, return_index=True)
        self.rows = list(
            zip(
                np.split(self.targets, offsets[1:]), np.split(self.weights, offsets[1:])
            )
        )
        self.degree = np.add.reduceat(self.weights, offsets)

        # A singleton in another block may only be joined from a lower-volume community, or the two could swap labels.
        self.rank = np.argsort(np.argsort(self.volume, kind="stable"))
        self.admits_below = np.where(self.size > 1, len(self.labels), self.rank)
        self.admits_below[self.group[self.own]] = len(self.labels)

    def search(
        self, rng: np.random.Generator, move_share: float, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Move sampled nodes in random order, then whole communities. Return each local node's gain and community."""
        membership = self.group.copy()
        gains = np.zeros(len(self.own))
        volume = self.volume.copy()
        volume_delta = np.zeros(len(self.labels))
        link_weights = np.zeros(len(self.labels))

        def update_volume(label: int, degree: float) -> None:
            # Every other block is likely to add as much volume to the community, lowering the gain for further nodes.
            volume_delta[label] += degree
            volume[label] = self.volume[label] + max(
                volume_delta[label], self.blocks * volume_delta[label]
            )

        def try_move(
            members: np.ndarray, degree: float, targets: np.ndarray, weights: np.ndarray
        ) -> float:
            current = membership[self.own[members[0]]]
            candidates = membership[targets]
            update_volume(current, -degree)
            np.add.at(link_weights, candidates, weights)
            scores = link_weights[candidates] - degree * volume[candidates]
            scores[self.admits_below[candidates] <= self.rank[current]] = -np.inf
            best = scores.argmax()
            gain = 2 * (scores[best] - link_weights[current] + degree * volume[current])
            link_weights[candidates] = 0
            label, gain = (
                (candidates[best], gain) if gain > 1e-6 * degree else (current, 0)
            )
            update_volume(label, degree)
            membership[self.own[members]] = label
            gains[members[0]] += gain
            return gain

        sampled = np.flatnonzero(rng.random(len(self.own)) < move_share)
        node_sets, is_community_phase = list(self._movers(sampled[:, None])), False
        while True:
            passes = 0
            while (
                sum(try_move(*node_sets[i]) for i in rng.permutation(len(node_sets)))
                > tolerance * gains.sum()
            ):
                passes += 1
            if is_community_phase and not passes:
                return gains, membership[self.own]
            node_sets, is_community_phase = (
                list(self._movers(self._whole_groups(membership))),
                True,
            )

    def _movers(self, node_sets: np.ndarray | list[np.ndarray]) -> Iterator[tuple]:
        """Yield the members, total degree and external edges of each local node set that has external edges."""
        for members in node_sets:
            targets, weights = map(
                np.concatenate, zip(*(self.rows[member] for member in members))
            )
            is_external = ~np.isin(targets, self.own[members], kind="sort")
            if is_external.any():
                yield members, self.degree[members].sum(), targets[
                    is_external
                ], weights[is_external]

    def _whole_groups(self, membership: np.ndarray) -> list[np.ndarray]:
        """Return the members of each community contained entirely in this block."""
        remote_counts = self.size - np.bincount(
            self.group[self.own], minlength=len(self.labels)
        )
        labels = membership[self.own]
        members = np.argsort(labels, kind="stable")
        communities = np.split(members, np.flatnonzero(np.diff(labels[members])) + 1)
        return [
            community
            for community in communities
            if not remote_counts[labels[community[0]]]
        ]
