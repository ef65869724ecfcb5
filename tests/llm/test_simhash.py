import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starloom.llm import bk_tree
from starloom.llm.bk_tree import BkTree, hamming
from starloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    shard_masks,
    simhash_groups,
)
from starloom.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    find_connected_components,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    rng = random.Random(0)
    cluster_centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(count)
    )
    return np.unique(
        np.array(
            [rng.choice(cluster_centers) ^ mask for mask in flip_masks], np.uint64
        ).view(np.int64)
    )


def find_pairs_within_radius(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 2, 7])
def test_bk_tree_search_matches_brute_force(radius):
    tree = BkTree.of(generate_clustered_fingerprints(700))
    actual_pairs = {
        pair
        for query_indices, match_indices in tree.search(tree.values, radius)
        for pair in zip(query_indices, match_indices)
    }
    assert sorted((i, j) for i, j in actual_pairs if i < j) == find_pairs_within_radius(
        tree.values.tolist(), radius
    )


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    tree = BkTree.of(np.random.default_rng(0).integers(-(2**63), 2**63, 2000))
    comparison_counts = []
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda left, right: comparison_counts.append(len(left)) or hamming(left, right),
    )
    list(tree.search(tree.values, 2))
    assert sum(comparison_counts) < 0.15 * 2000**2


@pytest.mark.parametrize(
    ("count", "radius", "expected"),
    [(10**6, 2, 3), (10**11, 2, 6), (10**11, 3, 20), (5, 0, 1)],
)
def test_fingerprints_within_radius_share_at_least_one_shard(count, radius, expected):
    masks = shard_masks(count, radius, tree_size=2048)
    assert len(masks) == expected
    for flipped_bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize(("radius", "broadcast_nodes"), [(2, 0), (3, 10_000)])
def test_shard_splitting_preserves_connected_components(spark, radius, broadcast_nodes):
    fingerprints = generate_clustered_fingerprints(900).tolist()
    nodes_df = create_small_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "node bigint"
    )
    edges = find_hamming_edges(
        nodes_df,
        len(fingerprints),
        radius,
        tree_size=16,
        broadcast_nodes=broadcast_nodes,
    ).collect()
    actual_pairs = [
        (fingerprints.index(node), fingerprints.index(target)) for node, target in edges
    ]
    assert find_connected_components(
        len(fingerprints), actual_pairs
    ) == find_connected_components(
        len(fingerprints), find_pairs_within_radius(fingerprints, radius)
    )


def test_components_match_brute_force(spark):
    source_words = generate_text(1500, seed=1).split()
    rows = [(100 - i, " ".join(source_words[4 * i : 4 * i + 1200])) for i in range(40)]
    rows += [
        (200, generate_text(50, 2)),
        (201, generate_text(50, 2).upper().replace(" ", "\n")),
        (202, "a b c d"),
        *EDGE_CASE_DOCS,
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        len(rows), find_pairs_within_radius(fingerprints, 2)
    )
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    assert max(map(len, components)) > 5

    result_rows = simhash_groups(
        with_clashing_columns(make_documents_df(spark, rows), "fingerprint", "leader")
    ).collect()
    actual = sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    )
    assert actual == sort_rows(
        zip((doc_id for doc_id, _ in rows), fingerprints, min_ids)
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    duplicate_text = generate_text(30, seed=1)
    unique_text = generate_text(30, seed=2)
    rows = [
        *((i, duplicate_text) for i in range(5, 900)),
        (5, duplicate_text),
        (None, duplicate_text),
        (None, unique_text),
        (2, None),
        (3, ""),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "leader")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "leader") == [
        (2, None, "mine"),
        (5, duplicate_text, "mine"),
        (None, unique_text, "mine"),
    ]
