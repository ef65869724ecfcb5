"""Near-duplicate detection with SimHash: texts match if their 64-bit fingerprints are within a Hamming distance.

The bits are split into more blocks than the maximum distance, so matching fingerprints agree on whole blocks. Each
distinct fingerprint is assigned to one shard per combination of such blocks, keyed by their bits. Each shard is
indexed by one or more BK-trees of bounded size, and its fingerprints are searched against those trees only.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starloom.llm.batches import make_text_udf
from starloom.llm.bk_tree import BkTree
from starloom.llm.components import UnionFind, with_component_minimum
from starloom.llm.corpus import ROW_KEY, Documents
from starloom.llm.salting import salt_column, salted_join, collect_salts
from starloom.operators.joins import repartition_by_keys
from starloom.sources.scratch import materialize, materialize_with_count, materialized

HASH_SEED = 42
# Maximum number of tree nodes (16 bytes each) to broadcast. Above it, each tree is shuffled only to its shard's tasks.
MAX_BROADCAST_NODES = 500_000

_SHINGLE_BATCH_SIZE = 60_000


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group ``docs`` (``doc_id, text``) into connected components of fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the smallest id in the group, for each
    row. Fingerprints are deduplicated before the search, and no task emits more edges than it has fingerprints.

    Null and empty texts have fingerprint 0 and match like any other. Texts are never truncated. A bit that is set
    in exactly half of the shingle hashes is 0. Duplicate rows and rows with duplicate or null ids each get their
    own result; a group with only null ids has a null ``component_id``. Other columns are ignored. Empty input
    produces empty output.
    """
    grouped = _assign_groups(Documents(docs), shingle_words, max_distance)
    return grouped.selectExpr(
        "doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``simhash_groups``.

    Null ids sort last. Ties on the id are broken by a hash of the text.
    """
    documents = Documents(docs)
    grouped = _assign_groups(documents, shingle_words, max_distance)
    leader_keys = (
        grouped.filter("row_id = leader.row_id AND row_hash = leader.row_hash")
        .select(ROW_KEY)
        .distinct()
    )
    return documents.result(
        documents.beside(leader_keys, "left_semi").dropDuplicates(ROW_KEY)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bitwise majority of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace, and each shingle's words are joined by one space.
    A text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while (hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += hash_batch.size
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def find_hamming_edges(
    nodes: DataFrame,
    node_count: int,
    max_distance: int,
    tree_size: int = 2048,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return enough edges (``node, target``) to form the same components as all pairs within ``max_distance``.

    ``nodes`` holds ``node_count`` distinct fingerprints in its ``node`` column.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    masks = shard_masks(node_count, max_distance, tree_size)
    entry_count = len(masks) * node_count
    shard_parts = _partition_shards(
        nodes, masks, max(1, math.ceil(2 * entry_count / tree_size)), tree_size
    )
    tree_rows = shard_parts.mapInArrow(
        _build_trees,
        "shard bigint, part bigint, values array<bigint>, edges array<bigint>",
    )
    with materialized(tree_rows) as trees:
        # Edges are undirected, so each part only probes its own tree and those of earlier parts.
        probes = trees.selectExpr(
            "shard", "explode(sequence(0, part)) AS part", "values AS probes"
        )
        hinted_trees = (
            broadcast(trees) if entry_count <= broadcast_nodes else trees.hint("merge")
        )
        searches = repartition_by_keys(
            probes.join(hinted_trees, ["shard", "part"]), "shard", "part", "probes"
        )
        return materialize(
            searches.mapInArrow(
                partial(_search_trees, radius=max_distance),
                "node bigint, target bigint",
            )
        )


def shard_masks(node_count: int, max_distance: int, tree_size: int) -> list[int]:
    """Return signed bitmasks such that two fingerprints within ``max_distance`` are equal under at least one.

    A mask covers one block of bits, or up to three if ``node_count`` fingerprints would make the shards too large.
    """
    for blocks_per_mask in (1, 2, 3):
        num_blocks = min(max_distance + blocks_per_mask, 64)
        if node_count <= tree_size << 64 * blocks_per_mask // num_blocks:
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _assign_groups(
    documents: Documents, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint (``node``), with the key and id of its group's ``leader``."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    node = make_text_udf(partial(fingerprint, shingle_words=shingle_words), "bigint")(
        "text"
    ).alias("node")
    fingerprints = materialize(
        documents.rows.select(*ROW_KEY, "doc_id", node, salt_column(*ROW_KEY))
    )
    leader = F.min(struct(*ROW_KEY, "doc_id")).alias("leader")
    nodes, node_count = materialize_with_count(
        fingerprints.groupBy("node").agg(leader, collect_salts())
    )
    edges = find_hamming_edges(nodes, node_count, max_distance)
    return salted_join(
        fingerprints, with_component_minimum(nodes, edges, "leader"), ["node"]
    )


def _partition_shards(
    nodes: DataFrame, masks: list[int], num_shards: int, tree_size: int
) -> DataFrame:
    """Hash-partition the fingerprints (``values``) of each ``shard`` into ``part``s of up to about ``tree_size``."""
    shard_ids = [
        expr(f"pmod(xxhash64({mask}L, node & {mask}L), {num_shards})") for mask in masks
    ]
    entries = nodes.select(
        "node",
        salt_column("node"),
        explode(array_distinct(array(*shard_ids))).alias("shard"),
    )
    part_counts = entries.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("parts"), collect_salts()
    )
    return (
        salted_join(entries, part_counts, ["shard"])
        .groupBy("shard", pmod(xxhash64("shard", "node"), col("parts")).alias("part"))
        .agg(sort_array(collect_list("node")).alias("values"))
    )


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, values in enumerate(batch["values"]):
            tree = BkTree.of(values.values.to_numpy())
            key_columns = {
                name: batch[name][row : row + 1] for name in ("shard", "part")
            }
            yield pa.record_batch(
                key_columns | {"values": [tree.values], "edges": [tree.edges]}
            )


def _search_trees(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(batch["values"], batch["edges"], batch["probes"]):
            values, edges, probes = (
                list_scalar.values.to_numpy() for list_scalar in row
            )
            nodes, node_indices = np.unique(
                np.append(probes, values), return_inverse=True
            )
            union_find = UnionFind(len(nodes))
            for probe_indices, match_indices in BkTree(values, edges).search(
                probes, radius
            ):
                union_find.link(
                    node_indices[probe_indices],
                    node_indices[len(probes) + match_indices],
                )
            targets = nodes[union_find.roots]
            yield pa.record_batch({"node": nodes, "target": targets}).filter(
                nodes != targets
            )
