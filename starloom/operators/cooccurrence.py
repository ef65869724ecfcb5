"""Item co-occurrence, computed as a sparse matrix product over tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.operators.joins import lookup, repartition_by_keys
from starloom.sources.scratch import materialize

TILE_SIZE = 256


def split_into_tiles(
    df: DataFrame, keys: Sequence[str], item_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Collect each group's distinct ``item_col`` values into sorted arrays: ``keys..., tile, tiles, items``.

    Most groups fit in one tile. Larger groups are hashed into ``tiles`` of about ``tile_size`` items, so no task
    has to hold an entire large group. An approximate count suffices because the tile count doesn't affect results.
    """
    tile_count = expr(
        f"int(ceil(approx_count_distinct({item_col}, 0.2) / {tile_size})) AS tiles"
    )
    large_groups = materialize(df.groupBy(*keys).agg(tile_count).filter("tiles > 1"))
    return (
        lookup(df, large_groups, keys, "left")
        .selectExpr(*keys, item_col, "coalesce(tiles, 1) AS tiles")
        .groupBy(
            *keys,
            expr(f"int(pmod(xxhash64({item_col}, {', '.join(keys)}), tiles)) AS tile"),
            "tiles",
        )
        .agg(expr(f"sort_array(collect_set({item_col})) AS items"))
    )


def cooccurring_pairs(tiled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each item pair once per group, as ``a < b``. Reads ``tiled`` three times, so materialize it first.

    Intended to feed an aggregate or filter, which Spark pipelines so that pairs are consumed as they are
    produced. Each tile pair of a large group is a separate row, and those rows are distributed across all
    tasks. The output is still quadratic in group size, so callers should first filter out rows that can't
    affect their result.
    """
    return (
        _pair_tiles(tiled, keys)
        .selectExpr("*", "posexplode(items) AS (place, one)")
        .selectExpr(
            *keys,
            "one",
            "explode(coalesce(other_items, slice(items, 1, place))) AS other",
        )
        .selectExpr(*keys, "least(one, other) AS a", "greatest(one, other) AS b")
    )


def pack_pairs(tiled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``cooccurring_pairs`` in compact form: each item ``a`` with arrays (``later``) of the greater items."""
    sides = "IF(other_items IS NULL, array(items), array(items, other_items))"
    return (
        _pair_tiles(tiled, keys)
        .selectExpr("*", f"posexplode({sides}) AS (side, own)")
        .selectExpr(
            *keys,
            "IF(side = 0, coalesce(other_items, items), items) AS others",
            "explode(own) AS a",
        )
        .filter("a < element_at(others, -1)")
        .selectExpr(*keys, "a", "filter(others, b -> b > a) AS later")
    )


def count_pairs(packed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``pack_pairs`` output into ``keys..., a, b, count``, partitioned by the keys and ``a``.

    Arrays are exploded only in the task that counts them, so individual pairs are never shuffled. Identical
    arrays are pre-aggregated to reduce skew from hot items.
    """
    array_counts = packed.groupBy(*keys, "a", "later").count()
    pairs = repartition_by_keys(array_counts, *keys, "a").selectExpr(
        *keys, "a", "explode(later) AS b", "count"
    )
    return pairs.groupBy(*keys, "a", "b").agg(F.sum("count").alias("count"))


def _pair_tiles(tiled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each tile's ``items``, both alone and paired with the ``other_items`` of each earlier tile in its group."""
    within_tile = tiled.filter("size(items) > 1").selectExpr(
        *keys, "tile", "tile AS other_tile", "items"
    )
    large_groups = tiled.filter("tiles > 1")
    cross_tile = lookup(
        large_groups.filter("tile > 0").selectExpr(
            *keys, "tile", "explode(sequence(0, tile - 1)) AS other_tile", "items"
        ),
        large_groups.selectExpr(
            *keys, "tile AS other_tile", "items AS other_items"
        ).hint("shuffle_hash"),
        [*keys, "other_tile"],
    )
    return repartition_by_keys(
        within_tile.unionByName(cross_tile, allowMissingColumns=True),
        *keys,
        "tile",
        "other_tile",
    )
