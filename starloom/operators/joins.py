"""Joins and repartitioning for skewed keys and high fan-out transformations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starloom.session import get_shuffle_partitions

# Maximum number of keys to collect into a pushdown filter.
PUSHED_KEYS = 200
_REPLICATION_BATCH_SIZE = 100_000


def lookup(
    rows: DataFrame, details: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` (many per key) to ``details`` (few per key) using null-safe equality.

    Adaptive query execution (AQE) broadcasts ``details`` if it is small at runtime, and otherwise splits skewed
    partitions across tasks. Splitting requires both sides to come directly from a shuffle whose partitioning no
    adjacent aggregate or window relies on. A plain equi-join usually shares its shuffle with such an operator;
    a null-safe join is partitioned on derived keys, so it does not.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(details.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(rows: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose nullable ``key`` occurs in ``filter_df``, which may be evaluated twice.

    A small key set is pushed down as a predicate, so the scan can skip files and row groups with no matches.
    """
    keys = filter_df.select(key).distinct()
    values = [value for (value,) in keys.take(PUSHED_KEYS + 1)]
    if len(values) > PUSHED_KEYS:
        return lookup(rows, keys, key, "left_semi")
    matches_non_null = col(key).isin([value for value in values if value is not None])
    return rows.filter(
        matches_non_null | isnull(key) if None in values else matches_non_null
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_size_col: str,
    tile_size: int,
) -> DataFrame:
    """Run a salted many-to-many inner join that distributes each hot key's matches across tasks.

    A hot key can have small input and huge output, which AQE doesn't detect. Both sides must have
    ``key_size_col``, which is constant per key and approximates the key's row count in ``right``.
    The ``right`` rows are hashed into tiles, and each ``left`` row is replicated to every tile of its key.
    """
    tile_count = ceil(col(key_size_col) / tile_size)
    replicated = left.withColumn("_tile", explode(sequence(lit(0), tile_count - 1)))
    salted = right.withColumn("_tile", pmod(xxhash64(*right.columns), tile_count)).drop(
        key_size_col
    )
    join_keys = [*keys, "_tile"]
    return (
        repartition_by_keys(replicated, *join_keys)
        .join(repartition_by_keys(salted, *join_keys).hint("merge"), join_keys)
        .drop("_tile")
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` using the full shuffle partition count.

    Use before a high fan-out step: AQE sizes partitions by their input, so it would otherwise coalesce the
    compact rows into a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its ``count_col`` value, which must be positive, numbering each ``copy`` from 1.

    Copies are generated in batches to keep arrays small for large counts.
    """
    return (
        rows.selectExpr(
            "*",
            f"explode(sequence(1L, {count_col}, {_REPLICATION_BATCH_SIZE})) AS _first",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {_REPLICATION_BATCH_SIZE - 1}, {count_col}))) AS copy",
        )
        .drop("_first")
    )
