"""Salted joins of group aggregates back to their rows, for skewed data where one key may hold a third of all rows.

Each row gets one of 64 salts. The aggregate records its group's salts in a bitmask and is replicated only for
those salts. A hot key is therefore spread over 64 join keys, which adaptive query execution can split further,
while a single-row group needs no replication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, xxhash64

from starloom.operators.joins import lookup

NUM_SALTS = 64


def salt_column(*hash_columns: str) -> Column:
    """Build the ``salt`` column from a hash of ``hash_columns``, which should vary within a group."""
    return pmod(xxhash64(*hash_columns), lit(NUM_SALTS)).cast("int").alias("salt")


def collect_salts() -> Column:
    """Aggregate a group's ``salt`` values into the bitmask column ``salts``."""
    return expr("bit_or(shiftleft(1L, salt)) AS salts")


def salted_join(
    df: DataFrame,
    aggregates_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which has a ``salt`` column, to ``aggregates_df``, which has one row per key with its ``salts``."""
    used_salts = expr(
        f"filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    replicated_df = aggregates_df.withColumn("salt", explode(used_salts)).drop("salts")
    return lookup(df, replicated_df, [*join_keys, "salt"], how).drop("salt")
