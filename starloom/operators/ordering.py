"""Row numbers, running totals, medians and top-k within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | str,
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of a positive ``weight`` within each group of ``keys``.

    A plain window would sort each group in one task. Instead, rows are evenly range-partitioned regardless of
    group size and summed within each partition. Only groups that cross a partition boundary need an offset, so
    there are at most two offsets per partition. Tied rows stay in one partition: pre-aggregate duplicates into
    one weighted row, or end ``order_by`` with a tie-breaker column.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys)
    subtotal = col("_part")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_part"))
        .select(
            *keys,
            "_range",
            (F.sum(subtotal).over(group_window.orderBy("_range")) - subtotal).alias(
                "_earlier"
            ),
            (F.sum(subtotal).over(group_window) - subtotal).alias("_elsewhere"),
        )
        .filter("_elsewhere > 0")
    )

    partition_window = Window.partitionBy(*keys, "_range")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        "running_total": F.sum(weight).over(running_window) + zeroifnull("_earlier"),
        "group_total": F.sum(weight).over(partition_window) + zeroifnull("_elsewhere"),
    }
    joined = lookup(partitioned, broadcast(offsets), [*keys, "_range"], "left")
    return joined.withColumns(totals).drop("_range", "_earlier", "_elsewhere")


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    numbered = with_running_total(df, keys, order_by, lit(1))
    return numbered.withColumnsRenamed(
        {"running_total": "position", "group_total": "group_size"}
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` and ``value_count`` of each group's non-null values, averaging two middle values if needed.

    Spark's built-in median holds all of a group's distinct values in the memory of one task.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    lower = f"min({value_col}) FILTER (WHERE 2 * running_total >= group_total)"
    upper = f"min({value_col}) FILTER (WHERE 2 * running_total > group_total)"
    return (
        with_running_total(value_counts, keys, [value_col], "_copies")
        .groupBy(*keys)
        .agg(
            expr(f"({lower} + {upper}) / 2 AS median"),
            expr("coalesce(sum(_copies), 0) AS value_count"),
        )
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("position")


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows overall, with their ``position``. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )
