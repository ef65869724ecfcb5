"""Materialize intermediate results to the shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any, NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum row count for which a single task is faster than a shuffle.
FEW_ROWS = 100_000

# This process writes all scratch data under one new directory with this name. Nothing outside it is ever deleted.
_RUN_FOLDER = f"starloom-{uuid4().hex}"
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_scratch_root(spark)}/{_RUN_FOLDER}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and return a DataFrame that reads them back.

    Besides truncating lineage, this gives the planner accurate size statistics for choosing between
    broadcast and shuffle joins. ``checkpoint()`` keeps the old estimate, whose error compounds in loops.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=count("*"))
    return materialized_df, metrics["row_count"]


class MaterializedRows(NamedTuple):
    """A materialized DataFrame, and whether it was small enough to coalesce to a single partition."""

    rows: DataFrame
    are_few: bool


def materialize_and_coalesce(rows: DataFrame) -> MaterializedRows:
    """Materialize a narrow, usually small DataFrame. If it is small, coalesce to one partition to avoid later shuffles."""
    materialized_df, row_count = materialize_with_count(rows)
    return (
        MaterializedRows(materialized_df.coalesce(1), True)
        if row_count <= FEW_ROWS
        else MaterializedRows(materialized_df, False)
    )


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _remove_scratch(df.sparkSession, path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows for the duration of a ``with`` block."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def scratch_cleared_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete all of this process's scratch data when the block exits, invalidating DataFrames that read from it."""
    run_dir = f"{_get_scratch_root(spark)}/{_RUN_FOLDER}"
    try:
        yield
    finally:
        _remove_scratch(spark, run_dir)


def _remove_scratch(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="starloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
