"""SparkSession setup for the CLI, and helpers that work with any session."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Exceptions that indicate a Spark or storage failure rather than a programming error.
STEP_ERRORS = (PySparkException, Py4JJavaError, OSError)

Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from spark-submit or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Page bodies and baskets are small to shuffle but expensive to process. Small partitions keep all cores busy.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Unlike Spark's default INT96, this type has the statistics that let time filters skip files.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Loops and multi-step jobs generate the same code repeatedly. These settings let Spark compile it once.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        # Capturing the Python call site of each column expression takes longer than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName("starloom")
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. If unset, use one per core in local mode and Spark's default otherwise."""
    if spark.conf.get(
        SHUFFLE_PARTITIONS, None
    ) is None and spark.sparkContext.master.startswith("local"):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def run_with_retries(step: Callable[[], Result], retries: int) -> Result:
    """Run an idempotent step, retrying up to ``retries`` times on Spark or storage errors."""
    for _ in range(retries):
        try:
            return step()
        except STEP_ERRORS:
            log.warning("A step failed; trying again", exc_info=True)
    return step()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. Arrow embeds the rows in the query plan, so reading them starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
