"""Lifecycle management for streaming queries: start, resume and await termination.

Every query must produce the same result however late a row arrives, so none uses a watermark. State
therefore grows with the number of distinct keys, and is stored in RocksDB rather than on the executor heap.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from starloom.sources.scratch import materialized
from starloom.sources.warehouse import TableSpec, Warehouse

# State store defaults, applied at query start unless already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a query temporarily modifies the session config, so starts are serialized across threads.
_query_start_lock = Lock()


class Streams:
    """Runs streaming queries that write their output and checkpoints to one warehouse.

    With a trigger ``interval`` such as '1 minute', queries run until stopped. Without one, they process all available
    data and terminate. In both cases, the next run resumes from the checkpoint.
    """

    def __init__(self, warehouse: Warehouse, interval: str | None = None):
        self.warehouse = warehouse
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def upsert_into(self, spec: TableSpec, updates_df: DataFrame) -> None:
        """Upsert the updated rows of a streaming aggregation into a table. Replaying a batch is idempotent."""
        self._start(
            spec.name,
            updates_df,
            "update",
            lambda batch_df, _: self.warehouse.table(spec).upsert(batch_df),
        )

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``write_batch`` with each micro-batch, materialized for reuse, and a tag that is stable across replays."""

        def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
            # Spark commits state only when the whole batch is computed, so compute it even if it was already written.
            with materialized(batch_df) as materialized_df:
                write_batch(materialized_df, f"batch{batch_id}")

        self._start(name, stream_df, output_mode, materialize_and_write)

    def wait(self) -> Warehouse:
        """Block until all queries terminate and return the warehouse. If one fails, stop the others and raise."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in self.queries:
                query.stop()
        return self.warehouse

    def _start(
        self,
        name: str,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**self._trigger)
        )
        spark = stream_df.sparkSession
        with _query_start_lock, _temporary_conf_defaults(
            spark,
            STATE_SETTINGS | {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))},
        ):
            self.queries.append(
                writer.start(
                    checkpointLocation=f"{self.warehouse.root}/checkpoints/{name}"
                )
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
