"""Versioned Parquet tables with atomic, retry-safe writes.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and partitioning by repo creates
millions of small files. Each write therefore goes to a new numbered subdirectory, a *load*, and is committed once
Spark writes its ``_SUCCESS`` marker. A read scans the last full load and all later loads, with an anti-join to
exclude rows superseded by a later write of the same key. Stored files are never modified or deleted. Concurrent
writers to the same table are not supported.
"""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from starloom.sources.files import Folder

log = logging.getLogger(__name__)

ADOPTED = "adopted"
FULL = "full"
APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

# Compact a table once its total size exceeds this multiple of its first load, which keeps the cost of
# compaction proportional to the amount of data written.
MAX_GROWTH_FACTOR = 3
# Fixed overhead of reading a load of any size, expressed in bytes.
LOAD_OVERHEAD_BYTES = 4 << 20
# Below this read cost, compaction isn't worth a Spark job.
SMALL_TABLE_BYTES = 100 << 20

# Paths relative to a load directory. Data scans ignore names that begin with an underscore.
_SUCCESS_MARKER = "_SUCCESS"
_EXTERNAL_PATH_FILE = "_path"
_REPLACED_KEYS = "_replaced/keys"


class Load(NamedTuple):
    """Metadata for one table write, encoded in its directory name. The tag identifies the write's input."""

    number: int
    kind: str
    key: tuple[str, ...]
    tag: str

    @classmethod
    def from_folder(cls, name: str) -> "Load":
        number, operation, *tag = name.removeprefix("_load=").split("-", 2)
        kind, *key = operation.split(".")
        return cls(int(number), kind, tuple(key), "".join(tag))

    @property
    def folder(self) -> str:
        name = f"_load={self.number:010d}-{'.'.join((self.kind, *self.key))}"
        return f"{name}-{self.tag}" if self.tag else name


class StoredTable:
    """A table that supports overwrite, append, and upsert or replace by ``key``. Keys need not be unique."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = tuple(key)
        self._schema = StructType.fromDDL(schema) if schema else None
        self._folder = Folder(spark, path)

    def loads(self) -> list[Load]:
        """Return the committed loads from the last full or adopted load onward, oldest first."""
        active_loads = []
        for load in reversed(self._attempts()):
            if self._folder.holds(f"{load.folder}/{_SUCCESS_MARKER}"):
                active_loads.append(load)
                if load.kind in (FULL, ADOPTED):
                    break
        return active_loads[::-1]

    def exists(self) -> bool:
        """Return whether the table has a committed load."""
        return bool(self.loads())

    def last_tag(self) -> str:
        """Return the latest load's tag, or an empty string if there is none. Restarted jobs use it to resume."""
        loads = self.loads()
        return loads[-1].tag if loads else ""

    def start_with(self, build_initial_df: Callable[[], DataFrame]) -> "StoredTable":
        """Initialize the table from ``build_initial_df`` if it does not exist."""
        if not self.exists():
            self.overwrite(build_initial_df())
        return self

    def adopt(self, parquet_path: str) -> None:
        """Point the table at external Parquet data without copying it. The data must exist until the next full load."""
        load_dir = self._next_load(ADOPTED, "").folder
        self._folder.write_text(
            f"{load_dir}/{_EXTERNAL_PATH_FILE}",
            Folder(self.spark, parquet_path).full_path(),
        )
        self._folder.write_text(f"{load_dir}/{_SUCCESS_MARKER}", "")

    def overwrite(self, rows: DataFrame, tag: str = "") -> None:
        """Replace all rows."""
        self._schema = rows.schema
        self._write(rows, FULL, tag)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows, unless the latest load has the same tag."""
        self._change(rows, APPEND, tag)

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Insert ``rows``, replacing all existing rows with matching keys, unless the latest load has the same tag."""
        self._change(rows, UPSERT, tag)

    def replace(self, keys: DataFrame, rows: DataFrame, tag: str = "") -> None:
        """Atomically delete all rows matching ``keys`` and insert ``rows``. A key without new rows is deleted."""
        self._change(rows, REPLACE, tag, keys.select(*self.key))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame."""
        loads = self.loads()
        if not loads and self._schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        keyed_loads = [load for load in loads[1:] if load.key]
        if not keyed_loads:
            return self.read_loads(loads)

        last_keyed_index = loads.index(keyed_loads[-1])
        key = keyed_loads[-1].key
        join_condition = " AND ".join(
            f"old.{column} <=> new.{column}" for column in key
        )
        older_df = self._scan(loads[:last_keyed_index]).alias("old")
        rewritten_keys_df = self._rewritten_keys(keyed_loads, key).alias("new")
        retained_df = older_df.join(
            rewritten_keys_df,
            expr(f"{join_condition} AND old._number < new._number"),
            "left_anti",
        )
        return retained_df.drop("_number").unionByName(
            self.read_loads(loads[last_keyed_index:])
        )

    def stream(self) -> DataFrame:
        """Read the last full load as a stream that emits all rows in its first micro-batch."""
        return self.spark.readStream.schema(self.read().schema).parquet(
            self._rows_path(self.loads()[0])
        )

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Return the rows written by the given loads."""
        return self._scan(loads).drop("_number")

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest load."""
        return self.read_loads(self.loads()[-1:])

    def compact(self) -> None:
        """Rewrite the table as a single full load, so that reading it is a plain scan."""
        loads = self.loads()
        if any(load.kind != FULL for load in loads):
            self.overwrite(self.read(), loads[-1].tag)

    def superseded_paths(self) -> list[str]:
        """Return the directories older than the last full load, which a retention policy may remove."""
        active_loads = self.loads()
        return [
            self._path_of(load)
            for load in self._attempts()
            if active_loads and load < active_loads[0]
        ]

    def _attempts(self) -> list[Load]:
        return [
            Load.from_folder(name)
            for name in self._folder.children()
            if name.startswith("_load=")
        ]

    def _next_load(self, kind: str, tag: str) -> Load:
        number = max((attempt.number for attempt in self._attempts()), default=0) + 1
        return Load(number, kind, self.key if kind in (UPSERT, REPLACE) else (), tag)

    def _path_of(self, load: Load) -> str:
        return f"{self.path}/{load.folder}"

    def _rows_path(self, load: Load) -> str:
        return (
            self._folder.read_text(f"{load.folder}/{_EXTERNAL_PATH_FILE}")
            if load.kind == ADOPTED
            else self._path_of(load)
        )

    def _change(
        self, rows: DataFrame, kind: str, tag: str, keys: DataFrame | None = None
    ) -> None:
        if kind != APPEND and not self.key:
            raise ValueError(f"{self.path} was opened without a key")
        self._schema = self._schema or rows.schema
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in self._schema
        }:
            raise ValueError(
                f"{self.path} holds {self._schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        loads = self.loads()
        if tag and loads and loads[-1].tag == tag:
            return
        if self._is_fragmented(loads):
            self.compact()
        self._write(rows, kind, tag, keys)

    def _is_fragmented(self, loads: Sequence[Load]) -> bool:
        # Only check sizes when the number of loads is a power of two.
        if len(loads) <= MAX_GROWTH_FACTOR or len(loads).bit_count() > 1:
            return False
        read_costs = [
            Folder(self.spark, self._rows_path(load)).size() + LOAD_OVERHEAD_BYTES
            for load in loads
        ]
        return sum(read_costs) > max(
            MAX_GROWTH_FACTOR * read_costs[0], SMALL_TABLE_BYTES
        )

    def _write(
        self, rows: DataFrame, kind: str, tag: str, keys: DataFrame | None = None
    ) -> None:
        load = self._next_load(kind, tag)
        path = self._path_of(load)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if keys is not None:
            # Store the keys separately from the data so that the planner's size estimate for them stays small.
            keys.withColumn("_number", lit(load.number)).write.parquet(
                f"{path}/{_REPLACED_KEYS}"
            )
            writer = writer.mode("append")
        writer.parquet(path)
        log.info("Wrote %s", path)

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        """Read the given loads, adding each row's load number as ``_number``."""
        self._schema = (
            self._schema
            or self.spark.read.parquet(self._rows_path(self.loads()[-1])).schema
        )
        # Partition discovery reads _load from the directory names, so one scan covers any number of loads.
        reader = self.spark.read.schema(
            StructType([*self._schema.fields, StructField("_load", StringType())])
        )
        managed_paths = [self._path_of(load) for load in loads if load.kind != ADOPTED]
        df = (
            reader.option("basePath", self.path).parquet(*managed_paths)
            if managed_paths
            else reader.parquet().limit(0)
        )
        df = df.selectExpr(*self._schema.names, "int(left(_load, 10)) AS _number")
        if len(managed_paths) < len(loads):
            external_df = self.spark.read.schema(self._schema).parquet(
                self._rows_path(loads[0])
            )
            df = external_df.selectExpr(
                *self._schema.names, f"{loads[0].number} AS _number"
            ).union(df)
        return df

    def _rewritten_keys(self, loads: Sequence[Load], key: Sequence[str]) -> DataFrame:
        """Return the keys upserted or replaced by the given loads, each with its latest load ``_number``."""
        key_dfs = []
        if upsert_loads := [load for load in loads if load.kind == UPSERT]:
            key_dfs.append(self._scan(upsert_loads).select(*key, "_number"))
        if key_paths := [
            f"{self._path_of(load)}/{_REPLACED_KEYS}"
            for load in loads
            if load.kind == REPLACE
        ]:
            schema = StructType([self._schema[column] for column in key]).add(
                "_number", "integer"
            )
            key_dfs.append(self.spark.read.schema(schema).parquet(*key_paths))
        all_keys_df = reduce(DataFrame.unionByName, key_dfs)
        return (
            all_keys_df
            if len(loads) == 1
            else all_keys_df.groupBy(*key).agg(F.max("_number").alias("_number"))
        )
