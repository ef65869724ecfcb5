"""Access to stored tables by name under a warehouse directory."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.session import run_concurrently
from starloom.sources.files import Folder
from starloom.sources.scratch import new_scratch_path
from starloom.sources.tables import StoredTable


class TableSpec(NamedTuple):
    """A table's name, its schema before the first write, and its key columns for upsert and replace."""

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()


class Warehouse:
    """A directory of named tables. ``root`` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def table(self, spec: TableSpec | str) -> StoredTable:
        """Return a handle to a table, which need not exist yet. A name alone is enough to read or overwrite it."""
        name, schema, key = TableSpec(spec) if isinstance(spec, str) else spec
        return StoredTable(self.spark, f"{self.root}/{name}", key, schema)

    def table_names(self) -> list[str]:
        """Return the names of the tables that have a committed load."""
        return [
            name
            for name in Folder(self.spark, self.root).children()
            if self.table(name).exists()
        ]

    def read(self, spec: TableSpec | str) -> DataFrame:
        """Return the current snapshot of a table."""
        return self.table(spec).read()

    def publish(self, spec: TableSpec | str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        table = self.table(spec)
        table.overwrite(df)
        return table.read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.publish, name, df) for name, df in tables.items()},
        )

    def section(self, name: str) -> "Warehouse":
        """Return a warehouse rooted at the given subdirectory."""
        return Warehouse(self.spark, f"{self.root}/{name}")
