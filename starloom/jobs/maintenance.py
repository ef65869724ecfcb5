"""Jobs for querying and maintaining a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starloom.session import create_small_df
from starloom.sources.inputs import read_input
from starloom.sources.raw_store import RawStore
from starloom.sources.warehouse import Warehouse


def query_warehouse(spark: SparkSession, output_dir: str, sql: str) -> DataFrame:
    """Register each warehouse table as a temp view of the same name and run a Spark SQL query."""
    warehouse = Warehouse(spark, output_dir)
    for table_name in warehouse.table_names():
        warehouse.read(table_name).createOrReplaceTempView(table_name)
    return spark.sql(sql)


def read_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str, raw_table: str
) -> DataFrame:
    """Read a tracked repo's stored rows by raw table name."""
    store = RawStore(Warehouse(spark, output_dir))
    return store.read_raw_table(read_input(spark, data_dir, "tracked_repos"), raw_table)


def compact_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Compact a table into one plain Parquet directory and return the superseded paths that can be deleted."""
    target_table = Warehouse(spark, output_dir).table(table)
    target_table.compact()
    return create_small_df(
        spark,
        [(path,) for path in target_table.superseded_paths()],
        "superseded_path string",
    )
