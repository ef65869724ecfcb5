"""Readers for input tables: ``NAME.parquet`` files or directories, always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import Folder
from starloom.sources.tables import StoredTable
from starloom.sources.warehouse import TableSpec, Warehouse

STAR_COLUMNS = (
    "user_login",
    "user_id",
    "repo",
    "starred_at",
    "avatar_url",
    "html_url",
    "extracted_at",
)
STAR_SCHEMA = (
    "user_login string, user_id bigint, repo string, starred_at timestamp, "
    "avatar_url string, html_url string, extracted_at timestamp"
)

SCHEMAS = {
    "raw_stars": STAR_SCHEMA,
    "tracked_repos": "repo string, raw_table string, token_name string",
    "api_responses": (
        "response_id bigint, repo string, page int, status int, link string, "
        "rate_limit_reset bigint, body string, fetched_at timestamp"
    ),
    "extract_runs": (
        "run_id bigint, repo string, attempt int, started_at timestamp, finished_at timestamp, "
        "run_state string"
    ),
    "star_snapshots": f"run_id bigint, {STAR_SCHEMA}",
    "star_changes": (
        "change_id bigint, change_type string, user_login string, user_id bigint, repo string, "
        "changed_at timestamp, avatar_url string, html_url string, received_at timestamp"
    ),
    "account_labels": "user_id bigint, is_automated boolean",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame.

    If ``data_dir`` is also a warehouse containing a table of that name, the stored table takes precedence.
    This lets jobs that use the same directory for input and output build on each other's loads.
    """
    stored_table = _get_stored_table(spark, data_dir, table_name)
    if stored_table.exists():
        return stored_table.read()
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in micro-batches of ``max_batch_bytes``."""
    path = f"{data_dir}/{table_name}.parquet"
    if Folder(spark, path).is_file():
        # The streaming file source accepts directories and glob patterns, but not a single file.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def initialize_from_input(
    table: StoredTable, data_dir: str, input_name: str
) -> StoredTable:
    """Initialize a new table from an input table, if present in ``data_dir``. An existing table is left unchanged.

    Parquet input is referenced in place, so initialization copies no data regardless of the input's size.
    """
    if not table.exists():
        source_table = _get_stored_table(table.spark, data_dir, input_name)
        if source_table.exists():
            table.overwrite(
                table.read().unionByName(source_table.read(), allowMissingColumns=True)
            )
        elif Folder(table.spark, f"{data_dir}/{input_name}.parquet").exists():
            table.adopt(f"{data_dir}/{input_name}.parquet")
    return table


def _get_stored_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> StoredTable:
    return Warehouse(spark, data_dir).table(TableSpec(table_name, SCHEMAS[table_name]))
