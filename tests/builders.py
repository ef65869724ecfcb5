"""Test data builders for the input tables. All accounts, repos and URLs in the tests are fictional."""

import json
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starloom.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = count(1)


def utc_timestamp(text: str, **offset: float) -> datetime:
    """A UTC instant, like ``at("2024-01-05 10:00", hours=2)``."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc) + timedelta(
        **offset
    )


def make_star(
    user_id, repo, starred_at=utc_timestamp("2024-01-01"), **overrides
) -> dict:
    row = {
        "user_login": f"user{user_id}",
        "user_id": user_id,
        "repo": repo,
        "starred_at": starred_at,
    }
    return row | {"extracted_at": utc_timestamp("2025-07-01")} | overrides


def source(repo, token_name=None) -> dict:
    return {
        "repo": repo,
        "raw_table": "raw_" + repo.replace("/", "__"),
        "token_name": token_name,
    }


def make_api_item(user_id, starred_at="2024-01-01T00:00:00Z") -> dict:
    user = {
        "login": f"user{user_id}",
        "id": user_id,
        "avatar_url": "https://example.org/a",
        "html_url": None,
    }
    return {"starred_at": starred_at, "user": user}


def make_api_response(repo, page, user_ids=(), last_page=None, **overrides) -> dict:
    """Build a successful API response with one item per user. The default ``fetched_at`` increases with each call."""
    response_id = next(_ids)
    return {
        "response_id": response_id,
        "repo": repo,
        "page": page,
        "status": 200,
        "link": last_page
        and f'<https://example.org/stars?per_page=100&page={last_page}>; rel="last"',
        "body": json.dumps([make_api_item(user_id) for user_id in user_ids]),
        "fetched_at": utc_timestamp("2025-07-05", seconds=response_id),
    } | overrides


def make_extract_run(run_id, repo, started_at, run_state="success") -> dict:
    return {
        "run_id": run_id,
        "repo": repo,
        "attempt": 1,
        "started_at": started_at,
        "run_state": run_state,
    }


def make_change_event(change_type, user_id, repo, changed_at, **overrides) -> dict:
    row = {
        "change_id": next(_ids),
        "change_type": change_type,
        "user_login": f"user{user_id}",
        "user_id": user_id,
    }
    return (
        row
        | {
            "repo": repo,
            "changed_at": changed_at,
            "received_at": changed_at or utc_timestamp("2025-07-01"),
        }
        | overrides
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: _ARROW_TYPES[data_type] for column, data_type in fields}),
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table under ``input_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = input_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows), table_dir / f"{uuid4().hex}.parquet"
        )
    return str(input_dir)


def corrupt_parquet_rows(directory: Path) -> None:
    """Corrupt the row groups of a directory's Parquet files, keeping the footers, so only scans that skip them succeed."""
    for path in directory.rglob("*.parquet"):
        content = path.read_bytes()
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + b"\xff" * (footer_start - 4) + content[footer_start:]
        )
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = (tuple(row.values()) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
