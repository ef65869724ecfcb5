"""Raw star data for all repos, stored in a single table that is overwritten per repo."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starloom.sources.inputs import STAR_COLUMNS, STAR_SCHEMA, initialize_from_input
from starloom.sources.warehouse import TableSpec, Warehouse

RAW_STARS = TableSpec("raw_stars", STAR_SCHEMA, key=("repo",))


class UnknownSourceError(LookupError):
    """Raised when a repo or raw table is not found in the sources."""


class RawStore:
    """Stores each repo's raw table. Replacing a set of repos is atomic and writes only their rows."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(RAW_STARS)

    def start_from(self, data_dir: str) -> "RawStore":
        """Initialize a new store from the ``raw_stars`` input, if present. An existing store is left unchanged."""
        initialize_from_input(self.table, data_dir, "raw_stars")
        return self

    def read(self) -> DataFrame:
        """Read the rows for all repos."""
        return self.table.read()

    def read_raw_table(self, sources: DataFrame, raw_table: str) -> DataFrame:
        """Read one source's rows by raw table name. If it has none, the result is empty but keeps the schema."""
        source = sources.filter(col("raw_table") == raw_table).first()
        if source is None:
            raise UnknownSourceError(raw_table)
        return self.read().filter(col("repo") == source.repo)

    def replace(self, repos: DataFrame, stars: DataFrame) -> None:
        """Replace all rows for ``repos`` with ``stars``. A repo with no rows in ``stars`` becomes empty."""
        self.table.replace(
            repos, stars.select(*STAR_COLUMNS).sortWithinPartitions("repo")
        )


def with_repo_sizes(repos: DataFrame, stars: DataFrame, how: str = "left") -> DataFrame:
    """Join each repo with its ``row_count`` (0 if it has no rows) and ``last_extracted_at`` from ``stars``."""
    return repos.join(repo_sizes(stars), "repo", how).fillna({"row_count": 0})


def repo_sizes(stars: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``last_extracted_at`` for each repo in ``stars``."""
    return stars.groupBy("repo").agg(
        expr("count(*) AS row_count"), expr("max(extracted_at) AS last_extracted_at")
    )
