"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.session import create_small_df

Docs = Sequence[tuple[int | None, str | None]]


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` space-separated random words of two to six letters."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_documents_df(spark: SparkSession, rows: Docs) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add string columns named after ``extra_columns`` and some operator-internal columns to test name collisions."""
    common_columns = (
        "row_id",
        "row_hash",
        "salt",
        "salts",
        "position",
        "node",
        "count",
        "carried_2",
        "odd.`name",
    )
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name.replace('`', '``')}`"
            for name in (*common_columns, *extra_columns)
        ),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node ID."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def _make_word(word_id: int) -> str:
    return "w" + "".join("aeioubdgkt"[int(digit)] for digit in str(word_id))


EDGE_CASE_DOCS: Docs = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f "),
    (-4, "one"),
    (
        -5,
        "Été İstanbul \U0001f600 é ΣΟΦΟΣ\x1c\x85  \x00 <|endoftext|> it's\r\n\r\n end ",
    ),
    (-6, generate_text(60, seed=-6)),
    (-6, generate_text(60, seed=-6)),
    (-7, generate_text(50, seed=-70)),
    (-7, generate_text(50, seed=-71)),
    (None, generate_text(45, seed=-80)),
    (None, None),
    (2**63 - 1, generate_text(40, seed=-90)),
    (-10, generate_text(70_000, seed=-100)),
    (-11, "x" * 20_000),
]
