"""Remove boilerplate by deduplicating lines that appear in many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bit_or,
    btrim,
    col,
    collect_set,
    count,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    size,
    split,
    substring,
    when,
    zeroifnull,
)

from starloom.llm.corpus import (
    DIGEST_COLUMNS,
    ROW_KEY,
    Documents,
    ascii_lower,
    digest,
    null_to_empty,
)
from starloom.llm.salting import salt_column, salted_join, collect_salts
from starloom.sources.scratch import materialize, materialized

_WHITE_SPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20, report: bool = True
) -> DataFrame:
    """Deduplicate lines found in at least ``min_documents`` documents, keeping them in the one with the largest id.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z; normalised lines shorter than
    ``min_length`` characters are always kept. Returns every row of ``docs`` (``doc_id, text``) with ``text`` set to
    the remaining lines. If ``report`` is true, adds ``n_lines`` (the original count) and ``n_dropped``. Lines are
    shuffled only as hashes, and each text is shuffled once.

    Null texts stay null; null and empty texts count as one empty line. Texts are never truncated. Rows with the
    same id, including duplicates, count as one document, so there are no ties; a null id sorts lowest. Other
    columns are preserved unless they collide with an output column. Empty input returns an empty DataFrame.
    """
    documents = Documents(docs)
    with materialized(_hash_lines(documents.rows, min_length)) as line_hashes_df:
        drop_positions_df = materialize(
            _positions_to_drop(line_hashes_df, min_documents)
        )

    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), position -> lines[position])"
    )
    output_columns = {
        "text": when(isnull("dropped"), col("text")).otherwise(
            array_join(remaining_lines, "\n")
        ),
        "n_lines": size("lines").cast("bigint"),
        "n_dropped": zeroifnull(array_size("dropped")).cast("bigint"),
    }
    deduped_df = (
        documents.beside(drop_positions_df)
        .withColumn("lines", _split_lines())
        .withColumns(output_columns)
    )
    return (
        documents.result(deduped_df, "n_lines", "n_dropped")
        if report
        else documents.result(deduped_df)
    )


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _hash_lines(df: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and digest of each normalised line with at least ``min_length`` characters."""
    return (
        df.select(
            *ROW_KEY, "doc_id", posexplode(_split_lines()).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(_WHITE_SPACE)))
        .filter(length(substring("line", 1, min_length)) >= min_length)
        .withColumn("line", ascii_lower(col("line")))
        .select(*ROW_KEY, "doc_id", "position", *digest("line"), salt_column(*ROW_KEY))
    )


def _positions_to_drop(line_hashes_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the line positions to remove from each affected document, as the array column ``dropped``."""
    doc_lines_df = line_hashes_df.groupBy(*DIGEST_COLUMNS, "doc_id").agg(
        collect_salts()
    )
    common_lines_df = (
        doc_lines_df.groupBy(DIGEST_COLUMNS)
        .agg(
            count("*").alias("holders"),
            F.max("doc_id").alias("keeper"),
            bit_or("salts").alias("salts"),
        )
        .filter(col("holders") >= min_documents)
    )
    return (
        salted_join(line_hashes_df, common_lines_df, DIGEST_COLUMNS)
        .filter("NOT doc_id <=> keeper")
        .groupBy(ROW_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
