"""Corpus table schemas and readers, plus document helpers shared by all text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    split,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Non-null composite key that distinguishes rows by id and text. Sorts by id, with null ids last.
ROW_KEY = ["row_id", "row_hash"]
# The two halves of a 128-bit hash. With only 64 bits, a trillion values would produce thousands of collisions.
DIGEST_COLUMNS = ["digest_high", "digest_low"]

# Typical size of a Parquet row group, which a scan cannot split.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``NAME.parquet``; ``SCHEMAS`` lists the standard ones."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if the scan would leave half of them idle.

    Processing text costs far more than shuffling it. Tables with many files or row groups are not shuffled.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) > cores:
        return docs
    files = spark.read.format("binaryFile").load(f"{data_dir}/documents.parquet")
    total_bytes = files.agg(zeroifnull(F.sum("length"))).first()[0]
    return (
        docs.repartition(cores, "doc_id")
        if 2 * total_bytes <= cores * _ROW_GROUP_BYTES
        else docs
    )


class Documents:
    """Documents with a row key, so an operator can join its results back to the input.

    ``rows`` contains ``doc_id``, ``text`` and ``ROW_KEY``. All other columns pass through under internal aliases
    to avoid name collisions between the caller's columns and the operator's.
    """

    def __init__(self, docs: DataFrame):
        self._names = {
            (
                name.lower()
                if name.lower() in ("doc_id", "text")
                else f"carried_{index}"
            ): name
            for index, name in enumerate(docs.columns)
        }
        self.rows = docs.toDF(*self._names).select(
            "*",
            coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("row_id"),
            xxhash64(isnull("doc_id"), "text").alias("row_hash"),
        )

    def beside(self, annotations: DataFrame, how: str = "left") -> DataFrame:
        """Join to ``annotations`` (one small row per ``ROW_KEY``), using a shuffle hash join to avoid sorting texts."""
        return self.rows.join(annotations.hint("shuffle_hash"), ROW_KEY, how)

    def result(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the input columns' names and append ``added_cols``, which replace columns of the same name."""
        input_cols = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in added_cols
        ]
        return df.select(*input_cols, *added_cols)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return array_remove(split(null_to_empty(text), r"\s+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is all ASCII."""
    translated = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def digest(value: Column | str) -> list[Column]:
    """Hash a value into the two ``DIGEST_COLUMNS``."""
    return [
        xxhash64(lit(seed), value).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
