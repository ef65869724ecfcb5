"""Turn raw documents into packed training sequences: filter, deduplicate lines, documents and passages, then pack.

Cheap stages run first so that expensive ones process less text. Line deduplication precedes near-duplicate detection
so that boilerplate causes neither false nor missed matches. Near-duplicate removal precedes passage deduplication,
which would otherwise erase every copy of a document.

Every stage processes texts without truncation, accepts null and duplicate IDs, and returns no rows for empty input.
All but the last return exactly their input columns, regardless of column names, and preserve nulls in them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from starloom.llm.corpus import read_documents
from starloom.llm.jobs import PACKING_TOKENIZER
from starloom.llm.line_dedup import drop_common_lines
from starloom.llm.packing import split_into_chunks, assign_chunks
from starloom.llm.quality_rules import drop_rejected
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.tokenizing import resolve_tokenizer_path
from starloom.sources.scratch import materialize, release, shuffles_freed


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that no quality rule rejects. Null and empty texts go, and repeated rows are judged alike."""
    return drop_rejected(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each only in the document with the largest ID.

    All rows are kept, even if their text is or becomes empty. Null text stays null. Duplicate rows count as one
    document.
    """
    return _restore_document_columns(
        drop_common_lines(docs.drop("n_chars"), report=False), docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, breaking ties by smallest hash.

    Duplicate rows form one group, as do all null and empty texts.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of any repeated passage of 35 or more words.

    All rows are kept, even if their text is or becomes empty. Null text stays null. Duplicate rows count as repeats,
    so their passages are removed from every copy.
    """
    return _restore_document_columns(
        remove_repeated_passages(docs.drop("n_chars"), report=False), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks, each with its token IDs, checksum and position in a sequence.

    A null or empty text yields one chunk containing the end token. Duplicate rows are packed separately, chunks of
    equal length are assigned in ID order, and other columns are ignored.
    """
    packed_chunks = assign_chunks(
        split_into_chunks(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    checksum = crc32("packed_ids").alias("ids_crc32")
    return packed_chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "packed_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    with shuffles_freed(spark):
        for _, stage in STAGES:
            previous, docs = docs, materialize(stage(spark, docs, sf_dir))
            release(previous)
    return docs


def _restore_document_columns(deduplicated: DataFrame, docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for the deduplicated rows and select the original columns of ``docs``."""
    with_lengths = deduplicated.withColumn("n_chars", length("text").cast("bigint"))
    return with_lengths.select(
        *("`" + name.replace("`", "``") + "`" for name in docs.columns)
    )
