"""Jobs that each apply one corpus operator to a table and return per-row results, with hashes instead of full text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size, when

from starloom.llm import quality_rules
from starloom.llm.byte_bpe import ByteBpe, round_trip
from starloom.llm.corpus import (
    null_to_empty,
    read_corpus_table,
    read_documents,
    split_words,
)
from starloom.llm.embedding_dedup import group_similar_embeddings
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_dedup import drop_common_lines
from starloom.llm.packing import CAPACITY, split_into_chunks, assign_chunks
from starloom.llm.quality_classifier import train_quality_model, with_quality_scores
from starloom.llm.simhash import simhash_groups
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.tokenizing import resolve_tokenizer_path
from starloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Remove every occurrence of repeated passages, and return word counts and a hash of each remaining text."""
    return remove_repeated_passages(_read_texts(spark, data_dir), window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, and return each chunk's assignment."""
    chunks = split_into_chunks(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        capacity,
    )
    return assign_chunks(
        chunks.withColumn("ids_crc32", crc32("packed_ids")).drop("packed_ids"), capacity
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "license",
        "dice",
        array_join("licenses", ", ").alias("licenses"),
        size("matches").cast("bigint").alias("n_matches"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Train a quality classifier, holding out one third of the labels, and score every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    train_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    texts = _read_texts(spark, data_dir)
    return with_quality_scores(
        texts, train_quality_model(texts, train_labels, max_examples)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return hashes plus token and character counts."""
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return round_trip(_read_texts(spark, data_dir), bpe).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(bytes, 256) AS decoded_sha256",
        "bigint(zeroifnull(try_element_at(ends, -1))) AS n_characters",
    )


def common_lines(
    spark: SparkSession, data_dir: str, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop common lines from all but one document, and return line counts and a hash of each remaining text."""
    return drop_common_lines(
        _read_texts(spark, data_dir), min_documents, min_length
    ).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's position in the link graph if none matches."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for all documents, and apply the style rules to those that pass the base rules."""
    texts = _read_texts(spark, data_dir)
    style_rejection = quality_rules.first_rejection(
        quality_rules.order_rules_by_efficiency(texts, quality_rules.STYLE_RULES)
    )
    with_metrics = texts.withColumn("measures", quality_rules.text_metrics())
    base_failed = quality_rules.fails_base_rules(col("measures"))
    passes_all_rules = when(base_failed, False).otherwise(style_rejection.isNull())
    return with_metrics.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        passes_all_rules.alias("kept"),
    )


def near_duplicate_texts(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    groups = simhash_groups(_read_texts(spark, data_dir), shingle_words, max_distance)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def near_duplicate_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
