from functools import partial
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm import jobs, jobs_sql
from starloom.llm.corpus import SCHEMAS, read_documents
from starloom.session import run_concurrently, create_small_df
from tests.comparison import assert_same_table
from tests.llm.texts import find_connected_components, sort_rows, collect_sorted_rows

EXPECTED_SCHEMAS = {
    jobs.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    jobs.packed_pieces: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
    jobs.document_licenses: "doc_id:bigint,license:string,dice:double,licenses:string,n_matches:bigint",
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.token_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,n_characters:bigint",
    jobs.common_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    jobs.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string,trust:double,distrust:double",
    jobs.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    jobs.near_duplicate_texts: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.near_duplicate_vectors: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
}
REFERENCE_QUERIES = {
    jobs.repeated_passages: jobs_sql.WORDS_OUTSIDE_REPEATS,
    jobs.common_lines: jobs_sql.UNCOMMON_LINES,
    jobs.quality_verdicts: jobs_sql.QUALITY_VERDICTS,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{sample_dir}/documents.parquet')"
        )
        expected = pa.table(connection.sql(REFERENCE_QUERIES[job]))
    assert_same_table(job(spark, sample_dir).toArrow(), expected)


def test_token_round_trip_preserves_sample_texts(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    expected = sort_rows(
        (doc_id, sha256(text.encode()).hexdigest(), len(text))
        for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_rows(
            jobs.token_round_trip(spark, sample_dir),
            "doc_id",
            "decoded_sha256",
            "n_characters",
        )
        == expected
    )


def test_sample_vector_components_match_all_pairs_cosine_similarity(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = find_connected_components(len(ids), np.argwhere(adjacency).tolist())
    expected = sort_rows(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            (ids[min(component)] for component in components),
        )
    )
    assert (
        collect_sorted_rows(
            jobs.near_duplicate_vectors(spark, sample_dir),
            "vec_id",
            "n_links",
            "component_id",
        )
        == expected
    )


def test_read_documents_repartitions_only_when_input_has_few_files(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in {1, num_cores}:
        source_df = spark.range(1000, numPartitions=num_files).selectExpr(
            "id AS doc_id", "'some words' AS text"
        )
        source_df.write.parquet(f"{tmp_path}/{num_files}/documents.parquet")
        docs_df = read_documents(spark, f"{tmp_path}/{num_files}")
        assert docs_df.sameSemantics(
            spark.read.parquet(f"{tmp_path}/{num_files}/documents.parquet")
        ) == (num_files == num_cores)
        assert collect_sorted_rows(docs_df, "*") == collect_sorted_rows(source_df, "*")


def test_empty_inputs_return_no_rows_with_expected_schema(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_small_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")

    def check(job):
        result_df = job(spark, str(tmp_path))
        assert (result_df.schema.simpleString(), result_df.collect()) == (
            f"struct<{EXPECTED_SCHEMAS[job]}>",
            [],
        )

    run_concurrently(
        spark, {job.__name__: partial(check, job) for job in EXPECTED_SCHEMAS}
    )
