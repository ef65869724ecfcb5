import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.corpus import SCHEMAS
from starloom.llm.jobs import PACKING_TOKENIZER
from starloom.llm.tokenizing import resolve_tokenizer_path
from starloom.session import create_small_df
from starloom.sources.scratch import materialize
from tests.llm.texts import EDGE_CASE_DOCS, Docs, generate_text, with_clashing_columns


def make_documents_table(spark, rows: Docs):
    return create_small_df(
        spark,
        [(doc_id, text, "en", None, None) for doc_id, text in rows],
        SCHEMAS["documents"],
    )


def test_each_stage_processes_previous_stage_output(spark):
    boilerplate = "A banner that three sites show"
    shared_passage = generate_text(40, 0)
    bodies = {i: generate_text(60, i) for i in range(1, 6)}
    texts = {
        1: f"{boilerplate}\n{bodies[1]}",
        2: f"{boilerplate}\n{bodies[2]} {shared_passage}",
        3: f"{shared_passage} {bodies[3]}\n{boilerplate}",
        4: bodies[1],
        5: bodies[5],
        6: boilerplate,
    }
    expected_changes = [
        {6: None},
        {1: bodies[1], 2: f"{bodies[2]} {shared_passage}"},
        {4: None},
        {2: f"{bodies[2]} ", 3: f"{bodies[3]}\n{boilerplate}"},
    ]
    docs_df = with_clashing_columns(
        make_documents_table(spark, [*texts.items(), *EDGE_CASE_DOCS]),
        "n_words",
        "n_lines",
        "length",
    )
    schema = docs_df.schema.simpleString()
    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs_df = materialize(stage(spark, docs_df, "unused"))
        texts = {i: text for i, text in (texts | stage_changes).items() if text}
        rows = docs_df.filter("doc_id BETWEEN 1 AND 6").collect()
        assert docs_df.schema.simpleString() == schema
        assert {row.doc_id: row.text for row in rows} == texts
    assert all(
        (row.n_chars, row.lang, row.n_words) == (len(row.text), "en", "mine")
        for row in rows
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    chunks = (
        corpus_pipeline.pack_sequences(spark, docs_df, "unused")
        .filter("doc_id BETWEEN 1 AND 6")
        .collect()
    )
    token_ids_by_doc = {
        row.doc_id: np.frombuffer(row.packed_ids, "<u4").tolist() for row in chunks
    }
    assert token_ids_by_doc == {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for i, text in texts.items()
    }


def test_output_is_empty_when_all_documents_are_rejected(spark, tmp_path):
    make_documents_table(spark, [(1, "short"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (7, 14, 10, 14, 14))),
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, stage, rows):
    result_df = stage(
        spark,
        with_clashing_columns(
            make_documents_table(spark, EDGE_CASE_DOCS), "piece", "outcome", "row"
        ),
        "unused",
    )
    assert (
        result_df.filter("piece = 0")
        if stage is corpus_pipeline.pack_sequences
        else result_df
    ).toArrow().num_rows == rows
