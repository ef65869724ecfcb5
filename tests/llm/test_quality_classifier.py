import math
import zlib

import numpy as np
from pyspark.sql.functions import expr

from starloom.llm.corpus import read_corpus_table
from starloom.llm.jobs import quality_scores
from starloom.llm.quality_classifier import (
    FeatureHasher,
    Ftrl,
    QualityModel,
    train_quality_model,
    with_quality_scores,
)
from starloom.session import create_small_df
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


def test_first_ftrl_update_matches_manual_calculation():
    ftrl = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25)
    accumulators = np.zeros((2, 3))
    ftrl.learn(accumulators, np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    assert np.allclose(accumulators, [[-0.5, 0, -0.05], [0.25, 0, 0.0025]])
    assert np.allclose(ftrl.weights(*accumulators), [0.4, 0, 0])


def test_model_learns_word_order_across_shards_and_survives_serialization(spark):
    # Both classes have the same words, so only bigrams distinguish them.
    rows = [
        (
            i,
            f"{generate_text(5, i)} {'up down' if i % 2 else 'down up'} {generate_text(5, -i)}",
        )
        for i in range(1, 501)
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, *EDGE_CASE_DOCS]), "label", "score", "shard"
    )
    labels = [
        *((i, i % 2) for i in range(1, 401)),
        (None, 1),
        (401, None),
        (-1, 0),
        (-6, 0),
        (-6, 1),
        (9999, 1),
    ]
    model = train_quality_model(
        docs_df,
        make_labels_df(spark, labels),
        shard_size=150,
        features=FeatureHasher(bits=16),
    )
    restored_model = QualityModel.from_frame(model.to_frame(spark))
    assert restored_model.features == model.features and np.array_equal(
        restored_model.weights, model.weights
    )

    scores = collect_sorted_rows(
        with_quality_scores(docs_df, restored_model), "doc_id", "score", "label"
    )
    assert len(scores) == len(rows) + len(EDGE_CASE_DOCS) and all(
        0 < score < 1 and passthrough == "mine" for _, score, passthrough in scores
    )
    assert all(
        (score >= 0.5) == i % 2 for i, score, _ in scores if i in range(401, 501)
    )


def test_training_respects_max_examples(spark):
    docs_df = make_documents_df(spark, [(i, f"word{i}") for i in range(200)])
    labels_df = make_labels_df(spark, [(i, i % 2) for i in range(200)])
    model = train_quality_model(
        docs_df, labels_df, max_examples=10, epochs=1, ftrl=Ftrl(l1=0)
    )
    assert np.count_nonzero(model.weights[:-1]) == 10


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(
        make_documents_df(spark, EDGE_CASE_DOCS[:4]),
        make_labels_df(spark, []),
        epochs=1,
    )
    assert model.score(b"any text") == model.score(b"") == 0.5


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    scores_df = quality_scores(spark, sample_dir)
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    recall_df = held_out_df.groupBy("quality").agg(
        expr("avg(int(predicted = quality))")
    )
    assert sum(dict(recall_df.collect()).values()) / 2 >= 0.9

    flipped_quality = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_quality).repartition(3).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_scores = {
        row.doc_id: row.score for row in quality_scores(spark, str(tmp_path)).collect()
    }
    for row in scores_df.collect():
        assert math.isclose(row.score, rerun_scores[row.doc_id], abs_tol=1e-9)
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
