"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

FTRL (McMahan et al., "Ad click prediction: a view from the trenches") keeps two accumulators per feature and derives
the weight from them in closed form; L1 regularisation leaves most weights at exactly zero. Examples are hash-partitioned
into shards. In each epoch, every shard trains from the same initial state, and their updates are averaged.
"""

import math
import re
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from starloom.llm.batches import hash_words, broadcast_model, make_text_udf
from starloom.llm.corpus import Documents, null_to_empty
from starloom.operators.joins import repartition_by_keys
from starloom.sources.scratch import (
    materialize_with_count,
    materialized,
    release,
    shuffles_freed,
)

_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DELTA_SCHEMA = "feature bigint, pull double, square double"


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to ``max_n`` tokens (words or runs of punctuation) into ``2 ** bits`` features."""

    bits: int = 20
    max_n: int = 2

    @property
    def count(self) -> int:
        """The number of features, including the bias term at the last index."""
        return 2**self.bits + 1

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return feature indices and values, using the square root of relative frequency to normalise for length."""
        token_hashes = ngram_hashes = hash_words(_TOKEN_PATTERN.findall(text))
        # All consecutive word repeats share one feature, since no training set contains every such repeat.
        hashes = [
            token_hashes,
            np.ones(np.count_nonzero(token_hashes[1:] == token_hashes[:-1]), np.uint64),
        ]
        for offset in range(1, self.max_n):
            ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + token_hashes[offset:]
            hashes.append(ngram_hashes)
        buckets = (
            np.concatenate(hashes) * _HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        ).astype(np.int32)
        features, counts = np.unique(buckets, return_counts=True)
        return np.append(features, self.count - 1), np.append(
            np.sqrt(counts / max(len(buckets), 1)), 1.0
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with learning rate ``alpha / (beta + sqrt(sum of squared gradients))`` and L1/L2 penalties."""

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state``, whose rows are the ``z`` and ``n`` accumulators, in place with one example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, features] = z + gradient - sigma * weights, n + gradient**2


class QualityModel(NamedTuple):
    """A logistic regression model with one weight per hashed feature."""

    features: FeatureHasher
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        """Return the predicted probability of label 1."""
        features, values = self.features.of(text)
        return _sigmoid(self.weights[features] @ values)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame, storing only the non-zero weights."""
        nonzero = np.flatnonzero(self.weights)
        params = {"bits": [self.features.bits], "max_n": [self.features.max_n]}
        return spark.createDataFrame(
            pa.table(
                params | {"features": [nonzero], "weights": [self.weights[nonzero]]}
            )
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Self:
        """Load a model serialized by ``to_frame``."""
        row = model_df.first()
        features = FeatureHasher(row["bits"], row["max_n"])
        weights = np.zeros(features.count)
        weights[row["features"]] = row["weights"]
        return cls(features, weights)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 4,
    shard_size: int = 2_500,
    features: FeatureHasher = FeatureHasher(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id, label`` in [0, 1]) from the text of ``docs`` (``doc_id, text``).

    At most ``max_examples`` labelled ids are sampled by hash, and each task holds about ``shard_size`` texts.
    The model doesn't depend on row order or partitioning.

    Rows with a null id or label are ignored, and null texts are treated as empty. Duplicate ids use the mean label
    and the first text in sort order. Other columns are ignored. With no training examples, every weight is 0 and
    every score is 0.5.
    """
    id_hash = xxhash64("doc_id")
    mean_labels_df = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample_df, n_examples = materialize_with_count(
        mean_labels_df.orderBy(id_hash, "doc_id").limit(max_examples)
    )
    n_shards = max(1, math.ceil(n_examples / shard_size))
    labelled_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(null_to_empty("text")).cast("binary").alias("text"))
        .withColumns({"lot": id_hash, "shard": pmod(id_hash, lit(n_shards))})
    )
    state = np.zeros((2, features.count))
    with materialized(labelled_df) as train_df, shuffles_freed(docs.sparkSession):
        for _ in range(epochs):
            state = (
                state + _sum_shard_deltas(train_df, state, features, ftrl) / n_shards
            )
    release(sample_df)
    return QualityModel(features, ftrl.weights(*state))


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, to ``docs`` (``doc_id, text``).

    Null and empty texts are scored on the bias term alone. Texts are never truncated. Rows are scored independently,
    so identical texts get the same score regardless of id. An existing ``score`` column is replaced, and other
    columns are preserved. Empty input returns an empty DataFrame.
    """
    documents = Documents(docs)
    model_broadcast = broadcast_model(docs.sparkSession, model)
    score_udf = make_text_udf(lambda text: model_broadcast.value.score(text), "double")
    return documents.result(
        documents.rows.withColumn("score", score_udf("text")), "score"
    )


def _sum_shard_deltas(
    train_df: DataFrame, state: np.ndarray, features: FeatureHasher, ftrl: Ftrl
) -> np.ndarray:
    """Train each shard for one epoch and sum the updates to ``state``. Both arrays are sized by ``features`` alone."""
    initial_state = train_df.sparkSession.sparkContext.broadcast(state)
    totals = (
        repartition_by_keys(train_df, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(shard, initial_state, features, ftrl),
            _DELTA_SCHEMA,
        )
        .groupBy("feature")
        .agg(F.sum("pull").alias("pull"), F.sum("square").alias("square"))
        .toArrow()
    )
    initial_state.destroy()
    deltas = np.zeros_like(state)
    deltas[:, totals["feature"].to_numpy()] = (
        totals["pull"].to_numpy(),
        totals["square"].to_numpy(),
    )
    return deltas


def _train_shard(
    shard: pa.Table, initial_state: Broadcast, features: FeatureHasher, ftrl: Ftrl
) -> pa.Table:
    state = initial_state.value.copy()
    sorted_shard = shard.sort_by([("lot", "ascending"), ("doc_id", "ascending")])
    for text, label in zip(sorted_shard["text"], sorted_shard["label"].to_numpy()):
        ftrl.learn(state, *features.of(text.as_py()), label)
    deltas = state - initial_state.value
    updated_idx = np.flatnonzero(deltas.any(axis=0))
    return pa.table(
        {
            "feature": updated_idx,
            "pull": deltas[0, updated_idx],
            "square": deltas[1, updated_idx],
        }
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
