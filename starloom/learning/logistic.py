"""Logistic regression: fitted with MLlib, stored as a small table of weights and scored with a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from starloom.session import create_small_df
from starloom.sources.scratch import materialized

INTERCEPT = "(intercept)"

# Distributed floating-point sums vary slightly between runs. Rounding keeps the results reproducible.
_WEIGHT_DECIMALS = 5
_PROBABILITY_DECIMALS = 9


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per feature column and an intercept."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        shrinkage: float,
    ) -> "LogisticModel":
        """Fit a model of the boolean ``label_col`` on non-null features, with an L2 penalty of ``shrinkage``.

        One all-zero pseudo-example is added per class (Laplace smoothing), so that the coefficients are finite
        even when the training set is empty or contains only one class.
        """
        feature_array = array(*feature_cols).cast("array<double>").alias("point")
        zeros = [0.0] * len(feature_cols)
        pseudo_examples = create_small_df(
            examples.sparkSession,
            [(zeros, 0.0), (zeros, 1.0)],
            "point array<double>, label double",
        )
        with materialized(
            examples.select(feature_array, col(label_col).cast("double").alias("label"))
        ) as df:
            training = df.unionByName(pseudo_examples).select(
                array_to_vector("point").alias("features"), "label"
            )
            model = LogisticRegression(regParam=shrinkage, tol=1e-4).fit(training)
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            dict(zip(feature_cols, weights)), round(model.intercept, _WEIGHT_DECIMALS)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticModel":
        weights = dict(table.collect())
        intercept = weights.pop(INTERCEPT)
        return cls(weights, intercept)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark,
            [(INTERCEPT, self.intercept), *self.weights.items()],
            "feature string, weight double",
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * {name}" for name, weight in sorted(self.weights.items())),
        ]
        return expr(
            f"round(1 / (1 + exp(-({' + '.join(terms)}))), {_PROBABILITY_DECIMALS})"
        )
