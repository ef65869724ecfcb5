"""User retention model: predicts whether a user will star another repo within a year."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.dates import elapsed_days, utc_midnight
from starloom.learning.logistic import LogisticModel
from starloom.models.stars import deduplicate_stars

FEATURES = {
    "volume": "ln(past_repos)",
    "recent_volume": "log1p(recent_repos)",
    "idleness": "log1p(idle_days)",
    "idle_years": "idle_days / 365",
    "tenure": "log1p(age_days)",
    "span": "log1p(age_days - idle_days)",
}


def return_probabilities(
    stars: DataFrame, cutoff: date, horizon_days: int = 365
) -> DataFrame:
    """Predict the probability that each user with a star before ``cutoff`` stars again within the horizon.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known by the
    cutoff. Later stars are used only for the ground truth column, ``returned``.
    """
    unique_stars = deduplicate_stars(stars)
    examples = _build_features_as_of(
        unique_stars, cutoff - timedelta(days=horizon_days), horizon_days
    )
    model = LogisticModel.fit(examples, list(FEATURES), "returned", shrinkage=0.001)
    return _build_features_as_of(unique_stars, cutoff, horizon_days).select(
        "user_id", "past_repos", "returned", model.probability().alias("probability")
    )


def _build_features_as_of(
    stars: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build user features as of the start of ``as_of_date``, with the ``returned`` label for the following horizon."""
    return (
        stars.withColumn(
            "days_ago", elapsed_days("starred_at", utc_midnight(as_of_date))
        )
        .groupBy("user_id")
        .agg(
            expr("count_if(days_ago > 0) AS past_repos"),
            expr(
                f"count_if(days_ago > 0 AND days_ago <= {horizon_days}) AS recent_repos"
            ),
            expr("min(days_ago) FILTER (WHERE days_ago > 0) AS idle_days"),
            expr("max(days_ago) AS age_days"),
            expr(f"bool_or(days_ago <= 0 AND days_ago > -{horizon_days}) AS returned"),
        )
        .filter("past_repos > 0")
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in FEATURES.items()))
    )
