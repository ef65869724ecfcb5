"""Automated account detection, trained on the starring behaviour of a labelled sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.functions.dates import SECONDS_PER_DAY, time_slot
from starloom.learning.logistic import LogisticModel
from starloom.operators.joins import lookup

_SLOT_SECONDS = 600

# Purchased stars come from short-lived accounts that star several obscure repos, each during a burst of stars.
FEATURES = {
    "volume": "ln(count(*))",
    "several_repos": "int(count(*) > 2)",
    "span": f"log1p((max(slot) - min(slot)) * {_SLOT_SECONDS} / {SECONDS_PER_DAY})",
    "repo_popularity": "avg(ln(repo_users))",
    "day_crowd": "avg(ln(day_users)) FILTER (WHERE slot IS NOT NULL)",
    "slot_crowd": "avg(ln(slot_users)) FILTER (WHERE slot IS NOT NULL)",
    "share_in_company": "avg(int(slot_users > 1)) FILTER (WHERE slot IS NOT NULL)",
    "share_of_repo_that_day": "avg((day_users - 1) / repo_users) FILTER (WHERE slot IS NOT NULL)",
}


def build_account_features(stars: DataFrame) -> DataFrame:
    """Build features for each non-null user id. Time-based features are 0 for users without timestamps."""
    bucketed_stars = (
        stars.filter("user_id IS NOT NULL")
        .groupBy("user_id", "repo")
        .agg(time_slot(F.min("starred_at"), _SLOT_SECONDS).alias("slot"))
    )
    repo_day_window = (
        f"PARTITION BY repo, floor(slot * {_SLOT_SECONDS} / {SECONDS_PER_DAY})"
    )
    slot_counts = (
        bucketed_stars.groupBy("repo", "slot")
        .agg(count("*").alias("slot_users"))
        .selectExpr("*", f"sum(slot_users) OVER ({repo_day_window}) AS day_users")
    )
    repo_counts = slot_counts.groupBy("repo").agg(
        F.sum("slot_users").alias("repo_users")
    )
    return (
        lookup(
            bucketed_stars,
            slot_counts.filter("day_users > 1"),
            ["repo", "slot"],
            "left",
        )
        .fillna({"slot_users": 1, "day_users": 1})
        .transform(lookup, repo_counts, "repo")
        .groupBy("user_id")
        .agg(
            *(
                expr(f"coalesce(double({sql}), 0) AS {name}")
                for name, sql in FEATURES.items()
            )
        )
    )


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each account's label and train/test split (``label_use``). Labelled ids divisible by 5 form the test set."""
    split_expr = "CASE WHEN is_automated IS NULL THEN 'none' WHEN user_id % 5 = 0 THEN 'test' ELSE 'train' END"
    return features.join(labels, "user_id", "left").withColumn(
        "label_use", expr(split_expr)
    )


def train(labelled: DataFrame) -> LogisticModel:
    """Fit the model on the training split only."""
    return LogisticModel.fit(
        labelled.filter("label_use = 'train'"),
        list(FEATURES),
        "is_automated",
        shrinkage=0.01,
    )


def compute_discounted_totals(stars: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each repo's user count and expected automated share, based on each user's ``probability``."""
    user_repo_pairs = stars.select("user_id", "repo").distinct()
    return (
        lookup(user_repo_pairs, scores.select("user_id", "probability"), "user_id")
        .groupBy("repo")
        .agg(
            expr("count(*) AS users"),
            expr("count_if(probability >= 0.5) AS suspect_users"),
            expr("sum(1 - probability) AS organic_users"),
            expr("avg(probability) AS automated_share"),
        )
    )
