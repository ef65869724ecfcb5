"""Jobs that train and apply machine learning models on star data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import utc_today
from starloom.learning import automation
from starloom.learning.embeddings import compute_repo_embeddings
from starloom.learning.forecasts import monthly_forecasts
from starloom.learning.logistic import LogisticModel
from starloom.learning.recommendations import recommendations
from starloom.learning.returning import return_probabilities
from starloom.learning.segments import cluster_users
from starloom.learning.turning_points import detect_change_points
from starloom.sources.inputs import read_input
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

AUTOMATION_MODEL = "automation_model"


def recommend_repos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date | None = None,
    size: int = 10,
) -> DataFrame:
    """Train on stars before the cutoff and publish repo recommendations for each user."""
    recommendations_df = recommendations(
        read_input(spark, data_dir, "raw_stars"), cutoff or utc_today(), size
    )
    return Warehouse(spark, output_dir).publish("recommendations", recommendations_df)


def forecast_repo_stars(
    spark: SparkSession, data_dir: str, cutoff: date | None = None, months: int = 3
) -> DataFrame:
    """Forecast each repo's monthly new stars from the cutoff and return the forecasts alongside actuals."""
    return monthly_forecasts(
        read_input(spark, data_dir, "raw_stars"),
        cutoff or utc_today().replace(day=1),
        months,
    )


def predict_returning_users(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Predict which users will star another repo within a year of the cutoff."""
    return return_probabilities(
        read_input(spark, data_dir, "raw_stars"), cutoff or utc_today()
    )


def segment_users(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster users into behavioural segments by star count, activity span and recency."""
    return cluster_users(read_input(spark, data_dir, "raw_stars"), segments)


def classify_automated_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an automation classifier on labelled accounts, save the model and score every user."""
    features_df = automation.build_account_features(
        read_input(spark, data_dir, "raw_stars")
    )
    accounts_df = materialize(
        automation.join_labels(
            features_df, read_input(spark, data_dir, "account_labels")
        )
    )
    model = automation.train(accounts_df)
    Warehouse(spark, output_dir).table(AUTOMATION_MODEL).overwrite(
        model.to_table(spark)
    )
    return accounts_df.select(
        "user_id", "is_automated", "label_use", model.probability().alias("probability")
    )


def organic_repo_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discount each repo's audience by its users' probability of being automated.

    Uses the saved model for scoring, training one first if the warehouse has none.
    """
    stars_df = read_input(spark, data_dir, "raw_stars")
    model_table = Warehouse(spark, output_dir).table(AUTOMATION_MODEL)
    if model_table.exists():
        probability = LogisticModel.from_table(model_table.read()).probability()
        scores_df = automation.build_account_features(stars_df).withColumn(
            "probability", probability
        )
    else:
        scores_df = classify_automated_accounts(spark, data_dir, output_dir)
    return automation.compute_discounted_totals(stars_df, scores_df)


def repo_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: int = 32,
) -> DataFrame:
    """Publish repo embeddings learned from user stars. The dot product of two embeddings is their similarity."""
    embeddings_df = compute_repo_embeddings(
        read_input(spark, data_dir, "raw_stars"), dimensions
    )
    return Warehouse(spark, output_dir).publish("repo_embeddings", embeddings_df)


def repo_growth_turning_points(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Detect change points in each repo's growth rate: sustained shifts rather than transient spikes."""
    return detect_change_points(
        read_input(spark, data_dir, "raw_stars"), run_date or utc_today()
    )
