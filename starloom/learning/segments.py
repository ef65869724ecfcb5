"""Behavioural user segmentation by star count, activity span and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, get, lit

from starloom.functions.dates import elapsed_days
from starloom.models.stars import deduplicate_stars
from starloom.sources.scratch import materialize_with_metrics

_FEATURE_EXPRS = ("ln(repos)", "log1p(span_days)", "log1p(idle_days)")


def cluster_users(stars: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's ``repos``, ``span_days``, ``idle_days`` and k-means ``segment``.

    The three features are log-transformed and standardized first. Segment ids are ordered by centroid, from the
    fewest repos to the most, so that they are comparable between runs.
    """
    unique_stars = deduplicate_stars(stars)
    max_starred_at = unique_stars.agg(F.max("starred_at")).scalar()
    user_activity = unique_stars.groupBy("user_id").agg(
        count("*").alias("repos"),
        F.min("starred_at").alias("first_at"),
        F.max("starred_at").alias("last_at"),
    )
    users, stats = materialize_with_metrics(
        user_activity.select(
            "user_id",
            "repos",
            elapsed_days("first_at", "last_at").alias("span_days"),
            elapsed_days("last_at", max_starred_at).alias("idle_days"),
        ),
        means=expr(
            f"array({', '.join(f'avg({feature})' for feature in _FEATURE_EXPRS)})"
        ),
        spreads=expr(
            f"array({', '.join(f'round(stddev_pop({feature}), 12)' for feature in _FEATURE_EXPRS)})"
        ),
    )
    if not any(stats["spreads"]):
        return users.withColumn("segment", lit(0))

    scaled_features = (
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            _FEATURE_EXPRS, stats["means"], stats["spreads"]
        )
    )
    features = users.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(features)
    centroids = [tuple(centroid.round(6)) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(features).select(
        *users.columns, get(lit(segment_ids), "prediction").alias("segment")
    )
