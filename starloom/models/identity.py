"""Tables keyed on the stable user id: deduplicated stars per user and repo, and each user's login history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.operators.joins import lookup
from starloom.operators.ordering import with_position
from starloom.operators.sequences import with_neighbours
from starloom.sources.scratch import materialize


def get_latest_stars(stars: DataFrame) -> DataFrame:
    """Return the latest extracted row per non-null user id and repo, with the group's row count in ``copies``.

    Ties are broken by the latest star time, then the smallest login and URLs, with nulls last in each case.
    """
    # The minimum struct identifies the row to keep, and all of that row's values can be recovered from it.
    sort_key = """struct(
        -unix_micros(extracted_at) AS extraction_age,
        starred_at IS NULL, -unix_micros(starred_at) AS star_age,
        user_login IS NULL, user_login,
        avatar_url IS NULL, avatar_url,
        html_url IS NULL, html_url
    )"""
    return (
        stars.filter("user_id IS NOT NULL")
        .groupBy("user_id", "repo")
        .agg(expr(f"min({sort_key}) AS kept"), count("*").alias("copies"))
        .selectExpr(
            "kept.user_login",
            "user_id",
            "repo",
            "timestamp_micros(-kept.star_age) AS starred_at",
            "kept.avatar_url",
            "kept.html_url",
            "timestamp_micros(-kept.extraction_age) AS extracted_at",
            "copies",
        )
    )


def build_login_history(stars: DataFrame) -> DataFrame:
    """Build an SCD Type 2 login history, with one version per user's consecutive extractions under the same login.

    Each version is valid until the next one starts. ``shared_login`` flags logins ever seen with another user id.
    Most users have a single login and therefore a single version, so only the other users' extractions are sorted.
    """
    extractions = stars.selectExpr(
        "user_id", "user_login", "extracted_at AS valid_from"
    ).dropna()
    logins = materialize(
        extractions.groupBy("user_id", "user_login").agg(
            F.min("valid_from").alias("valid_from")
        )
    )
    renamed_users = materialize(logins.groupBy("user_id").count().filter("count > 1"))
    single_versions = lookup(logins, renamed_users, "user_id", "left_anti").selectExpr(
        "*", "1L AS position"
    )

    def with_adjacent_logins(df: DataFrame) -> DataFrame:
        return with_neighbours(
            df, ["user_id"], ["valid_from", "user_login"], ["user_login", "valid_from"]
        )

    renamed_extractions = with_adjacent_logins(
        lookup(extractions, renamed_users, "user_id", "left_semi").distinct()
    )
    changes = renamed_extractions.filter(
        "previous.user_login IS DISTINCT FROM user_login"
    ).select(extractions.columns)
    intervals = with_adjacent_logins(changes).selectExpr(
        *extractions.columns, "next.valid_from AS valid_to"
    )
    numbered_intervals = with_position(
        intervals, ["user_id"], ["valid_from", "user_login"]
    )
    versions = numbered_intervals.unionByName(single_versions, allowMissingColumns=True)

    shared_logins = logins.groupBy("user_login").count().filter("count > 1")
    return lookup(versions, shared_logins, "user_login", "left").selectExpr(
        "user_id",
        "int(position) AS version",
        "user_login",
        "valid_from",
        "valid_to",
        "count IS NOT NULL AS shared_login",
    )
