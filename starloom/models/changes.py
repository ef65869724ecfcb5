"""The change feed of star and unstar events. These filters work on both batch and streaming DataFrames."""

from pyspark.sql import DataFrame

IS_KNOWN_TYPE = "change_type IN ('starred', 'unstarred')"
IS_VALID_CHANGE = f"user_id IS NOT NULL AND changed_at IS NOT NULL AND {IS_KNOWN_TYPE}"

# A change is late if it arrives more than 24 elapsed hours after its event time.
IS_LATE = "unix_micros(received_at) - unix_micros(changed_at) > 86400000000"


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep the changes with a non-null user id, a non-null event time and a known change type."""
    return changes.filter(IS_VALID_CHANGE)


def filter_starred_changes(changes: DataFrame) -> DataFrame:
    """Keep the valid changes of type ``starred``."""
    return filter_valid_changes(changes).filter("change_type = 'starred'")


def as_star_rows(changes: DataFrame) -> DataFrame:
    """Map changes to the star schema, with event time as ``starred_at`` and arrival time as ``extracted_at``."""
    return changes.selectExpr(
        "user_login",
        "user_id",
        "repo",
        "changed_at AS starred_at",
        "avatar_url",
        "html_url",
        "received_at AS extracted_at",
    )
