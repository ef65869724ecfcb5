import pytest

from starloom.models.activity import activity_by_sorting, activity_per_user
from tests.builders import utc_timestamp, make_input_df, collect_sorted_rows, make_star

STARS = [
    make_star(1, "o/a", utc_timestamp("2024-01-01")),
    *[make_star(1, "o/b", utc_timestamp("2024-01-05"))] * 2,
    make_star(2, "o/a", utc_timestamp("2024-01-01")),
    make_star(2, "o/b", utc_timestamp("2024-01-04"), user_login="renamed"),
    make_star(2, "o/c", utc_timestamp("2024-01-04"), user_login=None),
    make_star(2, "o/d", None, user_login="untimed"),
    make_star(None, "o/a", utc_timestamp("2024-01-01"), user_login="first"),
    make_star(None, "o/b", utc_timestamp("2024-01-08"), user_login="second"),
]


def test_plan_has_no_aggregate_or_shuffle_with_few_renamed_users(spark, capsys):
    activity_per_user(make_input_df(spark, "raw_stars", STARS)).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["few renamed", "many renamed"]
)
def test_mean_gaps_handle_renamed_users_nulls_and_duplicates(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    stars_df = make_input_df(spark, "raw_stars", STARS)
    activity_df = activity_per_user(stars_df)
    assert collect_sorted_rows(
        activity_df, "user_login", "user_id", "avg_days_between_stars"
    ) == [
        ("first", None, None),
        ("renamed", 2, 3.0),
        ("second", None, 7.0),
        ("untimed", 2, None),
        ("user1", 1, 2.0),
        ("user2", 2, None),
        (None, 2, 0.0),
    ]
    assert collect_sorted_rows(activity_df) == collect_sorted_rows(
        activity_by_sorting(stars_df)
    )
    assert activity_per_user(make_input_df(spark, "raw_stars", [])).isEmpty()
