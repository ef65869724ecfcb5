from datetime import date

import pytest

from starloom.jobs.publishing import stars_over_time
from starloom.models.catalog import sort_for_serving
from tests.builders import utc_timestamp, make_star, write_inputs
from tests.disk import measure_shuffle_megabytes

EDGE_CASE_STARS = [
    *[make_star(1, "o/repeated", utc_timestamp("2013-01-03"))] * 2,
    make_star(None, "o/repeated", utc_timestamp("2013-01-04")),
    make_star(1, "O/Repeated", utc_timestamp("2013-01-07")),
    make_star(1, "o/only-earlier", utc_timestamp("2012-05-01")),
    make_star(1, "o/earlier", utc_timestamp("2012-12-31 23:59:59")),
    make_star(2, "o/earlier", utc_timestamp("2013-01-05")),
    make_star(1, "o/both-ends", utc_timestamp("2013-01-01")),
    make_star(2, "o/both-ends", utc_timestamp("2013-01-20 23:59:59")),
    make_star(1, "o/later", utc_timestamp("2013-01-21")),
    make_star(1, "o/untimed", None),
    make_star(1, None, utc_timestamp("2013-01-02")),
    make_star(2, None, utc_timestamp("2013-01-09")),
    make_star(1, "", utc_timestamp("2013-01-19")),
]


@pytest.mark.parametrize(
    "stars, run_date, row_count",
    [
        (EDGE_CASE_STARS, date(2013, 1, 20), 113),
        (EDGE_CASE_STARS, date(2013, 1, 1), 3),
        (EDGE_CASE_STARS, date(2012, 12, 31), 0),
        ([], date(2013, 1, 20), 0),
    ],
    ids=["odd rows", "one day", "no day", "no star"],
)
def test_served_series_matches_stored_series_sorted_by_repo_and_date(
    spark, tmp_path, warehouse, stars, run_date, row_count
):
    served_df = stars_over_time(
        spark, write_inputs(tmp_path, raw_stars=stars), warehouse.root, run_date
    )
    stored_df = warehouse.read("stars_over_time")
    assert stored_df.count() == row_count and served_df.schema == stored_df.schema
    assert served_df.collect() == stored_df.orderBy("repo", "starred_date").collect()

    weekends_df = sort_for_serving("stars_over_time", stored_df.filter("is_weekend"))
    assert served_df.filter("is_weekend").collect() == weekends_df.collect()


def test_days_without_stars_are_not_shuffled(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_stars=[
            make_star(1, f"o/{number}", utc_timestamp("2013-01-02"))
            for number in range(200)
        ],
    )
    series, shuffle_mb = measure_shuffle_megabytes(
        spark,
        lambda: stars_over_time(spark, data_dir, run_date=date(2024, 1, 1)).toArrow(),
    )
    assert series.num_rows == 200 * 4017
    assert series.equals(
        series.sort_by([("repo", "ascending"), ("starred_date", "ascending")])
    )
    assert shuffle_mb < 0.5
