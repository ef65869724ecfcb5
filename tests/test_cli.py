from starloom import cli
from tests.builders import (
    utc_timestamp,
    collect_sorted_rows,
    source,
    make_star,
    write_inputs,
)


def run_cli(spark, *args) -> int:
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_options_are_passed_to_job_and_output_table_is_queryable(
    spark, tmp_path, warehouse
):
    data_dir = write_inputs(
        tmp_path, raw_stars=[make_star(1, "o/a", utc_timestamp("2024-01-01"))]
    )
    output_args = ["--output-dir", warehouse.root]
    for run_date in ("2024-01-09", "2024-01-03"):
        assert (
            run_cli(
                spark,
                "stars_over_time",
                "--data-dir",
                data_dir,
                *output_args,
                "--run-date",
                run_date
            )
            == 0
        )

    sql = "SELECT count(*) AS days FROM stars_over_time"
    run_cli(
        spark,
        "query_warehouse",
        *output_args,
        "--sql",
        sql,
        "--save",
        tmp_path / "days"
    )
    run_cli(
        spark,
        "compact_table",
        *output_args,
        "--table",
        "stars_over_time",
        "--save",
        tmp_path / "old"
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "days"))) == [(3,)]
    assert spark.read.parquet(str(tmp_path / "old")).count() == 1


def test_failed_checks_return_nonzero_exit_code(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, raw_stars=[make_star(None, "o/a")], tracked_repos=[source("o/a")]
    )
    assert run_cli(spark, "check_models", "--data-dir", data_dir, "--strict") == 1
