"""Tests for parsing response bodies and pagination headers. All malformed input is synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from starloom.jobs.ingestion import extract_load_all_repos, quarantine_bad_items
from starloom.jobs.streams import stream_decode_pages
from starloom.session import create_small_df
from starloom.sources.listing import announced_pages, decode_items, parse_instant
from tests.builders import (
    utc_timestamp,
    make_input_df,
    make_api_item,
    make_api_response,
    collect_sorted_rows,
    source,
    write_inputs,
)


def evaluate(spark, column_fn, texts) -> dict:
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(
        collect_sorted_rows(df.select("text", column_fn(col("text")).alias("value")))
    )


def test_page_count_is_parsed_only_from_rel_last_link(spark):
    expected = {
        None: 1,
        '<u?per_page=100&page=2>; rel="next"': 1,
        '<u?per_page=100&page=2>; rel="next", <u?per_page=100&page=9>; rel="last"': 9,
        '<u?page=7&per_page=100>; rel="last", <u?page=1&per_page=100>; rel="first"': 7,
        '<u?page=2&per_page=100>; rel="next", <u?per_page=100>; rel="last"': 1,
        '<u?page=99999999999999999999>; rel="last"': 2**31 - 1,
    }
    assert evaluate(spark, announced_pages, expected) == expected


def test_parses_only_iso_timestamps_with_time_zone(spark):
    expected = {
        "2024-01-05T10:00:00Z": utc_timestamp("2024-01-05 10:00"),
        "2024-01-05T10:00Z": utc_timestamp("2024-01-05 10:00"),
        "2024-01-05T10:00:00+05:30": utc_timestamp("2024-01-05 04:30"),
        "2024-01-05T10:00:00,5-0800": utc_timestamp("2024-01-05 18:00:00.5"),
        "20240105T100000Z": utc_timestamp("2024-01-05 10:00"),
        "20240105T1000+01": utc_timestamp("2024-01-05 09:00"),
        "20240105T100000.25+0530": utc_timestamp("2024-01-05 04:30:00.25"),
    }
    expected |= dict.fromkeys(
        ["2024-01-05T10:00:00", "2023-02-29T10:00:00Z", "2024-01-05T10:00:00Z\n"]
    )
    expected |= dict.fromkeys(
        ["2024-01-05", "20240105T100000", "20241305T100000Z", "now", ""]
    )
    assert evaluate(spark, parse_instant, expected) == expected


def test_body_must_be_exactly_one_json_array(spark):
    valid = ["[]", " [\n]\n", "[1, null, []]", '[{"x": 1, "x": 2}]']
    invalid = [
        None,
        "",
        "null",
        "{}",
        '"[]"',
        "[",
        "[]]",
        "[] x",
        "[],[]",
        "[1,]",
        "[NaN]",
        "[{'user': 1}]",
    ]
    invalid += [
        '[{"x": 1, "x": 2}',
        '[{"x": 1, "x": 2}] x',
        '[{"x": 1, "x": 2}, oops]',
        '{"x": 1, "x": 2}',
    ]
    responses = [
        make_api_response("o/a", page, body=body)
        for page, body in enumerate(valid + invalid)
    ]
    decoded_df = decode_items(make_input_df(spark, "api_responses", responses))
    assert list(
        dict(collect_sorted_rows(decoded_df, "page", "valid_body")).values()
    ) == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize("other_fields", ["", '"x": 1, "x": 2, '])
def test_accepts_null_fields_but_rejects_missing_or_mistyped_fields(
    spark, other_fields
):
    user = make_api_item(1)["user"]
    users = [
        user | {"login": 'é "\U0001f600" '},
        dict.fromkeys(user),
        {"login": "a", "id": 1},
    ]
    users += [user | {"id": invalid_id} for invalid_id in ("1", 1.5, True, 2**63)]
    body = json.dumps([{"user": payload} for payload in users]).replace(
        '"user"', f'{other_fields}"user"'
    )
    decoded_df = decode_items(
        make_input_df(spark, "api_responses", [make_api_response("o/a", 1, body=body)])
    )
    assert collect_sorted_rows(
        decoded_df, "item_position", "user_login", "user_id", "user_readable"
    ) == [
        (1, 'é "\U0001f600" ', 1, True),
        (2, None, None, True),
        (3, "a", 1, False),
        *((position, "user1", None, False) for position in range(4, 8)),
    ]


def test_every_item_is_either_decoded_or_quarantined(spark, tmp_path, warehouse):
    response = make_api_response(
        "o/a",
        1,
        body=json.dumps(
            [
                make_api_item(1),
                "text",
                make_api_item(2, None),
                make_api_item(3, "soon"),
                make_api_item(4),
            ]
        ),
    )
    rejected_df = quarantine_bad_items(
        spark,
        write_inputs(tmp_path, api_responses=[response, response]),
        warehouse.root,
    )
    assert collect_sorted_rows(rejected_df, "item_position", "reason") == [
        (2, "bad_user"),
        (3, "no_time"),
        (4, "bad_time"),
    ]
    assert collect_sorted_rows(
        warehouse.read("decoded_stars"), "item_position", "user_id"
    ) == [(1, 1), (5, 4)]


def test_batch_and_streaming_accept_duplicate_unused_keys_and_basic_iso_timestamps(
    spark, tmp_path
):
    body = json.dumps([make_api_item(1, "20240105T100000Z"), make_api_item(2)]).replace(
        '"login"', '"x": 1, "x": 2, "login"'
    )
    tables = {
        "tracked_repos": [source("o/a")],
        "api_responses": [make_api_response("o/a", 1, body=body)],
    }
    data_dir = write_inputs(tmp_path, **tables)
    assert quarantine_bad_items(spark, data_dir).isEmpty()
    for job in (extract_load_all_repos, stream_decode_pages):
        rows = collect_sorted_rows(job(spark, data_dir), "user_id", "starred_at")
        assert rows == [
            (1, utc_timestamp("2024-01-05 10")),
            (2, utc_timestamp("2024-01-01")),
        ]
