"""Format definitions for the host's paginated star listings, and functions to parse them into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    when,
)

from starloom.operators.ordering import first_per_group

# The host's pagination limits and HTTP status codes.
PAGE_SIZE = 100
PAGE_CAP = 400
OK = 200
UNAUTHORIZED = 401
END_OF_DATA = 422
RATE_LIMITED = (403, 429)

# Requests allowed per hour for authenticated and anonymous clients.
HOURLY_RATE_LIMIT = 5_000
ANONYMOUS_HOURLY_RATE_LIMIT = 60

# Captures the page parameter, in any position, from the rel="last" URL of a Link header.
LAST_PAGE_PATTERN = r'[?&]page=([0-9]+)(?:&[^>]*)?>\s*;\s*rel="last"'

# Item fields are read as variants to distinguish a missing field from a null, and 7 from "7".
ITEM_SCHEMA = (
    "struct<starred_at: variant, "
    "user: struct<login: variant, id: variant, avatar_url: variant, html_url: variant>>"
)
_USER_FIELDS = {
    "user_login": ("_item.user.login", "STRING"),
    "user_id": ("_item.user.id", "BIGINT"),
    "avatar_url": ("_item.user.avatar_url", "STRING"),
    "html_url": ("_item.user.html_url", "STRING"),
}
_FIELDS = _USER_FIELDS | {"starred_at": ("_item.starred_at", "STRING")}

# An ISO 8601 timestamp with Z or an offset. Separators, seconds and fractional seconds are optional.
_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
_STANDARD_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_MAX_INT = 2**31 - 1


def announced_pages(link: Column | str) -> Column:
    """Extract the last page number from a Link header, or 1 if the header or its rel="last" link is missing."""
    last_page = regexp_extract(link, LAST_PAGE_PATTERN, 1).try_cast("double")
    return least(coalesce(last_page, lit(1)), lit(_MAX_INT)).cast("int")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp. Return null if it is invalid or has no time zone."""
    normalized = replace(
        regexp_replace(text, _TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"),
        lit(":."),
        lit(":00."),
    )
    return (
        when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def deduplicate_responses(replies: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``, keeping the earliest fetched."""
    return first_per_group(replies, ["response_id"], ["fetched_at"])


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    variant_type = lower(substring_index(schema_of_variant(value), "<", 1))
    is_json_type_name = variant_type.isin("object", "array", "string", "boolean")
    return (
        when(is_json_type_name, variant_type)
        .when(variant_type == "void", "null")
        .otherwise("number")
    )


def with_parsed_body(replies: DataFrame, item_schema: str) -> DataFrame:
    """Replace ``body`` with ``items``, null unless the body is a single JSON array. Items not matching the schema are null."""
    # The parsers ignore trailing content after the first value. Wrapping the body makes it a parse error.
    wrapped_body = "concat('[', body, ',[]]')"
    variant_parse_expr = f"try_variant_get(try_parse_json({wrapped_body}), '$', 'array<array<{item_schema}>>')"
    # The variant parser also rejects valid JSON with duplicate keys, so fall back to parsing item by item.
    item_strings = f"from_json({wrapped_body}, 'array<array<string>>', {_STRICT_JSON})"
    fallback_parse_expr = f"transform({item_strings}, texts -> transform(texts, text -> from_json(text, '{item_schema}')))"
    return (
        replies.withColumn(
            "_wrapped", expr(f"coalesce({variant_parse_expr}, {fallback_parse_expr})")
        )
        .withColumn(
            "items",
            expr(
                "IF(size(_wrapped) = 2 AND size(get(_wrapped, 1)) = 0, _wrapped[0], NULL)"
            ),
        )
        .drop("body", "_wrapped")
    )


def decode_items(replies: DataFrame) -> DataFrame:
    """Parse and explode each response's ``body`` into one row per item. Malformed bodies never raise.

    ``item_position`` is 1-based; a response without items keeps one row at position 0. Each row has the
    star's typed fields, which are null where parsing fails, and these validation flags:

    - ``valid_body``: the body is a single well-formed JSON array. For duplicate keys, the last value is used.
    - ``user_readable``: all four user fields are present, each with the expected type or null.
    - ``has_time``: ``starred_at`` is present and not null, though it may not be parseable.
    """
    passthrough_cols = [name for name in replies.columns if name != "body"]
    items = (
        with_parsed_body(replies, ITEM_SCHEMA)
        .selectExpr("*", "items IS NOT NULL AS valid_body")
        .selectExpr(
            *passthrough_cols,
            "valid_body",
            "posexplode_outer(items) AS (_index, _item)",
        )
    )
    user_types_valid = " AND ".join(
        f"_{name}_kind IN ('{data_type}', 'VOID')"
        for name, (_, data_type) in _USER_FIELDS.items()
    )
    type_exprs = (
        f"schema_of_variant({field_path}) AS _{name}_kind"
        for name, (field_path, _) in _FIELDS.items()
    )
    return (
        items.selectExpr("*", *type_exprs)
        .selectExpr(
            *passthrough_cols,
            "valid_body",
            "coalesce(_index + 1, 0) AS item_position",
            *map(_cast_if_type_matches, _USER_FIELDS),
            f"coalesce({user_types_valid}, false) AS user_readable",
            _cast_if_type_matches("starred_at"),
            "_item.starred_at IS NOT NULL AND NOT is_variant_null(_item.starred_at) AS has_time",
            "fetched_at AS extracted_at",
        )
        .withColumn("starred_at", parse_instant(col("starred_at")))
    )


def with_reject_reason(items: DataFrame) -> DataFrame:
    """Keep decoded items and malformed bodies, adding the first failed check as ``reason`` (null if valid)."""
    reason_expr = """CASE
        WHEN NOT valid_body THEN 'bad_body'
        WHEN user_login IS NULL OR user_id IS NULL THEN 'bad_user'
        WHEN NOT has_time THEN 'no_time'
        WHEN starred_at IS NULL THEN 'bad_time'
    END"""
    return items.filter("item_position > 0 OR NOT valid_body").withColumn(
        "reason", expr(reason_expr)
    )


def _cast_if_type_matches(name: str) -> str:
    field_path, data_type = _FIELDS[name]
    return f"IF(_{name}_kind = '{data_type}', try_cast({field_path} AS {data_type}), NULL) AS {name}"
