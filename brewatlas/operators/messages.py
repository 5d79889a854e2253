"""Decode and encode the JSON messages of the check-in and update topics. Supports batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from brewatlas.functions import jsonvalues
from brewatlas.functions.evaluation import once
from brewatlas.functions.text import quoted

# JSON field -> (column, SQL type), in the order that producers serialize them.
CHECKIN_FIELDS = {
    "timestamp": ("timestamp_ms", "bigint"),
    "city_id": ("city_id", "bigint"),
    "city_name": ("city_name", "string"),
    "style": ("style", "string"),
}
UPDATE_FIELDS = {"city_id": ("city_id", "bigint"), "count": ("count", "bigint")}

CHECKIN_COLUMNS = tuple(column for column, _ in CHECKIN_FIELDS.values())
CHECKIN_SCHEMA = ", ".join(" ".join(column) for column in CHECKIN_FIELDS.values())
MESSAGE_COLUMNS = ("log_offset", "received_at", "msg_key", "payload")

Fields = Mapping[str, tuple[str, str]]

_FAST_PATH_PATTERNS = {
    "bigint": "(?:0|[1-9][0-9]{0,17})",
    "string": r'"[^"\\\x00-\x1f]*+"',
}
_VALUE_READERS = {"bigint": jsonvalues.integer_at, "string": jsonvalues.string_at}


def decode_checkins(messages: DataFrame) -> DataFrame:
    """Add `valid`, timestamp_ms, city_id, city_name and style. The decoded columns are null for invalid payloads."""
    return _decode(messages, CHECKIN_FIELDS)


def decode_updates(messages: DataFrame) -> DataFrame:
    """Add `valid`, city_id and count. The decoded columns are null for invalid payloads."""
    return _decode(messages, UPDATE_FIELDS, "city_id >= 0", "count >= 0")


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode map events {count, feature} like `decode_updates`, taking city_id from the message key."""
    column_exprs = {
        "city_id": "try_cast(msg_key AS bigint)",
        "count": "from_json(payload, 'count bigint').count",
    }
    return _judged(
        messages.selectExpr("*", once(**column_exprs)),
        list(column_exprs),
        "city_id >= 0",
        "count >= 0",
    )


def get_invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that failed to decode."""
    return decoded.filter("NOT valid").selectExpr(*MESSAGE_COLUMNS)


def encode_checkins(checkins: DataFrame) -> DataFrame:
    """Serialize check-ins as JSON messages, adding msg_key and payload."""
    return _encode(checkins, CHECKIN_FIELDS)


def encode_updates(updates: DataFrame) -> DataFrame:
    """Serialize updates as JSON messages, adding msg_key and payload."""
    return _encode(updates, UPDATE_FIELDS)


def filter_allowed_styles(checkins: DataFrame, styles: DataFrame) -> DataFrame:
    """Keep check-ins that have a timestamp, a city and a style that exactly matches an allow-list entry."""
    return checkins.filter("timestamp_ms IS NOT NULL AND city_id IS NOT NULL").join(
        styles, "style", "left_semi"
    )


def _encode(df: DataFrame, fields: Fields) -> DataFrame:
    struct_args = ", ".join(
        f"'{field}', {column}" for field, (column, _) in fields.items()
    )
    return df.selectExpr(
        "*",
        "string(city_id) AS msg_key",
        f"to_json(named_struct({struct_args})) AS payload",
    )


def _decode(messages: DataFrame, fields: Fields, *conditions: str) -> DataFrame:
    """Parse and validate JSON payloads.

    A valid payload is a single complete JSON object that has every field with the right type and meets the conditions.

    Nearly all payloads use one canonical format. A fast path splits those on quotes, which is several times faster than
    parsing them. The rest fall back to the JSON parser.
    """
    fast_path_regex = (
        r"\A\{"
        + ",".join(
            f'"{field}":{_FAST_PATH_PATTERNS[sql_type]}'
            for field, (_, sql_type) in fields.items()
        )
        + r"\}\z"
    )
    column_exprs, part_index = {}, 0
    for field, (column, sql_type) in fields.items():
        part_index += 4 if sql_type == "string" else 2
        fast_path_expr = (
            f"parts[{part_index - 1}]"
            if sql_type == "string"
            else f"bigint(btrim(parts[{part_index}], ':,}}'))"
        )
        column_exprs[column] = (
            f"if(parts IS NULL, {_VALUE_READERS[sql_type]('value', field)}, {fast_path_expr})"
        )
    decoded = (
        messages.selectExpr(
            "*",
            once(
                parts=f"""if(payload RLIKE {quoted(fast_path_regex)}, split(payload, '"'), NULL)"""
            ),
        )
        .selectExpr(
            "*",
            once(
                sealed=f"if(parts IS NULL, {jsonvalues.parse_with_sentinel('payload')}, NULL)"
            ),
        )
        .selectExpr(
            "*", f"{jsonvalues.unwrap_if_complete('sealed', 'payload')} AS value"
        )
        .selectExpr(*messages.columns, once(**column_exprs))
    )
    return _judged(decoded, list(column_exprs), *conditions)


def _judged(decoded: DataFrame, columns: list[str], *conditions: str) -> DataFrame:
    """Insert a `valid` flag before the decoded columns, and set those columns to null in invalid rows."""
    is_valid = " AND ".join(
        [*(f"{column} IS NOT NULL" for column in columns), *conditions]
    )
    masked_columns = (f"if(valid, {column}, NULL) AS {column}" for column in columns)
    return decoded.selectExpr("*", f"{is_valid} AS valid").selectExpr(
        f"* EXCEPT ({', '.join(columns)})", *masked_columns
    )
