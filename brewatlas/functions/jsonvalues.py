"""Strictly typed accessors for JSON stored as variants, with no coercion between strings and numbers."""


def parse_with_sentinel(text: str) -> str:
    """Parse JSON text wrapped in an array, with the text's hash appended as a sentinel.

    Spark's parser stops after the first value and ignores trailing content. The hash is the array's second element only
    if the text is exactly one complete value, which `unwrap_if_complete` checks.
    """
    return f"try_parse_json(concat('[', {text}, ',', string(xxhash64({text})), ']'))"


def unwrap_if_complete(parsed: str, text: str) -> str:
    """Extract the value from a `parse_with_sentinel` result, or null unless `text` is one complete JSON value."""
    return f"if(try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64({text}), variant_get({parsed}, '$[0]'), NULL)"


def string_at(value: str, path: str) -> str:
    return _get_typed_value(value, path, "= 'STRING'", "string")


def integer_at(value: str, path: str) -> str:
    """Return the value at `path` if it is an unquoted signed 64-bit integer, otherwise null."""
    return _get_typed_value(value, path, "= 'BIGINT'", "bigint")


def get_number(value: str, path: str) -> str:
    return _get_typed_value(value, path, "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'", "double")


def _get_typed_value(value: str, path: str, type_predicate: str, sql_type: str) -> str:
    actual_type = f"schema_of_variant(variant_get({value}, '$.{path}'))"
    return f"if({actual_type} {type_predicate}, try_variant_get({value}, '$.{path}', '{sql_type}'), NULL)"
