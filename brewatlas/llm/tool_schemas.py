"""Strict JSON parsing, canonical serialization, and validation of tool arguments against a subset of JSON Schema."""

import json
import re
from collections.abc import Iterator, Mapping
from typing import Any

from brewatlas.errors import InputError

Schema = Mapping[str, Any]

# An object with only this key is a reference to the result of a tool call; its value is the call id.
RESULT_KEY = "$result"

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_LIMIT_KEYWORDS = {
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
} | dict.fromkeys((int, float), ("minimum", "maximum"))
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}.union(*_LIMIT_KEYWORDS.values(), {"title", "description", "default", "examples"})


def parse_strict_json(text: str) -> Any:
    """Parse JSON, also raising ValueError for duplicate keys, non-finite numbers and invalid Unicode."""
    try:
        value = json.loads(
            text, object_pairs_hook=_build_object, parse_float=_parse_number
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def to_canonical_json(value: Any) -> str:
    """Serialize a parsed value canonically: sorted keys, no whitespace, minimal escaping, and 1.0 already parsed as 1."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def find_references(value: Any) -> set[str]:
    """Return the ids of the tool calls whose results are referenced in `value`."""
    call_ids, stack = set(), [value]
    while stack:
        item = stack.pop()
        if _is_reference(item):
            call_ids.add(item[RESULT_KEY])
        elif isinstance(item, dict | list):
            stack.extend(item.values() if isinstance(item, dict) else item)
    return call_ids


def validate_schema(schema: Schema) -> None:
    """Raise InputError if the schema uses a keyword or type that `find_violations` does not support."""
    if unsupported := (set(schema) - _SUPPORTED_KEYWORDS) | (
        set(_get_type_names(schema)) - set(_TYPES)
    ):
        raise InputError(f"unsupported in a tool's schema: {sorted(unsupported)}")
    for subschema in (
        *schema.get("properties", {}).values(),
        schema.get("items"),
        schema.get("additionalProperties"),
    ):
        if isinstance(subschema, Mapping):
            validate_schema(subschema)


def find_violations(
    value: Any, schema: Schema | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation in a parsed value. Result references match any type."""
    if schema is False:
        yield f"{path} not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    if "type" in schema and not any(
        type(value) in _TYPES[name] for name in _get_type_names(schema)
    ):
        yield f"{path} type"
        return
    if "enum" in schema and to_canonical_json(value) not in (
        to_canonical_json(parse_strict_json(json.dumps(item)))
        for item in schema["enum"]
    ):
        yield f"{path} enum"
    if type(value) in _LIMIT_KEYWORDS:
        size, (min_keyword, max_keyword) = (
            len(value) if isinstance(value, str | list) else value
        ), _LIMIT_KEYWORDS[type(value)]
        if size < schema.get(min_keyword, size):
            yield f"{path} {min_keyword}"
        if size > schema.get(max_keyword, size):
            yield f"{path} {max_keyword}"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path} pattern"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name, item in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_violations(item, subschema, f"{path}.{name}")


def _get_type_names(schema: Schema) -> list[str]:
    names = schema.get("type", [])
    return [names] if isinstance(names, str) else names


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_KEY), str)
    )


def _build_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
