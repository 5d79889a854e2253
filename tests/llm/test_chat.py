"""All chat turns and tools in this file are synthetic test data."""

import json

import pytest

from brewatlas.errors import InputError
from brewatlas.llm.chat import format_conversations
from brewatlas.llm.tool_schemas import (
    to_canonical_json,
    validate_schema,
    parse_strict_json,
    find_violations,
)
from tests.support import frame, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"to": {"type": "integer"}},
        "additionalProperties": False,
    }
}


def call(call_id, to=1, name="add"):
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': {'to': to}})}</tool_call>"


def result(call_id, content="ok"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def formatted(spark, conversations, **options):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    return format_conversations(frame(spark, rows[::-1], TURN_SCHEMA), TOOLS, **options)


def test_tool_calls_are_sorted_by_dependency_and_followed_by_results(spark, any_size):
    turns = [
        result("a", {"z": 1.0, "é": [None]}),
        ("assistant", f" Adding. {call('b', {'$result': 'a'})}\n{call('a', 2.0)}"),
        ("user", "Well?"),
        result("b"),
    ]
    transcript = (
        '{"messages":[{"content":"Adding.","role":"assistant","tool_calls":['
        '{"arguments":{"to":2},"id":"a","name":"add"},{"arguments":{"to":{"$result":"a"}},"id":"b","name":"add"}]},'
        '{"content":{"z":1,"é":[null]},"role":"tool","tool_call_id":"a"},'
        '{"content":"ok","role":"tool","tool_call_id":"b"},{"content":"Well?","role":"user"}]}'
    )
    assert collect_rows(formatted(spark, [turns, turns])) == [
        (n, 0, transcript, 4, 2, 2, [], True) for n in (0, 1)
    ]


def test_reports_validation_errors_without_dropping_turns(spark):
    def assistant_turn(*calls):
        return "assistant", "".join(calls)

    a_depends_on_b = call("a", {"$result": "b"})
    cases = [
        ([assistant_turn(call("a"))], ["missing_result: a"]),
        ([result("a")], ["orphan_result: a"]),
        (
            [
                assistant_turn(call("a")),
                result("a"),
                assistant_turn(call("a")),
                result("a"),
            ],
            ["duplicate_call: a", "duplicate_result: a"],
        ),
        (
            [assistant_turn(call("a", "one")), result("a")],
            ["invalid_arguments: a $.to type"],
        ),
        ([assistant_turn(call("a", name="sub")), result("a")], ["unknown_tool: a"]),
        (
            [
                assistant_turn(a_depends_on_b, call("b", {"$result": "a"})),
                result("a"),
                result("b"),
            ],
            ["unmet_dependency: b"],
        ),
        (
            [
                assistant_turn(a_depends_on_b),
                result("a"),
                assistant_turn(call("b")),
                result("b"),
            ],
            ["unmet_dependency: b"],
        ),
        (
            [
                assistant_turn(call("b")),
                result("b"),
                assistant_turn(a_depends_on_b),
                result("a"),
            ],
            [],
        ),
        (
            [assistant_turn("<tool_call>[</tool_call>"), ("tool", "[" * 100_000)],
            ["malformed_call", "malformed_result"],
        ),
        (
            [
                assistant_turn(
                    '<tool_call>{"id":"a","name":"add","arguments":"{}"}</tool_call>'
                ),
                result("a"),
            ],
            [],
        ),
        ([("user", call("a")), (None, None)], ["unknown_role"]),
    ]
    actual_df = formatted(spark, [turns for turns, _ in cases]).select(
        "conv_id", "n_messages", "problems", "valid"
    )
    assert collect_rows(actual_df) == [
        (n, len(turns), problems, not problems)
        for n, (turns, problems) in enumerate(cases)
    ]


def test_splits_long_conversation_without_separating_calls_from_results(
    spark, as_if_large
):
    turns = [
        *(("assistant", call(str(n))) for n in range(10)),
        *(result(str(n)) for n in range(10)),
    ]
    parts_df = formatted(spark, [turns], turns_per_part=4).select(
        "part", "n_messages", "n_linked", "valid"
    )
    assert collect_rows(parts_df) == [(0, 8, 4, True), (1, 8, 4, True), (2, 4, 2, True)]


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (None, None, "user", "last"),
        *[(None, 1, "user", "x" * 10**6)] * 2,
        (None, 1, "user", None),
    ]
    turns_df = frame(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "rand() AS seq", "1 AS part", "2 AS message"
    )
    ((conv_id, transcript),), repartitioned_rows = (
        collect_rows(
            format_conversations(turns_df.repartition(n), TOOLS).select(
                "conv_id", "transcript"
            )
        )
        for n in (1, 3)
    )
    lengths = [
        len(message["content"]) for message in json.loads(transcript)["messages"]
    ]
    assert (conv_id, sorted(lengths[:2]), lengths[2:], repartitioned_rows) == (
        None,
        [0, 10**6],
        [4],
        [(None, transcript)],
    )
    assert format_conversations(turns_df.filter("false"), TOOLS).count() == 0


@pytest.mark.parametrize(
    "text", ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "", "9" * 5000]
)
def test_strict_parser_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


def test_canonical_json_normalizes_equivalent_values():
    assert (
        to_canonical_json(
            parse_strict_json('{ "b": [1.0, 25e-1, -0.0], "a": "\\u00e9\\n" }')
        )
        == '{"a":"é\\n","b":[1,2.5,0]}'
    )


def test_schema_keywords():
    item_schema = {"type": ["integer", "null"], "minimum": 0, "maximum": 9}
    schema = {
        "required": ["gone"],
        "properties": {
            "list": {"items": item_schema, "maxItems": 3},
            "word": {"pattern": "^a", "minLength": 2},
        },
        "additionalProperties": {"enum": [1]},
    }
    assert list(
        find_violations(
            {"list": [True, None, -1, 10], "word": "b", "flag": True, "one": 1}, schema
        )
    ) == [
        "$.gone required",
        "$.list maxItems",
        "$.list[0] type",
        "$.list[2] minimum",
        "$.list[3] maximum",
        "$.word minLength",
        "$.word pattern",
        "$.flag enum",
    ]
    with pytest.raises(InputError, match="oneOf"):
        validate_schema({"items": {"oneOf": []}})
