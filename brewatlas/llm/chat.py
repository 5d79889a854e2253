"""Format tool-use conversations as canonical JSON, with calls validated, ordered and linked to their results.

An assistant turn makes calls through blocks in its text, and a turn with role `tool` holds the result of one call:

    <tool_call>{"id": "b", "name": "summarise", "arguments": {"text": {"$result": "a"}}}</tool_call>
    {"tool_call_id": "b", "content": "..."}

Python parses one turn at a time. All cross-turn logic is a Spark join or aggregation, and long conversations are split
into parts, so no conversation has to fit in a single task.
"""

from collections.abc import Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from brewatlas.llm.documents import limit_arrow_batches
from brewatlas.llm.tool_schemas import (
    Schema,
    to_canonical_json,
    validate_schema,
    parse_strict_json,
    find_references,
    find_violations,
)
from brewatlas.operators.ordering import with_group_row_number
from brewatlas.workspace import save

ROLES = ("system", "user", "assistant", "tool")
CALL_OPENS = "<tool_call>"
CALL_CLOSES = "</tool_call>"
TURNS_PER_PART = 256

# `mentions` lists the call ids a turn references: it makes the call, depends on its result, or is its result.
_PARSED_TURN_SCHEMA = "message string, problems array<string>, mentions array<struct<kind: string, call_id: string, rank: int>>"
_CALL_KEY = ["group_id", "call_id"]
_TURN_KEY = ["group_id", "seq"]


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Schema], turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Build transcripts from rows of (conv_id, turn, role, text). `tools` maps each tool name to its argument schema.

    The result has one row per `turns_per_part` turns of a conversation: `conv_id`, `part`, `transcript`, `n_messages`,
    `n_calls`, `n_linked` (calls with a result), `problems` and `valid`. A turn's calls are listed after the calls they
    depend on, and otherwise in their original order. Their results follow the turn in the same order and in the same
    part, regardless of where they were logged.

    Invalid data is never dropped. A malformed call block stays in the content, and an orphan result keeps its
    position. If an id is reused, its first call and first result are linked. A call that uses the result of an unknown,
    unanswered or later call has an unmet dependency, as does at least one call in every cycle.

    Input rows are deduplicated. Null turn numbers sort last, and ties are broken by a hash of role and text. A null
    text is treated as empty, a null role as unknown, and rows without a `conv_id` form one conversation. Other columns
    are ignored. An empty input gives no rows.
    """
    for schema in tools.values():
        validate_schema(schema)
    limit_arrow_batches(turns)
    return_type = DataType.fromDDL(_PARSED_TURN_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def parse_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = zip(roles.to_pylist(), texts.to_pylist())
        return pa.array(
            [_parse_turn(role, text or "", tools) for role, text in rows], arrow_type
        )

    order = [col("turn").asc_nulls_last(), xxhash64("role", "text")]
    numbered = with_group_row_number(
        turns.select("conv_id", "turn", "role", "text").distinct(), "conv_id", order
    )
    parsed = parse_turns(make_valid_utf8("role"), make_valid_utf8("text")).alias(
        "parsed"
    )
    messages = save(
        numbered.select("conv_id", *_TURN_KEY, parsed).select(
            "conv_id", *_TURN_KEY, "parsed.*"
        )
    ).frame
    linked = messages.drop("mentions").join(
        _link_tool_calls(messages), _TURN_KEY, "left"
    )
    sorted_messages = "sort_array(collect_list(struct(nvl(answers.seq, seq), nvl(answers.rank, -1), message))).message"
    return (
        linked.groupBy(
            "conv_id", expr(f"nvl(answers.seq, seq) div {turns_per_part} AS part")
        )
        .agg(
            expr(
                f"""concat('{{"messages":[', array_join({sorted_messages}, ','), ']}}') AS transcript"""
            ),
            expr("count(1) AS n_messages"),
            expr("sum(nvl(n_calls, 0)) AS n_calls"),
            expr("count(answers) AS n_linked"),
            expr(
                "sort_array(flatten(collect_list(concat(problems, nvl(link_problems, array()))))) AS problems"
            ),
        )
        .selectExpr("*", "size(problems) = 0 AS valid")
    )


def _link_tool_calls(messages: DataFrame) -> DataFrame:
    """Return `n_calls`, `link_problems` and `answers` (the answered call's position) per turn that references a call."""
    mentions = messages.selectExpr(*_TURN_KEY, "inline(mentions)").selectExpr(
        "*", "struct(seq, rank) AS place"
    )
    calls = (
        mentions.where("kind = 'call'")
        .groupBy(*_CALL_KEY)
        .agg(expr("min(place) AS call"))
    )
    results = (
        mentions.where("kind = 'result'")
        .groupBy(*_CALL_KEY)
        .agg(expr("min(seq) AS result"))
    )
    # Both sides are unique on the join key, so a heavily reused id causes neither row explosion nor skew.
    links = save(calls.join(results.hint("shuffle_hash"), _CALL_KEY, "left")).frame
    problem_sql = """CASE
        WHEN kind = 'call' AND place <> call THEN 'duplicate_call'
        WHEN kind = 'call' AND result IS NULL THEN 'missing_result'
        WHEN kind = 'result' AND call IS NULL THEN 'orphan_result'
        WHEN kind = 'result' AND seq <> result THEN 'duplicate_result'
        WHEN kind = 'need' AND (result IS NULL OR call >= place) THEN 'unmet_dependency' END"""
    return (
        mentions.join(links, _CALL_KEY, "left")
        .groupBy(*_TURN_KEY)
        .agg(
            expr("count_if(kind = 'call') AS n_calls"),
            expr(
                f"collect_list(concat({problem_sql}, ': ', call_id)) AS link_problems"
            ),
            expr("min(if(kind = 'result' AND seq = result, call, NULL)) AS answers"),
        )
    )


def _parse_turn(
    role: str | None, text: str, tools: Mapping[str, Schema]
) -> tuple[str, list[str], list[tuple]]:
    """Return a turn's canonical JSON message, its single-turn validation problems, and the call ids it references."""
    message: dict[str, Any] = {"role": role, "content": text}
    problems = [] if role in ROLES else ["unknown_role"]
    mentions = []
    if role == "tool":
        match _try_parse_json(text):
            case {"tool_call_id": str(call_id), "content": content}:
                message |= {"tool_call_id": call_id, "content": content}
                mentions.append(("result", call_id, 0))
            case _:
                problems.append("malformed_result")
    elif role == "assistant" and CALL_OPENS in text:
        content, calls = _extract_tool_calls(text)
        problems += ["malformed_call"] * content.count(CALL_OPENS)
        if calls:
            message |= {
                "content": content.strip(),
                "tool_calls": _sort_calls_topologically(calls),
            }
        for rank, call in enumerate(message.get("tool_calls", ())):
            mentions += [
                ("call", call["id"], rank),
                *(
                    ("need", ref_id, rank)
                    for ref_id in find_references(call["arguments"])
                ),
            ]
            if call["name"] not in tools:
                problems.append(f"unknown_tool: {call['id']}")
            violations = find_violations(
                call["arguments"], tools.get(call["name"], True)
            )
            problems += [
                f"invalid_arguments: {call['id']} {violation}"
                for violation in violations
            ]
    return to_canonical_json(message), problems, mentions


def _try_parse_json(text: str) -> Any:
    with suppress(ValueError):
        return parse_strict_json(text)
    return None


def _extract_tool_calls(text: str) -> tuple[str, list[dict[str, Any]]]:
    """Return the text without its well-formed calls, and those calls. Arguments may be an object or a JSON string."""
    prefix, *blocks = text.split(CALL_OPENS)
    content, calls = [prefix], []
    for block in blocks:
        body, closing_tag, rest = block.partition(CALL_CLOSES)
        call = _try_parse_json(body) if closing_tag else None
        if isinstance(call, dict) and isinstance(call.get("arguments"), str):
            call["arguments"] = _try_parse_json(call["arguments"])
        match call:
            case {"id": str(call_id), "name": str(name), "arguments": dict(arguments)}:
                calls.append({"id": call_id, "name": name, "arguments": arguments})
                content.append(rest)
            case _:
                content.append(CALL_OPENS + block)
    return "".join(content), calls


def _sort_calls_topologically(calls: list[dict[str, Any]]) -> list[dict[str, Any]]:
    """Sort calls by dependency level, then by original order. Calls in or downstream of a cycle come last."""
    index_by_id = {call["id"]: idx for idx, call in reversed(list(enumerate(calls)))}
    dependencies = [
        [
            index_by_id[ref_id]
            for ref_id in find_references(call["arguments"])
            if ref_id in index_by_id
        ]
        for call in calls
    ]
    sorter, order = TopologicalSorter(dict(enumerate(dependencies))), []
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    return [calls[idx] for idx in dict.fromkeys([*order, *range(len(calls))])]
