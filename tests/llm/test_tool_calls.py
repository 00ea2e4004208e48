"""Test tool-call linking. All chat turns and tools are synthetic."""

import json
import random

import pytest

from dealmart.llm.chat_steps import parse_message
from dealmart.llm.json_schemas import (
    canonical_json,
    parse_json,
    require_supported_schema,
    iter_violations,
)
from dealmart.llm.tool_calls import link_tool_calls, render_conversations
from tests.comparison import to_sorted_tuples
from tests.helpers import frame

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"to": {"type": "integer"}},
        "required": ["to"],
    }
}


def make_tool_calls_json(*calls):
    return json.dumps(
        [
            {
                "id": call_id,
                "name": "add",
                "arguments": {"to": {"$result": dependency_id} if dependency_id else 1},
            }
            for call_id, dependency_id in calls
        ]
    )


def test_results_follow_their_calls_in_dependency_order(spark):
    nested_calls_json = '[{"id": "a", "function": {"name": "add", "arguments": "{ \\"to\\": 2.0, \\"by\\": \\"\\\\u00e9\\" }"}}]'
    rows = [
        (1, 4, "tool", "3", None, "a"),
        (1, 0, "user", 'Say "hi"\n', None, None),
        (1, 0, "system", None, None, None),
        (1, 3, "tool", "4", None, "b"),
        (
            1,
            1,
            "assistant",
            "Sure",
            f"{make_tool_calls_json(('b', 'a'))[:-1]},{nested_calls_json[1:]}",
            None,
        ),
        (1, 2, "user", "Well?", None, None),
    ]
    expected_steps = [
        '{"content":"","role":"system"}',
        r'{"content":"Say \"hi\"\n","role":"user"}',
        '{"content":"Sure","role":"assistant"}',
        '{"role":"assistant","tool_calls":[{"arguments":{"by":"é","to":2},"id":"a","name":"add"}]}',
        '{"content":"3","role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_calls":[{"arguments":{"to":{"$result":"a"}},"id":"b","name":"add"}]}',
        '{"content":"4","role":"tool","tool_call_id":"b"}',
        '{"content":"Well?","role":"user"}',
    ]
    result_df = render_conversations(
        link_tool_calls(frame(spark, rows, MESSAGES_SCHEMA), TOOLS)
    )
    assert to_sorted_tuples(result_df) == [
        (1, 0, 8, 2, [], '{"messages":[' + ",".join(expected_steps) + "]}")
    ]


def test_reports_validation_errors_without_dropping_steps(any_session):
    def make_call_message(turn, tool_calls_json):
        return (turn, "assistant", None, tool_calls_json, None)

    def make_result_message(call_id):
        return (9, "tool", "ok", None, call_id)

    cases = [
        ([make_call_message(1, make_tool_calls_json(("a", None)))], ["missing_result"]),
        ([make_result_message("a"), make_result_message(None)], ["orphan_result"]),
        (
            [
                make_call_message(1, make_tool_calls_json(("a", None))),
                make_result_message("a"),
                make_result_message("a"),
            ],
            ["duplicate_result"],
        ),
        (
            [
                make_call_message(1, make_tool_calls_json(("a", None))),
                make_call_message(1, make_tool_calls_json(("a", None))),
                make_result_message("a"),
            ],
            ["duplicate_call_id"],
        ),
        (
            [
                make_call_message(1, make_tool_calls_json(("a", "b"))),
                make_call_message(2, make_tool_calls_json(("b", None))),
                make_result_message("a"),
                make_result_message("b"),
            ],
            ["unmet_dependency"],
        ),
        (
            [
                make_call_message(None, make_tool_calls_json(("b", None))),
                make_call_message(2, make_tool_calls_json(("a", "b"))),
                make_result_message("a"),
                make_result_message("b"),
            ],
            [],
        ),
        (
            [
                make_call_message(1, make_tool_calls_json(("a", "a"))),
                make_result_message("a"),
            ],
            ["dependency_cycle", "unmet_dependency"],
        ),
        (
            [
                make_call_message(
                    1, '[{"id": 7, "name": "add", "arguments": {"to": true}}]'
                ),
                make_result_message("7"),
            ],
            ["invalid_arguments: $.to type"],
        ),
        (
            [make_call_message(1, '[{"name": ["x"]}]')],
            ["missing_result", "no_call_id", "unknown_tool"],
        ),
        (
            [
                make_call_message(1, '[{"id": "a", "name": "add", "arguments": "{"}]'),
                make_result_message("a"),
            ],
            ["unreadable_arguments"],
        ),
        (
            [
                make_call_message(1, "[1]"),
                make_call_message(2, "[" * 100_000),
                (None, None, "x" * 3_000_000, None, None),
            ],
            ["no_role", "unreadable_calls"],
        ),
    ]
    rows = [
        (conv_id or None, *message, "clash")
        for conv_id, (messages, _) in enumerate(cases)
        for message in messages
    ]
    result_df = render_conversations(
        link_tool_calls(
            frame(any_session, rows, f"{MESSAGES_SCHEMA}, place string"), TOOLS
        )
    )
    expected = [
        (conv_id or None, len(messages), problems)
        for conv_id, (messages, problems) in enumerate(cases)
    ]
    assert (
        to_sorted_tuples(result_df.select("conv_id", "n_steps", "problems")) == expected
    )


def test_large_conversation_is_fully_ordered_and_split_into_parts(strained):
    rng, rows, dependencies = random.Random(1), [], {}
    for turn in range(100):
        turn_calls = []
        for call_id in (f"{turn}-{i}" for i in range(4)):
            dependencies[call_id] = rng.choice([None, *list(dependencies)[-5:]])
            turn_calls.append((call_id, dependencies[call_id]))
            rows.append((1, rng.randrange(100), "tool", "ok", None, call_id))
        rows.append(
            (
                1,
                turn,
                "assistant",
                "",
                make_tool_calls_json(*rng.sample(turn_calls, 4)),
                None,
            )
        )
    steps_df = link_tool_calls(
        frame(strained, rng.sample(rows, len(rows)), MESSAGES_SCHEMA), TOOLS
    )
    ordered_steps = steps_df.orderBy("position").collect()
    assert [(step.position, step.problems) for step in ordered_steps] == [
        (position, []) for position in range(1, 801)
    ]
    positions = {(step.kind, step.call_id): step.position for step in ordered_steps}
    assert all(
        positions.get(("result", dependency_id), 0)
        < positions["call", call_id]
        == positions["result", call_id] - 1
        for call_id, dependency_id in dependencies.items()
    )
    parts = render_conversations(steps_df, part_bytes=5000).orderBy("part").collect()
    assert max(len(part.json) for part in parts) < 5300
    assert [
        canonical_json(step)
        for part in parts
        for step in json.loads(part.json)["messages"]
    ] == [step.json for step in ordered_steps]


def test_handles_missing_tool_columns_and_empty_input(spark):
    messages_df = frame(
        spark,
        [(1, 0, "user", "hi")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    assert (
        link_tool_calls(messages_df, {}).first().json
        == '{"content":"hi","role":"user"}'
    )
    assert render_conversations(link_tool_calls(messages_df.limit(0), {})).isEmpty()


def test_calls_blocked_by_dependency_cycle_are_ordered_last():
    steps = parse_message(
        "assistant",
        "",
        make_tool_calls_json(
            ("a", "b"), ("b", "a"), ("c", "a"), ("d", "e"), ("e", None)
        ),
        None,
        TOOLS,
    )
    assert [(step.call_id, bool(step.problems)) for step in steps] == list(
        zip("edabc", [False, False, True, True, True])
    )


@pytest.mark.parametrize(
    "text", ['{"a": 1, "a": 2}', "NaN", "1e999", r'"\ud800"', "{'a': 1}", "[1] 2"]
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_schema_validation_is_recursive():
    item_schema = {
        "anyOf": [{"type": "string", "maxLength": 2}, {"type": "number", "minimum": 0}]
    }
    properties = {
        "list": {"items": item_schema, "maxItems": 3},
        "mode": {"enum": [1]},
        "name": {"type": ["string", "null"]},
    }
    schema = {
        "properties": properties,
        "required": ["id"],
        "additionalProperties": False,
    }
    value = {"list": ["ab", "abc", 0.5, -1], "mode": True, "name": None, "other": 1}
    assert list(iter_violations(value, schema, lambda _: False)) == [
        "$ required",
        "$.list maxItems",
        "$.list[1] anyOf",
        "$.list[3] anyOf",
        "$.mode enum",
        "$.other unexpected",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"oneOf": []}}})
