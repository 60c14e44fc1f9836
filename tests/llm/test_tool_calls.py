"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
import random

import pytest

from meterbook.errors import SettingsError
from meterbook.llm import call_order, json_values
from meterbook.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    link_tool_calls,
    build_transcripts,
)
from meterbook.operators.bounded import create_literal_df
from tests.comparing import rows
from tests.llm.corpus import with_conflicting_columns

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOL_SCHEMAS = {
    "any": True,
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    },
}


def make_message(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None


def make_tool_call_message(conv_id, turn, *calls):
    return (
        conv_id,
        turn,
        "assistant",
        None,
        [dict(zip(("id", "name", "arguments"), call)) for call in calls],
        None,
    )


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def test_equivalent_json_has_same_canonical_form():
    json_variants = [
        '{"b": [1.0, 1e2, -0.0, 0.5], "a": "\\u00e9\\n"}',
        '{"a":"é\\n","b":[1,100,0,5e-1]}',
    ]
    assert {
        json_values.canonical(json_values.parse_json(text)) for text in json_variants
    } == {'{"a":"é\\n","b":[1,100,0,0.5]}'}


@pytest.mark.parametrize(
    "text",
    [
        "",
        "{",
        '{"a":1,"a":2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "[" * 10**5,
        "[" * 300 + "]" * 300,
        "9" * 5000,
    ],
    ids=len,
)
def test_rejects_malformed_or_non_portable_json(text):
    with pytest.raises(ValueError):
        json_values.parse_json(text)


def test_schema_violations_report_json_path_and_keyword():
    item_schema = {"anyOf": [{"type": "number", "minimum": 0}, {"enum": ["all", 2.0]}]}
    schema = {
        "properties": {
            "n": {"type": "integer"},
            "xs": {"items": item_schema, "maxItems": 3},
            "s": {"pattern": "^a", "minLength": 2},
        },
        "required": ["n", "gone"],
        "additionalProperties": False,
    }
    assert list(
        json_values.iter_schema_violations(
            {"n": True, "xs": [0.5, -1, "all", "no"], "s": "b", "z": 1}, schema
        )
    ) == [
        "$.gone: required",
        "$.n: type",
        "$.s: minLength",
        "$.s: pattern",
        "$.xs: maxItems",
        "$.xs[1]: anyOf",
        "$.xs[3]: anyOf",
        "$.z: not allowed",
    ]


def test_rejects_schema_with_unsupported_keyword(spark):
    with pytest.raises(SettingsError, match="oneOf"):
        link_tool_calls(
            spark.createDataFrame([], MESSAGE_SCHEMA),
            {"t": {"properties": {"a": {"oneOf": []}}}},
        )


def test_events_are_linked_ordered_and_flagged(spark):
    long_text = "é" * 2**21
    messages = [
        make_message(1, 0, "user", "hi"),
        make_tool_call_message(
            1, 1, ("b", "any", '{"x": "${a}"}'), ("a", "add", '{ "a": 1.0 }')
        ),
        result(1, 2, "b"),
        result(1, 3, "a", "2"),
        make_tool_call_message(
            2,
            0,
            ("a", "add", '{"a": "1"}'),
            ("a", "nope", "{"),
            (None, "add", None),
            ("u", "any", '"${lost}"'),
        ),
        make_tool_call_message(
            2, 1, ("p", "any", '"${q}"'), ("q", "any", '"${p}"'), ("r", "any", '"${p}"')
        ),
        *[result(2, 2, "a")] * 2,
        result(2, 3, "b"),
        make_message(None, None, None, None),
        make_message(None, 5, "user", long_text),
    ]
    events_df = link_tool_calls(
        with_conflicting_columns(create_literal_df(spark, messages, MESSAGE_SCHEMA)),
        TOOL_SCHEMAS,
    )
    assert rows(
        events_df, "conv_id", "position", "kind", "call_id", "tool", "problems"
    ) == [
        (None, 1, "message", None, None, []),
        (None, 2, "message", None, None, []),
        (1, 1, "message", None, None, []),
        (1, 2, "call", "a", "add", []),
        (1, 3, "result", "a", "add", []),
        (1, 4, "call", "b", "any", []),
        (1, 5, "result", "b", "any", []),
        (2, 1, "call", "a", "add", ["$.a: type"]),
        (2, 2, "result", "a", "add", []),
        (
            2,
            3,
            "call",
            "a",
            "nope",
            ["repeated_call_id", "unknown_tool", "malformed_arguments"],
        ),
        (2, 4, "call", None, "add", ["missing_call_id", "malformed_arguments"]),
        (2, 5, "call", "u", "any", ["missing_result", "unknown_reference"]),
        *[
            (2, 6 + i, "call", call_id, "any", ["missing_result", "dependency_cycle"])
            for i, call_id in enumerate("pqr")
        ],
        (2, 9, "result", "a", "add", ["repeated_result"]),
        (2, 10, "result", "b", None, ["orphan_result"]),
    ]
    transcript_parts = {
        (conv_id, part): text
        for conv_id, part, _, text in rows(
            build_transcripts(events_df, events_per_part=3)
        )
    }
    assert json.loads(transcript_parts[None, 0]) == [
        {"content": long_text, "role": "user"},
        {"content": None, "role": None},
    ]
    assert transcript_parts[1, 0] == (
        '[{"content":"hi","role":"user"},{"role":"assistant","tool_call":{"arguments":{"a":1},"id":"a","name":"add"}},'
        '{"content":"2","name":"add","role":"tool","tool_call_id":"a"}]'
    )


def test_multi_block_conversation_is_topologically_sorted(spark, monkeypatch):
    monkeypatch.setattr(call_order, "BLOCK_PLACES", 250)
    rng = random.Random(1)
    dependencies = {
        i: [dep for dep in range(max(i - 4, 0), i) if rng.random() < 0.5]
        for i in range(600)
    }
    call_messages = [
        make_tool_call_message(
            1,
            i + rng.randrange(6),
            (str(i), "any", json.dumps([f"${{{n}}}" for n in dependencies[i]])),
        )
        for i in dependencies
    ]
    messages_df = create_literal_df(
        spark,
        [*call_messages, *[result(1, 1000, str(i)) for i in dependencies]],
        MESSAGE_SCHEMA,
    )
    events = rows(
        link_tool_calls(messages_df, TOOL_SCHEMAS),
        "position",
        "kind",
        "call_id",
        "problems",
    )
    positions = {
        (kind, int(call_id)): position
        for position, kind, call_id, problems in events
        if not problems
    }
    assert sorted(positions.values()) == list(range(1, 1201))
    assert all(positions["result", i] == positions["call", i] + 1 for i in dependencies)
    assert all(
        positions["result", dep] < positions["call", i]
        for i in dependencies
        for dep in dependencies[i]
    )


@pytest.mark.parametrize(
    "turns",
    [[], [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")]],
    ids=len,
)
def test_messages_without_tool_columns_are_numbered_in_turn_order(spark, turns):
    messages_df = create_literal_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    assert (
        rows(link_tool_calls(messages_df, {}), "position", "turn")
        == [(1, 0), (2, 0), (3, 1)][: len(turns)]
    )
