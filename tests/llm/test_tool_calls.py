"""Tests for linking, ordering, validating and serialising tool calls. All data is synthetic."""

import json

import pytest

from loanloom.llm.dependencies import compute_dependency_depths
from loanloom.llm.json_values import canonical, check_schema, parse, iter_violations
from loanloom.llm.tool_calls import format_chats, link_tool_calls
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
CALLS_SCHEMA = (
    "conv_id long, turn long, call_id string, tool string, arguments string,"
    " depends_on array<string>"
)
RESULTS_SCHEMA = "conv_id long, call_id string, content string"

SEARCH_TOOL_SCHEMA = {
    "type": "object",
    "required": ["query"],
    "additionalProperties": False,
    "properties": {
        "query": {"type": "string", "minLength": 1},
        "limit": {"type": ["integer", "null"], "minimum": 1},
        "tags": {
            "items": {
                "anyOf": [{"enum": [1, "new"]}, {"type": "string", "pattern": "^#"}]
            }
        },
    },
}
TOOL_SCHEMAS = {"search": SEARCH_TOOL_SCHEMA, "any": True}


def test_canonical_json_normalizes_equivalent_values():
    text = ' {"b": [1.0, 1e2, 0.5, -0.0], "a": {"y": "\\u00e9\\n", "x": null}} '
    assert canonical(parse(text)) == '{"a":{"x":null,"y":"é\\n"},"b":[1,100,0.5,0]}'


@pytest.mark.parametrize(
    "text",
    ["", "{", "NaN", "1e999", '{"a": 1, "a": 2}', '"\\ud800"', "[" * 100_000],
    ids=len,
)
def test_parse_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"query": "a", "limit": 2.0, "tags": [1, "new", "#x"]}', []),
        ('{"query": "", "limit": true}', ["$.limit: type", "$.query: minLength"]),
        (
            '{"limit": 0, "other": 1}',
            ["$: required", "$.limit: minimum", "$.other: unexpected"],
        ),
        (
            '{"query": "a", "tags": [true, "x"]}',
            ["$.tags[0]: anyOf", "$.tags[1]: anyOf"],
        ),
        ("[]", ["$: type"]),
    ],
)
def test_violations_report_json_path_and_rule(text, expected):
    assert list(iter_violations(parse(text), SEARCH_TOOL_SCHEMA)) == expected


def test_check_schema_rejects_unsupported_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"items": {"oneOf": []}}}})


def test_dependency_depth_is_longest_path_or_null_if_blocked_by_cycle(
    frame, either_way
):
    edges = [
        (0, *pair) for pair in ("ba", "ca", "cb", "cb", "dc", "xy", "yx", "zx", "za")
    ]
    edges_df = frame("graph long, node string, needs string", [*edges, (1, "s", "s")])
    depths_df = compute_dependency_depths(edges_df)
    assert dict(depths_df.collect()) == {
        "b": 1,
        "c": 2,
        "d": 3,
        **dict.fromkeys("xyzs"),
    }


def test_link_tool_calls_flags_problems_without_dropping_rows(frame):
    cases = [
        ((1, 0, "fine", "search", '{"query": "a"}', None), "ok", []),
        ((None, None, "fine", "any", "1", []), None, []),
        ((1, 0, "bad", "search", "{}", None), "ok", ["invalid_arguments"]),
        ((1, 0, "cut", "search", None, None), "ok", ["malformed_arguments"]),
        ((1, 0, "who", None, "{}", None), "ok", ["unknown_tool"]),
        ((1, 0, None, "any", "{}", None), None, ["missing_result"]),
        ((2, 0, "fine", "any", "{}", None), None, ["missing_result"]),
        *[((1, 1, "twice", "any", "{}", ["fine"]), "ok", ["duplicate_call_id"])] * 2,
        ((1, 0, "torn", "any", "{}", None), "no", ["conflicting_results"]),
        ((1, 0, "early", "any", "{}", ["twice"]), "ok", ["unmet_dependency"]),
        ((1, 0, "lost", "any", "{}", [None]), "ok", ["unmet_dependency"]),
        ((1, 0, "loop", "any", "{}", ["loop"]), "ok", ["cyclic_dependency"]),
    ]
    result_call_ids = "fine fine bad cut who twice torn early lost loop stray".split()
    results = [(1, call_id, "ok") for call_id in result_call_ids]
    results += [(1, "torn", "no"), (None, "fine", None), (1, None, "a"), (1, None, "b")]
    calls_df = with_conflicting_columns(
        frame(CALLS_SCHEMA, [call for call, _, _ in cases])
    )
    linked_df = link_tool_calls(
        calls_df, with_conflicting_columns(frame(RESULTS_SCHEMA, results)), TOOL_SCHEMAS
    )

    expected = [
        (call[0], call[2], content, problems) for call, content, problems in cases
    ]
    orphans = [("stray", "ok"), (None, "a"), (None, "b")]
    expected += [(1, *orphan, ["orphan_result"]) for orphan in orphans]
    assert_same_rows(
        linked_df.select("conv_id", "call_id", "content", "problems").collect(),
        expected,
    )
    assert "ShuffledHashJoin" in get_query_plan(linked_df)
    chats_df = format_chats(frame(MESSAGES_SCHEMA, []), linked_df)
    counts = collect_sorted_rows(chats_df, "conv_id", "n_calls", "n_messages")
    assert counts == [(None, 1, 2), (1, 11, 24), (2, 1, 1)]


@pytest.mark.parametrize(("part_messages", "n_parts"), [(1000, 1), (4, 3)])
def test_chats_are_canonical_json_in_dependency_order(
    frame, large_table_ways, part_messages, n_parts
):
    long_text = generate_text(0, 100_000)
    messages = [
        (1, None, None, None),
        (1, 1, "assistant", long_text),
        *[(1, 0, "user", 'é"\x1f')] * 2,
    ]
    calls = [
        (1, 1, "a", "any", '{"y": 1.0, "x": 2}', ["c", "b"]),
        (1, 1, "c", "any", "{", None),
        (1, 1, "b", "any", "[]", None),
    ]
    results = [(1, call_id, "") for call_id in "abc"]
    linked_df = link_tool_calls(
        frame(CALLS_SCHEMA, calls), frame(RESULTS_SCHEMA, results), TOOL_SCHEMAS
    )
    parts = collect_sorted_rows(
        format_chats(
            with_conflicting_columns(frame(MESSAGES_SCHEMA, messages)),
            linked_df,
            part_messages,
        )
    )
    assert [part[1] for part in parts] == list(range(n_parts))
    assert all(canonical(parse(part[-1])) == part[-1] for part in parts)

    def make_tool_call(call_id, arguments):
        return {
            "role": "tool_call",
            "id": call_id,
            "name": "any",
            "arguments": arguments,
        }

    def make_tool_result(call_id):
        return {"role": "tool_result", "id": call_id, "content": ""}

    assert [
        message for part in parts for message in json.loads(part[-1])["messages"]
    ] == [
        *[{"role": "user", "content": 'é"\x1f'}] * 2,
        *(
            make_tool_call("b", []),
            make_tool_call("c", "{"),
            make_tool_result("b"),
            make_tool_result("c"),
        ),
        *(make_tool_call("a", {"x": 2, "y": 1}), make_tool_result("a")),
        {"role": "assistant", "content": long_text},
        {"role": None, "content": None},
    ]


def test_empty_input_produces_no_chats(frame):
    linked_df = link_tool_calls(
        frame(CALLS_SCHEMA, []), frame(RESULTS_SCHEMA, []), TOOL_SCHEMAS
    )
    assert format_chats(frame(MESSAGES_SCHEMA, []), linked_df).isEmpty()
