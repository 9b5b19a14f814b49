"""Format conversations with tool use: join calls to results, order, validate and serialise.

There are three inputs, whose other columns are ignored:

* messages: ``conv_id``, ``turn``, ``role``, ``text``
* calls: ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON), ``depends_on`` (ids)
* results: ``conv_id``, ``call_id``, ``content``

Call ids are scoped to their conversation, and rows with a null ``conv_id`` form one conversation.
Invalid rows are never dropped; they are flagged in ``problems``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from loanloom.llm.dependencies import compute_dependency_depths
from loanloom.llm.json_values import (
    Schema,
    canonical,
    check_schema,
    parse,
    iter_violations,
)
from loanloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    rebatch_by_group,
)
from loanloom.operators.ordering import WindowSums
from loanloom.plans.sizing import broadcast_if_small
from loanloom.plans.workspace import materialize

_CALLS_SCHEMA = (
    "conv_id long, turn long, call_id string, depends_on array<string>, tool string,"
    " arguments string, fault string, violations array<string>"
)
_CHATS_SCHEMA = "conv_id long, part long, n_messages int, n_calls int, problems array<string>, chat string"
_CALL, _RESULT, _MESSAGE = range(3)
_TURN_SORT_KEY = "struct(turn IS NULL, turn)"
_RESULT_HASH_SQL = "if(is_answer, xxhash64(content), NULL)"
_ENTRY_SORT_KEYS = (
    *("turn IS NULL", "turn", "depth IS NULL", "depth", "kind", "call_id"),
    "xxhash64(role IS NULL, role, tool IS NULL, tool, arguments, content, problems)",
)


def link_tool_calls(
    calls: DataFrame, results: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Join calls to their results, returning one row per call and one per orphan result.

    ``tools`` maps each tool to the JSON Schema of its arguments. The output columns are
    ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (canonical; a JSON string or null if
    unparseable), ``depth`` (the length of the call's longest dependency chain within its turn),
    ``content``, schema ``violations``, and ``problems``:

    * the first that applies of ``malformed_arguments``, ``unknown_tool`` (both also cover null)
      and ``invalid_arguments``
    * ``missing_result`` and ``orphan_result``; a null id never matches
    * ``duplicate_call_id``: all such rows, including exact duplicates, are kept and get the result
    * ``conflicting_results``: the minimum content is used; identical results are deduplicated
    * ``unmet_dependency``: depends on a call that is missing or in a later turn
    * ``cyclic_dependency``: in a cycle or downstream of one; the depth is then null
    """
    schemas = parse(canonical(dict(tools)))
    for schema in schemas.values():
        check_schema(schema)
    typed_calls = calls.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "string(call_id) AS call_id",
        "CAST(depends_on AS array<string>) AS depends_on",
        "string(tool) AS tool",
        "string(arguments) AS arguments",
    )
    validated = map_batches(
        typed_calls, partial(_validate_calls, schemas=schemas), _CALLS_SCHEMA
    )
    validated = materialize(
        validated.withColumn("key", _build_call_key("call_id")), "calls"
    )

    # Attach each id's full status to its calls in a single join, which Spark can split if skewed.
    status = _aggregate_call_status(validated, results)
    call_status = status.filter("n_calls > 0").drop("conv_id", "call_id")
    linked_calls = validated.join(call_status.hint("shuffle_hash"), "key", "left")
    problems_sql = """array_compact(array(
        fault,
        if(is_conflicting IS NULL, 'missing_result', NULL),
        if(n_calls > 1, 'duplicate_call_id', NULL),
        if(is_conflicting, 'conflicting_results', NULL),
        if(is_unmet, 'unmet_dependency', NULL),
        if(key IS NOT NULL AND depth IS NULL, 'cyclic_dependency', NULL))) AS problems"""
    call_rows = linked_calls.selectExpr(
        *("conv_id", "turn", "call_id", "tool", "arguments"),
        *("if(key IS NULL, 0, depth) AS depth", "content", "violations", problems_sql),
    )
    orphan_results = status.filter("n_calls IS NULL").selectExpr(
        *("conv_id", "call_id", "content"),
        *("array() AS violations", "array('orphan_result') AS problems"),
    )
    return call_rows.unionByName(orphan_results, allowMissingColumns=True)


def format_chats(
    messages: DataFrame, linked_calls: DataFrame, messages_per_part: int = 1000
) -> DataFrame:
    """Serialise conversations to canonical JSON from messages and ``link_tool_calls`` output.

    The columns are ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and ``chat``.
    A turn's calls precede its message and are ordered by depth, with each depth's results following
    its calls. Null turns and depths sort last, and ties are broken by call id and then by a hash.
    Texts are never truncated, a null role or text becomes JSON null, and duplicate messages are
    preserved. A new ``part`` starts every ``messages_per_part`` messages, so no conversation is too
    large for a task. Empty input produces empty output.

    The raw texts are shuffled once and serialised to JSON in the task that sorts them.
    """
    if messages_per_part < 1:
        raise ValueError("part_messages must be positive")
    linked_calls = materialize(linked_calls, "linked_calls").drop("violations")
    entries = messages.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "string(text) AS content",
        f"{_MESSAGE} AS kind",
    )
    call_entries = linked_calls.filter(
        "NOT array_contains(problems, 'orphan_result')"
    ).drop("content")
    result_entries = linked_calls.filter(
        "NOT array_contains(problems, 'missing_result')"
    ).drop("arguments")
    for kind, rows in ((_CALL, call_entries), (_RESULT, result_entries)):
        entries = entries.unionByName(
            rows.withColumn("kind", lit(kind)), allowMissingColumns=True
        )

    partitioned = _with_part_numbers(entries, messages_per_part).repartition(
        "conv_id", "part"
    )
    sorted_entries = partitioned.withColumn(
        "chat", xxhash64("conv_id", "part")
    ).sortWithinPartitions("chat", "conv_id", "part", *map(expr, _ENTRY_SORT_KEYS))
    return map_partitions(
        sorted_entries.drop("turn", "depth"), _serialise_chats, _CHATS_SCHEMA
    )


def _build_call_key(call_id_col: str) -> Column:
    return expr(f"concat(nvl(string(conv_id), ''), '/', {call_id_col})")


def _with_part_numbers(entries: DataFrame, messages_per_part: int) -> DataFrame:
    """Add a ``part`` column, using distributed row numbering for oversized conversations only."""
    entries = entries.withColumn("conversation", array("conv_id"))
    sizes = entries.groupBy("conversation").count()
    oversized = materialize(
        sizes.filter(col("count") > messages_per_part).drop("count"), "long_chats"
    )
    if oversized.isEmpty():
        numbered = entries.withColumn("number", lit(1))
    else:
        oversized = broadcast_if_small(oversized)
        sort_keys = {
            "place": struct(*map(expr, _ENTRY_SORT_KEYS)),
            "tie": monotonically_increasing_id(),
        }
        long_chats = materialize(
            entries.join(oversized, "conversation", "left_semi").withColumns(sort_keys),
            "long",
        )
        short_chats = entries.join(oversized, "conversation", "left_anti").withColumn(
            "number", lit(1)
        )
        row_numbering = WindowSums(
            [*sort_keys], ["conversation"], running={"number": lit(1)}
        )
        numbered = (
            row_numbering.over_table(long_chats)
            .drop(*sort_keys)
            .unionByName(short_chats)
        )
    part = expr(f"(number - 1) div {messages_per_part}")
    return numbered.withColumn("part", part).drop("conversation", "number")


def _aggregate_call_status(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Materialize one status row per call or result id, and per distinct result with a null id.

    All inputs are unioned and merged in one aggregate, with partial aggregation before the shuffle.
    """
    typed_results = results.selectExpr(
        "bigint(conv_id) AS conv_id",
        "string(call_id) AS call_id",
        "string(content) AS content",
    )
    keyed_results = typed_results.withColumns(
        {"key": _build_call_key("call_id"), "is_answer": lit(True)}
    )
    call_ids = _aggregate_call_ids(calls)
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(
        union_by_name,
        [
            keyed_results,
            call_ids.drop("made_at"),
            *_resolve_dependencies(calls, call_ids),
        ],
    )

    fallback_key = expr("if(key IS NULL, struct(conv_id, content), NULL) AS own")
    status = combined.groupBy("key", fallback_key).agg(
        *(F.min(name).alias(name) for name in ("conv_id", "call_id", "content")),
        *(F.max(name).alias(name) for name in ("n_calls", "is_unmet")),
        expr(f"min({_RESULT_HASH_SQL}) != max({_RESULT_HASH_SQL}) AS is_conflicting"),
        expr("if(any(is_cyclic), NULL, nvl(max(depth), 0)) AS depth"),
    )
    return materialize(status.drop("own"), "standing")


def _aggregate_call_ids(calls: DataFrame) -> DataFrame:
    """Materialize the row count and earliest turn of each call id."""
    by_id = calls.filter("key IS NOT NULL").groupBy("key")
    call_ids = by_id.agg(
        expr("count(*) AS n_calls"), expr(f"min({_TURN_SORT_KEY}) AS made_at")
    )
    return materialize(call_ids, "call_ids")


def _resolve_dependencies(
    calls: DataFrame, call_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return call ids with unmet dependencies, and the depths of calls with same-turn dependencies.

    Earlier turns already sort first, so each turn is a separate graph regardless of chat length.
    """
    dependencies = calls.filter("key IS NOT NULL").withColumn(
        "needed", explode("depends_on")
    )
    dependencies = dependencies.select(
        xxhash64("conv_id", "turn").alias("graph"),
        col("key").alias("node"),
        _build_call_key("needed").alias("needs"),
        expr(_TURN_SORT_KEY).alias("place"),
    )
    dependencies = dependencies.join(
        call_ids.withColumnRenamed("key", "needs"), "needs", "left"
    ).selectExpr(
        "graph",
        "node",
        "needs",
        "made_at <= place AS is_met",
        "made_at = place AS is_in_turn",
    )
    dependencies = materialize(dependencies, "wishes")
    unmet = dependencies.filter("is_met IS NOT TRUE").selectExpr(
        "node AS key", "true AS is_unmet"
    )
    depths = compute_dependency_depths(dependencies.filter("is_in_turn"))
    return unmet, depths.selectExpr(
        "node AS key", "depth", "depth IS NULL AS is_cyclic"
    )


def _validate_calls(calls: pa.RecordBatch, schemas: Mapping[str, Schema]) -> Columns:
    pairs = zip(calls["tool"].to_pylist(), calls["arguments"].to_pylist())
    validated = [_validate_arguments(text, schemas.get(tool)) for tool, text in pairs]
    return *calls.drop_columns("arguments").columns, *zip(*validated)


def _validate_arguments(
    text: str | None, schema: Schema | None
) -> tuple[str, str | None, list[str]]:
    try:
        arguments = parse(text or "")
    except ValueError:
        return canonical(text), "malformed_arguments", []
    if schema is None:
        return canonical(arguments), "unknown_tool", []
    violations = list(iter_violations(arguments, schema))
    return canonical(arguments), "invalid_arguments" if violations else None, violations


def _serialise_chats(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, "chat"):
        parts = groupby(batch.to_pylist(), itemgetter("conv_id", "part"))
        yield list(zip(*((*key, *_build_chat(list(part))) for key, part in parts)))


def _build_chat(entries: list[dict]) -> tuple[int, int, list[str], str]:
    n_calls = sum(entry["kind"] == _CALL for entry in entries)
    problems = {problem for entry in entries for problem in entry["problems"] or ()}
    messages = ",".join(map(_serialise_entry, entries))
    return len(entries), n_calls, sorted(problems), f'{{"messages":[{messages}]}}'


def _serialise_entry(entry: dict) -> str:
    call_id = entry["call_id"]
    content = entry["content"]
    if entry["kind"] == _MESSAGE:
        return canonical({"role": entry["role"], "content": content})
    if entry["kind"] == _RESULT:
        return canonical({"role": "tool_result", "id": call_id, "content": content})
    # The arguments are already canonical JSON and their key sorts first, so prepend them as is.
    other_fields = canonical(
        {"role": "tool_call", "id": call_id, "name": entry["tool"]}
    )
    return f'{{"arguments":{entry["arguments"]},{other_fields[1:]}'
