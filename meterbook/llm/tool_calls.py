"""Format tool-use chats: link calls to results, order by dependency, validate and serialise as canonical JSON."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from meterbook.errors import SettingsError
from meterbook.llm import json_values
from meterbook.llm.batches import with_text_columns
from meterbook.llm.call_order import resolve_call_order
from meterbook.operators.joins import spread_join
from meterbook.operators.ranking import add_row_numbers, sort_with_salt
from meterbook.operators.unions import union_all
from meterbook.sources.scratch import materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
EVENTS_PER_TRANSCRIPT = 1024

# Matches a ${id} reference to another call's result in a call's arguments.
_REFERENCE_PATTERN = r'\$\{([^{}"\\]+)\}'

_LINK_CHECKS = {
    "missing_call_id": "call_id IS NULL",
    "repeated_call_id": "kind = 'call' AND place > first_call",
    "missing_result": "place = first_call AND first_result IS NULL",
    "orphan_result": "kind = 'result' AND call_id IS NOT NULL AND first_call IS NULL",
    "repeated_result": "kind = 'result' AND place > first_result",
    "unknown_reference": "size(needs) < size(references)",
    "dependency_cycle": "kind = 'call' AND anchor IS NULL",
}


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, json_values.Schema]
) -> DataFrame:
    """Convert messages into ordered events: plain messages, tool calls and tool results.

    Within a conversation, the first call with a given id is joined to the first result with that id, which is
    placed directly after it. A call whose arguments contain ``${id}`` is placed after that call and its result.
    All other events keep their original order: by turn with nulls last, with ties broken by content hash.

    No event is dropped. Validation errors are listed in ``problems``: ``missing_call_id``,
    ``repeated_call_id``, ``missing_result``, ``orphan_result``, ``repeated_result``, ``unknown_reference``,
    ``dependency_cycle`` (the call is in a cycle or depends on one, and is not reordered), ``unknown_tool``,
    ``malformed_arguments``, or a schema violation such as ``$.limit: maximum``.

    Null texts stay null, and a null ``conv_id`` is treated as a regular key. A conversation is never collected
    into a single task, so it can be of any length, and the texts are shuffled only once.

    Args:
        messages: Rows of (conv_id, turn, role, text, tool_calls, tool_call_id); the last two are optional.
            ``tool_calls`` is an array of (id, name, arguments) with JSON-encoded arguments. A message with
            role ``tool`` is the result of the call identified by ``tool_call_id``.
        tool_schemas: The JSON Schema of each tool's arguments, keyed by tool name.

    Returns:
        (conv_id, position, turn, kind, call_id, tool, problems, json), with 1-based positions.

    Raises:
        SettingsError: If a schema uses a keyword that the validator does not support.
    """
    if unsupported := set().union(
        *map(json_values.unsupported_keywords, tool_schemas.values())
    ):
        raise SettingsError(
            f"these schema keywords are not supported: {', '.join(sorted(unsupported))}"
        )
    events = materialize(
        _explode_events(messages).withColumn("event", monotonically_increasing_id())
    )
    sorted_events = sort_with_salt(
        events.drop("role", "text"),
        ["conv_id", asc_nulls_last("turn"), "content_hash", "slot"],
    )
    indexed_events = materialize(
        sorted_events.withColumn("place", monotonically_increasing_id())
    )
    message_events = indexed_events.filter("kind = 'message'").selectExpr(
        "conv_id", "event", "place AS call_place"
    )
    sort_keys = [
        coalesce("anchor", "call_place"),
        coalesce("lag", lit(0)),
        "call_place",
        "kind",
    ]
    positions = add_row_numbers(
        union_all([message_events, _link_calls_to_results(indexed_events)]),
        sort_keys,
        "position",
        ["conv_id"],
    )

    def serialise_batch(_: list[bytes], batch: pa.RecordBatch) -> list[tuple]:
        return list(
            zip(
                *(
                    _validate_and_serialise_event(event, tool_schemas)
                    for event in batch.to_pylist()
                )
            )
        )

    output_columns = [
        "conv_id",
        "position",
        "turn",
        "kind",
        "call_id",
        "tool",
        "problems",
    ]
    linked = events.join(positions.drop("conv_id", "kind"), "event")
    with_tool_names = linked.withColumn("tool", coalesce("tool", "called_tool")).select(
        *output_columns, "role", "text"
    )
    return with_text_columns(
        with_tool_names, serialise_batch, "problems array<string>, json string"
    ).select(*output_columns, "json")


def build_transcripts(
    events: DataFrame, events_per_part: int = EVENTS_PER_TRANSCRIPT
) -> DataFrame:
    """Aggregate :func:`link_tool_calls` output into canonical JSON arrays, as (conv_id, part, n_problems, json).

    A conversation with more than ``events_per_part`` events is split into parts, numbered from 0.
    """
    ordered_json = array_sort(collect_list(struct("position", "json")))["json"]
    return events.groupBy(
        "conv_id", expr(f"(position - 1) div {events_per_part}").alias("part")
    ).agg(
        F.sum(size("problems")).alias("n_problems"),
        format_string("[%s]", array_join(ordered_json, ",")).alias("json"),
    )


def _explode_events(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per message and one per tool call, with the call's arguments as ``text``.

    A message that contains only tool calls gets no row of its own.
    """

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            col(name) if name in messages.columns else lit(None).cast(data_type)
        ).alias(name)

    string_columns = [col(name).cast("string") for name in ("role", "text")]
    normalised = messages.select(
        "conv_id",
        "turn",
        *string_columns,
        column_or_null("tool_calls", TOOL_CALLS_SCHEMA),
        column_or_null("tool_call_id", "string"),
    )
    content_hash = xxhash64(
        to_json(struct("role", "text", "tool_calls", "tool_call_id"))
    ).alias("content_hash")
    message_sql = """named_struct('kind', if(role = 'tool', 'result', 'message'),
        'call_id', if(role = 'tool', string(tool_call_id), NULL), 'tool', string(NULL), 'text', text)"""
    call_sql = "named_struct('kind', 'call', 'call_id', string(c.id), 'tool', c.name, 'text', c.arguments)"
    event_array = expr(
        f"array_prepend(transform(coalesce(tool_calls, array()), c -> {call_sql}), {message_sql})"
    )
    arguments = expr("if(kind = 'call', nvl(text, ''), '')")
    return (
        normalised.select(
            "*", content_hash, posexplode(event_array).alias("slot", "event")
        )
        .filter(
            "slot > 0 OR text IS NOT NULL OR role = 'tool' OR coalesce(array_size(tool_calls), 0) = 0"
        )
        .select("conv_id", "turn", "content_hash", "slot", "role", "event.*")
        .withColumn(
            "references",
            array_distinct(regexp_extract_all(arguments, lit(_REFERENCE_PATTERN))),
        )
    )


def _link_calls_to_results(indexed_events: DataFrame) -> DataFrame:
    """Return the called tool, validation problems and sort key for each call and result."""
    tool_events = indexed_events.filter("kind != 'message'").select(
        "conv_id", "event", "place", "kind", "call_id", "tool", "references"
    )
    call_place, result_place = (
        expr(f"if(kind = '{kind}', place, NULL)") for kind in ("call", "result")
    )
    # Aggregate to one row per identifier so that the build side of the hash join has no skewed keys.
    first_occurrences = (
        tool_events.dropna(subset="call_id")
        .groupBy("conv_id", col("call_id").alias("identifier"))
        .agg(
            F.min(call_place).alias("first_call"),
            F.min(result_place).alias("first_result"),
            min_by("tool", call_place).alias("called_tool"),
        )
    )
    lookups = tool_events.select(
        "*",
        posexplode(array_prepend("references", col("call_id"))).alias(
            "slot", "identifier"
        ),
    )
    resolved = spread_join(
        lookups,
        first_occurrences.hint("shuffle_hash"),
        ["conv_id", "identifier"],
        "left",
        nulls_match=True,
    )
    call_id_aggs = [
        min_by(name, "slot").alias(name)
        for name in ("first_call", "first_result", "called_tool")
    ]
    dependencies = collect_list(expr("if(slot > 0, first_call, NULL)")).alias("needs")
    paired = materialize(
        resolved.groupBy(*tool_events.columns).agg(*call_id_aggs, dependencies)
    )

    call_order = resolve_call_order(paired.filter("kind = 'call'")).withColumnRenamed(
        "place", "call_place"
    )
    with_call_place = paired.withColumn(
        "call_place", expr("if(place = first_result, nvl(first_call, place), place)")
    )
    problems = array(
        *[when(expr(condition), name) for name, condition in _LINK_CHECKS.items()]
    )
    validated = spread_join(
        with_call_place, call_order, ["call_place"], "left"
    ).withColumn("problems", array_compact(problems))
    return validated.select(
        "conv_id",
        "event",
        "kind",
        "call_place",
        "anchor",
        "lag",
        "called_tool",
        "problems",
    )


def _validate_and_serialise_event(
    event: dict, tool_schemas: Mapping[str, json_values.Schema]
) -> tuple[list[str], str]:
    """Return an event's problems, including argument validation errors, and its canonical JSON."""
    problems = event["problems"] or []
    if event["kind"] == "message":
        payload = {"role": event["role"], "content": event["text"]}
    elif event["kind"] == "result":
        payload = {
            "role": "tool",
            "tool_call_id": event["call_id"],
            "name": event["tool"],
            "content": event["text"],
        }
    else:
        call = {"id": event["call_id"], "name": event["tool"]}
        if event["tool"] not in tool_schemas:
            problems.append("unknown_tool")
        try:
            call["arguments"] = json_values.parse_json(event["text"] or "")
            problems += json_values.iter_schema_violations(
                call["arguments"], tool_schemas.get(event["tool"], True)
            )
        except ValueError:
            call["malformed_arguments"] = event["text"]
            problems.append("malformed_arguments")
        payload = {"role": event["role"], "tool_call": call}
    return problems, json_values.canonical(payload)
