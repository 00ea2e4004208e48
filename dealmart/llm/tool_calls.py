"""Format tool-use conversations: link results to their calls, order the steps, and emit canonical JSON.

Messages are parsed independently (``chat_steps``). All cross-message logic uses joins and windows, so a
conversation does not have to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from dealmart.functions.columns import null_to_zero
from dealmart.llm.batches import limit_arrow_batch_size, split_batches
from dealmart.llm.chat_steps import parse_message
from dealmart.llm.json_schemas import require_supported_schema
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.joins import salted_join
from dealmart.operators.reshape import union_by_name
from dealmart.operators.timeline import Timeline, position, running_sum
from dealmart.sources.scratch import materialize

# Tie-break order for messages with the same turn number.
_ROLES = ["system", "user", "assistant", "tool"]
_FIELDS = ("role", "text", "tool_calls", "tool_call_id")
_STEPS_SCHEMA = "array<struct<kind string, json string, call_id string, needs array<string>, problems array<string>>>"


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link tool results to their calls and return one row per conversation step.

    Output columns: ``conv_id``, 1-based ``position``, ``kind``, ``call_id``, ``json``, ``end_byte``, ``problems``.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``; ``tool_calls`` and ``tool_call_id`` are
    optional. ``tool_calls`` is a JSON array of objects with ``id``, ``name`` and ``arguments``, the last two optionally
    nested under ``function``. An argument ``{"$result": id}`` references another call's result. A message with role
    ``tool`` is the result of the call ``tool_call_id``. ``tools`` maps each name to the JSON Schema of its arguments.

    Steps are ordered by turn. A message's text comes first, then its calls in dependency order, each immediately
    followed by its result regardless of when that was logged. Invalid steps are retained and flagged in
    ``problems``. A result keeps its original position unless exactly one call has its id.

    Null turns sort first, ties are broken by role and then content, and duplicate rows are retained. Null text is
    treated as empty, null conversation ids form one conversation, and other columns are ignored.
    """
    limit_arrow_batch_size(messages.sparkSession)
    steps = materialize(_parse_steps(messages, tools))
    keyed_steps = steps.dropna(subset="call_id").withColumn(
        "call", _call_key("call_id")
    )
    links = _aggregate_call_links(keyed_steps).hint("shuffle_hash")
    linked = union_by_name(
        [salted_join(keyed_steps, links, ["call"]), steps.where(F.isnull("call_id"))]
    )

    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    n_calls = null_to_zero("n_calls")
    n_results = null_to_zero("n_results")
    link_checks = {
        "duplicate_call_id": n_calls > 1,
        "missing_result": is_call & (n_results == 0),
        "unmet_dependency": is_call & F.col("unmet"),
        "orphan_result": is_result & (n_calls == 0),
        "duplicate_result": is_result & (n_calls == 1) & (n_results > 1),
    }
    link_problems = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in link_checks.items()])
    )
    anchored = linked.select(
        "conv_id",
        F.when(is_result & (n_calls == 1), F.col("call_place"))
        .otherwise(F.col("place"))
        .alias("anchor"),
        "kind",
        "place",
        "call_id",
        "json",
        F.concat("problems", link_problems).alias("problems"),
    )
    timeline = Timeline.of(
        anchored, ["conv_id"], ["anchor", "kind", "place"], HotKeys(["conv_id"], steps)
    )
    numbered = timeline.measure(
        position=position(), end_byte=running_sum(F.octet_length("json"))
    ).rows()
    return numbered.select(
        "conv_id", "position", "kind", "call_id", "json", "end_byte", "problems"
    )


def render_conversations(
    steps: DataFrame, part_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Aggregate ``link_tool_calls`` steps into one ``json`` object per conversation, with counts and ``problems``.

    A conversation larger than ``part_bytes`` is split at step boundaries into multiple rows, numbered by ``part``.
    """
    part = F.call_function(
        "div", F.col("end_byte") - F.octet_length("json"), F.lit(part_bytes)
    )
    ordered_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return steps.groupBy("conv_id", part.alias("part")).agg(
        F.count("*").alias("n_steps"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join(ordered_json, ","), F.lit("]}")
        ).alias("json"),
    )


def _parse_steps(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Parse messages into one row per step, with its original log position in ``place``."""
    tools = dict(tools)
    for schema in tools.values():
        require_supported_schema(schema)
    fields = [
        F.make_valid_utf8(name if name in messages.columns else F.lit(None)).alias(name)
        for name in _FIELDS
    ]
    normalized = messages.select("conv_id", "turn", *fields).select(
        "*",
        F.array_position(F.lit(_ROLES), F.col("role")).alias("role_rank"),
        F.xxhash64(*_FIELDS).alias("content"),
    )
    output_schema = (
        normalized.drop(*_FIELDS)
        .withColumn("steps", F.lit(None).cast(_STEPS_SCHEMA))
        .schema
    )
    steps_type = to_arrow_type(output_schema["steps"].dataType)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            steps = [
                parse_message(*message, tools)
                for message in zip(*(batch[name].to_pylist() for name in _FIELDS))
            ]
            yield batch.drop_columns(list(_FIELDS)).append_column(
                "steps", pa.array(steps, steps_type)
            )

    exploded = normalized.mapInArrow(parse_batches, output_schema).select(
        "*", F.posexplode("steps").alias("step_no", "step")
    )
    return exploded.select(
        "conv_id",
        F.struct("turn", "role_rank", "content", "step_no").alias("place"),
        "step.*",
    )


def _aggregate_call_links(steps: DataFrame) -> DataFrame:
    """Aggregate to one row per ``call`` key, so duplicate ids cannot cause fan-out when joined back to the steps."""
    is_call = F.col("kind") == "call"
    links = steps.groupBy("call").agg(
        F.min(F.when(is_call, F.col("place"))).alias("call_place"),
        F.count_if(is_call).alias("n_calls"),
        F.count_if(~is_call).alias("n_results"),
    )
    dependencies = steps.select(
        F.col("call").alias("caller"),
        "conv_id",
        "place",
        F.explode("needs").alias("need"),
    )
    joined = salted_join(
        dependencies.withColumn("call", _call_key("need")), links, ["call"]
    )
    is_met = (F.col("call_place") < F.col("place")) & (F.col("n_results") > 0)
    unmet = joined.where(~is_met.eqNullSafe(True)).select(
        F.col("caller").alias("call"), F.lit(True).alias("unmet")
    )
    return links.join(unmet.distinct(), "call", "left")


def _call_key(id_column: str) -> Column:
    return F.struct("conv_id", F.col(id_column).alias("call_id"))
