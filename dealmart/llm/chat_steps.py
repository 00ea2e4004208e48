"""Parse a chat message into steps: its text, followed by its validated tool calls in dependency order."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

from dealmart.llm.json_schemas import canonical_json, parse_json, iter_violations

RESULT_REF_KEY = "$result"


class Step(NamedTuple):
    """One step of a chat message.

    ``kind`` is "text", "call" or "result". ``needs`` holds the ids of the calls whose results are used as arguments.
    """

    kind: str
    json: str
    call_id: str | None = None
    needs: tuple[str, ...] = ()
    problems: tuple[str, ...] = ()


def parse_message(
    role: str | None,
    text: str | None,
    tool_calls: str | None,
    tool_call_id: str | None,
    tools: Mapping[str, Mapping],
) -> list[Step]:
    """Parse a message into one or more steps. Malformed input is kept verbatim and flagged in ``problems``."""
    message = {"role": role, "content": text or ""}
    if role == "tool":
        return [
            Step(
                "result",
                canonical_json(message | {"tool_call_id": tool_call_id}),
                tool_call_id,
            )
        ]
    problems = () if role else ("no_role",)
    try:
        calls = [
            _parse_call(role, call, tools) for call in _parse_call_list(tool_calls)
        ]
    except ValueError:
        return [
            Step(
                "text",
                canonical_json(message | {"tool_calls": tool_calls}),
                problems=(*problems, "unreadable_calls"),
            )
        ]
    text_steps = (
        [Step("text", canonical_json(message), problems=problems)]
        if text or problems or not calls
        else []
    )
    return text_steps + _topological_sort(calls)


def _parse_call_list(tool_calls: str | None) -> list[dict]:
    calls = parse_json(tool_calls) if tool_calls else None
    if calls is not None and not (
        isinstance(calls, list) and all(isinstance(call, dict) for call in calls)
    ):
        raise ValueError("tool calls must be a list of objects")
    return calls or []


def _parse_call(role: str | None, call: dict, tools: Mapping[str, Mapping]) -> Step:
    function = call["function"] if isinstance(call.get("function"), dict) else call
    call_id = str(call["id"]) if type(call.get("id")) in (str, int) else None
    name, arguments = function.get("name"), function.get("arguments", {})
    problems = [] if call_id is not None else ["no_call_id"]
    try:
        arguments = parse_json(arguments) if isinstance(arguments, str) else arguments
    except ValueError:
        problems.append("unreadable_arguments")
    else:
        if isinstance(name, str) and name in tools:
            problems += [
                f"invalid_arguments: {violation}"
                for violation in iter_violations(arguments, tools[name], _is_reference)
            ]
        else:
            problems.append("unknown_tool")
    message = {
        "role": role,
        "tool_calls": [{"id": call_id, "name": name, "arguments": arguments}],
    }
    return Step(
        "call",
        canonical_json(message),
        call_id,
        tuple(sorted(set(_iter_references(arguments)))),
        tuple(problems),
    )


def _is_reference(value: Any) -> bool:
    return isinstance(value, dict) and isinstance(value.get(RESULT_REF_KEY), str)


def _iter_references(arguments: Any) -> Iterator[str]:
    stack = [arguments]
    while stack:
        value = stack.pop()
        if _is_reference(value):
            yield value[RESULT_REF_KEY]
        elif isinstance(value, (dict, list)):
            stack.extend(value.values() if isinstance(value, dict) else value)


def _topological_sort(calls: list[Step]) -> list[Step]:
    """Sort calls with Kahn's algorithm, breaking ties by input order. Calls in or dependent on a cycle come last."""
    call_ids = {call.call_id for call in calls}
    dependencies = [call_ids.intersection(call.needs) for call in calls]
    dependents = defaultdict(list)
    for index, ids in enumerate(dependencies):
        for call_id in ids:
            dependents[call_id].append(index)
    ready = [index for index, ids in enumerate(dependencies) if not ids]
    ordered = []
    while ready:
        ordered.append(call := calls[heapq.heappop(ready)])
        for index in dependents.pop(call.call_id, ()):
            dependencies[index].remove(call.call_id)
            if not dependencies[index]:
                heapq.heappush(ready, index)
    unresolved = [call for call, ids in zip(calls, dependencies) if ids]
    return ordered + [
        call._replace(problems=(*call.problems, "dependency_cycle"))
        for call in unresolved
    ]
