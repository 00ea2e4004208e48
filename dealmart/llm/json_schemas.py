"""Strict JSON parsing, canonical serialization, and validation against a common subset of JSON Schema."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Constraint keywords, mapped to the type each applies to and its validation predicate.
_LIMITS: dict[str, tuple[str, Callable[[Any, Any], Any]]] = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json(text: str) -> Any:
    """Parse JSON, normalizing whole numbers to integers. Raise ``ValueError`` if the input has no canonical form."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, object_pairs_hook=_parse_object
        )
        canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical_json(value: Any) -> str:
    """Serialize with keys sorted by code point, no whitespace, and only the escapes that JSON requires."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def require_supported_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that ``iter_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _LIMITS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [*schema.get("properties", {}).values(), *schema.get("anyOf", ())]
    for subschema in (
        *subschemas,
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ):
        require_supported_schema(subschema)


def iter_violations(
    value: Any,
    schema: Mapping | bool,
    is_unresolved: Callable[[Any], Any],
    path: str = "$",
) -> Iterator[str]:
    """Yield the path and keyword of each violation. Values matching ``is_unresolved`` are not known yet, so they pass."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or is_unresolved(value):
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path} type"
    choices = [schema["const"]] if "const" in schema else schema.get("enum", [value])
    if not any(
        value == choice and isinstance(value, bool) == isinstance(choice, bool)
        for choice in choices
    ):
        yield f"{path} enum"
    if all(
        any(iter_violations(value, subschema, is_unresolved))
        for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path} anyOf"
    for keyword, (applies_to, predicate) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[applies_to]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), is_unresolved, f"{path}[{index}]"
            )
    if isinstance(value, dict):
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                value[name], property_schema, is_unresolved, f"{path}.{name}"
            )


def _parse_number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _parse_object(members: list[tuple[str, Any]]) -> dict:
    if len(value := dict(members)) < len(members):
        raise ValueError("repeated key")
    return value
