"""Strict JSON parsing, schema validation and canonical serialization."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}

# Maps each JSON Schema keyword to the type it applies to (None for all types) and its validator.
_KEYWORD_VALIDATORS = {
    "type": (
        None,
        lambda value, names: not _TYPE_NAMES[type(value)].isdisjoint(_as_list(names)),
    ),
    "enum": (None, lambda value, options: canonical(value) in map(canonical, options)),
    "const": (None, lambda value, constant: canonical(value) == canonical(constant)),
    "anyOf": (
        None,
        lambda value, schemas: any(not any(iter_violations(value, x)) for x in schemas),
    ),
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, min_length: len(value) >= min_length),
    "maxLength": ("string", lambda value, max_length: len(value) <= max_length),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, min_items: len(value) >= min_items),
    "maxItems": ("array", lambda value, max_items: len(value) <= max_items),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_SUBSCHEMA_KEYWORDS = {"properties", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse(text: str) -> Any:
    """Parse JSON, converting whole numbers to integers.

    Raises ``ValueError`` for malformed JSON, duplicate keys, non-finite numbers and unpaired
    surrogates.
    """
    try:
        value = _DECODER.decode(text)
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialize to JSON with sorted keys, no whitespace and minimal escaping."""
    return _ENCODER.encode(value)


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if a schema uses a keyword that ``iter_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _KEYWORD_VALIDATORS.keys()
        - _SUBSCHEMA_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    element_schemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (
        *element_schemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the JSON path and keyword of each schema violation in a parsed value."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path}: unexpected"
        return
    for keyword, (json_type, validator) in _KEYWORD_VALIDATORS.items():
        applies = keyword in schema and (
            json_type is None or json_type in _TYPE_NAMES[type(value)]
        )
        if applies and not validator(value, schema[keyword]):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from iter_violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )


def _as_list(names: str | list[str]) -> list[str]:
    return [names] if isinstance(names, str) else names


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _parse_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("an object repeats a key")
    return members


_DECODER = json.JSONDecoder(
    parse_float=_parse_number,
    parse_constant=_parse_number,
    object_pairs_hook=_parse_object,
)
_ENCODER = json.JSONEncoder(ensure_ascii=False, sort_keys=True, separators=(",", ":"))
