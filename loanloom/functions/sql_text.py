"""Helpers for escaping Spark SQL identifiers and literals.

Operators that apply one expression to many columns build it as a SQL string, which takes one JVM
call per column instead of one per operation. They escape names and values with these helpers.
"""

from __future__ import annotations

import datetime
import re

Scalar = str | bool | int | float | datetime.datetime | None

# Single quote, backslash, and the dollar sign, which triggers variable substitution.
_SPECIAL_CHARACTERS = re.compile(r"['\\$]")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Floats keep full precision; timestamps have no time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _SPECIAL_CHARACTERS.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return double(value)
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def double(value: float | None) -> str:
    """Format a value as a SQL double constant, using a typed null for None."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
