"""Helpers for safely quoting identifiers and literals in SQL expressions."""

import datetime as dt
import math
import re
from collections.abc import Mapping

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,:/+=-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Strings with special characters are hex-encoded to prevent injection."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"({value})"
        case float():
            return (
                f"({float(value)!r}D)"
                if math.isfinite(value)
                else f"double('{float(value)}')"
            )
        case str():
            return (
                f"'{value}'"
                if _SAFE_LITERAL_PATTERN.fullmatch(value)
                else f"string(X'{value.encode().hex()}')"
            )
        case dt.datetime():
            return f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S.%f}'"
        case dt.date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of output name to expression."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def case_when(conditions: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the first key whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(result)}"
        for result, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def map_lookup(
    value: str, mapping: Mapping[object, object], otherwise: object = None
) -> str:
    """Look up ``value`` in a small map literal, evaluating it only once."""
    if not mapping:
        return literal(otherwise)
    entries = ", ".join(
        f"{literal(key)}, {literal(mapped_value)}"
        for key, mapped_value in mapping.items()
    )
    return f"coalesce(try_element_at(map({entries}), {value}), {literal(otherwise)})"
