"""Quoting and escaping helpers for SQL expression strings.

Every Column API call is a round trip to the JVM. Expressions that are repeated for each column of a table are
therefore built as SQL strings, which need only one round trip.
"""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Column names from source files may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format ``value`` as a SQL string or double literal. None becomes a string-typed null."""
    if value is None:
        return "CAST(NULL AS string)"
    if not isinstance(value, str):
        return f"double('{float(value)!r}')"
    # The last replacement prevents Spark SQL variable substitution.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"
