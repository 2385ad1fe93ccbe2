"""SQL expressions that parse string columns into typed values.

A plain cast raises on malformed input in ANSI mode, yet accepts values such as ``1.5d``, ``NaN`` or ``2023`` as a
timestamp. Each type therefore has an explicit format; anything else is *unparseable* and becomes null. Checking
the format first also avoids the cost of an exception for every invalid value.
"""

from __future__ import annotations

from typing import NamedTuple

from cupel.functions.sql import identifier


class _ParseRule(NamedTuple):
    """Parsing rule for one type. ``pattern`` is the format regex; ``usual`` is a cheap fast path for unpadded strings.

    ``usual`` matches the common representation of a value. For any other string it matches, ``cast`` returns null.
    """

    pattern: str
    usual: str
    cast: str


_PADDING = r"[ \t\r\n]*+"
_UNPADDED = "{0} >= '+' AND {0} < ':' AND contains('0123456789', substr({0}, -1))"
_SHORT_INTEGER = "octet_length({0}) < 9 AND NOT contains({0}, '.')"

# Ordered with the narrowest type first.
_PARSE_RULES = {
    "int": _ParseRule(r"[+-]?\d++", _SHORT_INTEGER, "try_cast({0} AS int)"),
    "bigint": _ParseRule(r"[+-]?\d++", _SHORT_INTEGER, "try_cast({0} AS bigint)"),
    "double": _ParseRule(
        r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?",
        "contains({0}, '.') AND NOT contains({0}, 'x') AND NOT contains({0}, 'X')",
        # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
        "nanvl(try_cast({0} AS double) % double('inf'), NULL)",
    ),
    "timestamp": _ParseRule(
        r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)?",
        "octet_length({0}) = 19 AND instr({0}, '-') = 5 AND instr({0}, ' ') = 11 AND substr({0}, 17, 1) = ':'",
        "try_cast({0} AS timestamp_ntz)",
    ),
}
PARSEABLE_TYPES = tuple(_PARSE_RULES)


def parse(column: str, data_type: str) -> str:
    """Return SQL that parses ``column`` as ``data_type``, or null if unparseable. Surrounding whitespace is ignored.

    ``timestamp`` maps to ``timestamp_ntz``, so results do not depend on the session time zone.
    Types outside ``PARSEABLE_TYPES`` fall back to Spark's ``try_cast``.
    """
    column_sql = identifier(column)
    if data_type not in _PARSE_RULES:
        return f"try_cast({column_sql} AS {data_type})"
    pattern, fast_path, cast = _PARSE_RULES[data_type]
    matches_fast_path = f"{fast_path} AND {_UNPADDED}".format(column_sql)
    matches_pattern = rf"{column_sql} RLIKE r'\A{_PADDING}{pattern}{_PADDING}\z'"
    return (
        f"if({matches_fast_path} OR {matches_pattern}, {cast.format(column_sql)}, NULL)"
    )


def is_unreadable(column: str, data_type: str) -> str:
    """Return a SQL predicate matching non-null values, including empty strings, that ``parse`` turns into null."""
    return f"({identifier(column)} IS NOT NULL AND {parse(column, data_type)} IS NULL)"


def exceeds_double(column: str) -> str:
    """Return a SQL predicate matching integer strings large enough to lose precision as a double."""
    column_sql = identifier(column)
    is_integer = rf"{column_sql} RLIKE r'\A{_PADDING}{_PARSE_RULES['bigint'].pattern}{_PADDING}\z'"
    return f"(octet_length({column_sql}) > 15 AND {is_integer} AND abs(try_cast({column_sql} AS double)) >= {2**53})"


def narrowest_type(column: str) -> str:
    """Return SQL for the name of the first type in ``PARSEABLE_TYPES`` that parses the value, else ``string``."""
    column_sql = identifier(column)
    # Rule out types with cheap character checks, so that most values are parsed at most once.
    starts_with_letter = f"{column_sql} >= ':'"
    excluded_chars = {"int": ".:", "bigint": ".:", "double": ":", "timestamp": ""}
    branches = []
    for data_type, chars in excluded_chars.items():
        conditions = [
            *(f"NOT contains({column_sql}, '{char}')" for char in chars),
            f"{parse(column, data_type)} IS NOT NULL",
        ]
        branches.append(f"WHEN {' AND '.join(conditions)} THEN '{data_type}'")
    return f"CASE WHEN {starts_with_letter} THEN 'string' {' '.join(branches)} ELSE 'string' END"
