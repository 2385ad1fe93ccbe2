"""Tests for parsing strings into typed values and auditing cast failures."""

import math
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.functions.parsing import PARSEABLE_TYPES, narrowest_type, parse
from cupel.functions.sql import literal
from cupel.operators.conversion import (
    cast_columns,
    audit_casts,
    find_unparseable_values,
)
from cupel.runtime import create_literal_df
from tests.made_up import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, rows

NUMBERS = [" 7 ", "01037", "4.0", "", "2147483648", None]


def parse_in_python(text: str, data_type: str) -> object:
    text = text.strip(" \t\r\n")
    if data_type == "timestamp":
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?", text, re.ASCII
        ):
            return None
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None
    if data_type == "double":
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
        )
        return float(text) if is_number and math.isfinite(float(text)) else None
    limit = 2**31 if data_type == "int" else 2**63
    return (
        int(text)
        if re.fullmatch(r"[+-]?\d+", text, re.ASCII) and -limit <= int(text) < limit
        else None
    )


def assert_parsing_matches_python(spark, texts):
    parse_exprs = [parse("text", data_type) for data_type in PARSEABLE_TYPES]
    df = create_literal_df(spark, zip(texts), "text string").repartition(2)
    for text, inferred_type, *values in rows(
        df.selectExpr("text", narrowest_type("text"), *parse_exprs)
    ):
        assert values == [
            parse_in_python(text, data_type) for data_type in PARSEABLE_TYPES
        ], repr(text)
        assert inferred_type == next(
            (
                data_type
                for data_type, value in zip(PARSEABLE_TYPES, values)
                if value is not None
            ),
            "string",
        )


def test_parsing_matches_python_for_single_character_edits(spark):
    values = [
        "01037",
        "-2147483648",
        "9223372036854775807",
        "-12.50",
        "1.5e308",
        "1.0e99",
        "01.8p1",
        "NaN",
        "Infinity",
    ]
    values += [
        "2024-02-29",
        "2024-02-29 10:15:59",
        "2023-12-31T23:59:59.123",
        "2024-1-1 1:1:1+1:00",
    ]
    chars = ["", *"019 \t\n\x00\x0b\x7f\xa0+-.,:_/edfxXTZ٣"]
    splits = [
        (value[:i], value[i + gap :])
        for value in values
        for i in range(len(value) + 1)
        for gap in (0, 1)
    ]
    edits = {prefix + char + suffix for prefix, suffix in splits for char in chars}
    assert_parsing_matches_python(spark, sorted(edits))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text("0123456789 +-.eE", max_size=8), min_size=20, max_size=100)
)
def test_parsing_matches_python_for_arbitrary_number_like_text(spark, texts):
    assert_parsing_matches_python(spark, texts)


def test_literals_round_trip_through_sql_parser(spark):
    values = [*EDGE_CASE_TEXTS, "${env:HOME}", r"\u0041 \% \n", 0.1, -1e300, math.inf]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_casts_only_listed_columns_and_preserves_column_order(frame):
    df = frame("a string, b string, c string", [("1.50", "2", "3")]).toDF(
        "odd `name`.x", "b", "c"
    )
    converted_df = cast_columns(df, {"c": "int", "odd `name`.x": "decimal(4,2)"})
    assert converted_df.columns == df.columns
    assert rows(converted_df) == [(Decimal("1.50"), "2", 3)]


def test_raise_mode_reports_column_and_value(frame):
    assert rows(
        cast_columns(frame("v string", [("1",), (None,)]), {"v": "int"}, "raise")
    ) == [(1,), (None,)]
    with pytest.raises(Exception, match="v: cannot read as int: 4.0"):
        cast_columns(frame("v string", [("4.0",)]), {"v": "int"}, "raise").collect()
    with pytest.raises(ValueError, match="on_error"):
        cast_columns(frame("v string", []), {"v": "int"}, "skip")


def test_audit_counts_empty_string_but_not_null_as_cast_failure(frame):
    df = frame("v string", zip(NUMBERS))
    assert rows(audit_casts(df, {"v": "int"})) == [("v", "int", 1, 4, 3)]
    assert_same_rows(
        find_unparseable_values(df, {"v": "int"}),
        [("v", text, "int", 1) for text in ("4.0", "", "2147483648")],
    )
