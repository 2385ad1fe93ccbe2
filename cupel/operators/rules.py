"""Infer validation rules from one load of string-typed tables, and validate later loads against them.

Rules are rows of ``table_name, column_name, rule, argument``, so they can be stored, reviewed and edited:

=================  =========================  ===========================================
rule               argument                   a row violates it if its value
=================  =========================  ===========================================
``not_null``       none                       is null
``unique``         none                       duplicates that of an earlier row
``readable_as``    a type                     cannot be parsed as that type
``between``        JSON ``[low, high]``       is a number outside the range
``one_of``         JSON list of strings       is not in the list
``matches``        a regular expression       is not a full match
``length_between`` JSON ``[low, high]``       has a length outside the range
=================  =========================  ===========================================

Nulls violate only ``not_null``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows
from cupel.functions.parsing import (
    PARSEABLE_TYPES,
    is_unreadable,
    narrowest_type,
    parse,
)
from cupel.functions.sql import array_of, identifier, literal
from cupel.operators.stacking import StackedColumns
from cupel.runtime import create_literal_df, union_all

# Types and formats are tried in order, narrowest first. Each type maps to the inferred value types it accepts.
_TYPES = {
    "int": ["int"],
    "double": ["int", "bigint", "double"],
    "timestamp": ["timestamp"],
}
_FORMATS = ("[0-9a-f]+", "[A-Z]+", r"[\p{Ll}_]+", r"[\p{L}\p{M} '-]+")

_MIN_ROWS_PER_ALLOWED_VALUE = 2
_TAIL_SHARE = 0.002
_SIGNIFICANT_DIGITS = 3

_CHECK_SCHEMA = "table_name string, column_name string, rule string, argument string, n_rows long, n_violations long"


def _matches(expr: str, pattern: str) -> str:
    return f"{expr} RLIKE " + literal(rf"\A(?:{pattern})\z")


def _is_one_of(expr: str, allowed: Sequence[str]) -> str:
    return f"array_contains({array_of(map(literal, allowed))}, {expr})"


def suggest_rules(
    tables: Mapping[str, DataFrame], min_support: float = 0.97
) -> DataFrame:
    """Suggest rules that at least ``min_support`` of each column's values already satisfy.

    The input is assumed to be dirty, so ranges exclude the extreme tails and allowed-value lists exclude rare
    values. Rows that violate a suggested rule are therefore the most likely data errors.
    """
    stack = StackedColumns(tables)
    counts_df = stack.cells.groupBy("column_id", "value").agg(F.count("*").alias("n"))
    stats_df = _column_statistics(counts_df, min_support).join(
        _common_values(counts_df), "column_id", "left"
    )

    is_categorical = f"nvl(n_allowed, 0) >= {min_support} * n_values"
    is_free_text = f"data_type IS NULL AND NOT {is_categorical}"
    candidates = {
        "not_null": (f"n_values >= {min_support} * n_rows", "NULL"),
        "unique": (
            f"{is_free_text} AND n_distinct >= {min_support} * n_values",
            "NULL",
        ),
        "readable_as": ("data_type IS NOT NULL", "data_type"),
        "between": (
            "data_type IN ('int', 'double')",
            "to_json(array(lowest, highest))",
        ),
        "one_of": (
            f"data_type IS NULL AND {is_categorical}",
            "to_json(sort_array(allowed))",
        ),
        "matches": (f"{is_free_text} AND text_format IS NOT NULL", "text_format"),
        "length_between": (
            is_free_text,
            "to_json(array(floor(lengths[0]), ceil(lengths[1])))",
        ),
    }
    rules = explode_rows(
        {
            "rule": literal(rule),
            "argument": argument,
            "holds": f"n_values > 0 AND {condition}",
        }
        for rule, (condition, argument) in candidates.items()
    )
    return stack.named(
        stats_df.select("column_id", rules).filter("holds").drop("holds")
    )


def _column_statistics(counts_df: DataFrame, min_support: float) -> DataFrame:
    """Compute per-column statistics, evaluating each distinct value once and weighting it by its row count ``n``.

    Numbers are rounded outwards to a few significant digits to keep ranges readable and percentile buffers small.
    """
    values_df = counts_df.withColumn("kind", F.expr(narrowest_type("value")))
    values_df = values_df.withColumn(
        "number",
        F.expr(f"if({_is_one_of('kind', _TYPES['double'])}, double(value), NULL)"),
    )
    values_df = values_df.selectExpr(
        "*",
        *(
            f"{_round_significant('number', fn)} AS number_{fn}"
            for fn in ("floor", "ceil")
        ),
    )
    n_values = "sum(n) FILTER (WHERE value IS NOT NULL)"

    def select_first_supported(conditions: Mapping[str, str]) -> str:
        supported = {
            name: f"sum(if({cond}, n, 0)) >= {min_support} * {n_values}"
            for name, cond in conditions.items()
        }
        return f"CASE {' '.join(f'WHEN {cond} THEN {literal(name)}' for name, cond in supported.items())} END"

    def build_bound_expr(direction: str, quantile: float) -> str:
        bound = _round_significant(
            f"percentile(number_{direction}, {quantile}, n)", direction
        )
        return f"try_cast(format_string('%.{_SIGNIFICANT_DIGITS}e', {bound}) AS double)"

    may_be_text = "kind NOT IN ('double', 'timestamp')"
    statistics = {
        "n_rows": "sum(n)",
        "n_values": n_values,
        "n_distinct": "count(value)",
        "data_type": select_first_supported(
            {name: _is_one_of("kind", types) for name, types in _TYPES.items()}
        ),
        "text_format": select_first_supported(
            {fmt: f"{may_be_text} AND {_matches('value', fmt)}" for fmt in _FORMATS}
        ),
        "lowest": build_bound_expr("floor", _TAIL_SHARE),
        "highest": build_bound_expr("ceil", 1 - _TAIL_SHARE),
        "lengths": f"percentile(length(value), array({_TAIL_SHARE}, {1 - _TAIL_SHARE}), n)",
    }
    return values_df.groupBy("column_id").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in statistics.items())
    )


def _round_significant(number: str, direction: str) -> str:
    unit = f"pow(10, floor(log10(greatest(abs({number}), 1e-30))) + 1 - {_SIGNIFICANT_DIGITS})"
    # Cast to float so that a quotient within rounding error of an integer is treated as that integer.
    return f"{direction}(float({number} / {unit})) * {unit}"


def _common_values(counts_df: DataFrame) -> DataFrame:
    """Return each column's ``allowed`` values and their total row count.

    The minimum frequency threshold limits the list to 500 values per column.
    """
    non_null_df = counts_df.filter("value IS NOT NULL")
    column_totals_df = F.broadcast(
        non_null_df.groupBy("column_id").agg(F.sum("n").alias("n_values"))
    )
    min_rows = f"greatest({_TAIL_SHARE} * n_values, {_MIN_ROWS_PER_ALLOWED_VALUE})"
    common_df = non_null_df.join(column_totals_df, "column_id").filter(
        f"n >= {min_rows}"
    )
    return common_df.groupBy("column_id").agg(
        F.collect_list("value").alias("allowed"), F.sum("n").alias("n_allowed")
    )


def check_rules(tables: Mapping[str, DataFrame], rules_df: DataFrame) -> DataFrame:
    """Evaluate the rules for ``tables``, adding ``n_rows, n_violations, support`` (the fraction of passing rows)."""
    relevant_df = rules_df.filter(F.col("table_name").isin(*tables)).select(
        "table_name", "column_name", "rule", "argument"
    )
    rules_by_table: dict[str, list[Row]] = {}
    for rule in relevant_df.collect():
        rules_by_table.setdefault(rule.table_name, []).append(rule)

    reports = [create_literal_df(rules_df.sparkSession, [], _CHECK_SCHEMA)]
    for name, table_rules in rules_by_table.items():
        # Aggregate distinct counts separately; otherwise every other counter is shuffled with each distinct value.
        for group in (
            [r for r in table_rules if r.rule == "unique"],
            [r for r in table_rules if r.rule != "unique"],
        ):
            if group:
                reports.append(
                    tables[name].select(explode_rows(map(_rule_check_exprs, group)))
                )
    return union_all(reports).withColumn(
        "support", 1 - F.try_divide("n_violations", "n_rows")
    )


def _rule_check_exprs(rule: Row) -> dict[str, str]:
    rule_literals = {name: literal(value) for name, value in rule.asDict().items()}
    return {
        **rule_literals,
        "n_rows": "count(*)",
        "n_violations": _count_violations(rule),
    }


def _count_violations(rule: Row) -> str:
    column_sql = identifier(rule.column_name)

    def count_out_of_range(expr: str) -> str:
        low, high = map(literal, json.loads(rule.argument))
        return f"count_if({expr} NOT BETWEEN {low} AND {high})"

    match rule.rule:
        case "not_null":
            return f"count_if({column_sql} IS NULL)"
        case "unique":
            return f"count({column_sql}) - count(DISTINCT {column_sql})"
        case "readable_as" if rule.argument in PARSEABLE_TYPES:
            return f"count_if({is_unreadable(rule.column_name, rule.argument)})"
        case "between":
            return count_out_of_range(parse(rule.column_name, "double"))
        case "one_of":
            return f"count_if(NOT {_is_one_of(column_sql, json.loads(rule.argument))})"
        case "matches":
            return f"count_if(NOT {_matches(column_sql, rule.argument)})"
        case "length_between":
            return count_out_of_range(f"length({column_sql})")
    raise ValueError(
        f"unknown rule {rule.rule}({rule.argument}) for {rule.table_name}.{rule.column_name}"
    )
