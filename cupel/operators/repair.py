"""Repair malformed values and foreign keys through normalization. Ambiguous values are left unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import quoted_col
from cupel.functions.parsing import parse
from cupel.functions.sql import identifier, literal
from cupel.functions.text import lower_trim
from cupel.operators.conversion import find_unparseable_values
from cupel.operators.joins import salted_join
from cupel.specs import NormalizationRule


def _first_matching_repair(column: str, rules: Sequence[NormalizationRule]) -> str:
    """Build SQL that returns a ``text, method`` struct from the first matching rule, or null if none matches."""
    column_sql, branches = identifier(column), []
    for rule in rules:
        pattern = literal(rf"\A(?:{rule.pattern})\z")
        normalized = (
            f"regexp_replace({column_sql}, {pattern}, {literal(rule.replacement)})"
        )
        branches.append(
            f"WHEN {column_sql} RLIKE {pattern} THEN struct({normalized} AS text, {literal(rule.name)} AS method)"
        )
    return f"CASE {' '.join(branches)} END"


def repair_values(
    df: DataFrame,
    types: Mapping[str, str],
    rules: Mapping[str, Sequence[NormalizationRule]],
) -> DataFrame:
    """Apply the first matching normalization rule to each column in ``types``, wherever the result is parseable."""
    for name, data_type in types.items():
        proposed_df = df.withColumn(
            "_respelled", F.expr(f"({_first_matching_repair(name, rules[name])}).text")
        )
        valid_repair = F.when(
            F.expr(parse("_respelled", data_type)).isNotNull(), F.col("_respelled")
        )
        df = proposed_df.withColumn(
            name, F.coalesce(valid_repair, quoted_col(name))
        ).drop("_respelled")
    return df


def propose_repairs(
    df: DataFrame,
    types: Mapping[str, str],
    rules: Mapping[str, Sequence[NormalizationRule]],
) -> DataFrame:
    """Return the output of ``find_unparseable_values`` with ``repaired_value, method`` added.

    Both columns are null unless the repaired value is parseable.
    """

    def build_case_expr(column: str, branches: Mapping[str, str]) -> Column:
        return F.expr(
            f"CASE {column} {' '.join(f'WHEN {literal(k)} THEN {v}' for k, v in branches.items())} END"
        )

    match = build_case_expr(
        "column_name",
        {name: _first_matching_repair("raw_value", rules[name]) for name in types},
    )
    is_parseable = build_case_expr(
        "data_type",
        {dtype: f"{parse('text', dtype)} IS NOT NULL" for dtype in types.values()},
    )
    invalid_df = find_unparseable_values(df, types)
    proposed_df = (
        invalid_df.withColumn("match", match)
        .select("*", "match.*")
        .withColumn("is_readable", is_parseable)
    )
    repair_exprs = (
        "if(is_readable, text, NULL) AS repaired_value",
        "if(is_readable, method, NULL) AS method",
    )
    return proposed_df.selectExpr(*invalid_df.columns, *repair_exprs)


def repair_foreign_keys(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Replace each foreign key with its parent key if exactly one matches after trimming and lowercasing."""
    key = quoted_col(parent_column)
    clean_key = lower_trim(quoted_col(column)).alias("_tidy")
    variants_df = parent_df.groupBy(lower_trim(key).alias("_tidy")).agg(
        F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    lookup_df = variants_df.filter("_first = _last").drop("_last")
    joined_df = salted_join(
        df.select("*", clean_key),
        lookup_df,
        ["_tidy"],
        source=(source or df).select(clean_key),
    )
    return joined_df.withColumn(column, F.coalesce("_first", quoted_col(column))).drop(
        "_tidy", "_first"
    )
