"""Group median imputation for missing numeric values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import salted_join
from cupel.operators.medians import group_medians
from cupel.runtime import materialize


def impute_medians(
    df: DataFrame, group_col: str, columns: Sequence[str], group_label: str = "group"
) -> DataFrame:
    """Impute null and non-positive values in ``columns`` with a median, recording its source in ``<column>_basis``.

    The basis is ``group_label`` for the group median, ``overall`` for the global median (used when the group has
    no valid values), ``none`` if the column has no valid values at all, and null if the original value was valid.
    """
    valid_values = {
        name: F.when(F.col(name) > 0, F.col(name).cast("double")) for name in columns
    }
    median_cols = {f"_median_{name}": name for name in columns}

    # Assign each row to its own group and to the null group, which yields the global median.
    groups = F.explode(F.array_distinct(F.array(group_col, F.lit(None)))).alias(
        group_col
    )
    medians = materialize(
        group_medians(
            df.withColumns(valid_values).select(groups, *columns),
            [group_col],
            median_cols,
        )
    )
    global_medians = medians.filter(F.col(group_col).isNull()).first()

    imputed_cols = {}
    for median_col, name in median_cols.items():
        fallback = global_medians[median_col] if global_medians else None
        imputed_cols[name] = F.coalesce(valid_values[name], median_col, F.lit(fallback))
        basis = F.when(F.col(median_col).isNotNull(), group_label).otherwise(
            "none" if fallback is None else "overall"
        )
        imputed_cols[f"{name}_basis"] = F.when(valid_values[name].isNull(), basis)
    return (
        salted_join(df, medians, [group_col])
        .withColumns(imputed_cols)
        .drop(*median_cols)
    )
