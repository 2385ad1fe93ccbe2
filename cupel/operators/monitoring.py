"""Table monitoring for volume anomalies (missing or duplicate loads) and distribution drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows, total
from cupel.operators.joins import skew_safe_join
from cupel.runtime import materialize


def volume_anomalies(
    df: DataFrame, day: Column, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Return ``day, n_rows, baseline_mean, baseline_stddev, flag`` for every calendar day in the data's date range.

    The baseline covers the preceding ``baseline_days`` days. The flag is ``high`` or ``low`` if the row count is
    strictly more than ``z_threshold`` sample standard deviations from the mean, ``normal`` otherwise, and null if
    the baseline is incomplete. Integer arithmetic ensures rounding never flags a day exactly on the threshold.
    """
    counts = materialize(
        df.groupBy(day.alias("day")).agg(F.count("*").alias("n"))
    ).filter(F.col("day").isNotNull())
    date_range = counts.selectExpr(
        "posexplode(sequence(unix_date(min(day)), unix_date(max(day))))"
    )
    date_spine = date_range.selectExpr(
        "date_from_unix_date(col) AS day", "0 AS age", "pos AS days_before"
    )

    # Emit each count for its own day and for every later day whose baseline window includes it.
    exploded_counts = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    baseline_count = F.when(F.col("age") > 0, F.col("n").cast("decimal(15,0)"))
    daily_stats = (
        exploded_counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max("days_before").alias("days_before"),
            total(F.when(F.col("age") == 0, F.col("n"))).alias("n_rows"),
            F.when(F.max("days_before") >= baseline_days, total(baseline_count)).alias(
                "past_sum"
            ),
            total(baseline_count * baseline_count).alias("past_squares"),
        )
    )

    scaled_diff = baseline_days * F.col("n_rows") - F.col("past_sum")
    scaled_variance = baseline_days * F.col("past_squares") - F.col("past_sum") * F.col(
        "past_sum"
    )
    is_anomaly = scaled_diff * scaled_diff * (baseline_days - 1) > scaled_variance * (
        z_threshold**2 * baseline_days
    )
    return daily_stats.filter(F.col("days_before").isNotNull()).select(
        "day",
        "n_rows",
        (F.col("past_sum").cast("double") / baseline_days).alias("baseline_mean"),
        F.sqrt(
            scaled_variance.cast("double") / (baseline_days * (baseline_days - 1))
        ).alias("baseline_stddev"),
        F.when(~is_anomaly, "normal")
        .when(scaled_diff > 0, "high")
        .when(scaled_diff < 0, "low")
        .alias("flag"),
    )


def distribution_drift(
    df: DataFrame, series: str, period: str, value: str, weight: str | None = None
) -> DataFrame:
    """Return ``series, period, n_rows, previous, distance`` for each non-empty period of each series.

    ``distance`` is the total variation distance between the value distributions of the period and the previous
    non-empty one: 0 if they are identical, 1 if they are disjoint. Null counts as a value, but rows with a null
    period are ignored. The optional ``weight`` column holds frequency weights for pre-aggregated rows.
    """
    counts = df.groupBy(series, period, value).agg(F.sum(weight or F.lit(1)).alias("n"))
    counts = materialize(counts).filter(F.col(period).isNotNull())
    window = Window.partitionBy(series).orderBy(period)
    periods = counts.groupBy(series, period).agg(F.sum("n").alias("n_rows"))
    periods = periods.withColumns(
        {"previous": F.lag(period).over(window), "next": F.lead(period).over(window)}
    )

    signed_shares = explode_rows(
        [
            {period: period, "change": "n / n_rows"},
            {period: "next", "change": "-n / n_rows"},
        ]
    )
    deltas = skew_safe_join(counts, periods, [series, period]).select(
        series, value, signed_shares
    )
    abs_deltas = deltas.groupBy(series, period, value).agg(
        F.abs(F.sum("change")).alias("change")
    )
    distances = abs_deltas.groupBy(series, period).agg(
        F.least(F.sum("change") / 2, F.lit(1.0)).alias("moved")
    )
    distance = F.when(F.col("previous").isNotNull(), F.col("moved")).alias("distance")
    return periods.join(distances, [series, period]).select(
        series, period, "n_rows", "previous", distance
    )
