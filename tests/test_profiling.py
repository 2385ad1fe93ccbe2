"""Tests for exact table profiling and for volume and drift monitoring."""

import math
import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cupel.operators import profiling
from cupel.operators.dependencies import inclusion_dependencies
from cupel.operators.medians import group_medians
from cupel.operators.monitoring import distribution_drift, volume_anomalies
from tests.support import assert_same_rows, rows


def test_null_profile_reports_rare_nulls_and_rounds_half_up(spark):
    df = spark.range(100_000).selectExpr(
        "id", "nullif(id, 0) AS rare", "if(id < 1005, NULL, id) AS half"
    )
    assert rows(profiling.null_profile(df)) == [("half", 1005, 1.01), ("rare", 1, 0.0)]


def test_value_distribution_includes_nulls_and_sorts_by_count_or_value(frame):
    df = frame("v int", zip([2, 2, 2, None, None, 1]))
    assert rows(profiling.value_distribution(df, "v", "count")) == [
        (2, 3),
        (None, 2),
        (1, 1),
    ]
    assert rows(profiling.value_distribution(df, "v", "value")) == [
        (None, 2),
        (1, 1),
        (2, 3),
    ]


def test_temporal_violation_requires_strictly_earlier_timestamp(frame):
    noon = datetime(2024, 1, 1, 12)
    second = timedelta(seconds=1)
    df = frame(
        "a timestamp_ntz, b timestamp_ntz",
        [(noon, b) for b in (noon - second, noon, noon + second, None)],
    )
    assert rows(profiling.temporal_violations(df, "a", "b")) == [(1,)]
    assert rows(profiling.column_ranges(df, ["a", "b"])) == [
        ("a", noon, noon),
        ("b", noon - second, noon + second),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"max_sorted": 10}, {"max_sorted": 10, "few_groups": True}], ids=str
)
def test_group_medians_are_exact_with_and_without_bracketing(frame, options):
    rng = random.Random(3)
    groups = {
        "odd": [rng.lognormvariate(0, 3) for _ in range(3001)],
        "even": [rng.gauss(0, 1) for _ in range(3000)],
        "two halves": [1.0] * 500 + [2.0] * 500,
        "mostly equal": [7.0] * 900 + [rng.random() for _ in range(50)],
        "huge": [1.7e308, 1.7e308],
        None: [float(rng.randrange(5)) for _ in range(400)],
    }
    records = [
        (key, value)
        for key, group in groups.items()
        for value in [*group, None, math.nan]
    ]
    df = frame("k string, v double", [*records, ("no values", None)]).repartition(3)
    expected = {
        key: statistics.median(value / 2 for value in group) * 2
        for key, group in groups.items()
    }
    assert dict(rows(group_medians(df, ["k"], {"m": "v"}, **options))) == {
        **expected,
        "no values": None,
    }


def test_volume_anomalies_flag_missing_and_doubled_daily_counts(frame):
    start_date = date(2024, 1, 1)
    records = [
        (start_date + timedelta(day),)
        for day, n in enumerate([5, 5, 5, 5, 0, 5, 5, 5, 10])
        for _ in range(n)
    ]
    report_df = volume_anomalies(
        frame("d date", [*records, (None,)]), F.col("d"), baseline_days=3
    )
    flags = [row.flag for row in report_df.orderBy("day").collect()]
    assert flags == [
        None,
        None,
        None,
        "normal",
        "low",
        "normal",
        "normal",
        "normal",
        "high",
    ]


def test_drift_skips_periods_without_rows(frame):
    df = frame(
        "s string, p int, v string",
        [("s", p, v) for p, v in [(1, "a"), (1, None), (4, "a"), (5, "b")]],
    )
    expected = [("s", 1, 2, None, None), ("s", 4, 1, 1, 0.5), ("s", 5, 1, 4, 1.0)]
    assert_same_rows(distribution_drift(df, "s", "p", "v"), expected)


def test_inclusion_dependencies_support_more_than_64_columns(spark):
    wide_df = spark.range(4).selectExpr(
        *(f"id + {10 * index} AS c{index}" for index in range(70))
    )
    result_df = inclusion_dependencies(
        {"wide": wide_df, "narrow": spark.range(630, 631)}
    )
    assert rows(result_df) == [("narrow", "id", "wide", "c63", 1, 4, 1, 1.0, 1.0)]
