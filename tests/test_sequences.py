"""Tests for sequence gaps, value periods and row numbers, using small slices to exercise every slice boundary."""

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

from pyspark.sql import functions as F

from cupel.operators.running_totals import with_running_total
from cupel.operators.sequences import find_sequence_gaps, number_rows, value_periods
from cupel.runtime import Workspace
from tests.support import assert_same_rows


def test_gaps_span_slices(frame):
    rng = random.Random(4)
    numbers_by_key = {
        key: rng.choices(range(-2, 60), k=size)
        for key, size in enumerate([1, 5, 30, 200])
    }
    df = frame(
        "k int, n int",
        [
            (None, 5),
            (0, None),
            *((key, n) for key, numbers in numbers_by_key.items() for n in numbers),
        ],
    )
    expected = [
        (key, before + 1, after - 1)
        for key, numbers in numbers_by_key.items()
        for before, after in pairwise(sorted({0, *(n for n in numbers if n > 0)}))
        if after - before > 1
    ]
    assert_same_rows(find_sequence_gaps(df, ["k"], "n", slice_size=4), expected)


def test_periods_span_slices(frame):
    rng = random.Random(5)
    observations, expected = [], []
    for key, size in [(1, 1), (2, 10), (3, 300), (None, 40)]:
        timestamps = [
            datetime(2025, 1, 1) + timedelta(seconds=s)
            for s in sorted(rng.sample(range(600), size))
        ]
        history = list(
            zip(timestamps, rng.choices(["a", "b", None], [8, 1, 1], k=size))
        )
        observations += [(key, *observation) for observation in history]
        period_starts = [
            next(run)
            for _, run in groupby(history, key=lambda observation: observation[1])
        ]
        for version, ((start, value), (end, _)) in enumerate(
            pairwise([*period_starts, (None, None)]), start=1
        ):
            expected.append((key, version, value, start, end, end is None))
    df = frame("k int, t timestamp_ntz, v string", observations)
    assert_same_rows(value_periods(df, ["k"], "t", "v", slice_seconds=7), expected)


def test_rows_are_numbered_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        number_rows(session.range(500), [F.desc("id")], "n"),
        [(n, 500 - n) for n in range(500)],
    )


def test_running_totals_continue_across_partitions_of_a_large_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(400).selectExpr("nullif(id % 10 DIV 8, 1) AS k", "id")
    expected = [
        (
            None if n % 10 > 7 else 0,
            n,
            sum(m for m in range(n + 1) if m % 10 // 8 == n % 10 // 8),
        )
        for n in range(400)
    ]
    with Workspace(session) as workspace:
        assert_same_rows(
            with_running_total(df, "total", F.col("id"), ["id"], workspace, by=["k"]),
            expected,
        )
