"""Tests for per-key aggregation, joins and missing-value imputation."""

import random

import pytest

from cupel.operators.collapse import (
    collapse_to_key,
    group_mean,
    group_mode,
    merge_duplicates,
)
from cupel.operators.imputation import impute_medians
from cupel.operators.joins import (
    fill_defaults,
    lookup_enrich,
    nearest_key,
    skew_safe_join,
)
from tests.support import assert_same_rows, rows

POINTS_DDL = "zip int, lat double, city string, state string"


def test_collapse_averages_all_rows_and_breaks_mode_ties_by_smallest_pair(frame):
    points = [
        (1, 1.0, "b", "X"),
        (1, 3.0, "a", "Y"),
        (2, None, "c", "Z"),
        (2, 4.0, "c", "Z"),
        (2, 8.0, "d", "Z"),
    ]
    points += [(3, None, "a", "X"), (3, None, None, "Y"), (None, 5.0, "e", "X")]
    aggregated_df = collapse_to_key(
        frame(POINTS_DDL, points), ["zip"], ["lat"], ["city", "state"]
    )
    assert_same_rows(
        aggregated_df, [(1, 2.0, "a", "Y"), (2, 6.0, "c", "Z"), (3, None, None, "Y")]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_collapse_matches_joined_means_and_modes_regardless_of_partitioning(
    frame, partitions
):
    random_choice = random.Random(1).choice
    choices = [[None, *range(30)], [None, 1.0, 2.5], [None, "a", "b"], [None, "X"]]
    df = frame(POINTS_DDL, [tuple(map(random_choice, choices)) for _ in range(300)])
    expected_df = group_mean(df, ["zip"], ["lat"]).join(
        group_mode(df, ["zip"], ["city", "state"]), "zip"
    )
    assert_same_rows(
        collapse_to_key(
            df.repartition(partitions), ["zip"], ["lat"], ["city", "state"]
        ),
        rows(expected_df),
    )


def test_merge_duplicates_aggregates_columns_independently(frame):
    df = frame(
        "k int, a string, b int",
        [(1, "b", None), (1, "a", 9), (1, None, 2), (None, "z", 0)],
    )
    assert rows(merge_duplicates(df, ["k"])) == [(1, "a", 2)]


def test_lookup_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(frame):
    products_df = frame(
        "id int, name string", [(1, "casa"), (2, "jogos"), (3, None), (4, "")]
    )
    lookup_df = frame(
        "name string, english string",
        [("casa", "home"), ("casa", "house"), (None, "never")],
    )
    filled_df = fill_defaults(
        lookup_enrich(products_df, lookup_df, ["name"], ["english"]),
        {"name": "?", "english": "?"},
    )
    expected = [
        ("casa", 1, "home"),
        ("casa", 1, "house"),
        ("jogos", 2, "?"),
        ("?", 3, "?"),
        ("", 4, "?"),
    ]
    assert_same_rows(filled_df, expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join(frame, how):
    left_df = frame("k int, a int", [(1, 1), (1, 2), (2, 3), (None, 4), (0, 5)])
    right_df = frame("k int, b int", [(1, 6), (1, 7), (None, 8), (3, 9)])
    assert_same_rows(
        skew_safe_join(left_df, right_df, ["k"], how),
        rows(left_df.join(right_df, "k", how)),
    )


def test_nearest_key_matches_brute_force_search(frame):
    known_keys = [*random.Random(2).sample(range(-300, 300), 25), 2**31 - 1, -(2**31)]
    query_keys = [*range(-330, 330), 2**31 - 4, 3 - 2**31]
    nearest = {
        key: min(known_keys, key=lambda candidate: (abs(candidate - key), candidate))
        for key in query_keys
    }
    result_df = nearest_key(
        frame("k int", zip([*query_keys, None])),
        frame("k int", zip([*known_keys, None])),
        "k",
        reach=10,
    )
    assert_same_rows(
        result_df,
        [
            (key, candidate)
            for key, candidate in nearest.items()
            if abs(key - candidate) <= 10
        ],
    )


def test_imputation_falls_back_from_group_median_to_overall_median_to_null(frame):
    sizes = [("a", 1), ("a", 4), ("a", 0), ("b", None), (None, 9), (None, -1)]
    result_df = impute_medians(
        frame("g string, x int, y int", [(*row, None) for row in sizes]),
        "g",
        ["x", "y"],
    )
    imputed_df = result_df.filter("x_basis IS NOT NULL").select("g", "x", "x_basis")
    assert_same_rows(
        imputed_df, [("a", 2.5, "group"), ("b", 4.0, "overall"), (None, 4.0, "overall")]
    )
    assert set(rows(result_df.select("y", "y_basis"))) == {(None, "none")}
