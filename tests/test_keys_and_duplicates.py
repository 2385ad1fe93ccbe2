"""Tests for key uniqueness, duplicate detection, foreign keys and the related data quality gates."""

from itertools import combinations

import pytest

from cupel.marketplace import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS
from cupel.operators import duplicates, gates
from cupel.operators.keys import key_uniqueness, near_keys
from cupel.operators.relations import key_coverage, orphan_counts
from cupel.specs import ForeignKey
from tests.support import assert_same_rows, rows, read_extract_rows

KEY_COLLISION_ROWS = [
    (1, "a||b", "c"),
    (1, "a", "b||c"),
    (2, None, "x"),
    (2, "<<NULL>>", "x"),
    *[(3, None, None)] * 2,
]


def test_key_uniqueness_treats_null_as_a_value(frame):
    df = frame("a int, b string", [(1, None), (1, None), (None, None), (2, "a")])
    assert_same_rows(
        key_uniqueness(df, [["a", "b"], ["b"]]), [("a,b", 4, 3, 1), ("b", 4, 2, 2)]
    )


def test_distinct_rows_with_colliding_signatures_are_conflicts(frame):
    df = frame(
        "k int, a string, b string",
        [*KEY_COLLISION_ROWS, (None, "x", "x"), (None, "y", "y"), (4, "x", "x")],
    )
    expected = [(1, 2, 2, "conflicting"), (2, 2, 2, "conflicting"), (3, 2, 1, "exact")]
    assert_same_rows(duplicates.classify_duplicates(df, ["k"]), expected)
    assert_same_rows(
        duplicates.duplicate_rows(df, ["k"]), [(*row, 2) for row in KEY_COLLISION_ROWS]
    )
    assert_same_rows(duplicates.conflict_examples(df, ["k"]), KEY_COLLISION_ROWS[:2])
    assert_same_rows(
        duplicates.conflict_examples(df, ["k"], n=5), KEY_COLLISION_ROWS[:4]
    )


def test_conflict_detection_ignores_audit_columns(frame):
    df = frame(
        "k int, v string, _source_file string", [(1, "a", "x.csv"), (1, "a", "y.csv")]
    )
    assert rows(duplicates.classify_duplicates(df, ["k"])) == [(1, 2, 1, "exact")]
    assert rows(duplicates.conflict_examples(df, ["k"])) == []


def test_fingerprints_distinguish_rows_with_colliding_signatures(frame):
    result = duplicates.row_signature(
        frame("k int, a string, b string", KEY_COLLISION_ROWS), ["a", "b"]
    ).collect()
    assert {row.row_signature for row in result} == {
        "a||b||c",
        "<<NULL>>||x",
        "<<NULL>>||<<NULL>>",
    }
    assert len({row.fingerprint for row in result}) == 5


def test_null_foreign_key_is_orphan_even_if_parent_has_null_key(frame):
    tables = {
        "child": frame("k int", zip([1, 2, 2, None, None])),
        "parent": frame("id int", zip([1, 1, None])),
    }
    foreign_keys = [ForeignKey("child", "k", "parent", "id")]
    assert rows(orphan_counts(tables, foreign_keys)) == [("child", "k", "parent", 4)]
    assert rows(key_coverage(tables, foreign_keys)) == [
        ("child", "k", "parent", 3, 2, 4)
    ]


def test_require_unique_rejects_duplicate_keys(frame):
    df = frame(
        "review string, order string",
        [("r1", "o1"), ("r1", "o2"), (None, "o1"), (None, "o2")],
    )
    assert gates.require_unique(df, ["review", "order"]) is df
    with pytest.raises(ValueError, match="4 rows share 2 keys"):
        gates.require_unique(df, ["review"])


def test_require_key_count_compares_counts_not_key_values(frame):
    source_df = frame("k int", zip([1, 1, None]))
    target_df = frame("k int", zip([8, 9]))
    assert gates.require_key_count(source_df, target_df, ["k"]) is target_df
    with pytest.raises(gates.KeyCountError, match="2 distinct .* 1 rows"):
        gates.require_key_count(source_df, frame("k int", [(1,)]), ["k"])


def test_require_castable_reports_failing_columns(frame):
    df = frame(
        "z string, a string, fine string",
        [("x", "", "1"), ("1", "y", None), (None, None, "2")],
    )
    assert gates.require_castable(df, {"fine": "int"}) is df
    assert gates.require_castable(df, {}) is df
    with pytest.raises(
        gates.CastFailureError, match="2 of 3 rows have unreadable values in a, z$"
    ):
        gates.require_castable(df, dict.fromkeys(df.columns, "int"))


def test_near_key_requires_at_least_99_percent_uniqueness(spark):
    df = spark.range(20_000).selectExpr(
        "id % 19800 AS enough", "id % 19799 AS one_short", "id DIV 10000 AS half"
    )
    expected = [
        ("enough", 20_000, 19_800, False),
        ("half,one_short", 20_000, 20_000, True),
    ]
    assert_same_rows(near_keys(df.union(df)), expected)


@pytest.mark.query("candidate_key_discovery")
def test_key_discovery_matches_brute_force(answer, data_dir):
    expected = []
    for spec in (ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS):
        table = [
            dict(zip(spec.columns, row))
            for row in set(read_extract_rows(data_dir, f"raw_{spec.name}"))
        ]
        keys = [
            key
            for width in (1, 2, 3)
            for key in combinations(sorted(spec.columns), width)
        ]
        counts = {key: len({tuple(map(row.get, key)) for row in table}) for key in keys}
        near_unique = [
            key for key in keys if table and 100 * counts[key] >= 99 * len(table)
        ]
        minimal = [
            key
            for key in near_unique
            if not any(set(other) < set(key) for other in near_unique)
        ]
        expected += [
            (
                spec.name,
                ",".join(key),
                len(table),
                counts[key],
                counts[key] == len(table),
            )
            for key in minimal
        ]
    assert_same_rows(answer.rows, expected)
