"""Tests for source mix targets and the per-document and per-source guarantees of systematic sampling."""

import math
from collections import Counter, defaultdict

import pytest

from cupel.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, rows

DDL = "doc_id long, text string, source string"


def assert_plan_meets_targets(plan, targets) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    assert set(by_source) == set(targets)
    for source, source_rows in by_source.items():
        size = sum(row.size for row in source_rows)
        rate = targets[source] / size if size else 0
        for row in source_rows:
            assert (row.source_size, row.target) == (
                size,
                pytest.approx(targets[source]),
            )
            assert (
                math.floor(rate) <= row.copies <= math.ceil(rate)
                and row.taken == row.copies * row.size
            )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_caps_small_sources_and_redistributes_excess_budget(frame):
    counts = {"B": 900, "a": 2, "b": 30, "é": 100, "😀": 70, "～": 60, None: 200}
    sizes = [
        (source, 1 + n * 7 % 40)
        for source, count in counts.items()
        for n in range(count)
    ] + [("empty", 0)]
    docs = frame(
        DDL,
        [
            (doc_id, "word " * size, source)
            for doc_id, (source, size) in enumerate(sizes)
        ],
    )
    plan = plan_mix(docs, cyclic_weights([1, 2, 3])).collect()
    assert_plan_meets_targets(plan, brute_force.mix_targets(sizes))
    assert {row.copies for row in plan if row.source in ("a", "b")} == {3}
    assert sorted(
        plan_mix(docs.repartition(3), cyclic_weights([1, 2, 3])).collect()
    ) == sorted(plan)


def test_named_weights_with_reduced_budget(frame):
    docs = frame(
        DDL,
        [
            (doc_id, "two words", ("web", None, "spam")[doc_id % 3])
            for doc_id in range(300)
        ],
    )
    plan = plan_mix(
        docs, named_weights({"web": 2, None: 1, "absent": 5}), budget_share=0.25, seed=7
    )
    assert_plan_meets_targets(plan.collect(), {"web": 100, None: 50, "spam": 0})


def test_emits_planned_copies_of_edge_case_documents(odd_docs):
    plan = plan_mix(odd_docs, cyclic_weights([1, 2, 3]))
    sizes = [
        (doc_id, len(brute_force.words(text)))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert_same_rows(plan.select("doc_id", "size"), sizes)
    mixed = apply_mix(odd_docs, plan)
    assert mixed.columns == odd_docs.columns
    expected = [
        (row.doc_id, copy + 1, "copies")
        for row in plan.collect()
        for copy in range(row.copies)
    ]
    assert Counter(rows(mixed.select("doc_id", "copy", "copies"))) == Counter(expected)
