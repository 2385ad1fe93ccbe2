"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random

from cupel.llm.jaccard import near_duplicate_groups, similar_pairs
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_words, generate_text
from tests.support import assert_same_rows, rows


def generate_overlapping_texts(seed: int) -> dict[int, str]:
    """Generate texts from a small vocabulary, so many pairs are near the similarity threshold and no word is rare."""
    rng = random.Random(seed)
    return {
        doc_id: " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(4, 10)))
        for doc_id in range(250)
    }


def test_groups_match_brute_force_on_edge_cases(odd_docs):
    expected = brute_force.near_duplicate_groups(EDGE_CASE_TEXTS)
    assert_same_rows(near_duplicate_groups(odd_docs), expected)
    assert {doc_id: group for doc_id, _, group in expected if doc_id != group} == {
        3: 2,
        10: 9,
        11: 9,
        2**63 - 1: 9,
    }


def test_groups_include_edges_between_non_hub_documents(docs_of):
    texts = generate_overlapping_texts(1)
    assert_same_rows(
        near_duplicate_groups(docs_of(texts), 1, 70),
        brute_force.near_duplicate_groups(texts, 1, 70),
    )


def test_groups_are_unchanged_with_multiple_shards_per_task(docs_of, monkeypatch):
    monkeypatch.setattr("cupel.llm.arrays.MAX_SHARD_TASKS", 3)
    monkeypatch.setattr("cupel.llm.shingles._TEXT_BYTES_PER_SHARD", 100)
    texts = generate_overlapping_texts(3)
    assert_same_rows(
        near_duplicate_groups(docs_of(texts), 1, 70),
        brute_force.near_duplicate_groups(texts, 1, 70),
    )


def test_handles_threshold_boundary_transitive_chain_and_large_cluster(docs_of):
    tokens = [f"n{n}" for n in range(400)]
    base_text = generate_text("flood", 80)
    texts = [" ".join(tokens[:104]), " ".join(tokens[:79]), " ".join(tokens[30:104])]
    texts += [" ".join(tokens[start : start + 60]) for start in range(150, 250, 7)]
    texts += [
        replace_words(base_text, n % 80, n * n % 80, mark=f"copy{n}-")
        for n in range(200)
    ]
    corpus = dict(enumerate(texts))
    expected = brute_force.near_duplicate_groups(corpus)
    assert [group for _, _, group in expected[:18]] == [0, 0, 2] + [3] * 15
    assert_same_rows(near_duplicate_groups(docs_of(corpus)), expected)


def test_similar_pairs_returns_all_edges_between_representatives(docs_of):
    texts = generate_overlapping_texts(2) | {
        1000: "a b c d",
        1001: "d c b A a",
        1002: "a b c d e",
        1003: None,
    }
    edges, members = similar_pairs(docs_of(texts), width=1, min_percent=60)
    representatives = dict(rows(members.select("doc_id", "representative")))
    assert [representatives[doc_id] for doc_id in range(1000, 1004)] == [
        1000,
        1000,
        1002,
        1003,
    ]
    expected = brute_force.links(
        {doc_id: texts[doc_id] for doc_id in representatives.values()}, 1, 60
    )
    assert_same_rows(
        edges.select("a", "b", "overlap"),
        [(*pair, overlap) for pair, overlap in expected.items()],
    )
