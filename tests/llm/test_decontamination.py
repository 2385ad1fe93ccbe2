"""Tests for phrase search and benchmark contamination against a brute-force scan."""

import random

import pytest

from cupel.llm.decontamination import find_contamination
from cupel.llm.phrase_index import build_index, search
from cupel.runtime import materialize
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows

BENCHMARK_DDL = "item_id long, text string"


@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_all_matches_within_document_boundaries(frame, docs_of, slop):
    rng = random.Random(slop)
    texts = {
        doc_id: " ".join(rng.choices("aaaabbcde", k=rng.randrange(30)))
        for doc_id in range(60)
    }
    phrases = [
        [],
        ["absent"],
        ["a", "absent"],
        *(rng.choices("aabcde", k=rng.randint(1, 6)) for _ in range(40)),
    ]
    index = materialize(build_index(docs_of(texts), segment_bytes=200))
    expected = [
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in texts.items()
        for span in brute_force.find_phrase_matches(text.split(), phrase, slop)
    ]
    assert_same_rows(
        search(
            index,
            frame("phrase_id long, terms array<string>", enumerate(phrases)),
            slop,
        ),
        expected,
    )


def test_contamination_matches_brute_force_on_edge_cases(frame, odd_docs):
    quote = ", ".join(EDGE_CASE_TEXTS[9].upper().split()[40:60])
    items = [
        (10, quote),
        (10, quote),
        (9, quote),
        (1, "a " * 20),
        (2, "One!"),
        (3, None),
        (4, "?!"),
        (None, "id"),
    ]
    items += [
        (5, "ÜNÏCODE"),
        (6, "üNÏCODE"),
        (7, EDGE_CASE_TEXTS[13][-200:]),
        (7, "6,7"),
    ]
    actual = find_contamination(odd_docs, frame(BENCHMARK_DDL, items))
    assert_same_rows(actual, brute_force.contamination(EDGE_CASE_TEXTS, items))


def test_contamination_threshold_is_five_percent_of_words(frame, docs_of):
    item = generate_text("item", 14)
    window, too_short = (" ".join(item.split()[:n]) for n in (13, 12))
    texts = {
        1: f"{generate_text(1, 247)} {window}",
        2: f"{window} {generate_text(2, 248)}",
        3: too_short,
    }
    actual = find_contamination(docs_of(texts), frame(BENCHMARK_DDL, [(1, item)]))
    assert_same_rows(
        actual,
        [(1, 260, 13, [1], True), (2, 261, 13, [1], False), (3, 12, 0, [], False)],
    )


def test_detects_contamination_from_item_with_null_id(frame, docs_of):
    item = generate_text("item", 13)
    actual = find_contamination(
        docs_of({1: item, 2: generate_text(2, 13)}),
        frame(BENCHMARK_DDL, [(None, item)]),
    )
    assert_same_rows(actual, [(1, 13, 13, [], True), (2, 13, 0, [], False)])
