"""Tests for the language ID conditional random field, using exhaustive enumeration and synthetic languages."""

from itertools import pairwise, product

import numpy as np

from cupel.llm.language_id import (
    forward_backward,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import SYLLABLES, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

DDL = "doc_id long, text string, lang string"


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 11)) * 3
    transitions = rng.normal(size=(3, 3))
    bounds = [0, 2, 7, 8, 11]
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = np.exp(
            scores[paths, range(start, end)].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, range(start, end)] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, transitions, np.array(bounds[:-1])),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_segments_code_switched_text_into_language_spans(frame, docs_of):
    labelled = [
        (doc_id, generate_text(doc_id, 100, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 10)
    ]
    model = train_language_model(frame(DDL, labelled))
    transitions = model.weights[:, -3:]
    assert model.languages == ["aa", "bb", "cc"] and list(
        transitions.argmax(axis=1)
    ) == [0, 1, 2]

    mixed_text = f"{generate_text('x', 300, 'aa')}, 42 — {generate_text('y', 80, 'cc').upper()}. {generate_text('z', 20, 'bb')}"
    prediction = identify_languages(docs_of({1: mixed_text}), model).first()
    assert prediction.language == "aa" and 0.74 < prediction.confidence < 0.76
    assert list(map(tuple, prediction.spans)) == [
        ("aa", 0, 300),
        ("cc", 300, 380),
        ("bb", 380, 400),
    ]
    np.testing.assert_array_equal(
        train_language_model(frame(DDL, labelled[::-1])).weights, model.weights
    )


def test_assigns_language_only_to_rows_containing_letters(odd_docs):
    predictions = identify_languages(odd_docs, train_language_model(odd_docs)).collect()
    has_letter = [
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        [(row.doc_id, row.language != "und") for row in predictions], has_letter
    )
    assert all(
        0.5 <= row.confidence <= 1 if row.spans else row.confidence == 0
        for row in predictions
    )
    assert [row.language for row in predictions if row.doc_id in (13, 15, 16)] == [
        "aa",
        "bb",
        "aa",
    ]


def test_language_is_undetermined_without_usable_labels(frame):
    docs = frame(DDL, [(1, "some words", None), (2, "123", "aa")])
    assert_same_rows(
        identify_languages(docs, train_language_model(docs)),
        [(1, "und", 0.0, []), (2, "und", 0.0, [])],
    )
