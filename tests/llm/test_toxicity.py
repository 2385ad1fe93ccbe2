"""Tests for text normalization, toxicity scoring and lexicon learning. Insults and obfuscations are synthetic."""

import pytest

from cupel.llm.folding import fold
from cupel.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.support import assert_same_rows, rows

LABELS_DDL = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("  You\tN1TW1T!!! ", "you nitwit"),
        ("n!twit $n0b 5n0b sn0b$$$", "nitwit snob snob snob"),
        ("ѕnоb ΝITWIT ｓｎｏｂ sn\u200bob", "snob nitwit snob snob"),
        ("«été» été—हिन्दी", "été été हिन्दी"),
        ("pay $15 in 2013", "pay 15 in 2013"),
    ],
)
def test_fold_normalizes_text(text, folded):
    assert fold(text) == folded


def test_scores_terms_by_weight_and_skips_matches_inside_exceptions(docs_of):
    lexicon = Lexicon(
        {"Snob": 1, "nitwit": 2, "utter nitwit": 4},
        ["wine snob", "snob appeal"],
        midpoint=0.04,
    )
    texts = [
        "a sn0b, a SNOB indeed",
        "utter nitwit",
        "a wine snob is a snob",
        "snob appeal snobbery",
        None,
    ]
    scored_df = score_toxicity(
        docs_of(dict(enumerate([*texts, "x x x x snob"]))), lexicon
    )
    expected = [
        (["snob"], 2 / 25),
        (["nitwit", "utter nitwit"], 6 / 22),
        (["snob"], 1 / 26),
        ([], 0.0),
        ([], 0.0),
    ]
    assert_same_rows(
        scored_df.filter("doc_id < 5").select("terms", "density"), expected
    )
    scores = [score for _, score in sorted(rows(scored_df.select("doc_id", "score")))]
    assert (
        0 < scores[4] == scores[3] < scores[2] < scores[5] == pytest.approx(0.5)
        and scores[0] < scores[1] < 1
    )


def test_digit_one_matches_i_and_l_without_double_counting(docs_of):
    lexicon = Lexicon({"nitwit": 1, "lout": 2}, ["lager lout"])
    scored_df = score_toxicity(
        docs_of(
            {1: "n1tw1t 10ut nitwit lout", 2: "1ager lout", 3: "iout nltwlt 1 out"}
        ),
        lexicon,
    )
    assert_same_rows(
        scored_df.select("terms", "density"),
        [(["lout", "nitwit"], 6 / 24), ([], 0.0), ([], 0.0)],
    )


def test_learns_terms_and_exceptions_from_labels(frame, docs_of):
    suffixes = ["nitwit"] * 15 + ["snob"] * 25 + ["wine snob"] * 4 + [""] * 200
    texts = {
        doc_id: f"{generate_text(doc_id, 40)} {suffix}"
        for doc_id, suffix in enumerate(suffixes)
    }
    labels = [
        *((doc_id, int(doc_id < 40)) for doc_id in texts),
        (0, 0),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = learn_lexicon(docs_of(texts), frame(LABELS_DDL, labels))
    assert {term for term, weight in lexicon.terms.items() if weight > 0.95} == {
        "nitwit",
        "snob",
    }
    assert lexicon.exceptions == ["wine snob"]

    unseen = {
        1: f"N!TW1T {generate_text('a', 40)}",
        2: f"wine snob {generate_text('b', 40)}",
        3: generate_text("c", 40),
        4: "",
    }
    assert rows(
        score_toxicity(docs_of(unseen), lexicon).filter("score >= 0.7").select("doc_id")
    ) == [(1,)]


def test_handles_edge_case_rows_and_single_class_labels(frame, odd_docs):
    lexicon = learn_lexicon(odd_docs, frame(LABELS_DDL, [(9, 0), (13, 0), (-1, 1)]))
    scored_rows = score_toxicity(odd_docs, lexicon).collect()
    assert not lexicon.terms and all(0 < row.score < 0.01 for row in scored_rows)
    assert_same_rows(
        [(row.doc_id,) for row in scored_rows],
        [row[:1] for row in make_edge_case_rows()],
    )
