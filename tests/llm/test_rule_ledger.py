"""Tests for rule metrics, failure bitmasks, policies and ablations, using synthetic low-quality texts."""

from cupel.llm.rule_ledger import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    ablate,
    apply_policy,
    build_ledger,
    compare_policies,
    rule_mask,
)
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.support import assert_same_rows

LEDGER_DDL = "failures long, n_words long"


def test_computes_metrics_for_every_row(odd_docs):
    metrics = build_ledger(odd_docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics,
        [
            (doc_id, *brute_force.rule_measurements(text))
            for doc_id, text, *_ in make_edge_case_rows()
        ],
    )


def test_rules_fail_independently_and_pass_at_threshold(docs_of):
    clean = generate_text(0, 40)
    window = generate_text(1, 9)
    failing = {
        "too_few_words": generate_text(0, 19),
        "repeated_passages": f"{window} {clean} x {window}",
        "repeated_lines": f"{clean}\nmenu\nmenu",
        "many_symbols": f"#####{clean}",
        "few_letter_words": f"{clean} {' '.join(map(str, range(1000, 1018)))}",
        "shouting": clean.upper(),
        "odd_word_length": clean.replace(" ", "abcdefgh "),
        "mostly_bullets": f"• {clean}",
        "many_ellipses": f"{clean}…",
    }
    passing = [generate_text(0, 20), f"{window} {clean} x y {window}", f"####{clean}"]
    assert list(failing) == list(RULES)
    ledger = build_ledger(docs_of(dict(enumerate([*failing.values(), *passing]))))
    assert_same_rows(
        ledger.select("doc_id", "failures"),
        enumerate([1 << bit for bit in range(9)] + [0, 0, 0]),
    )


def test_policy_tolerates_limited_soft_failures(frame):
    failed_rules = [
        [],
        ["shouting"],
        ["mostly_bullets"],
        ["mostly_bullets", "many_ellipses"],
        ["too_few_words"],
    ]
    ledger = frame(
        LEDGER_DDL, [(rule_mask(names), 10**n) for n, names in enumerate(failed_rules)]
    )
    assert_same_rows(
        apply_policy(ledger).filter("kept").select("n_words", "policy_version"),
        [(1, 2), (100, 2)],
    )
    expected = [(True, True, 2, 101), (True, False, 2, 1010), (False, False, 1, 10_000)]
    assert_same_rows(compare_policies(ledger, BASE_POLICY, CURRENT_POLICY), expected)


def test_ablation_counts_rejections_unique_to_each_rule(frame):
    ledger = frame(
        LEDGER_DDL, [(0b001, 5), (0b001, 7), (0b011, 9), (0b100, 50), (0, 100)]
    )
    expected = [
        ("too_few_words", 3, 2, 12, 0),
        ("repeated_passages", 1, 0, 0, 0b001),
        ("repeated_lines", 1, 0, 0, 0),
    ]
    assert_same_rows(
        ablate(ledger, Policy(7, hard=("too_few_words", "repeated_passages"))), expected
    )
