"""Heuristic quality rules, with results stored in a ledger so that policies can change without rescanning the text.

The ledger holds each document's metrics and one failure bit per rule. A policy is two bitmasks, and an ablation
is an aggregation over the few distinct bit patterns. The rules follow those published for Gopher (Rae et al.,
2021) and C4 (Raffel et al., 2020), excluding the English-specific ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm.arrays import (
    Columns,
    lengths_to_offsets,
    chain,
    is_duplicated,
    map_chunks,
    concat_ranges,
    window_hashes,
)
from cupel.llm.corpus import select_texts
from cupel.llm.words import TokenizedTexts, split_words

REPEAT_WINDOW = 8

_WORD_MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letter_words",
    "n_capital_words",
    "n_repeat_words",
)
_LINE_MEASUREMENTS = ("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines")
MEASUREMENTS = _WORD_MEASUREMENTS + _LINE_MEASUREMENTS

# Markup characters, bullet markers, and the ASCII and Unicode forms of an ellipsis.
_SYMBOLS = "[#*$%&|<>]"
_BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))

# Failure condition for each rule. A rule's position is its bit index in stored ledgers, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(names: Sequence[str]) -> int:
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no ``hard`` rule and at most ``tolerance`` ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        soft_failures = F.bit_count(failures.bitwiseAND(rule_mask(self.soft)))
        return (failures.bitwiseAND(rule_mask(self.hard)) == 0) & (
            soft_failures <= self.tolerance
        )


BASE_POLICY = Policy(1, hard=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    hard=(
        *BASE_POLICY.hard,
        "repeated_lines",
        "many_symbols",
        "few_letter_words",
        "shouting",
    ),
    soft=("odd_word_length", "mostly_bullets", "many_ellipses"),
    tolerance=1,
)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` and the ``failures`` bitmask per row, in one scan with no shuffle.

    Words are split on whitespace and lines on line feeds; blank lines are ignored. Comparisons are case-sensitive.
    ``n_repeat_words`` counts the words covered by any 8-gram, compared by hash, that repeats within the text.
    A null or empty text has 0 for every metric, so it fails only ``too_few_words``.
    """
    texts = select_texts(docs.select("doc_id", F.make_valid_utf8("text").alias("text")))
    metrics = map_chunks(
        texts,
        ", ".join(f"{name} long" for name in ("doc_id", *MEASUREMENTS)),
        _measure_chunk,
    )
    return with_failures(metrics)


def with_failures(metrics: DataFrame) -> DataFrame:
    """Compute ``failures`` from the metric columns. On a stored ledger, this backfills newly added rules."""
    bit_exprs = (
        f"if({condition}, {rule_mask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failures", F.expr(" | ".join(bit_exprs)))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def ablate(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Measure the effect of removing each rule from a policy.

    Returns ``rule, n_failed, n_regained, words_regained, always_with``. ``always_with`` is the bitmask of the other
    rules that fail whenever this one does, which identifies redundant rules. Rules with no failures are omitted.
    """
    rules = F.explode(
        F.create_map(
            *(F.lit(part) for name in RULES for part in (name, rule_mask([name])))
        )
    )
    rule_failures = (
        _count_failure_patterns(ledger)
        .select("*", rules.alias("rule", "bit"))
        .filter("failures & bit != 0")
    )
    other_failures = F.col("failures").bitwiseXOR(F.col("bit"))
    is_regained = policy.keeps(other_failures) & ~policy.keeps(F.col("failures"))
    return rule_failures.groupBy("rule").agg(
        F.sum("n_documents").alias("n_failed"),
        total(F.when(is_regained, F.col("n_documents"))).alias("n_regained"),
        total(F.when(is_regained, F.col("n_words"))).alias("words_regained"),
        F.bit_and(other_failures).alias("always_with"),
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Summarize the effect of a policy change as ``kept_before, kept_after, n_documents, n_words``."""
    failures = F.col("failures")
    by_outcome = _count_failure_patterns(ledger).groupBy(
        old_policy.keeps(failures).alias("kept_before"),
        new_policy.keeps(failures).alias("kept_after"),
    )
    return by_outcome.agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _count_failure_patterns(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failures").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _measure_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
    words = split_words(chunk["text"], lower=False)
    vocabulary = words.vocabulary.cast(pa.large_string())
    line_metrics = np.array(
        [_measure_lines(text) for text in chunk["text"].to_pylist()]
    )
    yield {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts(),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, _SYMBOLS)),
        "n_letter_words": words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_repeat_words": _count_words_in_repeats(words),
        **dict(zip(_LINE_MEASUREMENTS, line_metrics.T)),
    }


def _measure_lines(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.lstrip().startswith(_BULLETS) for line in lines),
        sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
    )


def _count_words_in_repeats(words: TokenizedTexts) -> np.ndarray:
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts() - REPEAT_WINDOW + 1, 0)
    )
    ngram_hashes = chain(
        window_hashes(words.codes, REPEAT_WINDOW)[starts], words.owners()[starts]
    )
    duplicate_starts = starts[is_duplicated(ngram_hashes)]
    in_repeat = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[duplicate_starts + offset] = True
    return np.diff(lengths_to_offsets(in_repeat)[words.bounds])
