"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on folded (normalized) text.

The weights of all terms in a text, excluding matches inside an exception phrase, are summed and divided by the text
length. A logistic function maps this density to a probability. The terms, weights, exceptions and calibration
parameters can all be set manually or learned from labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm.arrays import Columns, iter_chunks, map_chunks, map_partitions
from cupel.llm.corpus import (
    bounded_sample,
    corpus_workspace,
    deduplicate_by_doc_id,
    select_texts,
)
from cupel.llm.folding import fold, folded_variants

# Smoothing added to the word count, so that a single term in a very short text does not get an extreme density.
_PADDING_WORDS = 20
_DENSITY_FLOOR = 1e-4

# Priors for training: the fraction of words that are toxic terms, and how many times more likely such a term is to
# appear in a toxic document than in a clean one.
_TERM_PRIOR = 0.002
_TERM_LIFT = 150
_MIN_WEIGHT = 0.005
_MIN_EXCEPTION_DOCUMENTS = 3


class Lexicon(NamedTuple):
    """Weighted words or phrases, and exception phrases inside which they are ignored. Both match whole words only.

    The score is 0.5 when the density equals ``midpoint``, and its odds grow as the density to the power ``steepness``.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    midpoint: float = 0.005
    steepness: float = 2.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id, n_words, terms, density, score`` for every row, in a single scan without a shuffle.

    ``terms`` lists the distinct folded terms that contributed to the score, sorted. A null or empty text has density 0
    and therefore the lowest score.
    """
    matched = _match(select_texts(docs), lexicon)
    log_odds = lexicon.steepness * (
        _log_density() - math.log(lexicon.midpoint + _DENSITY_FLOOR)
    )
    return matched.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_documents_per_label: int = 20_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Learn a lexicon from ``doc_id, toxic`` labels (0 or 1).

    Training uses a random sample of at most ``max_documents_per_label`` documents per class. A word's weight is the
    posterior probability that it is a toxic term, given its document frequency in each class. The top ``max_terms`` by
    weight are kept. A bigram containing a likely term becomes an exception if it appears in several clean documents
    and no toxic ones. Null labels are ignored. Identical texts are deduplicated and treated as toxic if any copy is
    labelled toxic. The lexicon is empty unless both classes are present.
    """
    with corpus_workspace(docs.sparkSession) as workspace:
        doc_labels = (
            labels.filter("toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg((F.max("toxic") == 1).alias("toxic"))
        )
        sample_ids = bounded_sample(
            doc_labels,
            F.col("toxic"),
            F.lit(1),
            max_documents_per_label,
            within=workspace,
        )
        labelled = select_texts(deduplicate_by_doc_id(docs)).join(
            F.broadcast(doc_labels.join(sample_ids, "doc_id")), "doc_id"
        )
        folded = map_chunks(
            labelled, "doc_id long, text string, toxic boolean", _fold_chunk
        )
        words = F.array_remove(F.split("text", " "), "")
        n_distinct = F.size(F.array_distinct(words))
        sample, word_totals = workspace.store_measured(
            folded.groupBy("text").agg(
                F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
            ),
            total(F.when(F.col("toxic"), n_distinct)).alias("toxic"),
            total(F.when(~F.col("toxic"), n_distinct)).alias("clean"),
        )
        if not (word_totals["toxic"] and word_totals["clean"]):
            return Lexicon({})

        # The log-likelihood ratio (LLR) that each toxic or clean document adds to a word's log odds of being a term.
        exposure = word_totals["toxic"] / word_totals["clean"]
        clean_llr = math.log((1 + exposure) / (1 + _TERM_LIFT * exposure))
        toxic_llr = clean_llr + math.log(_TERM_LIFT)
        prior = math.log(_TERM_PRIOR / (1 - _TERM_PRIOR))
        log_odds = (
            prior + toxic_llr * F.col("n_toxic") + clean_llr * F.col("n_clean")
        ).alias("log_odds")
        candidates = (
            _count_docs_per_phrase(sample, words)
            .filter("n_toxic > 0")
            .select("phrase", log_odds)
        )
        ranked = candidates.filter(F.col("log_odds") > math.log(_MIN_WEIGHT)).orderBy(
            F.desc("log_odds"), "phrase"
        )
        logits = dict(ranked.take(max_terms))

        def get_weights(shift: float = 0.0) -> dict[str, float]:
            shifted = {
                term: 1 / (1 + math.exp(shift - logit))
                for term, logit in logits.items()
            }
            return {
                term: weight
                for term, weight in shifted.items()
                if weight >= _MIN_WEIGHT
            }

        exceptions = _learn_exceptions(
            sample,
            words,
            [term for term, logit in logits.items() if logit > 0],
            max_terms,
        )
        # Exclude each document's own contribution to the weights, or the calibration would be overconfident.
        leave_one_out = [
            _match(
                select_texts(sample.filter(F.col("toxic") == toxic)),
                Lexicon(get_weights(doc_llr), exceptions),
            ).select(
                F.round(_log_density(), 2).alias("log_density"),
                F.lit(toxic).alias("toxic"),
            )
            for toxic, doc_llr in ((True, toxic_llr), (False, clean_llr))
        ]
        histogram = (
            leave_one_out[0]
            .union(leave_one_out[1])
            .groupBy("log_density", "toxic")
            .count()
        )
        return Lexicon(
            get_weights(),
            exceptions,
            *_fit_platt_scaling(np.array(sorted(histogram.collect()), float)),
        )


def _log_density() -> Column:
    return F.log(F.col("density") + _DENSITY_FLOOR)


def _count_docs_per_phrase(sample: DataFrame, phrases: Column) -> DataFrame:
    """Return the document frequency of each phrase by class, as ``phrase, n_toxic, n_clean``."""
    grouped = sample.select(
        "toxic", F.explode(F.array_distinct(phrases)).alias("phrase")
    ).groupBy("phrase")
    return grouped.agg(
        F.count_if("toxic").alias("n_toxic"),
        F.count_if(~F.col("toxic")).alias("n_clean"),
    )


def _learn_exceptions(
    sample: DataFrame, words: Column, terms: Sequence[str], limit: int
) -> list[str]:
    word_pairs = F.arrays_zip(
        words.alias("first"), F.slice(words, 2, F.size(words)).alias("second")
    )
    term_pairs = F.filter(
        word_pairs, lambda pair: pair["first"].isin(terms) | pair["second"].isin(terms)
    )
    bigrams = F.array_compact(
        F.transform(
            term_pairs, lambda pair: F.concat(pair["first"], F.lit(" "), pair["second"])
        )
    )
    exceptions = _count_docs_per_phrase(sample, bigrams).filter(
        f"n_toxic = 0 AND n_clean >= {_MIN_EXCEPTION_DOCUMENTS}"
    )
    return [
        row.phrase
        for row in exceptions.orderBy(F.desc("n_clean"), "phrase").take(limit)
    ]


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Grid-search the midpoint and steepness on (log density, label, count) rows, using Platt's smoothed targets."""
    x, toxic, counts = histogram.T
    n_toxic = counts @ toxic
    n_clean = counts @ (1 - toxic)
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    midpoints = np.geomspace(_DENSITY_FLOOR / 4, 1, 200)

    def fit_midpoint(steepness: float) -> tuple[float, float, float]:
        log_odds = steepness * (x - np.log(midpoints + _DENSITY_FLOOR)[:, None])
        losses = (np.logaddexp(0, log_odds) - targets * log_odds) @ counts
        return losses.min(), float(midpoints[losses.argmin()]), steepness

    return min(map(fit_midpoint, np.geomspace(0.5, 16, 31).tolist()))[1:]


def _fold_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
    texts = [fold(text.decode(errors="replace")) for text in chunk["text"].to_pylist()]
    yield {"doc_id": chunk["doc_id"], "text": texts, "toxic": chunk["toxic"]}


def _match(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    # Pad patterns with spaces so that they match whole words only. Exceptions have a weight of None.
    entries = {fold(term): float(weight) for term, weight in lexicon.terms.items()}
    entries |= dict.fromkeys(map(fold, lexicon.exceptions))
    patterns = {f" {phrase} ": weight for phrase, weight in entries.items() if phrase}
    match = partial(
        _match_partition, patterns=texts.sparkSession.sparkContext.broadcast(patterns)
    )
    return map_partitions(
        texts, "doc_id long, n_words long, terms array<string>, density double", match
    )


def _match_partition(
    batches: Iterator[pa.RecordBatch], patterns: Broadcast
) -> Iterator[Columns]:
    automaton = ahocorasick.Automaton()
    for pattern, weight in patterns.value.items():
        automaton.add_word(pattern, (pattern, weight))
    automaton.make_automaton()

    def match_text(text: bytes) -> tuple[int, list[str], float]:
        folded = folded_variants(text.decode(errors="replace"))
        n_words = folded[0].count(" ") + bool(folded[0])
        matches = (
            {match for variant in folded for match in automaton.iter(f" {variant} ")}
            if len(automaton)
            else set()
        )
        hits = _drop_excepted_matches(matches)
        density = math.fsum(weight for _, weight in hits) / (n_words + _PADDING_WORDS)
        return n_words, sorted({pattern.strip() for pattern, _ in hits}), density

    for chunk in iter_chunks(batches):
        columns = zip(*map(match_text, chunk["text"].to_pylist()))
        yield {
            "doc_id": chunk["doc_id"],
            **dict(zip(("n_words", "terms", "density"), columns)),
        }


def _drop_excepted_matches(
    matches: set[tuple[int, tuple[str, float | None]]],
) -> list[tuple[str, float]]:
    """Return the term matches that are not contained in a matched exception phrase."""
    hits, min_exception_start = [], math.inf
    for end, (pattern, weight) in sorted(
        matches, key=lambda match: (-match[0], -len(match[1][0]))
    ):
        start = end - len(pattern)
        if weight is None:
            min_exception_start = min(min_exception_start, start)
        elif start < min_exception_start:
            hits.append((pattern, weight))
    return hits
