"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

A word's features are its prefixes, suffixes and character n-grams, the word itself, and its language in a lexicon of
frequent words. Learned transition weights resolve ambiguous words from their neighbours. Forward-backward gives
every word a probability for each language, so code-switched text is segmented into spans, and each document is
assigned the language of most of its words.

Training needs only document-level labels. Segments of differently labelled documents are concatenated into
code-switched sequences. Shards are fitted in parallel and their weights averaged after each pass (McDonald et al.,
2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    CHUNK_BYTES,
    Columns,
    lengths_to_offsets,
    list_array,
    map_chunks,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    window_hashes,
)
from cupel.llm.corpus import (
    bounded_sample,
    corpus_workspace,
    deduplicate_by_doc_id,
    select_texts,
)
from cupel.llm.words import NOT_ALPHABETIC, TokenizedTexts, split_words, hash_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Texts are labelled in independent sequences of this many words, in place of sentence splitting.
CHAIN_WORDS = 256

_SPAN_TYPE = "struct<language: string, start: long, end: long>"
_N_FEATURES = 1 << 16
# A word enters a language's lexicon at a relative frequency of 1 in this many, which also caps the lexicon size.
_LEXICON_WORDS = 5000
# Per-document overhead added to the text size when sampling, which bounds the number of ids to broadcast.
_DOCUMENT_BYTES = 64
_SHARD_BYTES = 1 << 20
_TRAINING_CHAIN_WORDS = 32
_MEAN_SPLICE_WORDS = 16
_WORDS_PER_STEP = 2048
_MIN_STEPS_PER_PASS = 10
_LEARNING_RATE = 0.1


class LanguageModel(NamedTuple):
    """CRF parameters. ``weights`` has one row per language: feature weights followed by outgoing transition weights.

    ``lexicon`` maps each frequent word to the index of the language in which it is most frequent.
    """

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, max_bytes_per_language: int = 1 << 20, n_passes: int = 2
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a random sample of at most ``max_bytes_per_language`` per language.

    Documents with no language or no letters are ignored. If none remain, the model has no languages.
    """
    with corpus_workspace(docs.sparkSession) as workspace:
        labelled = deduplicate_by_doc_id(docs).filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        sizes = workspace.store(
            labelled.select("doc_id", "lang", F.octet_length("text").alias("n_bytes"))
        )
        cost = F.col("n_bytes") + _DOCUMENT_BYTES
        language_rows = (
            sizes.filter(cost <= max_bytes_per_language)
            .select("lang")
            .distinct()
            .take(MAX_LANGUAGES + 1)
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = sorted(row.lang for row in language_rows)
        model = LanguageModel(
            languages,
            {},
            np.zeros((len(languages), _N_FEATURES + len(languages)), np.float32),
        )
        if not languages:
            return model

        sample_ids = bounded_sample(
            sizes, F.col("lang"), cost, max_bytes_per_language, within=workspace
        )
        label = (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("label")
        sample, metrics = workspace.store_measured(
            _select_valid_texts(
                labelled.join(F.broadcast(sample_ids), "doc_id", "left_semi"), label
            ),
            F.sum(F.length("text")).alias("n_bytes"),
        )
        model = model._replace(lexicon=_build_lexicon(sample))
        n_shards = math.ceil((metrics["n_bytes"] or 1) / _SHARD_BYTES)
        shards = sample.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
        )
        for pass_index in range(n_passes):
            model = model._replace(
                weights=_run_averaged_pass(shards, model, seed=pass_index)
            )
        return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, language, confidence, spans`` for every row, in a single scan with no shuffle.

    Words are runs of ASCII letters and non-ASCII characters containing at least one letter. ``confidence`` is the
    expected fraction of words in ``language``; ties go to the first language in code point order. ``spans`` lists
    the runs of words with the same most likely language, from word index ``start`` to ``end`` (exclusive). Null texts
    and texts with no letters get ``und``, confidence 0 and no spans, as do all texts if the model has no languages.
    """
    ddl = f"doc_id long, language string, confidence double, spans array<{_SPAN_TYPE}>"
    label_chunk = partial(
        _label_chunk, shipped=docs.sparkSession.sparkContext.broadcast(tuple(model))
    )
    return map_chunks(
        _select_valid_texts(docs),
        ddl,
        label_chunk,
        2 * CHUNK_BYTES // max(4, len(model.languages)),
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each label (row) for each word (column), and the expected transition counts.

    ``starts`` holds the offset of each sequence. Sequences are packed longest first and processed together, so the
    words at step ``t`` form a contiguous block, and the sequences still active are a prefix of the previous block.
    """
    lengths = np.diff(starts, append=scores.shape[1])
    sorted_starts = starts[np.argsort(-lengths, kind="stable")]
    n_active = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
    positions = np.concatenate(
        [sorted_starts[:n] + step for step, n in enumerate(n_active)]
    )
    block_offsets = lengths_to_offsets(n_active)
    steps = [
        (slice(a, a + n), slice(b, b + n))
        for a, b, n in zip(block_offsets, block_offsets[1:], n_active[1:])
    ]

    exp_transitions = np.exp(transitions - transitions.max(), dtype=np.float64)
    emissions = np.exp(scores - scores.max(axis=0)).take(positions, axis=1)
    marginals = emissions / emissions.sum(axis=0)
    for previous, current in steps:
        alpha = (exp_transitions.T @ marginals[:, previous]) * emissions[:, current]
        marginals[:, current] = alpha / alpha.sum(axis=0)
    transition_sums = np.zeros_like(exp_transitions)
    for previous, current in reversed(steps):
        smoothing_ratio = marginals[:, current] / (
            exp_transitions.T @ marginals[:, previous]
        )
        transition_sums += marginals[:, previous] @ smoothing_ratio.T
        marginals[:, previous] *= exp_transitions @ smoothing_ratio
    original_order = np.empty_like(positions)
    original_order[positions] = np.arange(len(positions))
    return marginals.take(original_order, axis=1), transition_sums * exp_transitions


def _select_valid_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return select_texts(docs.withColumn("text", F.make_valid_utf8("text")), *extra_cols)


def _split_letter_words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, NOT_ALPHABETIC)
    vocabulary = pc.utf8_lower(words.vocabulary.cast(pa.large_string()))
    return words._replace(vocabulary=vocabulary).only(
        pc.match_substring_regex(vocabulary, r"\pL")
    )


def _build_lexicon(sample: DataFrame) -> dict[str, int]:
    def explode_words(chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = _split_letter_words(chunk["text"])
        yield {
            "word": words.vocabulary.take(words.codes),
            "label": chunk["label"].take(words.owners()),
        }

    counts = (
        map_chunks(sample, "word string, label int", explode_words)
        .groupBy("label", "word")
        .count()
    )
    language_totals = F.broadcast(
        counts.groupBy("label").agg(F.sum("count").alias("total"))
    )
    frequent = counts.join(language_totals, "label").filter(
        f"count * {_LEXICON_WORDS} >= total"
    )
    return {
        word: label
        for _, word, label in sorted(
            frequent.selectExpr("count / total", "word", "label").collect()
        )
    }


def _extract_features(
    vocabulary: pa.Array, lexicon: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of all words, and the vocabulary index of each feature's word."""
    words = vocabulary.to_pylist()
    word_indices = np.arange(len(vocabulary))
    lengths = pc.utf8_length(vocabulary).to_numpy()
    code_points = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), np.uint32)
    starts = lengths_to_offsets(lengths + 2)[:-1] + 1
    groups = [
        (hash_words(words), word_indices),
        (np.array([lexicon.get(word, -1) for word in words]), word_indices),
    ]
    grams = [window_hashes(code_points, n) for n in (1, 2, 3, 4)]
    for n in (1, 2, 3):
        n_grams = np.maximum(lengths - n + 1, 0)
        eligible = word_indices[lengths >= n]
        groups.append(
            (
                grams[n - 1][concat_ranges(starts, n_grams)],
                lengths_to_parent_indices(n_grams),
            )
        )
        groups.append((grams[n][starts[eligible] - 1], eligible))
        groups.append((grams[n][starts[eligible] + lengths[eligible] - n], eligible))
    salts = splitmix64(np.arange(len(groups)))
    hashes = splitmix64(
        np.concatenate(
            [
                values.astype(np.uint64) + salt
                for (values, _), salt in zip(groups, salts)
            ]
        )
    )
    return (hashes & _N_FEATURES - 1).view(np.int64), np.concatenate(
        [indices for _, indices in groups]
    )


def _word_scores(
    weights: np.ndarray, features: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(word_indices, language_weights[features])
            for language_weights in weights
        ]
    )


def _run_averaged_pass(
    shards: DataFrame, model: LanguageModel, seed: int
) -> np.ndarray:
    model_bc = shards.sparkSession.sparkContext.broadcast(tuple(model))

    def fit(shard: pa.Table) -> pa.Table:
        weights = _fit_shard(
            shard.sort_by("doc_id"),
            LanguageModel(*model_bc.value),
            np.random.default_rng(seed),
        )
        return pa.table({"label": np.arange(len(weights)), "weights": list(weights)})

    shard_weights = shards.groupBy("shard").applyInArrow(
        fit, "label long, weights array<float>"
    )
    by_label = shard_weights.groupBy("label").agg(
        F.sort_array(F.collect_list("weights")).alias("fits")
    )
    sum_expr = "aggregate(slice(fits, 2, size(fits)), fits[0], (sum, fit) -> zip_with(sum, fit, (x, y) -> x + y))"
    sums = (
        by_label.selectExpr("label", "size(fits) AS n", f"{sum_expr} AS weights")
        .toArrow()
        .sort_by("label")
    )
    weights = (
        pc.list_flatten(sums["weights"]).to_numpy().reshape(-1, model.weights.shape[1])
    )
    return (
        weights / np.float32(sums["n"][0].as_py()) if sums.num_rows else model.weights
    )


def _fit_shard(
    shard: pa.Table, model: LanguageModel, rng: np.random.Generator
) -> np.ndarray:
    """Run one pass of AdaGrad on the conditional log-likelihood of synthetic code-switched sequences."""
    words = _split_letter_words(shard["text"].combine_chunks())
    labels = shard["label"].to_numpy()[words.owners()]
    weights = model.weights.copy()
    squared_grad_sums = np.ones_like(model.weights)
    n_segments = _WORDS_PER_STEP // _MEAN_SPLICE_WORDS
    for _ in range(
        max(_MIN_STEPS_PER_PASS, len(labels) // _WORDS_PER_STEP) if len(labels) else 0
    ):
        segments = rng.integers(len(labels), size=n_segments), rng.geometric(
            1 / _MEAN_SPLICE_WORDS, n_segments
        )
        positions = concat_ranges(*segments) % len(labels)
        unique_codes, codes = np.unique(words.codes[positions], return_inverse=True)
        word_features = _extract_features(
            words.vocabulary.take(unique_codes), model.lexicon
        )
        columns, gradient = _gradient(weights, word_features, codes, labels[positions])
        squared_grad_sums[:, columns] += gradient**2
        weights[:, columns] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[:, columns])
        )
    return weights


def _gradient(
    weights: np.ndarray,
    word_features: tuple[np.ndarray, np.ndarray],
    codes: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns of ``weights`` that a sequence uses, and their gradient (observed minus expected counts)."""
    features, word_indices = word_features
    starts = np.arange(0, len(codes), _TRAINING_CHAIN_WORDS)
    scores = _word_scores(weights, features, word_indices)[:, codes]
    marginals, expected_transitions = forward_backward(
        scores, weights[:, _N_FEATURES:], starts
    )
    observed = (labels == np.arange(len(weights))[:, None]).astype(float)
    non_starts = np.setdiff1d(np.arange(len(codes)), starts)
    transition_grad = (
        observed[:, non_starts - 1] @ observed[:, non_starts].T - expected_transitions
    )
    active_features, inverse = np.unique(features, return_inverse=True)
    feature_grad = [
        np.bincount(inverse, np.bincount(codes, error)[word_indices])
        for error in observed - marginals
    ]
    return np.append(active_features, _N_FEATURES + np.arange(len(weights))), np.hstack(
        [feature_grad, transition_grad]
    )


def _label_chunk(chunk: pa.RecordBatch, shipped: Broadcast) -> Iterator[Columns]:
    model = LanguageModel(*shipped.value)
    words = _split_letter_words(chunk["text"])
    if not (model.languages and len(words.codes)):
        defaults = {"language": UNDETERMINED, "confidence": 0.0, "spans": []}
        yield {
            "doc_id": chunk["doc_id"],
            **{name: [value] * len(chunk) for name, value in defaults.items()},
        }
        return

    text_indices = words.owners()
    n_words = words.counts()
    offsets = np.arange(len(text_indices)) - words.bounds[text_indices]
    scores = _word_scores(
        model.weights, *_extract_features(words.vocabulary, model.lexicon)
    ).take(words.codes, axis=1)
    marginals, _ = forward_backward(
        scores,
        model.weights[:, _N_FEATURES:],
        np.flatnonzero(offsets % CHAIN_WORDS == 0),
    )
    fractions = np.stack(
        [np.bincount(text_indices, probs, len(chunk)) for probs in marginals]
    ) / np.maximum(n_words, 1)

    names = pa.array([*model.languages, UNDETERMINED])
    labels = marginals.argmax(axis=0)
    span_bounds = run_offsets(text_indices * len(names) + labels)
    spans = [
        names.take(labels[span_bounds[:-1]]),
        offsets[span_bounds[:-1]],
        offsets[span_bounds[1:] - 1] + 1,
    ]
    yield {
        "doc_id": chunk["doc_id"],
        "language": names.take(
            np.where(n_words > 0, fractions.argmax(axis=0), len(model.languages))
        ),
        "confidence": fractions.max(axis=0).clip(0, 1),
        "spans": list_array(
            pa.StructArray.from_arrays(spans, ["language", "start", "end"]),
            np.searchsorted(span_bounds, words.bounds),
        ),
    }
