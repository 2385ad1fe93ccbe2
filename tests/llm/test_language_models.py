"""Tests for the unigram, context-tree and Kneser-Ney models against textbook reference implementations."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cupel import runtime
from cupel.llm.arrays import map_shards
from cupel.llm.context_tree import context_tree_scores
from cupel.llm.kneser_ney import (
    classify_quality,
    score_perplexity,
    train_kneser_ney,
    with_language_thresholds,
)
from cupel.llm.ngram_counts import count_ngrams
from cupel.llm.queries import document_code_lengths
from cupel.llm.unigram import unigram_scores
from cupel.llm.words import split_and_hash_words
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, get_final_plan, rows


@pytest.mark.parametrize("max_broadcast_keys", [0, 50])
def test_unigram_scores(odd_docs, max_broadcast_keys):
    scores = unigram_scores(
        odd_docs, F.expr("nullif(doc_id, 3) % 3 != 0"), max_broadcast_keys
    )
    assert_same_rows(
        scores, brute_force.unigram_scores(EDGE_CASE_TEXTS, lambda doc_id: doc_id % 3)
    )


@pytest.mark.parametrize("n_shards", [2, 10])
def test_lookup_row_count_does_not_exceed_document_count(spark, monkeypatch, n_shards):
    session, row_counts = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", n_shards)

    def map_shards_and_count(*args, **kwargs):
        df = map_shards(*args, **kwargs)
        # Ignore weight lookups from other tests' queries, which run concurrently.
        if df.sparkSession is session:
            row_counts.append(df.count())
        return df

    monkeypatch.setattr("cupel.llm.key_weights.map_shards", map_shards_and_count)
    texts = {doc_id: generate_text(doc_id, 50) for doc_id in range(300)}
    docs = runtime.create_literal_df(session, texts.items(), "doc_id long, text string")
    scores = unigram_scores(docs, F.lit(True), max_broadcast_keys=0)
    assert_same_rows(scores, brute_force.unigram_scores(texts, lambda doc_id: True))
    assert max(row_counts) <= len(texts)


def test_oversized_shard_is_aggregated_with_partial_sums(spark, monkeypatch):
    monkeypatch.setattr("cupel.llm.key_weights._MAX_SUMMED_TEXTS", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    docs = runtime.create_literal_df(
        session, EDGE_CASE_TEXTS.items(), "doc_id long, text string"
    )
    scores = unigram_scores(docs, F.expr("doc_id % 3 != 0"), max_broadcast_keys=0)
    assert_same_rows(
        scores, brute_force.unigram_scores(EDGE_CASE_TEXTS, lambda doc_id: doc_id % 3)
    )


def test_word_hashes_do_not_collide_at_any_length():
    # Synthetic cases: words that differ only in one byte or in length, and every byte value between two letters.
    variants = [
        bytes(n) + letter + bytes(m)
        for n in range(42)
        for m in range(42)
        for letter in (b"\0", b"a", b"A")
    ]
    texts = [
        b" ".join(variants),
        *(b"x%cy" % code for code in range(256)),
        *reversed(variants),
    ]
    texts += [(text or "").encode() for text in EDGE_CASE_TEXTS.values()]
    words = [word for text in texts for word in text.lower().split()]
    hashes, n_words = split_and_hash_words(pa.array(texts))
    assert n_words.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
    assert [part.tolist() for part in split_and_hash_words(pa.array([b"", b" "]))] == [
        [],
        [0, 0],
    ]


def test_count_based_context_tree_matches_sequential_reference(odd_docs):
    texts = {doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id != 13}
    tree = brute_force.SequentialContextTree(depth=3)
    for doc_id in (doc_id for doc_id in texts if doc_id % 3):
        tree.code(texts[doc_id], learn=True)
    scores = context_tree_scores(
        odd_docs.filter("doc_id != 13"),
        F.expr("doc_id % 3 != 0"),
        3,
        max_broadcast_keys=200,
    )
    expected = [
        (doc_id, bits := tree.code(text, learn=False), -bits * math.log10(2))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        scores.select("doc_id", "code_bits", "log10_probability"), expected
    )


def test_untrained_context_tree_scores_eight_bits_per_byte(docs_of):
    scores = context_tree_scores(
        docs_of({1: None, 2: "  Two\twords ", 3: "long " * 10**6}),
        F.lit(False),
        depth=0,
    )
    expected = [(1, 1, 8.0), (2, 10, 8.0), (3, 5 * 10**6, 8.0)]
    assert_same_rows(scores.select("doc_id", "n_bytes", "bits_per_byte"), expected)


def test_code_lengths_do_not_broadcast_corpus_sized_tables(
    spark, docs_of, tmp_path, monkeypatch
):
    docs_of({doc_id: generate_text(doc_id, 30) for doc_id in range(10)}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    session = spark.newSession()
    plans = []
    original_through_parquet = runtime._through_parquet

    def capture_plan(df, path):
        # Ignore tables materialized by other tests' queries, which run concurrently.
        if df.sparkSession is session:
            plans.append(get_final_plan(df))
        return original_through_parquet(df, path)

    monkeypatch.setattr(runtime, "_through_parquet", capture_plan)
    assert (
        runtime.materialize(document_code_lengths(session, str(tmp_path))).count() == 10
    )
    join_plans = [plan for plan in plans if "Join" in plan]
    assert (
        join_plans and sum(plan.count("BroadcastExchange") for plan in join_plans) == 0
    )


@pytest.mark.parametrize(("order", "max_broadcast_keys"), [(1, 0), (3, 300)])
def test_summed_ngram_weights_equal_recursive_kneser_ney(
    docs_of, odd_docs, order, max_broadcast_keys
):
    trusted = {doc_id: EDGE_CASE_TEXTS[doc_id] for doc_id in (-1, 2, 7, 9, 10, 13, 16)}
    reference = brute_force.KneserNey(trusted.values(), order)
    vocabulary = [word for (word,) in reference.counts[1]] + [" unseen"]
    assert sum(
        reference.probability(("ta", "ki", word)[-order:]) for word in vocabulary
    ) == pytest.approx(1)

    scores = score_perplexity(
        odd_docs, train_kneser_ney(docs_of(trusted), order), max_broadcast_keys
    )
    assert_same_rows(
        scores.drop("perplexity"),
        [
            (doc_id, len(reference.grams(text)), reference.log10_probability(text))
            for doc_id, text in EDGE_CASE_TEXTS.items()
        ],
    )


def test_quantiles_are_per_language_and_treat_ties_equally(frame):
    scored = [
        *(("aa", 10.0**n) for n in range(1, 7)),
        *[("bb", 1000.0)] * 3,
        (None, 1.0),
        (None, 100.0),
    ]
    classified = with_language_thresholds(
        frame("lang string, perplexity double", scored), keep_quantile=0.5
    )
    buckets = ["head", "head", "middle", "middle", "tail", "tail"]
    expected = [
        ("aa", 10.0**n, 1000.0, bucket, n <= 3)
        for n, bucket in enumerate(buckets, start=1)
    ]
    expected += [("bb", 1000.0, 1000.0, "head", True)] * 3
    assert_same_rows(
        classified,
        [
            *expected,
            (None, 1.0, 1.0, "head", True),
            (None, 100.0, 1.0, "middle", False),
        ],
    )


def test_rejects_low_quality_text_with_small_training_sample(frame, odd_docs):
    low_quality = frame(
        "doc_id long, text string, lang string",
        [(99, generate_text(99, 80).replace(" ", "### "), "aa")],
    )
    docs = odd_docs.unionByName(low_quality, allowMissingColumns=True)
    classified = classify_quality(
        docs,
        odd_docs.filter("doc_id > 12"),
        2,
        keep_quantile=0.7,
        max_training_bytes=6000,
    )
    kept_by_id = dict(rows(classified.select("doc_id", "kept")))
    assert (
        set(kept_by_id) == {*EDGE_CASE_TEXTS, 99}
        and kept_by_id[16]
        and not kept_by_id[99]
    )


def test_outlier_fence_rejects_only_outliers(frame):
    inliers = [100.0 + n for n in range(40)]
    scored = [
        *(("clean", value) for value in inliers),
        *(("dirty", value) for value in [*inliers, 900.0, 5000.0]),
    ]
    classified = with_language_thresholds(
        frame("lang string, perplexity double", scored), fence=1.5
    )
    assert_same_rows(
        classified.filter("NOT kept").select("lang", "perplexity"),
        [("dirty", 900.0), ("dirty", 5000.0)],
    )


def test_texts_and_their_duplicates_are_scored_out_of_fold(frame):
    texts = {doc_id: generate_text(doc_id % 20, 60) for doc_id in range(24)}
    docs = frame(
        "doc_id long, text string, lang string",
        [(doc_id, text, "aa") for doc_id, text in texts.items()],
    )
    fold_by_id = dict(rows(docs.selectExpr("doc_id", "xxhash64(text) < 0")))
    models = {
        fold: brute_force.KneserNey(
            [texts[doc_id] for doc_id in range(12) if fold_by_id[doc_id] != fold], 2
        )
        for fold in (False, True)
    }
    classified = classify_quality(docs, docs.filter("doc_id < 12"), order=2)
    expected = [
        (doc_id, models[fold_by_id[doc_id]].log10_probability(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(classified.select("doc_id", "log10_probability"), expected)


def test_quality_model_trains_on_all_trusted_texts_regardless_of_size(frame):
    texts = {
        doc_id: generate_text(doc_id, 40) + " " * (1 << 20) for doc_id in range(12)
    }
    docs = frame(
        "doc_id long, text string, lang string",
        [(doc_id, text, "aa") for doc_id, text in texts.items()],
    )
    docs = runtime.materialize(docs)
    fold_by_id = dict(rows(docs.selectExpr("doc_id", "xxhash64(text) < 0")))
    models = {
        fold: brute_force.KneserNey(
            [texts[doc_id] for doc_id in texts if fold_by_id[doc_id] != fold], 3
        )
        for fold in (False, True)
    }
    expected = [
        (doc_id, models[fold_by_id[doc_id]].log10_probability(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        classify_quality(docs, docs).select("doc_id", "log10_probability"), expected
    )


@pytest.mark.parametrize(("order", "n_passes"), [(1, 1), (2, 1), (3, 2), (4, 3)])
def test_pruning_to_target_texts_shrinks_model_and_preserves_scores(
    docs_of, monkeypatch, order, n_passes
):
    monkeypatch.setattr("cupel.llm.ngram_counts._WINDOWS_PER_SHARD", 5000)
    monkeypatch.setattr("cupel.llm.ngram_counts._CROWDED_FROM", 3)
    trusted = {**EDGE_CASE_TEXTS, 100: "one"}
    texts = {
        **{doc_id: EDGE_CASE_TEXTS[doc_id] for doc_id in range(-1, 13)},
        100: generate_text("new", 2000),
    }
    reference = brute_force.KneserNey(trusted.values(), order)

    model = train_kneser_ney(
        docs_of(trusted).coalesce(2), order, only_for=docs_of(texts), n_passes=n_passes
    )
    scores = score_perplexity(docs_of(texts), model).select(
        "doc_id", "log10_probability"
    )
    assert_same_rows(
        scores,
        [(doc_id, reference.log10_probability(text)) for doc_id, text in texts.items()],
    )
    assert (
        order == 1
        or model.weights.count() < sum(map(len, reference.counts.values())) / 2
    )


def test_ngram_filter_false_positives_do_not_change_scores(docs_of, monkeypatch):
    def count_with_all_trigrams(texts, wanted, *args):
        return [
            *count_ngrams(texts, wanted, *args)[:2],
            count_ngrams(texts, None, *args)[2],
        ]

    monkeypatch.setattr("cupel.llm.kneser_ney.count_ngrams", count_with_all_trigrams)
    trusted = generate_text("trusted", 2000)
    text = generate_text("new", 100)
    model = train_kneser_ney(docs_of({1: trusted}), only_for=docs_of({2: text}))
    scores = score_perplexity(docs_of({2: text}), model).select(
        "doc_id", "log10_probability"
    )
    assert_same_rows(
        scores, [(2, brute_force.KneserNey([trusted], 3).log10_probability(text))]
    )
