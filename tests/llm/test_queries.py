"""Tests for the queries on a sample corpus (against brute force or held-out labels) and on empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import pyarrow.parquet as pq
import pytest

from cupel.llm import queries
from tests.llm import brute_force
from tests.llm.test_mixing import assert_plan_meets_targets
from tests.support import QueryResult, assert_same_rows, read_extract_rows

QUERIES = [
    queries.document_code_lengths,
    queries.document_rule_verdicts,
    queries.document_perplexities,
    queries.repeated_passage_removal,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.near_duplicate_components,
    queries.document_languages,
    queries.document_toxicity,
]


@pytest.fixture(scope="module")
def ask(spark, extracts, tmp_path_factory):
    """Yield a function that returns a query's result on the sample or empty corpus.

    Queries run concurrently because small jobs spend most of their time waiting.
    """
    corpus_dirs = {
        "sample": extracts["medium"],
        "empty": tmp_path_factory.mktemp("empty-corpus"),
    }
    for file in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus_dirs['sample']}/{file}").empty_table(),
            corpus_dirs["empty"] / file,
        )

    def run_query(query, corpus: str) -> QueryResult:
        return QueryResult.of(query(spark.newSession(), str(corpus_dirs[corpus])))

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (query, corpus): pool.submit(run_query, query, corpus)
            for corpus in corpus_dirs
            for query in QUERIES
        }
        yield lambda query, corpus="sample": futures[query, corpus].result()


@pytest.fixture(scope="module")
def texts(extracts):
    return dict(read_extract_rows(extracts["medium"], "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def quality(extracts):
    return dict(read_extract_rows(extracts["medium"], "labels", "doc_id", "quality"))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def roc_auc(positive_scores: list[float], negative_scores: list[float]) -> float:
    """Return the area under the ROC curve."""
    return mean(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )


def test_code_lengths(ask, texts):
    result = ask(queries.document_code_lengths)
    expected = brute_force.unigram_scores(
        texts, lambda doc_id: assign_fold(doc_id, 7) != 2
    )
    assert_same_rows(
        [row[:6] for row in result.rows],
        [(doc_id, assign_fold(doc_id, 7) == 2, *rest) for doc_id, *rest in expected],
    )
    train_bpb, held_out_bpb = (
        mean(row.bits_per_byte for row in result if row.held_out == held_out)
        for held_out in (False, True)
    )
    assert train_bpb < held_out_bpb < 2.5 and all(row.score < 0 for row in result)


def test_rule_verdicts(ask, texts, quality):
    result = ask(queries.document_rule_verdicts)
    expected = [
        (doc_id, *brute_force.rule_measurements(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in result.rows], expected)
    for row in result:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        mean(row.kept == quality[row.doc_id] for row in result if row.doc_id in quality)
        > 0.95
    )


def test_perplexities(ask, quality):
    result = ask(queries.document_perplexities)
    low_quality, high_quality = (
        [row for row in result if quality.get(row.doc_id) == label] for label in (0, 1)
    )
    unlabelled_scores = [
        row.perplexity / row.threshold for row in result if row.doc_id not in quality
    ]
    assert (
        roc_auc(
            [row.perplexity / row.threshold for row in low_quality], unlabelled_scores
        )
        > 0.75
    )
    assert all(row.kept for row in high_quality) and mean(
        row.kept for row in result
    ) == pytest.approx(0.9, abs=0.01)


def test_repeated_passages(ask, texts):
    reference = brute_force.remove_repeated_spans(texts, 400)
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in reference
    ]
    assert_same_rows(ask(queries.repeated_passage_removal).rows, expected)


def test_contamination(ask, texts, extracts):
    reference = brute_force.contamination(
        texts, read_extract_rows(extracts["medium"], "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()),
            contaminated,
        )
        for doc_id, n_words, n_matched, item_ids, contaminated in reference
    ]
    assert_same_rows(ask(queries.benchmark_contamination).rows, expected)


def test_source_mix(ask, extracts):
    documents = read_extract_rows(extracts["medium"], "documents", "source", "text")
    sizes = [(source, len(brute_force.words(text))) for source, text in documents]
    assert_plan_meets_targets(ask(queries.source_mix), brute_force.mix_targets(sizes))


def test_near_duplicates(ask, texts):
    assert_same_rows(
        ask(queries.near_duplicate_components).rows,
        brute_force.near_duplicate_groups(texts),
    )


def test_languages(ask, extracts):
    languages = dict(
        read_extract_rows(extracts["medium"], "documents", "doc_id", "lang")
    )
    result = ask(queries.document_languages)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in result
    )
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in result if row.held_out)
        > 0.99
    )


def test_toxicity(ask, extracts):
    labels = dict(read_extract_rows(extracts["medium"], "labels", "doc_id", "toxic"))
    result = ask(queries.document_toxicity)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 3) == 1)
        and row.predicted == (row.score >= 0.7)
        for row in result
    )
    clean, toxic = (
        [row.score for row in result if row.held_out and labels.get(row.doc_id) == n]
        for n in (0, 1)
    )
    assert roc_auc(toxic, clean) > 0.9
    assert (
        mean(score >= 0.7 for score in toxic) > 0.7
        and mean(score >= 0.7 for score in clean) < 0.02
    )


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_document_and_no_rows_for_empty_corpus(ask, texts, query):
    assert sorted(row.doc_id for row in ask(query)) == sorted(texts)
    assert ask(query, "empty") == QueryResult(ask(query).types, [])
