"""Tests that each corpus pipeline stage removes only the data it targets."""

import pytest

import corpus_pipeline
from cupel.runtime import materialize
from tests.llm import brute_force
from tests.llm.corpora import COLLIDING_COLUMNS, DOCUMENTS_DDL, EDGE_CASE_TEXTS
from tests.support import rows


@pytest.fixture
def corpus_dir(frame, tmp_path):
    frame("item_id long, text string", [(1, EDGE_CASE_TEXTS[20][:150])]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    frame(DOCUMENTS_DDL, []).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_stages_on_edge_case_documents(spark, odd_docs, corpus_dir):
    docs, texts_by_stage = odd_docs, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.columns == odd_docs.columns
        texts_by_stage[name] = dict(rows(docs.select("doc_id", "text")))
    identified, deduplicated, stripped, decontaminated, mixed = texts_by_stage.values()

    assert (
        EDGE_CASE_TEXTS.keys() - identified.keys() == {-1, 0, 1, 5, 14}
        and identified.items() <= EDGE_CASE_TEXTS.items()
    )
    assert identified.keys() - deduplicated.keys() == {3, 10, 11, 2**63 - 1}
    expected = brute_force.remove_repeated_spans(
        deduplicated, corpus_pipeline.MIN_REPEAT_BYTES
    )
    assert stripped == {
        doc_id: retained.decode() for doc_id, _, _, retained in expected
    }
    assert {
        doc_id for doc_id in stripped if stripped[doc_id] != deduplicated[doc_id]
    } == {7, 8, 9, 12}
    assert stripped.keys() - decontaminated.keys() == {20}
    assert (
        mixed.items() <= decontaminated.items() and docs.filter("copy > 1").count() > 0
    )
    for row in docs.collect():
        assert row.n_chars == len(row.text) and all(
            row[name] == name for name in COLLIDING_COLUMNS if name != "copy"
        )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_contaminated]
)
def test_downstream_stages_handle_null_texts_and_duplicate_rows(
    spark, odd_docs, corpus_dir, stage
):
    actual = sorted(
        rows(
            stage(spark, odd_docs, corpus_dir)
            .filter("doc_id < 5")
            .select("doc_id", "text")
        )
    )
    assert actual == [
        (doc_id, text) for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id < 5
    ]


def test_language_filter_keeps_all_rows_of_unlabelled_corpus(spark, frame, corpus_dir):
    docs = frame(
        DOCUMENTS_DDL, [(1, "words", None, None, 5), (2, None, None, None, None)]
    )
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs, corpus_dir).count() == 2
    )


def test_empty_corpus_produces_empty_output(spark, corpus_dir):
    mixed = corpus_pipeline.run(spark, corpus_dir)
    assert mixed.isEmpty() and mixed.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy",
    ]
