"""Tests for shared operator utilities: deduplication, sampling, chunking, tokenization and temporary storage."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cupel.llm.arrays import iter_chunks
from cupel.llm.corpus import bounded_sample, corpus_workspace, deduplicate_by_doc_id
from cupel.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from cupel.sources.storage import StoragePath
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_final_plan, rows

TEXTS = st.lists(
    st.text(" \t\n\x0b\x1c\u00a0aB-_9é😀", max_size=12), min_size=1, max_size=6
)


def test_deduplication_keeps_one_row_per_non_null_id(odd_docs):
    documents = deduplicate_by_doc_id(odd_docs)
    assert documents.columns == odd_docs.columns
    assert_same_rows(documents.select("doc_id", "text"), EDGE_CASE_TEXTS.items())


def test_deduplication_does_not_shuffle_texts_with_unique_ids(spark):
    documents = deduplicate_by_doc_id(
        spark.range(1001).selectExpr(
            "id % 1000 AS doc_id", "string(id) AS text", "1 AS word"
        )
    )
    above_exchange, _, below_exchange = get_final_plan(documents).partition(
        "Exchange hashpartitioning(doc_id"
    )
    assert "LeftAnti" in above_exchange and "LeftSemi" in below_exchange
    assert_same_rows(documents, [(doc_id, str(doc_id), 1) for doc_id in range(1000)])


def test_sample_respects_per_label_budget_regardless_of_partitioning(spark):
    population = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 3, 'rare', 'common') AS kind"
    )
    first, second = (
        sorted(
            rows(
                bounded_sample(
                    population.repartition(n), F.col("kind"), F.lit(10), 1000
                )
            )
        )
        for n in (1, 5)
    )
    assert first == second and len(first) == 3 + 100 and first[:3] == [(0,), (1,), (2,)]


def test_workspace_deletes_unretained_tables_on_exit(spark):
    session = spark.newSession()
    with corpus_workspace(session) as workspace:
        temporary = workspace.store(session.range(1))
        retained = workspace.keep(workspace.store(session.range(2)))
    assert (
        not StoragePath(session, temporary.inputFiles()[0]).exists()
        and retained.count() == 2
    )
    assert session.conf.get("spark.sql.parquet.compression.codec") == "snappy"


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_regex_tokenization(texts):
    array = pa.array([b"sliced away", *(text.encode() for text in texts)]).slice(1)
    for separators, tokenize in (
        (WHITE_SPACE, brute_force.words),
        (NOT_ALPHANUMERIC, brute_force.terms),
    ):
        words = split_words(array, separators)
        actual = [
            word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
        ]
        expected = [tokenize(brute_force.lowercase_ascii(text)) for text in texts]
        assert [
            actual[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ] == expected


@given(TEXTS, st.integers(1, 6))
@settings(deadline=None)
def test_chunks_are_independent_of_input_batch_size(texts, batch_rows):
    table = pa.table({"text": [text.encode() for text in texts]})
    unbatched, batched = (
        list(iter_chunks(table.to_batches(size), 70)) for size in (None, batch_rows)
    )
    assert unbatched == batched and pa.Table.from_batches(unbatched) == table
