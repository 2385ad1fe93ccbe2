"""Tests for repeated passage removal against a brute-force sliding-window count."""

import random

import pytest

from cupel.llm.arrays import MAX_SHARD_TASKS
from cupel.llm.repeats import remove_repeats, repeated_spans, strip_repeats
from cupel.llm.suffix_index import SuffixIndex
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, rows


def collect_as_tuples(df) -> list[tuple]:
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in rows(df)
    ]


def test_remove_repeats_matches_brute_force_on_edge_cases(odd_docs):
    assert_same_rows(
        collect_as_tuples(remove_repeats(odd_docs)),
        brute_force.remove_repeated_spans(EDGE_CASE_TEXTS, 400),
    )


def test_handles_length_boundaries_periodic_text_and_hot_keys(docs_of):
    rng = random.Random(3)
    line = generate_text("line", 20)

    def make_noise(length: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
        return "".join(rng.choices(alphabet, k=length))

    at_min_length = make_noise(40)
    too_short = make_noise(39)
    cross_document = make_noise(60)
    texts = [
        f"<{at_min_length}>",
        f"[{at_min_length}]",
        f"<{too_short}>",
        f"[{too_short}]",
        too_short,
        too_short,
    ]
    texts += [
        make_noise(20) + cross_document[:30],
        cross_document[30:] + make_noise(20),
        cross_document,
    ]
    texts += [
        "x" * 40,
        "y" * 41,
        "z" * 200_000,
        *(make_noise(9) + make_noise(n) * 9 + make_noise(9) for n in range(2, 50)),
    ]
    texts += [make_noise(400, "000000001") for _ in range(20)]
    # Thousands of texts share a line shorter than min_length. Some reach it because their random padding also matches.
    texts += [
        make_noise(8, "abc") + line[:30] + make_noise(8, "abc") for _ in range(2000)
    ] + [line[40:]] * 700
    corpus = dict(enumerate(texts))
    actual = remove_repeats(docs_of(corpus).coalesce(2), min_length=40, n_batches=1)
    assert_same_rows(
        collect_as_tuples(actual), brute_force.remove_repeated_spans(corpus, 40)
    )


@pytest.mark.parametrize("max_tasks", [1, MAX_SHARD_TASKS])
def test_finds_repeats_when_hot_key_is_split_across_tasks(
    spark, monkeypatch, max_tasks
):
    monkeypatch.setattr("cupel.llm.arrays.MAX_SHARD_TASKS", max_tasks)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    line = generate_text("line", 20)[:36]
    corpus = {
        doc_id: f"{rng.getrandbits(16):04x}{line}{rng.getrandbits(16):04x}"
        for doc_id in range(1500)
    }
    docs = session.createDataFrame(corpus.items(), "doc_id long, text string")
    assert_same_rows(
        collect_as_tuples(remove_repeats(docs, 40, n_batches=1)),
        brute_force.remove_repeated_spans(corpus, 40),
    )


def test_index_merges_equal_sized_levels_and_can_be_reopened(spark, docs_of, tmp_path):
    first = generate_text("first", 15)
    second = generate_text("second", 15)
    texts = [
        first,
        f"{generate_text(1, 9)} {second}",
        generate_text(2, 30),
        f"{generate_text(3, 9)} {first}",
        f"{second} {generate_text(4, 9)}",
    ]
    corpus = dict(enumerate(texts))
    index = SuffixIndex(spark, str(tmp_path), min_length=48)
    sizes = []
    for doc_id in range(4):
        index.add(docs_of({doc_id: corpus[doc_id]}))
        sizes.append(index.level_sizes)
    assert sizes == [[1], [2], [2, 1], [4]] and len(list(tmp_path.glob("array-*"))) == 1

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    reopened = SuffixIndex(new_session, str(tmp_path), min_length=48)
    docs = new_session.createDataFrame(corpus.items(), "doc_id long, text string")
    reopened.add(docs.filter("doc_id = 4"))
    actual = {
        doc_id: list(map(tuple, spans))
        for doc_id, spans in rows(repeated_spans(reopened, docs))
    }
    assert actual == {
        doc_id: spans
        for doc_id, _, spans, _ in brute_force.remove_repeated_spans(corpus, 48)
        if spans
    }
    assert set(actual) == {0, 1, 3, 4} and reopened.level_sizes == [4, 1]
    with pytest.raises(ValueError, match="48 bytes"):
        SuffixIndex(spark, str(tmp_path))


def test_strip_repeats_does_not_split_multibyte_characters(docs_of):
    passage = generate_text(0, 12)
    stripped = strip_repeats(
        docs_of({1: f"aé{passage}èb", 2: f"c©{passage}êd", 3: None, 4: ""}),
        32,
        n_batches=1,
    )
    assert_same_rows(stripped, [(1, "ab"), (2, "cd"), (3, None), (4, "")])
