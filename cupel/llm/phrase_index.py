"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. Each *segment* covers a few megabytes of text, numbers its words consecutively
and stores one posting list per term. The segment size bounds the posting list length even for frequent terms, and
building the index needs no shuffle. One extra row per segment, with a null term, stores the document boundaries.

A phrase is only routed to the segments that contain its rarest term. That term's positions, minus its offset in the
phrase, are the candidate starts, which are intersected with the other posting lists in ascending frequency order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    CHUNK_BYTES,
    Columns,
    binary_array,
    lengths_to_offsets,
    map_chunks,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    unpack_column,
)
from cupel.llm.corpus import broadcast_if_small, deduplicate_by_doc_id, select_texts
from cupel.llm.words import NOT_ALPHANUMERIC, split_words
from cupel.operators.joins import skew_safe_join

SEGMENT_BYTES = 2 * CHUNK_BYTES
_CANDIDATES_PER_BATCH = 1 << 19
# Postings are encoded as ``term * _TERM_STRIDE + position``, so a segment's posting lists form one sorted array.
_TERM_STRIDE = 1 << 33


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the index (``segment, term, n, positions, doc_ids, n_words``) of all documents with a non-null ID.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. ``positions`` holds
    ``n`` ascending 32-bit integers. A null or empty text is indexed as a document with no words.
    Materialize the index before searching it.
    """
    ddl = "segment long, term binary, n int, positions binary, doc_ids array<long>, n_words array<long>"
    index = map_chunks(
        select_texts(deduplicate_by_doc_id(docs)), ddl, _build_postings, segment_bytes
    )
    return index.withColumn("term", F.col("term").cast("string"))


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``doc_id, n_words`` for every indexed document."""
    segment_metadata = index.filter("doc_ids IS NOT NULL")
    return segment_metadata.select(F.inline(F.arrays_zip("doc_ids", "n_words"))).toDF(
        "doc_id", "n_words"
    )


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return ``phrase_id, doc_id, start, end`` for every match of each phrase's ``terms``.

    A match has the terms in order within one document, with at most ``slop`` intervening words in total. It covers
    the zero-based word range ``[start, end)``; only the shortest match per start is returned. Each phrase needs a
    unique ``phrase_id`` of type long. A phrase with no terms never matches.
    """
    query_terms = phrases.select(
        "phrase_id", F.posexplode("terms").alias("offset", "term")
    )
    join_key = F.xxhash64("term").alias("key")
    keyed_index = index.filter("term IS NOT NULL").select("*", join_key)
    query_keys = broadcast_if_small(query_terms.select(join_key).distinct())
    postings = skew_safe_join(keyed_index, query_keys, ["key"], "left_semi").drop("key")
    frequencies = postings.groupBy("term").agg(F.sum("n").alias("frequency"))

    by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "offset", "term")))
    plans = (
        skew_safe_join(query_terms, frequencies, ["term"])
        .groupBy("phrase_id")
        .agg(by_frequency.alias("steps"))
    )
    candidate_phrases = plans.filter("steps[0].frequency IS NOT NULL").selectExpr(
        "phrase_id",
        "steps[0].term AS term",
        "steps.term AS terms",
        "steps.offset AS offsets",
    )
    routed_phrases = (
        postings.select(F.col("segment").alias("visited"), "term")
        .join(candidate_phrases, "term")
        .drop("term")
    )

    def search_cogroup(segment: pa.Table, segment_phrases: pa.Table) -> pa.Table:
        return _search_segment(segment, segment_phrases, slop)

    segments = postings.union(index.filter("doc_ids IS NOT NULL")).groupBy("segment")
    return segments.cogroup(routed_phrases.groupBy("visited")).applyInArrow(
        search_cogroup, "phrase_id long, doc_id long, start long, end long"
    )


def _build_postings(chunk: pa.RecordBatch) -> Iterator[Columns]:
    words = split_words(chunk["text"], NOT_ALPHANUMERIC)
    doc_ids = chunk["doc_id"].to_numpy()
    positions = np.sort(
        words.codes.astype(np.int64) * _TERM_STRIDE + np.arange(len(words.codes))
    ).astype("<u4")
    lengths = np.bincount(words.codes)
    yield {
        "segment": np.full(len(lengths), doc_ids[0]),
        "term": words.vocabulary,
        "n": lengths,
        "positions": binary_array(
            positions, lengths_to_offsets(lengths) * positions.itemsize
        ),
    }
    yield {"segment": doc_ids[:1], "doc_ids": [doc_ids], "n_words": [words.counts()]}


def _search_segment(segment: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if phrases.num_rows:
        metadata = segment.filter(pc.field("term").is_null())
        posting_lists = segment.filter(pc.field("term").is_valid())
        doc_ids = metadata["doc_ids"][0].values.to_numpy()
        doc_offsets = lengths_to_offsets(metadata["n_words"][0].values.to_numpy())
        for phrase_indices, starts, ends in _find_occurrences(
            posting_lists, phrases, slop
        ):
            doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
            doc_starts = doc_offsets[doc_indices]
            phrase_ids = phrases["phrase_id"].to_numpy()[phrase_indices]
            matches = np.stack(
                [
                    phrase_ids,
                    doc_ids[doc_indices],
                    starts - doc_starts,
                    ends - doc_starts,
                ]
            )
            results.append(matches[:, ends <= doc_offsets[doc_indices + 1]])
    return pa.table(
        list(np.concatenate(results, axis=1)), ["phrase_id", "doc_id", "start", "end"]
    )


def _find_occurrences(
    posting_lists: pa.Table, phrases: pa.Table, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matches as ``(phrase_indices, starts, ends)``, with word positions relative to the segment."""
    # Terms missing from the segment map to an extra, empty posting list.
    lengths = np.append(posting_lists["n"].to_numpy(), 0)
    positions = unpack_column(
        posting_lists["positions"].combine_chunks(), "<u4"
    ).astype(np.int64)
    postings = np.append(
        lengths_to_parent_indices(lengths) * _TERM_STRIDE + positions,
        (len(lengths) + 1) * _TERM_STRIDE,
    )
    terms = pc.index_in(
        pc.list_flatten(phrases["terms"]), posting_lists["term"].combine_chunks()
    )
    terms = terms.fill_null(posting_lists.num_rows).to_numpy().astype(np.int64)
    offsets = pc.list_flatten(phrases["offsets"]).to_numpy()
    n_terms = pc.list_value_length(phrases["terms"]).to_numpy()
    rarest_indices = lengths_to_offsets(n_terms)[:-1]
    terms_in_order = np.empty_like(terms)
    terms_in_order[np.repeat(rarest_indices, n_terms) + offsets] = terms

    def find_next_position(term: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        return (
            postings[np.searchsorted(postings, term * _TERM_STRIDE + min_position)]
            - term * _TERM_STRIDE
        )

    n_candidates = lengths[terms[rarest_indices]]
    batch_offsets = run_offsets(
        np.cumsum(n_candidates) * (slop + 1) // _CANDIDATES_PER_BATCH
    )
    for batch in map(np.arange, batch_offsets[:-1], batch_offsets[1:]):
        phrase_indices = np.repeat(batch, n_candidates[batch])
        posting_indices = concat_ranges(
            lengths_to_offsets(lengths)[terms[rarest_indices[batch]]],
            n_candidates[batch],
        )
        starts = positions[posting_indices] - offsets[rarest_indices[phrase_indices]]
        starts_with_slop = np.maximum(starts[:, None] - np.arange(slop + 1), 0)
        phrase_indices, starts = np.divmod(
            np.unique(phrase_indices[:, None] * _TERM_STRIDE + starts_with_slop),
            _TERM_STRIDE,
        )

        for rank in range(n_terms[batch].max()):
            step = rarest_indices[phrase_indices] + np.minimum(
                rank, n_terms[phrase_indices] - 1
            )
            in_range = (
                find_next_position(terms[step], starts + offsets[step])
                <= starts + offsets[step] + slop
            )
            phrase_indices = phrase_indices[in_range]
            starts = starts[in_range]

        # With slop, every term can be in range of its expected position while the terms are still out of order.
        ends = starts
        for offset in range(n_terms[batch].max()):
            term = terms_in_order[
                rarest_indices[phrase_indices]
                + np.minimum(offset, n_terms[phrase_indices] - 1)
            ]
            ends = np.where(
                offset < n_terms[phrase_indices],
                find_next_position(term, ends) + 1,
                ends,
            )
            within_slop = ends - starts <= offset + 1 + (slop if offset else 0)
            phrase_indices = phrase_indices[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        yield phrase_indices, starts, ends
