"""Detect training documents that contain benchmark text, which would invalidate evaluation scores."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.corpus import corpus_workspace
from cupel.llm.phrase_index import build_index, document_lengths, search
from cupel.operators.joins import skew_safe_join
from cupel.runtime import materialize

# Matches the tokenization of ``phrase_index`` on ASCII-lowercased text.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Build a phrase index for ``docs`` and run ``contamination_in_index`` on it."""
    with corpus_workspace(docs.sparkSession) as workspace:
        return contamination_in_index(
            workspace.store(build_index(docs)), benchmark, window, min_hit_percent, slop
        )


def contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, contaminated`` for each indexed document.

    Searches for every n-gram of ``window`` words in each benchmark item, or for the whole item if it is shorter. A
    word is a hit if any match covers it, and a document is contaminated if it has hits on at least
    ``min_hit_percent`` of its words. ``item_ids`` lists the distinct matched items in sorted order.

    Items without words are skipped. All rows with a duplicate ``item_id`` are searched for. Rows with a null
    ``item_id`` count towards hits but are not listed. A null or empty text has no words and is never contaminated.
    """
    with corpus_workspace(index.sparkSession) as workspace:
        windows = workspace.store(_windows(benchmark, window))
        matches = workspace.store(
            search(index, windows.select("phrase_id", "terms").distinct(), slop)
        )

        preceding = "PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        new_hits = matches.selectExpr(
            "doc_id",
            f"greatest(0, end - greatest(start, max(end) OVER ({preceding}))) AS words",
        )
        hits = new_hits.groupBy("doc_id").agg(F.sum("words").alias("n_hit"))
        item_matches = skew_safe_join(
            matches.select("doc_id", "phrase_id").distinct(),
            windows,
            ["phrase_id"],
            "inner",
        )
        items = item_matches.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )

        n_hit = F.coalesce("n_hit", F.lit(0))
        contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
        result_columns = {
            "n_hit": n_hit,
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": contaminated,
        }
        documents = document_lengths(index).join(
            hits.join(items, "doc_id"), "doc_id", "left"
        )
        return materialize(documents.withColumns(result_columns))


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id, terms, phrase_id`` per window. Identical windows share an id, so each is searched for once."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        "item_id",
        F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0).alias("words"),
    )
    starts = items.filter("size(words) > 0").selectExpr(
        "*", f"explode(sequence(1, greatest(1, size(words) - {window - 1}))) AS start"
    )
    windows = starts.selectExpr(
        "item_id", f"slice(words, start, {window}) AS terms"
    ).distinct()
    return windows.withColumn("phrase_id", F.xxhash64("terms"))
