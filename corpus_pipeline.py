"""Build a training mix from a raw corpus: filter by language, deduplicate, decontaminate and resample by source.

Each stage is a function of ``(spark, docs, sf_dir)``. It drops rows with a null ``doc_id`` and deduplicates the rest
by ``doc_id``. Other columns pass through regardless of their names, and empty input produces empty output.
``sf_dir`` contains ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.corpus import broadcast_if_small, corpus_workspace, deduplicate_by_doc_id
from cupel.llm.decontamination import find_contamination
from cupel.llm.jaccard import near_duplicate_groups
from cupel.llm.language_id import identify_languages, train_language_model
from cupel.llm.mixing import apply_mix, cyclic_weights, plan_mix
from cupel.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from cupel.llm.repeats import strip_repeats
from cupel.runtime import materialize

MIN_LANGUAGE_SHARE = 0.5
# Low enough to detect a repeated passage of over 50 words, even if each word has only four letters.
MIN_REPEAT_BYTES = 250


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where no language covers at least half of the words, including those with null text or no letters.

    The model is trained on the corpus's own ``lang`` column. If that column is all null, the filter is skipped.
    """
    docs = deduplicate_by_doc_id(docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return _exclude_docs(
        docs,
        identify_languages(docs, model).filter(
            F.col("confidence") < MIN_LANGUAGE_SHARE
        ),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words never match."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_docs(
        docs, near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages and recompute ``n_chars`` if present. Null and short texts are unchanged."""
    stripped_df = strip_repeats(docs, MIN_REPEAT_BYTES)
    return (
        stripped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped_df
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are never contaminated."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_docs(
        docs,
        find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. ``copy`` numbers each document's copies."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order. Each intermediate result is written to Parquet and deleted once the next is written."""
    docs = read_corpus_table(spark, sf_dir)
    with corpus_workspace(spark) as workspace:
        for _, stage in STAGES:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return workspace.keep(docs)


def _exclude_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    with corpus_workspace(docs.sparkSession):
        return docs.join(
            broadcast_if_small(materialize(rejected_df.select("doc_id"))),
            "doc_id",
            "left_anti",
        )
