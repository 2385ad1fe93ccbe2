"""Queries that run each corpus operator on full tables with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, plus ``labels.parquet`` or ``benchmark.parquet`` if a query needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.context_tree import context_tree_scores
from cupel.llm.corpus import assign_fold
from cupel.llm.decontamination import find_contamination
from cupel.llm.jaccard import near_duplicate_groups
from cupel.llm.kneser_ney import classify_quality
from cupel.llm.language_id import identify_languages, train_language_model
from cupel.llm.mixing import cyclic_weights, plan_mix
from cupel.llm.repeats import remove_repeats
from cupel.llm.rule_ledger import BASE_POLICY, apply_policy, build_ledger
from cupel.llm.toxicity import learn_lexicon, score_toxicity
from cupel.llm.unigram import unigram_scores
from cupel.runtime import materialize

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
# Tukey's rule for outliers, in interquartile ranges.
PERPLEXITY_FENCE = 1.5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under context-tree weighting and under a unigram baseline.

    One of seven folds is held out of training.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = assign_fold(7) == 2
    baseline = unigram_scores(docs, ~held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    scores = context_tree_scores(docs, ~held_out).withColumnRenamed(
        "log10_probability", "score"
    )
    return baseline.join(scores.hint("merge"), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics from the materialized ledger, with base and current policy results."""
    ledger = materialize(build_ledger(read_corpus_table(spark, data_dir)))
    return apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on documents labelled high quality, and apply per-language thresholds."""
    high_quality_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1"
    )
    return classify_quality(
        read_corpus_table(spark, data_dir), high_quality_labels, fence=PERPLEXITY_FENCE
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of at least 400 bytes, with a hash of the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a hash of the matched item IDs."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(read_corpus_table(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is held out of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = assign_fold(5) == 0
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        F.size("spans").alias("n_spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels in one of three folds are held out of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = assign_fold(3) == 1
    lexicon = learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "density",
    )
