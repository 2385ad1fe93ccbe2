"""Shared helpers for corpus operators: deduplication by id, training data sampling and scratch space management."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.screens import split_by_ids
from cupel.operators.joins import skew_safe_join
from cupel.operators.running_totals import with_running_total
from cupel.runtime import Workspace, materialize

MAX_BROADCAST_ROWS = 1 << 21

_CORPUS_SETTINGS = {
    # Each step writes its result to a table, so its shuffle files can be deleted to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows are whole documents, so the default of 10,000 rows per batch does not bound a Python worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def corpus_workspace(
    spark: SparkSession, parent: Workspace | None = None
) -> Iterator[Workspace]:
    """Open a ``Workspace`` and temporarily tune the session for long texts. The settings do not affect results."""
    original_conf = {
        key: current
        for key, target in _CORPUS_SETTINGS.items()
        if (current := spark.conf.get(key)) != target
    }
    for key in original_conf:
        spark.conf.set(key, _CORPUS_SETTINGS[key])
    try:
        with Workspace(spark, parent) as workspace:
            yield workspace
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping the text that sorts first. Rows with a null id are dropped.

    Ids are counted first so that only texts with a potentially duplicated id are shuffled.
    """
    with_id = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return with_id
    candidates, unique_docs = split_by_ids(with_id, materialize(duplicate_ids))
    row = F.struct("*")
    sort_key = F.struct(F.col("text").isNull(), "text", F.xxhash64(F.to_json(row)))
    return unique_docs.union(
        candidates.groupBy("doc_id")
        .agg(F.min_by(row, sort_key).alias("row"))
        .select("row.*")
    )


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as non-null binary, as tasks expect, plus any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        utf8_bytes().alias("text"),
        *extra_columns,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Intended for tables of one or two numeric columns that are cheap to count and are joined to texts or posting
    lists. Those are about 100x larger, so broadcasting ``df`` is cheaper than shuffling them.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def assign_fold(n_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic fold from 0 to ``n_folds - 1``, for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def bounded_sample(
    df: DataFrame,
    label: Column,
    cost: Column,
    budget: int,
    within: Workspace | None = None,
) -> DataFrame:
    """Return the ``doc_id`` values of a reproducible random sample costing at most ``budget`` per ``label``.

    Each row costs at least 1, so the sample has at most ``budget`` rows per label. Rows are downsampled to about
    twice the budget, and their cumulative cost is then computed range by range to avoid sending all rows of a label
    to one task. If ``within`` is given, the sample has the lifetime of that workspace.
    """
    random_value = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 53)) / (
        1 << 53
    )
    costs = df.select(
        "doc_id",
        label.alias("label"),
        F.greatest(cost, F.lit(1)).alias("cost"),
        random_value.alias("draw"),
    )
    costs = costs.filter(F.col("cost") <= budget)
    totals = costs.groupBy("label").agg(F.sum("cost").alias("total"))
    sampled = skew_safe_join(costs, totals, ["label"], "inner").filter(
        F.col("draw") * F.col("total") < 2 * budget
    )
    with corpus_workspace(df.sparkSession, within) as workspace:
        cumulative = with_running_total(
            sampled, "spent", F.col("cost"), ["draw", "doc_id"], workspace, by=["label"]
        )
        return workspace.keep(
            workspace.store(
                cumulative.filter(F.col("spent") <= budget).select("doc_id")
            )
        )
