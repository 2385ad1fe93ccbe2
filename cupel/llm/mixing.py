"""Mixing sources to target weights by systematic sampling, in built-in functions only.

Every document has an expected number of copies. These are summed up along the documents of a source, starting from
one random offset, and a document is emitted once for each integer that the sum passes. A document thus gets its
expectation rounded up or down, and so does the whole source. Documents are lined up by size, which keeps the words
taken from a source within one document of its target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm.corpus import (
    broadcast_if_small,
    corpus_workspace,
    deduplicate_by_doc_id,
    unique_column_name,
)
from cupel.llm.words import WORD_PATTERN
from cupel.operators.joins import skew_safe_join
from cupel.operators.running_totals import with_rank, with_running_total
from cupel.runtime import Workspace, create_literal_df, materialize

# Adds a ``weight`` of at least 0 to a table with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame, Workspace], DataFrame]

# Sums of decimals are exact, so the copies do not depend on how the rows are partitioned.
_COPIES = "decimal(18, 12)"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """The given weight for each named source, and ``default`` for the others."""

    def weigh(sources: DataFrame, _: Workspace) -> DataFrame:
        named = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return skew_safe_join(sources, named, ["source"], match_nulls=True).fillna(
            {"weight": default}
        )

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """The weights of ``cycle`` over and over, along the sources by code point, with null last."""

    def weigh(sources: DataFrame, workspace: Workspace) -> DataFrame:
        ordered = sources.withColumn("unnamed", F.col("source").isNull())
        ranked = with_rank(ordered, "rank", ["unnamed", "source"], workspace)
        weight = F.get(
            F.lit([float(weight) for weight in cycle]),
            ((F.col("rank") - 1) % len(cycle)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` of each identified document, with sizes in words.

    The sources share ``budget_share`` of all words by weight. No target exceeds ``max_epochs`` times its source's
    size; what it cannot take goes to the others. Null is a source like any other. A null or empty text has size 0,
    and a source without words or weight has the target 0 and no copies. The same ``seed`` gives the same plan.
    """
    with corpus_workspace(docs.sparkSession) as workspace:
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        )
        sized = workspace.store(
            deduplicate_by_doc_id(docs).select("doc_id", "source", size.alias("size"))
        )
        sources = workspace.store(
            weighting(
                sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                workspace,
            )
        )
        targets = _allocate_targets(sources, budget_share, max_epochs).select(
            "source", "source_size", "target"
        )

        expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
            _COPIES
        )
        rated = skew_safe_join(sized, targets, ["source"], match_nulls=True).withColumn(
            "expected", expected
        )
        summed = with_running_total(
            rated,
            "reached",
            F.col("expected"),
            ["size", "doc_id"],
            workspace,
            by=["source"],
        )
        offset = (
            F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9
        ).cast(_COPIES)
        end = F.col("reached").cast("decimal(32, 12)") + offset
        copies = (F.floor(end) - F.floor(end - F.col("expected"))).cast("int")
        columns = ["doc_id", "source", "size", "source_size", "target"]
        return materialize(
            summed.select(
                *columns,
                copies.alias("copies"),
                (copies * F.col("size")).alias("taken"),
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each identified document as often as ``plan`` says. ``copy``, added or replaced, numbers its rows from 1."""
    copies = unique_column_name(docs, "copies")
    wanted = broadcast_if_small(
        plan.filter("copies > 0").select("doc_id", F.col("copies").alias(copies))
    )
    taken = deduplicate_by_doc_id(docs).join(wanted, "doc_id")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).drop(
        copies
    )


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target``. Each pass fills up the sources that overflow and reshares the rest, until no more do."""
    weight = F.col("weight")
    ceiling = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        full = ceiling <= weight * words_per_weight
        words, placed, open_weight = sources.agg(
            total("source_size"),
            total(F.when(full, ceiling)),
            total(F.when(~full, weight)),
        ).first()
        reshared = (budget_share * words - placed) / open_weight if open_weight else 0.0
        if reshared <= words_per_weight:
            return sources.withColumn(
                "target", F.least(ceiling, weight * words_per_weight)
            )
        words_per_weight = reshared
