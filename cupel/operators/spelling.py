"""Canonicalize spelling variants using case and accent normalization and edit-distance fuzzy matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows
from cupel.functions.text import normalize_text
from cupel.operators.graph import connected_components, with_component
from cupel.operators.joins import skew_safe_join
from cupel.runtime import Workspace, materialize, shuffle_partitions

_MAX_EDITS = 2
_SEGMENTS = _MAX_EDITS + 1
_TILE_SIZE = 256


def _with_canonical_spelling(
    spellings_df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Add ``n_spellings`` and ``standard``, the group's most frequent spelling by ``n_rows`` (smallest on ties)."""
    canonical_df = spellings_df.groupBy(*group_cols).agg(
        F.min(F.struct(-F.col("n_rows"), text_col))[text_col].alias("standard"),
        F.count("*").alias("n_spellings"),
    )
    return skew_safe_join(spellings_df, canonical_df, group_cols)


def canonical_spellings(df: DataFrame, scope_col: str, text_col: str) -> DataFrame:
    """Return ``<scope_col>, <text_col>, n_rows, folded, standard, n_spellings`` per distinct spelling in a scope.

    Spellings are grouped together if they differ only in case, accents, Unicode form or whitespace.
    """
    counts_df = (
        df.select(scope_col, text_col)
        .dropna()
        .groupBy(scope_col, text_col)
        .agg(F.count("*").alias("n_rows"))
    )
    return _with_canonical_spelling(
        materialize(counts_df.withColumn("folded", normalize_text(F.col(text_col)))),
        [scope_col, "folded"],
        text_col,
    )


def typo_clusters(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Cluster similar spellings, returning ``<text_col>, n_rows, standard, n_spellings`` per distinct spelling.

    Two spellings are linked if they share a blocking key in ``block_col`` and their edit distance is at most two.
    Clusters are the connected components of the resulting graph and can span blocks.
    """
    counts_df = df.groupBy(
        F.col(block_col).alias("block"), F.col(text_col).alias("text")
    ).agg(F.count("*").alias("n_rows"))
    with Workspace(df.sparkSession) as workspace:
        counts_df = workspace.store(counts_df).dropna()
        edges_df = typo_links(counts_df.select("block", "text"), within=workspace)
        spellings_df = counts_df.groupBy(F.col("text").alias(text_col)).agg(
            F.sum("n_rows").alias("n_rows")
        )
        components_df = connected_components(edges_df, within=workspace)
        clustered_df = materialize(
            with_component(spellings_df, text_col, components_df, "_cluster")
        )
    return _with_canonical_spelling(clustered_df, ["_cluster"], text_col).drop(
        "_cluster"
    )


def typo_links(
    spellings_df: DataFrame,
    tile_size: int = _TILE_SIZE,
    within: Workspace | None = None,
) -> DataFrame:
    """Return enough edges to connect all distinct ``block, text`` rows that are within two edits in the same block.

    Any such pair shares a bucket from ``_segment_buckets``. Candidates in a bucket are compared pairwise when that
    is cheaper than enumerating wildcard patterns (about ``2 * length**2`` per string). Larger buckets are linked
    through those patterns, at a cost linear in the bucket size. Both strategies are exact.
    """
    workspace = within or Workspace(spellings_df.sparkSession)
    members_df = _segment_buckets(spellings_df)
    buckets_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bool_or("is_owner").alias("has_owner")
    )
    # Spark's size estimates ignore row growth from generators, so force a sort-merge join to prevent a broadcast.
    candidate_buckets_df = buckets_df.filter(
        F.col("has_owner") & (F.col("size") > 1)
    ).hint("merge")
    is_oversized = F.col("size") > F.pow(F.col("owner_length") + 1, 2)
    members_df, metrics = workspace.store_measured(
        skew_safe_join(
            members_df, candidate_buckets_df, ["bucket"], "inner"
        ).withColumn("is_crowded", is_oversized),
        F.count_if("is_crowded").alias("crowded"),
    )
    edges_df = _verified_links(members_df.filter(~F.col("is_crowded")), tile_size)
    if metrics["crowded"]:
        edges_df = edges_df.union(
            _pattern_links(
                members_df.filter("is_crowded").select("block", "text").distinct(),
                workspace,
            )
        )
    return edges_df


def _segment_buckets(spellings_df: DataFrame) -> DataFrame:
    """Bucket each string by its own three segments and by those a match of equal or shorter length could have.

    Two edits leave at least one of three segments unchanged, and can shift it only by the offsets enumerated here
    (Li et al., "Pass-Join", 2011). This gives twelve buckets per string, regardless of its length.
    """
    probes = explode_rows(
        {"shorter_by": length_diff, "segment": segment, "shift": shift}
        for length_diff in range(_MAX_EDITS + 1)
        for segment in range(_SEGMENTS)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= _MAX_EDITS - segment
    )
    indexed_length = F.length("text") - F.col("shorter_by")
    start, end = (
        F.floor((F.col("segment") + offset) * indexed_length / _SEGMENTS)
        for offset in (0, 1)
    )
    segment_text = _part(F.col("text"), start + F.col("shift"), end + F.col("shift"))
    return (
        spellings_df.select("block", "text", probes)
        .filter(indexed_length >= 0)
        .select(
            "block",
            "text",
            indexed_length.alias("owner_length"),
            F.xxhash64("block", indexed_length, "segment", segment_text).alias(
                "bucket"
            ),
            ((F.col("shorter_by") == 0) & (F.col("shift") == 0)).alias("is_owner"),
        )
    )


def _verified_links(members_df: DataFrame, tile_size: int) -> DataFrame:
    """Compare each bucket's indexed strings (``is_owner``) with all its members by Levenshtein distance.

    Buckets are split into tiles so that one bucket can be processed by several tasks.
    """
    n_tiles = F.ceil(F.col("size") / tile_size)
    indexed_df = members_df.filter("is_owner").select(
        "bucket",
        F.pmod(F.xxhash64("text"), n_tiles).alias("tile"),
        F.col("text").alias("a"),
    )
    probes_df = members_df.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        F.col("text").alias("b"),
    )
    is_ordered = F.struct(F.length("a"), F.col("a").alias("text")) < F.struct(
        F.length("b"), F.col("b").alias("text")
    )
    candidates_df = (
        indexed_df.join(probes_df, ["bucket", "tile"])
        .filter(is_ordered)
        .select("a", "b")
    )
    return candidates_df.filter(F.levenshtein("a", "b", _MAX_EDITS) >= 0)


def _pattern_links(spellings_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Link the strings that share a wildcard pattern to the one with the lowest ID.

    A pattern is a string with two wildcards, each replacing zero or one character. Strings share a pattern if and
    only if they are within two edits, so no pairwise comparison is needed. Even wildcard positions fall between
    characters and odd positions on a character. Only numbers are shuffled: an ID for the string and a 128-bit
    hash for the pattern.
    """
    with_ids_df = workspace.store(
        spellings_df.withColumn("id", F.monotonically_increasing_id())
    )
    text = F.col("text")
    max_position = 2 * F.length("text")
    wildcards_df = (
        with_ids_df.withColumn("first", F.explode(F.sequence(F.lit(0), max_position)))
        .repartition(shuffle_partitions(spellings_df.sparkSession), "id", "first")
        .withColumn("second", F.explode(F.sequence("first", max_position)))
    )
    parts = {
        "before": _part(text, F.lit(0), F.shiftright("first", 1)),
        "between": _part(
            text, F.shiftright(F.col("first") + 1, 1), F.shiftright("second", 1)
        ),
        "after": _part(text, F.shiftright(F.col("second") + 1, 1), F.length(text)),
    }
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), "block", *parts) for seed in (1, 2)
    }
    patterns_df = (
        wildcards_df.withColumns(parts).withColumns(hashes).select(*hashes, "id")
    )
    groups_df = patterns_df.groupBy(*hashes).agg(
        F.min("id").alias("head"), F.max("id").alias("tail")
    )
    shared_df = groups_df.filter(F.col("head") != F.col("tail")).hint("merge")
    edges_df = workspace.store(
        skew_safe_join(patterns_df, shared_df, list(hashes), "inner")
        .select("head", "id")
        .distinct()
    )
    joined_df = skew_safe_join(
        edges_df, with_ids_df.selectExpr("id AS head", "text AS a"), ["head"]
    )
    return skew_safe_join(
        joined_df, with_ids_df.selectExpr("id", "text AS b"), ["id"]
    ).select("a", "b")


def _part(text: Column, start: Column, end: Column) -> Column:
    """Return the substring from ``start`` (inclusive) to ``end`` (exclusive), using 0-based positions."""
    return text.substr((start + 1).cast("int"), (end - start).cast("int"))
