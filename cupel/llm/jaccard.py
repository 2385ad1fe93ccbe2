"""Exact Jaccard self-join on word n-grams using vertical partitioning, based on Rong et al., "FS-Join" (2017).

N-grams are ordered globally by ascending document frequency and split into fragments at each power of four. This
splits each document into segments. The overlap of two documents is computed independently per fragment, using only
their two segments, and the partial overlaps are summed per pair.

Prefix filtering keeps only pairs that can still reach the threshold from their first shared n-gram onwards. That
n-gram must be among the rarest in both documents, so ubiquitous boilerplate generates no candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.corpus import corpus_workspace, deduplicate_by_doc_id, select_texts
from cupel.llm.shingles import build_shingle_sets
from cupel.operators.graph import connected_components, with_component
from cupel.operators.joins import skew_safe_join
from cupel.runtime import Workspace, materialize


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, min_percent: int = 75
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_shingles, component_id`` for each non-null ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component. Two documents share an edge if their
    sets of ASCII-lowercased ``width``-word shingles have a Jaccard similarity of at least ``min_percent``. A shorter
    text forms a single shingle. A null text, or one without words, has an empty set and matches nothing.

    To avoid all-pairs comparison in large clusters, each document is first compared with the most central document
    containing each of its rare n-grams, and then only with candidates outside its own group.
    """
    with corpus_workspace(docs.sparkSession) as workspace:
        join = _partition_vertically(docs, width, min_percent, workspace)
        initial_groups = connected_components(
            join.links(join.pairs_with_hubs()).select("a", "b"), within=workspace
        )
        members = workspace.store(
            with_component(join.postings(), "doc_id", initial_groups, "group")
        )
        cross_group_edges = join.links(
            join.pairs_across_groups(members), carry=("group_a", "group_b")
        )
        merged_groups = connected_components(
            cross_group_edges.select("group_a", "group_b"), within=workspace
        )

        grouped = with_component(
            join.classes, "representative", initial_groups, "group"
        )
        components = with_component(grouped, "group", merged_groups, "component_id")
        return materialize(components.select("doc_id", "n_shingles", "component_id"))


def similar_pairs(
    docs: DataFrame, width: int = 5, min_percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Find all edges underlying ``near_duplicate_groups``, with one representative per distinct shingle set.

    Returns two DataFrames: ``a, b, overlap, similarity`` for similar representatives, with ``a < b``, and ``doc_id,
    n_shingles, representative`` for each non-null ``doc_id``. The first grows quadratically with cluster size.
    """
    with corpus_workspace(docs.sparkSession) as workspace:
        join = _partition_vertically(docs, width, min_percent, workspace)
        edges = join.links(
            join.pairs_across_groups(
                join.postings().withColumn("group", F.col("doc_id"))
            )
        )
        return materialize(edges), workspace.keep(join.classes)


@dataclass(frozen=True)
class _VerticalJoin:
    """Candidate generation and verification over vertically partitioned shingle sets.

    ``classes`` has columns ``doc_id, n_shingles, representative``. ``holdings`` has columns ``doc_id, size, bundle,
    fragment, weight, rest`` for representatives with enough shared n-grams to reach the threshold. ``rest`` is the
    suffix weight: the total weight of this bundle and all later bundles in the document.
    """

    classes: DataFrame
    holdings: DataFrame
    min_percent: int

    def postings(self) -> DataFrame:
        """Apply the prefix filter, keeping bundles that could be the first one shared with a similar document."""
        prefixes = self.holdings.filter(f"100 * rest >= {self.min_percent} * size")
        return prefixes.select("bundle", "doc_id", "size", "rest")

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each document in a bundle's postings with its hub, the one with the lowest fraction of rarer n-grams."""
        postings = self.postings()
        hub = F.max(
            F.expr("struct(rest / size, -1 - doc_id, doc_id, size, rest)")
        ).alias("hub")
        hubs = (
            postings.groupBy("bundle")
            .agg(hub)
            .select("bundle", "hub.doc_id", "hub.size", "hub.rest")
        )
        return self._candidates(
            *(side.withColumn("group", F.col("doc_id")) for side in (postings, hubs))
        )

    def pairs_across_groups(self, members: DataFrame) -> DataFrame:
        """Return cross-group candidate pairs. At least one side is always outside the bundle's largest group."""
        group_sizes = members.groupBy("bundle", "group").count()
        largest = group_sizes.groupBy("bundle").agg(
            F.max(F.struct("count", "group"))["group"].alias("largest")
        )
        non_largest = (
            skew_safe_join(members, largest, ["bundle"], "inner")
            .filter("group != largest")
            .drop("largest")
        )
        return self._candidates(members, non_largest)

    def links(self, pairs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        """Return ``a, b, overlap, similarity`` and the ``carry`` columns for pairs that meet the threshold."""
        weights = F.map_from_entries(F.collect_list(F.struct("bundle", "weight")))
        segments = self.holdings.groupBy("doc_id", "fragment").agg(weights)
        with_a = skew_safe_join(
            pairs, segments.toDF("a", "fragment", "segment_a"), ["a"], "inner"
        )
        with_both = skew_safe_join(
            with_a,
            segments.toDF("b", "fragment", "segment_b"),
            ["b", "fragment"],
            "inner",
        )
        intersection = "map_zip_with(segment_a, segment_b, (bundle, in_a, in_b) -> if(in_a = in_b, in_a, 0))"
        partial_overlap = F.expr(
            f"aggregate(map_values({intersection}), 0L, (sum, weight) -> sum + weight)"
        )
        overlaps = with_both.groupBy("a", "b", "sizes", *carry).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        edges = overlaps.filter(self._suffices("overlap", "sizes"))
        return edges.selectExpr(
            "a", "b", "overlap", "overlap / (sizes - overlap) AS similarity", *carry
        )

    def _candidates(self, large_df: DataFrame, small_df: DataFrame) -> DataFrame:
        """Return ``a, b, group_a, group_b, sizes`` for postings that share a bundle and can reach the threshold."""
        posting = F.struct("doc_id", "group", "size", "rest")
        joined = skew_safe_join(
            large_df.select("bundle", posting.alias("x")),
            small_df.select("bundle", posting.alias("y")),
            ["bundle"],
            "inner",
        )
        viable = joined.filter(
            f"x.group != y.group AND {self._suffices('least(x.rest, y.rest)', 'x.size + y.size')}"
        )
        ordered = viable.selectExpr("least(x, y) AS x", "greatest(x, y) AS y")
        return ordered.selectExpr(
            "x.doc_id AS a",
            "y.doc_id AS b",
            "x.group AS group_a",
            "y.group AS group_b",
            "x.size + y.size AS sizes",
        ).distinct()

    def _suffices(self, overlap: str, total_size: str) -> str:
        return f"{100 + self.min_percent} * {overlap} >= {self.min_percent} * ({total_size})"


def _partition_vertically(
    docs: DataFrame, width: int, min_percent: int, workspace: Workspace
) -> _VerticalJoin:
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")
    sets, bundles = build_shingle_sets(
        select_texts(deduplicate_by_doc_id(docs)), width, workspace
    )
    min_ids = (
        sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    representative = F.coalesce("first", "doc_id").alias("representative")
    classes = workspace.store(
        skew_safe_join(sets, min_ids, ["digest"]).select(
            "doc_id", "n_shingles", representative
        )
    )
    representatives = sets.join(
        classes.filter("doc_id = representative"), "doc_id", "left_semi"
    )
    exploded = representatives.selectExpr(
        "doc_id", "n_shingles AS size", "explode(teams) AS team"
    )

    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("bundle")
    )
    doc_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_bundles = exploded.join(bundles, "team").withColumns(
        {
            "rest": F.sum("weight").over(suffix_window),
            "shared": F.sum("weight").over(doc_window),
        }
    )
    eligible_bundles = doc_bundles.filter(
        f"100 * shared >= {min_percent} * size"
    ).selectExpr(
        "doc_id",
        "size",
        "bundle",
        "int(log2(frequency) / 2) AS fragment",
        "weight",
        "rest",
    )
    return _VerticalJoin(classes, workspace.store(eligible_bundles), min_percent)
