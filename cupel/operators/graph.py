"""Connected components, for grouping transitively linked records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows
from cupel.operators.joins import skew_safe_join
from cupel.runtime import Workspace, union_all

_PRUNE_RATIO = 4


def connected_components(
    edges: DataFrame, min_nodes_to_prune: int = 200_000, within: Workspace | None = None
) -> DataFrame:
    """Return ``node, component`` for a two-column edge list, using each component's smallest node as its ID.

    The smallest node of each component is omitted, as are isolated nodes: see ``with_component``.

    Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). It takes a logarithmic number of iterations even on long chains, never increases
    the edge count, and processes neighbours with aggregations and joins, so a high-degree node's edges are never
    collected in one task. Once most of a large graph has converged, the converged components are pruned so that
    one long chain does not force them to be reprocessed. Each iteration releases the previous iteration's tables.
    If a parent workspace is passed as ``within``, the result shares its lifetime.
    """
    u, v = edges.columns
    oriented = edges.filter(F.col(u) != F.col(v)).select(
        F.greatest(u, v).alias("high"), F.least(u, v).alias("low")
    )
    with Workspace(edges.sparkSession, within) as workspace:
        active_edges = workspace.store(oriented.distinct())
        converged_dfs = []
        while True:
            nodes, metrics = workspace.store_measured(
                _smallest_neighbours(active_edges),
                F.count("*").alias("linked"),
                F.count_if("unsettled").alias("unsettled"),
            )
            if not metrics["unsettled"]:
                return union_all(
                    map(workspace.keep, [*converged_dfs, active_edges])
                ).toDF("node", "component")
            stale_dfs = [active_edges, nodes]
            if metrics["linked"] >= max(
                min_nodes_to_prune, _PRUNE_RATIO * metrics["unsettled"]
            ):
                marked_edges = workspace.store(_mark_active_edges(active_edges, nodes))
                stale_dfs.append(marked_edges)
                converged_dfs.append(
                    workspace.store(
                        marked_edges.filter("is_open IS NULL").drop("is_open")
                    )
                )
                active_edges = marked_edges.filter("is_open").drop("is_open")
            active_edges = workspace.store(
                _small_star(_large_star(active_edges, nodes))
            )
            workspace.release(*stale_dfs)


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component ID of ``node_col``, defaulting to the node itself."""
    joined = skew_safe_join(df, components.toDF(node_col, output_col), [node_col])
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Return the ``smallest`` neighbour of each node that has a neighbour smaller than itself.

    ``unsettled`` flags those with multiple edges. Once none remain, each component is a star around its smallest node.
    """
    endpoints = edges.select(
        explode_rows([{"node": "high", "down": "low"}, {"node": "low", "down": "NULL"}])
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("down").alias("smallest"), (F.count("*") > 1).alias("unsettled")
    )
    return nodes.filter(F.col("smallest").isNotNull())


def _mark_active_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``is_open``: null for edges of a star whose centre and leaves have all converged, otherwise true."""
    active_nodes = nodes.filter("unsettled").select("node")
    parent_nodes = skew_safe_join(
        edges, active_nodes.toDF("high"), ["high"], "left_semi"
    ).select("low")
    active_centres = (
        parent_nodes.union(active_nodes).distinct().withColumn("is_open", F.lit(True))
    )
    return skew_safe_join(edges, active_centres, ["low"])


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_safe_join(
        edges, nodes.select(F.col("node").alias("low"), "smallest"), ["low"]
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_safe_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("smallest")), ["high"]
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()
