"""Connected components for distributed graphs and for in-memory subgraphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from shoptrail.llm.joins import join_stored_table
from shoptrail.operators.skew import find_hot_keys
from shoptrail.sources.staging import Workspace


def connected_components(workspace: Workspace, input_edges: DataFrame) -> DataFrame:
    """Compute and store the ``component`` (smallest reachable node) of each ``node``, omitting the roots themselves.

    ``input_edges`` has two node columns and is undirected. In each iteration, every node takes its smallest neighbor
    as its parent; its parent edge is redirected to the grandparent, and its other edges to the parents of their
    endpoints (Liu and Tarjan, 2019). Path lengths halve until only star graphs remain, and the edge count never grows.
    Edges are combined by node only in a partial aggregate and a broadcast or salted join, so no task collects all
    neighbors of a high-degree node.
    """
    endpoints = input_edges.columns
    directed = input_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("below")
    )
    edges = workspace.store(directed.filter("node > below").distinct())
    while True:
        parents = workspace.store(
            edges.groupBy("node").agg(F.min("below").alias("component"))
        )
        joined = _join_parents(workspace, edges, parents)
        changes = Observation()
        is_parent_edge = col("below") == col("parent")
        new_dst = coalesce("next", "below")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        observed = joined.observe(
            changes, count_if(~is_parent_edge | col("next").isNotNull()).alias("edges")
        )
        redirected = observed.select(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("below"),
        )
        next_edges = workspace.store(redirected.filter("node > below").distinct())
        workspace.release(edges)
        if not workspace.row_count(next_edges) or not changes.get["edges"]:
            workspace.release(next_edges)
            return parents
        workspace.release(parents)
        edges = next_edges


def _join_parents(
    workspace: Workspace, edges: DataFrame, parents: DataFrame
) -> DataFrame:
    """Left-join the parents of both edge endpoints: ``parent`` for ``node``, and ``next`` for ``below``."""
    joined = edges
    for endpoint, other_endpoint, parent_column in (
        ("node", "below", "parent"),
        ("below", "node", "next"),
    ):
        columns = (col("node").alias(endpoint), col("component").alias(parent_column))
        hot_keys = find_hot_keys(edges, endpoint, other_endpoint)
        joined = join_stored_table(
            workspace,
            joined,
            parents,
            *columns,
            how="left",
            row_id=other_endpoint,
            hot=hot_keys,
        )
    return joined


def with_component(
    workspace: Workspace, df: DataFrame, components: DataFrame
) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if no smaller node is reachable."""
    joined = df.join(workspace.lookup(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging each ``left``/``right`` pair. A set's root is its lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
