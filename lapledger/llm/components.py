"""Distributed and in-memory connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.runtime.scratch import ScratchTable


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column integer edge list with its ``component``, the smallest reachable node.

    Component roots are omitted from the result. Each iteration hooks every node to its smallest
    neighbour as its parent, shortcuts parents to grandparents, and rewires all other edges to the
    parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows, a chain of n nodes
    takes about log n iterations, and no task collects a whole component or adjacency list.
    """
    node = F.col("node")
    neighbour = F.col("other")
    parent = F.col("hook")
    edges = ScratchTable(
        _orient_edges(edges_df, *map(F.col, edges_df.columns)).distinct()
    )
    while True:
        parents = ScratchTable(
            edges.rows.groupBy("node").agg(F.min("other").alias("hook"))
        )
        neighbour_parents_df = parents.rows.select(
            node.alias("other"), parent.alias("other_hook")
        )
        joined_df = lookup(
            lookup(edges.rows, parents.rows, ["node"]),
            neighbour_parents_df,
            ["other"],
            "left",
        )
        is_changed = (neighbour != parent) | F.col("other_hook").isNotNull()
        endpoints = F.when(neighbour == parent, node).otherwise(parent), F.coalesce(
            "other_hook", neighbour
        )
        rewired_df = _orient_edges(joined_df, *endpoints, is_changed.alias("moved"))
        observation = Observation()
        deduplicated_df = rewired_df.groupBy("node", "other").agg(
            F.max("moved").alias("moved")
        )
        observed_df = deduplicated_df.observe(
            observation, F.count_if("moved").alias("moved")
        )
        previous_edges = edges
        edges = ScratchTable(observed_df.drop("moved"))
        previous_edges.discard()
        if not observation.get["moved"]:
            edges.discard()
            return parents.rows.withColumnRenamed("hook", "component")
        parents.discard()


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    """Direct each edge from its larger endpoint to its smaller one and drop self-loops."""
    return df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("other"),
        *extra_cols,
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes ``0`` to ``num_nodes - 1`` with the smallest node reachable via the edges ``src[i]``-``dst[i]``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels
