"""Distributed connected components for graphs that are too large for a single machine.

Rounds of star contraction (Kiveris et al., SoCC 2014) reattach nodes to smaller ones until each
component is a star centred on its smallest node. The number of rounds is logarithmic in component
size, and no step collects a whole component, or all edges of a high-degree node, in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.joins import join_parent
from roadtoll.workspace import checkpoint

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, root) row per node, given edges from a ``node`` to a smaller ``parent``.

    The root is the smallest node in the component. Root nodes have no row of their own.
    """
    while True:
        edges = checkpoint(edges)
        parents = checkpoint(_find_min_parents(edges))
        if parents.filter("unsettled").isEmpty():
            return parents.select("node", F.col("lowest").alias("root"))
        grandparents = parents.select(F.col("node").alias("parent"), "lowest")
        edges = (
            join_parent(edges, grandparents, ["parent"], "left")
            .select("node", F.coalesce("lowest", "parent").alias("parent"))
            .repartition("node")
            .sortWithinPartitions("node", "parent")
            .mapInArrow(_contract_batches, EDGE_SCHEMA)
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over index pairs. ``roots`` maps each index to the smallest index in its set."""
    while True:
        is_disjoint = roots[left] != roots[right]
        if not is_disjoint.any():
            return roots
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> dict[str, np.ndarray]:
    """Return an edge from each non-root node to the root of its set. ``nodes`` must be sorted."""
    is_non_root = roots != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "parent": nodes[roots[is_non_root]]}


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Find each node's smallest parent, flagging it ``unsettled`` if it has another parent or a child."""
    parent_nodes = edges.select(F.col("parent").alias("node"))
    has_child = F.bool_or(F.isnull("parent"))
    return (
        edges.unionByName(parent_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            (has_child | (F.min("parent") != F.max("parent"))).alias("unsettled"),
        )
        .filter(F.isnotnull("lowest"))
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into stars with the same connectivity."""
    # Carry over the last edge so a node's parents are merged even if its edges span two batches.
    carryover = []
    for batch in batches:
        if carryover and carryover[0]["node"][0] == batch["node"][0]:
            batch = pa.concat_batches([*carryover, batch])
        endpoints = np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        nodes, (left, right) = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            build_star_edges(nodes, union_sets(np.arange(len(nodes)), left, right))
        )
        carryover = [batch.slice(len(batch) - 1)]
