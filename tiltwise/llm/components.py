"""Distributed connected components by iterative graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, xxhash64

from tiltwise.llm.corpus import coalesce_batches
from tiltwise.session import broadcast_if_small, checkpoint


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Return ``node`` and ``component`` for each node in ``edges`` (bigint ``a`` and ``b``).

    A component's id is one of its node ids. In each iteration, every task computes the components
    of its local edges, each node is mapped to the node with the lowest random priority that any
    task connected it to, and the edges are relabelled. This removes a constant fraction of the
    nodes regardless of graph topology. To tolerate skew, adjacency lists are never materialized:
    edges only go through partial aggregates and plain joins, whose large partitions Spark splits.
    """
    edges = checkpoint(edges.select("a", "b").where("a != b"))
    history = []
    while n_edges := edges.count():
        priorities = (
            xxhash64(side, lit(len(history))).alias(f"{side}_priority") for side in "ab"
        )
        mapping = checkpoint(
            edges.select("a", "b", *priorities)
            .coalesce(math.ceil(n_edges / links_per_task))
            .mapInArrow(
                partial(_contract_local_components, n_links=links_per_task),
                "node bigint, component bigint, priority bigint",
            )
            .groupBy("node")
            .agg(min_by("component", "priority").alias("component"))
        )
        history.append((mapping, 2 * n_edges))
        for side in "ab":
            lookup = broadcast_if_small(mapping.toDF(side, "moved"), 2 * n_edges)
            edges = (
                edges.join(lookup, side).withColumn(side, col("moved")).drop("moved")
            )
        ordered = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = checkpoint(ordered.distinct())
    if not history:
        return edges.toDF("node", "component")
    components, n_nodes = history.pop()
    for mapping, n_mapped in reversed(history):
        final_labels = broadcast_if_small(
            components.toDF("component", "final"), n_nodes
        )
        joined = mapping.join(final_labels, "component", "left")
        components = checkpoint(
            joined.selectExpr("node", "coalesce(final, component) component")
        )
        n_nodes = n_mapped
    return components


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each node's component, given 0-based edges ``(a[i], b[i])``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], n_links: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, n_links):
        endpoints = np.concatenate(batch.columns[:2])
        endpoint_priorities = np.concatenate(batch.columns[2:])
        nodes, first_idx, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        order = np.argsort(endpoint_priorities[first_idx])
        nodes = nodes[order]
        priorities = endpoint_priorities[first_idx][order]
        roots = local_connected_components(
            len(nodes), *np.argsort(order)[inverse].reshape(2, -1)
        )
        yield pa.record_batch(
            [nodes, nodes[roots], priorities[roots]], ["node", "component", "priority"]
        )
