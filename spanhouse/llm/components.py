"""Connected components of a graph that is too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.llm.tasks import Batches, Columns, map_batches
from spanhouse.operators.skew import salted_join
from spanhouse.session import WorkingTables


def connected_components(
    edges: DataFrame, tables: WorkingTables, edges_per_task: int = 250_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two long columns. The roots themselves are omitted from the result.

    Edges always point from the larger node to the smaller. Each iteration partitions edges by
    source node, contracts the components within each partition, and then applies pointer jumping,
    which halves long paths. A node's many *incoming* edges never need to share a partition.
    """
    endpoint_cols = edges.columns
    contracted = tables.save(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
    )
    edges, num_edges = contracted, contracted.count()
    while num_edges:
        by_node = edges.repartitionById(
            math.ceil(num_edges / edges_per_task), F.hash("node")
        )
        contracted = tables.save(
            map_batches(by_node, _contract_partition_edges, "node long, root long")
        )
        endpoints = contracted.select(
            F.expr("stack(2, node, 1, 0, root, 0, 1) AS (node, outs, ins)")
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("outs").alias("outs"), F.max("ins").alias("ins")
        )
        num_edges, max_degree = degrees.agg(
            F.sum("outs"), F.max(F.col("outs") + F.col("ins"))
        ).first()
        if max_degree == 1:
            break
        next_hops = contracted.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("next")
        )
        joined = salted_join(
            contracted, next_hops, ["root"], "left", left_rows=num_edges
        )
        edges = joined.select("node", F.coalesce("next", "root").alias("root"))
    return contracted


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set that links each node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _contract_partition_edges(batches: Batches) -> Iterator[Columns]:
    edge_batches = [
        [column.to_numpy() for column in batch.columns] for batch in batches
    ]
    if edge_batches:
        yield compute_star_edges(*np.hstack(edge_batches))
