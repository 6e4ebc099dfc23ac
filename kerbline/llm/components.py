"""Distributed connected components for graphs of any size.

Each task first contracts its own edges in bounded chunks. Components that span tasks are then merged
by the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). These use only min aggregations and joins, so no adjacency list is ever collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.storage import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Roots have no row of their own. Duplicate edges and self-loops are ignored.
    """
    edges = _orient_edges(edges)
    while True:
        edges = materialize(edges)
        coalesced = edges.coalesce(edges.count() // links_per_task + 1)
        edges = materialize(
            coalesced.mapInArrow(
                partial(_contract_chunks, size=links_per_task), "node long, root long"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("one", "other").filter("one != other")
    return endpoints.selectExpr(
        "bigint(greatest(one, other)) AS node", "bigint(least(one, other)) AS root"
    )


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] > size:
            yield _contract_edges(buffer[:, :size])
            buffer = buffer[:, size:]
    yield _contract_edges(buffer)


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a chunk of edges to one edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    return _orient_edges(
        edges.join(min_neighbours, "node")
        .select("root", "lowest")
        .union(min_neighbours)
    ).distinct()
