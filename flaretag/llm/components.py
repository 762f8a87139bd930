"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.llm.corpus import salted_join, write_staging_table


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def connected_components(
    input_edges: DataFrame, max_local_edges: int = 100_000
) -> DataFrame:
    """Return ``(node, root)`` for ``(node, other)`` edges. Nodes share a root if and only if they are connected.

    Each iteration contracts every node into its first neighbour under a new random ordering, which shrinks any graph
    by a constant fraction (Bögeholz et al., "In-database connected component analysis", 2020). Adjacency lists
    are never collected, so high-degree nodes cause no skew. Once an iteration leaves at most ``max_local_edges``
    edges, a single task resolves them and the roots are propagated back through the contractions. Nodes with only
    self-loops are omitted.
    """
    contractions = []
    edges = _normalize_edges(input_edges)
    while not contractions or edges.count() > max_local_edges:
        contractions.append(_contract_edges(edges, F.lit(len(contractions))))
        # Each pass relabels one endpoint and reverses the edge.
        for _ in range(2):
            edges = salted_join(edges, contractions[-1], "node").select(
                F.col("other").alias("node"), F.col("root").alias("other")
            )
        edges = _normalize_edges(edges)

    def resolve_roots(edge_table: pa.Table) -> pa.Table:
        return pa.table(
            list(
                compute_spanning_edges(
                    *(column.to_numpy() for column in edge_table.columns)
                )
            ),
            ["node", "root"],
        )

    roots = edges.groupBy().applyInArrow(resolve_roots, "node bigint, root bigint")
    for contraction in reversed(contractions):
        final_roots = write_staging_table(
            roots.select(F.col("node").alias("root"), F.col("root").alias("final")),
            "roots",
        )
        roots = salted_join(contraction, final_roots, "root", "left").select(
            "node", F.coalesce("final", "root").alias("root")
        )
    return roots


def _contract_edges(edges: DataFrame, seed: Column) -> DataFrame:
    neighbour = F.min_by("other", F.xxhash64(seed, "other"))
    root = F.when(
        F.xxhash64(seed, neighbour) < F.xxhash64(seed, "node"), neighbour
    ).otherwise(F.col("node"))
    symmetric_edges = edges.union(edges.select("other", "node"))
    return write_staging_table(
        symmetric_edges.groupBy("node").agg(root.alias("root")), "merges"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return write_staging_table(
        edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct(),
        "links",
    )
