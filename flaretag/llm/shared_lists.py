"""Exact top-k inner product search using shared sorted lists (based on MAXIMUS: Abuzaid et al., 2019).

Queries with similar vectors are clustered. Given the maximum angle between a member and the cluster's centroid,
the triangle inequality for angles gives each row an upper bound on its score that holds for the whole cluster.
Rows are sorted by that bound once. The queries scan the sorted list in blocks, sharing one matrix multiplication
per block, and each stops early once the next bound shows that no remaining row can enter its results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flaretag.functions import arrays

_KMEANS_ITERATIONS = 4
_FIRST_STRETCH, _LONGEST_STRETCH = 64, 4096

# Well above the rounding error of an angle, so upper bounds are never underestimated.
_ANGLE_TOLERANCE = 1e-6


class LabeledVectors(NamedTuple):
    """Integer-valued vectors with their ids and numerically encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray) -> LabeledVectors:
        return LabeledVectors(*(column[indices] for column in self))


class RangeQueries(NamedTuple):
    """Queries that each reference one of the ``anchors`` and accept scores from ``low`` to ``high``, inclusive."""

    anchors: LabeledVectors
    anchor_nos: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SearchResults(NamedTuple):
    """Matches ordered by query and descending score, with the number of inner products computed."""

    search_nos: np.ndarray
    scores: np.ndarray
    ids: np.ndarray
    products: int


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Zero rows stay zero."""
    return vectors / np.maximum(lengths(vectors), np.finfo(np.float64).tiny)[:, None]


def spherical_kmeans(vectors: np.ndarray, cluster_size: int) -> np.ndarray:
    """Return each vector's spherical k-means cluster, targeting about ``cluster_size`` vectors per cluster."""
    points = normalize_rows(vectors).astype(np.float32)
    centroids = points[
        np.linspace(0, len(points) - 1, math.ceil(len(points) / cluster_size)).astype(
            int
        )
    ]
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.array_split(points, math.ceil(len(points) / _LONGEST_STRETCH))
        assignments = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        centroids = normalize_rows(sums).astype(np.float32)
    return assignments


class InnerProductIndex:
    """Index for finding the top ``limit`` rows whose label matches the anchor's, or differs if not ``same_label``.

    Rows with the anchor's own id are excluded. Ties are broken by the smaller id.
    """

    def __init__(self, rows: LabeledVectors, same_label: bool, limit: int):
        self._rows = rows
        self._same_label = same_label
        self._limit = limit
        self._lengths = lengths(rows.vectors)
        self._directions = normalize_rows(rows.vectors)

    def walk(self, queries: RangeQueries) -> SearchResults:
        """Return the top matches for every query in one cluster."""
        order, bounds = self._sorted_list(queries.anchors.vectors)
        query_norms = lengths(queries.anchors.vectors)[queries.anchor_nos]
        min_scores = queries.low.copy()
        active = np.flatnonzero(queries.low <= queries.high)
        top_k = np.zeros((3, 0), np.int64)
        num_products = 0
        active = active[np.argsort(queries.anchor_nos[active])]
        dtype = _select_exact_dtype(
            query_norms.max(initial=0) * self._lengths.max(initial=0)
        )
        for start, stop in _doubling_ranges(len(order)):
            active = active[query_norms[active] * bounds[start] >= min_scores[active]]
            if not len(active):
                break
            anchor_indices, inverse = np.unique(
                queries.anchor_nos[active], return_inverse=True
            )
            active_queries = RangeQueries(
                queries.anchors.take(anchor_indices),
                inverse,
                min_scores[active],
                queries.high[active],
            )
            matches = self._within_bands(
                active_queries, self._rows.take(order[start:stop]), dtype
            )
            num_products += matches.products

            candidates = np.hstack(
                [top_k, [active[matches.search_nos], matches.scores, matches.ids]]
            )
            candidates = candidates[
                :, np.lexsort((candidates[2], -candidates[1], candidates[0]))
            ]
            ranks = np.arange(candidates.shape[1]) - np.searchsorted(
                candidates[0], candidates[0]
            )
            top_k = candidates[:, ranks < self._limit]
            kth_best = candidates[:, ranks == self._limit - 1]
            min_scores[kth_best[0]] = kth_best[1]
        return SearchResults(*top_k, num_products)

    def _within_bands(
        self, queries: RangeQueries, rows: LabeledVectors, dtype: type
    ) -> SearchResults:
        """Return all ``rows`` that match each query, unsorted. Queries must be sorted by anchor.

        Scores are prefiltered by the overall range of their anchor's queries, so only a few need per-query checks.
        """
        anchors, (_, query_offsets, query_counts) = queries.anchors, np.unique(
            queries.anchor_nos, return_index=True, return_counts=True
        )
        scores = anchors.vectors.astype(dtype) @ rows.vectors.astype(dtype).T
        # Rounding a bound cannot move it past a score, since ``dtype`` represents every score exactly.
        min_scores = np.minimum.reduceat(queries.low, query_offsets).astype(dtype)[
            :, None
        ]
        max_scores = np.maximum.reduceat(queries.high, query_offsets).astype(dtype)[
            :, None
        ]
        anchor_indices, row_indices = np.divmod(
            np.flatnonzero((scores >= min_scores) & (scores <= max_scores)),
            len(rows.ids),
        )
        labels_match = anchors.labels[anchor_indices] == rows.labels[row_indices]
        queries_per_pair = query_counts[anchor_indices] * (
            (labels_match == self._same_label)
            & (anchors.ids[anchor_indices] != rows.ids[row_indices])
        )
        anchor_indices = anchor_indices.repeat(queries_per_pair)
        row_indices = row_indices.repeat(queries_per_pair)
        query_indices = query_offsets[anchor_indices] + arrays.places(queries_per_pair)
        pair_scores = scores[anchor_indices, row_indices].astype(np.int64)
        in_range = (pair_scores >= queries.low[query_indices]) & (
            pair_scores <= queries.high[query_indices]
        )
        return SearchResults(
            query_indices[in_range],
            pair_scores[in_range],
            rows.ids[row_indices[in_range]],
            scores.size,
        )

    def _sorted_list(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and upper bounds on their score with any normalized anchor, by descending bound."""
        unit_anchors = normalize_rows(anchors)
        centroid = normalize_rows(unit_anchors.sum(axis=0, keepdims=True))[0]
        max_angle = np.arccos(np.clip(unit_anchors @ centroid, -1, 1)).max()
        angle_gaps = np.arccos(np.clip(self._directions @ centroid, -1, 1)) - max_angle
        bounds = self._lengths * (np.cos(np.maximum(angle_gaps, 0)) + _ANGLE_TOLERANCE)
        order = np.argsort(-bounds)
        return order, bounds[order]


def _doubling_ranges(size: int) -> Iterator[tuple[int, int]]:
    """Yield ranges that double in length up to a cap, so each adds roughly k new results to the top k."""
    start = 0
    while start < size:
        stop = min(start + min(max(start, _FIRST_STRETCH), _LONGEST_STRETCH), size)
        yield start, stop
        start = stop


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents every partial sum of an inner product exactly, with one bit of headroom."""
    return (
        np.float32
        if max_score < 2.0**23
        else np.float64 if max_score < 2.0**52 else np.int64
    )
