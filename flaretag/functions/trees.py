"""Decision trees over sparse vectors, stored as flat NumPy arrays: histogram-based split selection and inference."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flaretag.functions import arrays
from flaretag.functions.arrays import take_unchecked

_ROWS_PER_BATCH = 2048
_STEPS_PER_PASS = 5
_MIN_GAIN = 1e-12


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


# Criterion -> (function from a class count to its term, function from the term sum and node size to node purity).
SPLIT_CRITERIA = {
    "gini": (np.square, lambda term_sum, size: term_sum / np.maximum(size, 1)),
    "entropy": (_x_log_x, lambda term_sum, size: term_sum - _x_log_x(size)),
}


class TreeLevel(NamedTuple):
    """The nodes at one depth of a tree. Each split has two children in the next level, left (condition false) first."""

    choices: np.ndarray
    """Per node, the 1-based index of its split among the level's candidates, or 0 for a leaf."""
    class_counts: np.ndarray
    """Per node, the number of entries it has in ``classes`` and ``sizes``."""
    classes: np.ndarray
    sizes: np.ndarray

    def pack(self) -> bytes:
        """Compress all fields in one call. A forest has thousands of small levels, so per-call overhead matters."""
        return arrays.pack_counts(np.concatenate([[len(self.choices)], *self]))

    @classmethod
    def unpack(cls, parts: Sequence[bytes]) -> TreeLevel:
        """Deserialize a level from packed parts that hold consecutive node ranges."""
        unpacked = list(map(arrays.unpack_counts, parts))
        by_node = np.concatenate(
            [part[1 : 1 + 2 * part[0]].reshape(2, -1) for part in unpacked], axis=1
        )
        by_class = np.concatenate(
            [part[1 + 2 * part[0] :].reshape(2, -1) for part in unpacked], axis=1
        )
        return cls(*by_node, *by_class)


def _segment_argmax(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of each segment's first maximum."""
    starts = np.cumsum(lengths) - lengths
    max_indices = np.flatnonzero(
        values == np.maximum.reduceat(values, starts).repeat(lengths)
    )
    return max_indices[np.searchsorted(max_indices, starts)]


def find_best_splits(
    bin_ids: np.ndarray,
    sizes: np.ndarray,
    num_candidates: int,
    num_classes: int,
    criterion: str,
    min_leaf_rows: int,
) -> TreeLevel:
    """Find each node's best split from the per-class counts of rows that satisfy each candidate's condition.

    ``bin_ids`` must be ascending and encoded as ``(node * num_candidates + candidate) * num_classes + class``.
    Every row satisfies candidate 0, so a node keeps it unless another candidate improves purity.
    """
    term, purity = SPLIT_CRITERIA[criterion]
    splits, class_ids = np.divmod(bin_ids, num_classes)
    nodes, candidates = np.divmod(splits, num_candidates)
    right_counts = sizes.astype(np.float64)
    is_total = candidates == 0
    nodes, totals = nodes - nodes[0], right_counts[is_total]
    node_sizes, node_terms = (
        np.bincount(nodes[is_total], values) for values in (totals, term(totals))
    )
    node_class_keys = nodes * num_classes + class_ids
    parent_counts = totals[np.searchsorted(node_class_keys[is_total], node_class_keys)]

    starts = np.flatnonzero(np.diff(splits, prepend=-1))
    parents = nodes[starts]
    right_sizes = np.add.reduceat(right_counts, starts)
    left_sizes = node_sizes[parents] - right_sizes
    left_terms = node_terms[parents] + np.add.reduceat(
        term(parent_counts - right_counts) - term(parent_counts), starts
    )
    split_purity = purity(
        np.add.reduceat(term(right_counts), starts), right_sizes
    ) + purity(left_terms, left_sizes)
    gains = (split_purity - purity(node_terms, node_sizes)[parents]) / node_sizes[
        parents
    ]
    gains[
        (np.minimum(right_sizes, left_sizes) < max(min_leaf_rows, 1))
        | (gains < _MIN_GAIN)
    ] = 0
    best = starts[_segment_argmax(gains, np.bincount(parents))]
    return TreeLevel(
        candidates[best],
        np.bincount(nodes[is_total]),
        class_ids[is_total],
        sizes[is_total],
    )


class ForestNodes(NamedTuple):
    """The nodes of a forest. A row descends to ``child``, or to ``child + 1`` if its feature exceeds the threshold.

    A leaf is its own child, has an infinite threshold, and has ``class_counts`` entries in ``classes`` and ``shares``.
    """

    roots: np.ndarray
    child: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    class_counts: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    @classmethod
    def of_levels(
        cls, levels: Sequence[TreeLevel], column: np.ndarray, threshold: np.ndarray
    ) -> ForestNodes:
        """Build one tree from its levels, pruning each subtree whose leaves all predict the same class to a leaf."""
        choices, class_counts, classes, sizes = map(np.concatenate, zip(*levels))
        is_split = choices > 0
        node_ids = arrays.owners(class_counts)
        child = 2 * np.cumsum(is_split) - 1
        majority_class = classes[_segment_argmax(sizes, class_counts)]
        level_ends = np.cumsum([np.count_nonzero(level.choices) for level in levels])
        for splits in reversed(np.split(np.flatnonzero(is_split), level_ends)):
            left_class = majority_class[child[splits]]
            right_class = majority_class[child[splits] + 1]
            majority_class[splits] = np.where(left_class == right_class, left_class, -1)
        is_mixed = majority_class < 0
        is_retained = np.append(True, is_mixed[is_split].repeat(2))
        is_internal = is_mixed[is_retained]
        is_leaf_entry = (is_retained & ~is_mixed)[node_ids]
        return cls(
            np.zeros(1, np.int64),
            np.where(
                is_internal, 2 * np.cumsum(is_internal) - 1, np.arange(len(is_internal))
            ),
            column[is_retained].astype(np.int32),
            np.where(is_internal, threshold[is_retained], np.inf).astype(np.float32),
            np.where(is_internal, 0, class_counts[is_retained]).astype(np.int32),
            classes[is_leaf_entry].astype(np.int32),
            (sizes / np.bincount(node_ids, sizes)[node_ids])[is_leaf_entry],
        )

    @classmethod
    def joined(cls, parts: Sequence[ForestNodes]) -> ForestNodes:
        """Concatenate the trees of all parts into one forest."""
        offsets = np.cumsum([0, *(len(part.child) for part in parts)])
        shifted = (
            p._replace(roots=p.roots + offset, child=p.child + offset)
            for p, offset in zip(parts, offsets)
        )
        return cls(*map(np.concatenate, zip(*shifted)))

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match ``pyspark.ml``."""
        return len(self.roots)

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``features`` in each tree, flattened in row-major order.

        Many rows visit the same nodes, so the matrix is read in column-major order. Finished traversals are
        dropped from the active set, so that a few deep paths do not cause extra work for the rest.
        """
        values = features.ravel("F")
        rows = np.tile(np.arange(len(features)), len(self.roots))
        leaf_ids = self.roots.repeat(len(features))
        offsets = np.multiply(self.column, len(features), dtype=np.int64)
        paths, nodes = np.arange(len(leaf_ids)), leaf_ids
        while len(paths):
            for _ in range(_STEPS_PER_PASS):
                indices = take_unchecked(offsets, nodes)
                is_above = take_unchecked(
                    values, np.add(indices, rows, out=indices)
                ) > self.threshold.take(nodes)
                nodes = take_unchecked(self.child, nodes) + is_above
            leaf_ids[paths] = nodes
            active = np.flatnonzero(take_unchecked(self.child, nodes) != nodes)
            paths = take_unchecked(paths, active)
            rows = take_unchecked(rows, active)
            nodes = take_unchecked(nodes, active)
        return leaf_ids.reshape(len(self.roots), len(features)).ravel("F")

    def mean_shares(self, leaves: np.ndarray, num_classes: int) -> np.ndarray:
        """Return each row's class probabilities, averaged over its ``leaves``."""
        lengths = self.class_counts[leaves]
        num_trees = len(self.roots)
        indices = (np.cumsum(self.class_counts)[leaves] - lengths).repeat(
            lengths
        ) + arrays.places(lengths)
        bin_ids = (
            arrays.owners(lengths) // num_trees * num_classes + self.classes[indices]
        )
        return (
            np.bincount(
                bin_ids, self.shares[indices], len(leaves) // num_trees * num_classes
            ).reshape(-1, num_classes)
            / num_trees
        )


def predict_class_probabilities(
    forests: Sequence[ForestNodes], vectors: pa.StructArray, num_classes: int
) -> list[np.ndarray]:
    """Return a ``(len(vectors), num_classes)`` probability matrix per forest. Requires at least one sparse vector."""
    batch_leaves = []
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        batch = vectors.slice(start, _ROWS_PER_BATCH)
        rows, columns, values = arrays.sparse_vectors_to_coo(batch)
        features = np.zeros(
            (len(batch), batch.field("size")[0].as_py()), np.float32, "F"
        )
        features[rows, columns] = values
        batch_leaves.append([forest.leaves(features) for forest in forests])
    return [
        forest.mean_shares(np.concatenate(leaves), num_classes)
        for forest, leaves in zip(forests, zip(*batch_leaves))
    ]
