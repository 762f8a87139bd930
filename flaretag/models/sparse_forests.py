"""Random forests on sparse, non-negative vectors, trained with one Spark job per level for all trees and targets.

MLlib stores a bin for every feature of every row and repeats its passes for each target. Text features are almost
all zero, so here each row block stores an inverted index from each candidate split (``feature > threshold``) to the
rows that match it. In each level's job, tasks build histograms of those rows by node and class, a shuffle merges the
histograms by tree and node range, and only the best splits are collected to the driver.

Features are subsampled per tree and depth. Along any path from the root, this is as independent as sampling per
node, and tasks only read the sampled features. Counts are exact, so block boundaries do not affect the trees.
"""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flaretag.functions import arrays
from flaretag.functions.arrays import pack_counts, take_unchecked, unpack_counts
from flaretag.functions.columns import named
from flaretag.functions.trees import (
    SPLIT_CRITERIA,
    TreeLevel,
    ForestNodes,
    find_best_splits,
    predict_class_probabilities,
)
from flaretag.session import checkpoint, checkpoint_and_clean_shuffles

# As in MLlib, bin edges are estimated from a sample of this size. The trees are trained on all rows.
_THRESHOLD_SAMPLE_ROWS = 10_000

_FEWEST_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 200_000
_MAX_SKEW_RATIO = 1.15
_ANSWERS_PER_BLOCK = 5_000_000
_TASKS_PER_NODE_RANGE = 32
_LEVELS_PER_CHECKPOINT = 6

# Poisson(1) CDF of the number of times a row appears in a tree's bootstrap sample.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(15)])

_BLOCKS_SCHEMA = (
    "rows int, answers binary, targets binary, weights binary, nodes array<binary>"
)
_COUNTS_SCHEMA = "tree int, node_range int, cells binary, sizes binary"
_LEVELS_SCHEMA = "tree int, node_range int, level binary"

# Tree assembly makes many small NumPy calls, so concurrent threads would mostly contend for the GIL.
_ASSEMBLY_LOCK = threading.Lock()


@dataclass(frozen=True)
class TreeSettings:
    """Tree training hyperparameters. Each split considers ``split_columns`` features."""

    trees: int
    max_depth: int
    min_leaf_rows: int
    max_bins: int
    split_columns: int
    seed: int


def _compute_bin_thresholds(
    sample: pa.StructArray, width: int, max_bins: int
) -> list[np.ndarray]:
    """Return each feature's thresholds: zero, followed by the edges of roughly equal-frequency bins."""
    _, columns, values = arrays.sparse_vectors_to_coo(sample)

    def compute_edges(sorted_values: np.ndarray) -> np.ndarray:
        num_bins = max(
            min(
                math.ceil(max_bins * len(sorted_values) / max(len(sample), 1)),
                max_bins - 1,
            ),
            1,
        )
        return np.union1d(
            np.float32([0]),
            sorted_values[len(sorted_values) * np.arange(1, num_bins) // num_bins],
        )

    end_offsets = np.cumsum(np.bincount(columns, minlength=width))
    return list(
        map(
            compute_edges,
            np.split(values[np.lexsort((values, columns))], end_offsets[:-1]),
        )
    )


class _TrainingPlan:
    """Training metadata shared by all tasks. Trees are indexed by bootstrap sample, then criterion, then target."""

    def __init__(
        self,
        settings: TreeSettings,
        criteria: Sequence[str],
        targets: int,
        classes: int,
        thresholds: list[np.ndarray],
    ):
        self.settings = settings
        self.targets = targets
        self.classes = classes
        self.forests = list(product(criteria, range(targets)))
        self.questions_per_column = np.array(list(map(len, thresholds)))
        self.column = arrays.owners(self.questions_per_column)
        self.threshold = np.concatenate(thresholds)
        self._questions = {}

    def questions(self, sample_idx: int, depth: int) -> np.ndarray:
        """Return the candidate split IDs for a bootstrap sample's trees at ``depth``."""
        if (sample_idx, depth) not in self._questions:
            rng = np.random.default_rng([self.settings.seed % 2**64, sample_idx, depth])
            subset_size = (
                self.settings.split_columns if depth < self.settings.max_depth else 0
            )
            feature_mask = rng.permutation(len(self.questions_per_column)) < subset_size
            self._questions[sample_idx, depth] = np.flatnonzero(
                feature_mask[self.column]
            )
        return self._questions[sample_idx, depth]

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[arrays.Columns]:
        """Pack ``(features, targets, ticket)`` rows into bounded-size blocks, with all rows at the root nodes."""
        buffer, size = [], 0
        for batch in batches:
            buffer.append(
                (batch.drop_columns("features"), *self._answers(batch["features"]))
            )
            size += len(batch) + len(buffer[-1][1])
            if size >= _ANSWERS_PER_BLOCK:
                yield self._block(*zip(*buffer))
                buffer, size = [], 0
        if size:
            yield self._block(*zip(*buffer))

    def tree(self, sample_idx: int, levels: Sequence[TreeLevel]) -> ForestNodes:
        """Assemble a fitted tree from its levels."""
        split_ids = [
            np.append(0, self.questions(sample_idx, depth))[level.choices]
            for depth, level in enumerate(levels)
        ]
        return ForestNodes.of_levels(
            levels,
            *(
                values[np.concatenate(split_ids)]
                for values in (self.column, self.threshold)
            ),
        )

    def _answers(self, vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        rows, columns, values = arrays.sparse_vectors_to_coo(vectors)
        num_splits = self.questions_per_column[columns]
        split_ids = (np.cumsum(self.questions_per_column)[columns] - num_splits).repeat(
            num_splits
        ) + arrays.places(num_splits)
        is_match = values.repeat(num_splits) > self.threshold[split_ids]
        return split_ids[is_match], rows.repeat(num_splits)[is_match]

    def _block(
        self,
        batches: Sequence[pa.RecordBatch],
        split_ids: Sequence[np.ndarray],
        row_indices: Sequence[np.ndarray],
    ) -> arrays.Columns:
        block = pa.concat_batches(batches)
        offsets = np.cumsum([0, *map(len, batches)])
        num_trees = self.settings.trees
        match_keys = np.concatenate(
            [
                ids * len(block) + offset + rows
                for ids, offset, rows in zip(split_ids, offsets, row_indices)
            ]
        )
        match_keys.sort()
        uniform_draws = (
            arrays.random_bits(
                block["ticket"].to_numpy(), np.arange(num_trees)[:, None]
            )
            / 2.0**64
        )
        return {
            "rows": [len(block)],
            "answers": [pack_counts(np.diff(match_keys, prepend=0))],
            "targets": [
                pack_counts(arrays.to_matrix(block["targets"], self.targets).T)
            ],
            "weights": [
                pack_counts(
                    np.searchsorted(_POISSON_CDF, uniform_draws)
                    if num_trees > 1
                    else np.ones(len(block))
                )
            ],
            "nodes": [[None] * (num_trees * len(self.forests))],
        }


class _RowBlock:
    """A decoded row block within a task. Node IDs start at 1 in each level; 0 marks a row that reached a leaf."""

    def __init__(self, row: pa.RecordBatch, plan: _TrainingPlan):
        match_deltas, targets, weights = (
            unpack_counts(row[name][0].as_py())
            for name in ("answers", "targets", "weights")
        )
        self._plan = plan
        self._rows = row["rows"][0].as_py()
        self._nodes = row["nodes"].flatten()
        self._answers = np.cumsum(match_deltas, out=match_deltas)
        self._starts = np.searchsorted(
            self._answers, np.arange(len(plan.column) + 1) * self._rows
        )
        self._answers -= (np.arange(len(plan.column)) * self._rows).repeat(
            np.diff(self._starts)
        )
        self._targets = targets.astype(np.min_scalar_type(plan.classes)).reshape(
            -1, self._rows
        )
        self._weights = weights.astype(np.uint8).reshape(-1, self._rows)

    def nodes(
        self, sample_idx: int, depth: int, pending_splits: Mapping[int, list]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return ``(tree ID, node assignments)`` for each active tree of a bootstrap sample.

        ``pending_splits`` holds the splits chosen since the assignments were last checkpointed.
        """
        num_forests = len(self._plan.forests)
        in_bag_rows = np.flatnonzero(self._weights[sample_idx])
        tree_ids = list(
            filter(
                pending_splits.__contains__,
                range(sample_idx * num_forests, (sample_idx + 1) * num_forests),
            )
        )
        packed_nodes = (self._nodes[tree_id].as_py() for tree_id in tree_ids)
        assignments = [
            unpack_counts(packed) if packed else np.ones_like(in_bag_rows)
            for packed in packed_nodes
        ]
        levels = list(zip(*map(pending_splits.get, tree_ids)))
        for level_depth, level in enumerate(levels, depth - len(levels)):
            match_matrix = self._answer_table(sample_idx, level_depth)
            for nodes, splits in zip(assignments, level):
                offsets = take_unchecked(splits.astype(np.int64) * self._rows, nodes)
                is_match = take_unchecked(
                    match_matrix.ravel(), np.add(offsets, in_bag_rows, out=offsets)
                )
                np.add(
                    take_unchecked(
                        np.where(splits, 2 * np.cumsum(splits > 0) - 1, 0), nodes
                    ),
                    is_match,
                    out=nodes,
                )
        return zip(tree_ids, assignments)

    def counts(
        self, sample_idx: int, depth: int, pending_splits: Mapping[int, list]
    ) -> Iterator[tuple]:
        """Yield each active tree of a bootstrap sample with its histogram keys and counts for ``find_best_splits``."""
        num_classes = self._plan.classes
        in_bag_rows = np.flatnonzero(self._weights[sample_idx])
        keys_per_node = (1 + len(self._plan.questions(sample_idx, depth))) * num_classes
        rows, split_indices = self._answering_yes(sample_idx, depth)
        rows = np.append(np.arange(len(in_bag_rows)), rows)
        offsets = np.append(np.zeros_like(in_bag_rows), split_indices) * num_classes
        weights = self._weights[sample_idx, in_bag_rows][rows].astype(np.float64)
        targets = self._targets.take(in_bag_rows, axis=1)
        for tree_id, nodes in self.nodes(sample_idx, depth, pending_splits):
            _, target_idx = self._plan.forests[tree_id % len(self._plan.forests)]
            keys = take_unchecked(nodes * keys_per_node + targets[target_idx], rows)
            keys, counts = arrays.sum_by_key(np.add(keys, offsets, out=keys), weights)
            num_leaf_keys = np.searchsorted(keys, keys_per_node)
            yield tree_id, keys[num_leaf_keys:], counts[num_leaf_keys:]

    def _answer_table(self, sample_idx: int, depth: int) -> np.ndarray:
        """Build a level's boolean match matrix, indexed by candidate split (from 1) and row.

        Split 0 is reserved for leaves and is always false. All trees of a bootstrap sample share the matrix, so each
        does one lookup per row instead of scanning all matches.
        """
        split_ids = self._plan.questions(sample_idx, depth).tolist()
        match_matrix = np.zeros((1 + len(split_ids), self._rows), bool)
        for row_mask, split_id in zip(match_matrix[1:], split_ids):
            row_mask[
                self._answers[self._starts[split_id] : self._starts[split_id + 1]]
            ] = True
        return match_matrix

    def _answering_yes(
        self, sample_idx: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's row index within the bootstrap sample and 1-based split index within the level."""
        split_ids = self._plan.questions(sample_idx, depth)
        is_in_bag = self._weights[sample_idx] > 0
        rows_by_split = [
            self._answers[self._starts[split_id] : self._starts[split_id + 1]]
            for split_id in split_ids
        ]
        rows = np.concatenate([self._answers[:0], *rows_by_split])
        split_indices = np.arange(1, len(split_ids) + 1).astype(
            np.min_scalar_type(len(split_ids))
        )
        in_bag_matches = np.flatnonzero(is_in_bag.take(rows))
        return (np.cumsum(is_in_bag) - 1).take(
            rows.take(in_bag_matches)
        ), split_indices.repeat(np.diff(self._starts)[split_ids]).take(in_bag_matches)


def _balance_partitions(
    df: DataFrame, num_partitions: int, num_tasks: int
) -> DataFrame:
    """Rebalance similarly sized input partitions across ``num_tasks``, since every level waits for its largest task.

    Shuffles only if coalescing would leave too much skew.
    """
    is_balanced = (
        math.ceil(num_partitions / num_tasks)
        <= _MAX_SKEW_RATIO * num_partitions / num_tasks
    )
    return (
        df.coalesce(num_tasks) if is_balanced else df.repartition(num_tasks, "ticket")
    )


def _update_node_assignments(
    blocks_df: DataFrame,
    plan: _TrainingPlan,
    depth: int,
    pending_splits: Mapping[int, list],
) -> DataFrame:
    """Checkpoint the blocks with node assignments at ``depth``, so later levels need not traverse from the roots."""

    def update_block(row: pa.RecordBatch) -> arrays.Columns:
        block = _RowBlock(row, plan)
        sample_indices = range(plan.settings.trees)
        assignments = {
            tree_id: pack_counts(nodes)
            for i in sample_indices
            for tree_id, nodes in block.nodes(i, depth, pending_splits)
        }
        return {
            **arrays.batch_to_columns(row),
            "nodes": [
                list(
                    map(assignments.get, range(len(sample_indices) * len(plan.forests)))
                )
            ],
        }

    build_batch = arrays.make_batch_builder(_BLOCKS_SCHEMA)
    return checkpoint(
        blocks_df.mapInArrow(
            lambda batches: map(
                build_batch, map(update_block, arrays.slice_batches(batches, 1))
            ),
            _BLOCKS_SCHEMA,
        )
    )


def _compute_next_levels(
    blocks_df: DataFrame,
    num_tasks: int,
    plan: _TrainingPlan,
    depth: int,
    pending_splits: Mapping,
    node_counts: Mapping,
) -> dict:
    """Compute each active tree's level at ``depth``, serialized as one part per node range.

    ``node_counts`` gives each tree's number of nodes at that depth.
    """
    num_ranges = math.ceil(num_tasks / _TASKS_PER_NODE_RANGE)
    builders = {
        schema: (arrays.to_struct_type(schema).names, arrays.make_batch_builder(schema))
        for schema in (_COUNTS_SCHEMA, _LEVELS_SCHEMA)
    }

    def to_batch(rows: Sequence[tuple], schema: str) -> pa.RecordBatch:
        names, build_batch = builders[schema]
        return build_batch(
            {name: [row[i] for row in rows] for i, name in enumerate(names)}
        )

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in arrays.slice_batches(batches, 1):
            block = _RowBlock(row, plan)
            for sample_idx in range(plan.settings.trees):
                keys_per_node = (
                    1 + len(plan.questions(sample_idx, depth))
                ) * plan.classes
                histograms = []
                for tree_id, keys, counts in block.counts(
                    sample_idx, depth, pending_splits
                ):
                    bounds = np.searchsorted(
                        keys,
                        (
                            1
                            + node_counts[tree_id]
                            * np.arange(1, num_ranges)
                            // num_ranges
                        )
                        * keys_per_node,
                    )
                    for node_range, (range_keys, range_counts) in enumerate(
                        zip(np.split(keys, bounds), np.split(counts, bounds))
                    ):
                        if len(range_keys):
                            histograms.append(
                                (
                                    tree_id,
                                    node_range,
                                    pack_counts(np.diff(range_keys, prepend=0)),
                                    pack_counts(range_counts),
                                )
                            )
                yield to_batch(histograms, _COUNTS_SCHEMA)

    def select_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_histograms = defaultdict(list)
        level_parts = []
        for batch in batches:
            for row in batch.to_pylist():
                partial_histograms[row["tree"], row["node_range"]].append(row)
        for (tree_id, node_range), rows in partial_histograms.items():
            sample_idx, forest_idx = divmod(tree_id, len(plan.forests))
            keys = np.concatenate(
                [np.cumsum(unpack_counts(row["cells"])) for row in rows]
            )
            keys, counts = arrays.sum_by_key(
                keys, np.concatenate([unpack_counts(row["sizes"]) for row in rows])
            )
            num_splits, (criterion, _) = (
                1 + len(plan.questions(sample_idx, depth)),
                plan.forests[forest_idx],
            )
            level = find_best_splits(
                keys,
                counts,
                num_splits,
                plan.classes,
                criterion,
                plan.settings.min_leaf_rows,
            )
            level_parts.append((tree_id, node_range, level.pack()))
        yield to_batch(level_parts, _LEVELS_SCHEMA)

    if num_tasks == 1:
        levels_df = blocks_df.mapInArrow(
            lambda batches: select_splits(build_histograms(batches)), _LEVELS_SCHEMA
        )
    else:
        levels_df = (
            blocks_df.mapInArrow(build_histograms, _COUNTS_SCHEMA)
            .repartition(num_tasks, "tree", "node_range")
            .mapInArrow(select_splits, _LEVELS_SCHEMA)
        )
    levels = defaultdict(list)
    for row in levels_df.toArrow().sort_by("node_range").to_pylist():
        levels[row["tree"]].append(row["level"])
    return levels


def grow_forests(
    examples: DataFrame,
    width: int,
    targets: int,
    classes: int,
    settings: TreeSettings,
    criteria: Sequence[str],
) -> list[list[ForestNodes]]:
    """Train one forest per criterion and target on all checkpointed ``(features, targets)`` rows.

    ``features`` is a sparse vector of size ``width``, and each target value is a class index below ``classes``.
    Bootstrap samples are determined by the seed and the row positions in ``examples``.
    """
    if unknown_criteria := [
        criterion for criterion in criteria if criterion.lower() not in SPLIT_CRITERIA
    ]:
        raise ValueError(
            f"unknown criterion {unknown_criteria[0]!r}: choose from {tuple(SPLIT_CRITERIA)}"
        )
    num_rows = examples.count()
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    hashed_df = examples.withColumn(
        "ticket", F.xxhash64(F.lit(settings.seed), F.monotonically_increasing_id())
    )
    sample = (
        hashed_df.where(
            F.col("ticket") % max(num_rows // _THRESHOLD_SAMPLE_ROWS, 1) == 0
        )
        .select("features")
        .toArrow()
    )
    thresholds = _compute_bin_thresholds(
        sample["features"].combine_chunks(), width, settings.max_bins
    )
    plan = _TrainingPlan(
        settings,
        [criterion.lower() for criterion in criteria],
        targets,
        classes,
        thresholds,
    )

    num_tasks = min(
        math.ceil(num_rows / _FEWEST_ROWS_PER_TASK),
        num_cores * math.ceil(num_rows / _MOST_ROWS_PER_TASK / num_cores),
    )
    build_batch = arrays.make_batch_builder(_BLOCKS_SCHEMA)
    balanced_df = _balance_partitions(
        hashed_df, examples.rdd.getNumPartitions(), num_tasks
    )
    blocks_df = checkpoint_and_clean_shuffles(
        balanced_df.mapInArrow(
            lambda batches: map(build_batch, plan.blocks(batches)), _BLOCKS_SCHEMA
        )
    )
    pending_splits = {
        tree_id: [] for tree_id in range(settings.trees * len(plan.forests))
    }
    node_counts = dict.fromkeys(pending_splits, 1)
    levels = defaultdict(list)
    depth = 0
    while pending_splits:
        if depth % _LEVELS_PER_CHECKPOINT == 0 and 0 < depth < settings.max_depth:
            blocks_df, pending_splits = _update_node_assignments(
                blocks_df, plan, depth, pending_splits
            ), {tree_id: [] for tree_id in pending_splits}
        new_levels, previous_splits, pending_splits = (
            _compute_next_levels(
                blocks_df, num_tasks, plan, depth, pending_splits, node_counts
            ),
            pending_splits,
            {},
        )
        for tree_id, parts in new_levels.items():
            levels[tree_id].append(parts)
            splits = np.append(0, TreeLevel.unpack(parts).choices)
            if splits.any():
                pending_splits[tree_id] = [
                    *previous_splits[tree_id],
                    splits.astype(np.min_scalar_type(splits.max())),
                ]
                node_counts[tree_id] = 2 * np.count_nonzero(splits)
        depth += 1

    # A tiny dataset can produce an empty bootstrap sample. Its tree predicts a uniform class distribution.
    uniform_leaf = TreeLevel(
        np.array([0]), np.array([classes]), np.arange(classes), np.ones(classes)
    )
    with _ASSEMBLY_LOCK:
        trees = [
            plan.tree(
                tree_id // len(plan.forests),
                list(map(TreeLevel.unpack, levels.pop(tree_id, []))) or [uniform_leaf],
            )
            for tree_id in range(settings.trees * len(plan.forests))
        ]
    forests = iter(
        ForestNodes.joined(trees[forest_idx :: len(plan.forests)])
        for forest_idx in range(len(plan.forests))
    )
    return [[next(forests) for _ in range(targets)] for _ in criteria]


class SparseForestClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """A ``pyspark.ml`` estimator that fits a single random forest on sparse vectors of size ``width``."""

    def __init__(self, settings: TreeSettings, criterion: str, width: int):
        super().__init__()
        self._settings = settings
        self._criterion = criterion
        self._width = width

    def _fit(self, dataset: DataFrame) -> SparseForestModel:
        features = named(self.getFeaturesCol())
        target = named(self.getLabelCol()).cast("int")
        num_classes = dataset.agg(F.max(target)).first()[0] + 1
        examples_df = dataset.select(
            features.alias("features"), F.array(target).alias("targets")
        )
        ((trees,),) = grow_forests(
            examples_df, self._width, 1, num_classes, self._settings, [self._criterion]
        )
        return self._copyValues(SparseForestModel(trees, num_classes))


class SparseForestModel(Model, HasFeaturesCol, HasPredictionCol):
    """A fitted forest that appends the most probable class as the prediction column."""

    def __init__(self, trees: ForestNodes, classes: int):
        super().__init__()
        self.trees, self.classes = trees, classes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees
        num_classes = self.classes
        features_col = self.getFeaturesCol()
        prediction_col = self.getPredictionCol()

        def predict(batch: pa.RecordBatch) -> arrays.Columns:
            (class_probs,) = predict_class_probabilities(
                [trees], batch[features_col], num_classes
            )
            return {
                **arrays.batch_to_columns(batch),
                prediction_col: class_probs.argmax(axis=1).astype(np.float64),
            }

        return arrays.map_batches(
            dataset,
            predict,
            StructType([*dataset.schema]).add(prediction_col, "double"),
        )
