"""Seeded train/test splits grouped by id, independent of row order and partitioning."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import deterministic_uniform
from flaretag.operators.partitioning import add_row_index

log = logging.getLogger(__name__)

# Split defaults: the fraction of ids held out, the seed, and the number of cross-validation folds.
TEST_SHARE = 0.25
SEED = 135
FOLDS = 3


def _validate_test_share(test_share: float) -> None:
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must be between 0 and 1, not {test_share}")


def _hash_id(seed: int) -> Column:
    """Hash ``id`` into a pseudorandom sort key. xxHash64 permutes 64-bit values, so ids never collide."""
    return F.xxhash64(F.lit(seed), F.col("id").cast("bigint"))


def split_name(is_test: Column) -> Column:
    """Map ``is_test`` to ``test`` or ``train``."""
    return F.when(is_test, "test").otherwise("train")


def is_stable_test_id(test_share: float = TEST_SHARE, seed: int = SEED) -> Column:
    """Return whether ``id`` is held out. Ids are sampled independently, so the split is stable as the table grows."""
    _validate_test_share(test_share)
    return deterministic_uniform(F.lit(seed), F.col("id").cast("bigint")) < test_share


@dataclass(frozen=True)
class TrainTestSplit:
    """A test set and training folds of exact sizes, defined as consecutive ranges of id hashes.

    Only the first hash of each fold is stored, so applying the split requires no join.
    """

    test_share: float
    seed: int
    folds: int
    fold_starts: tuple[int, ...]

    @property
    def fold(self) -> Column:
        """The zero-based fold of a row's ``id``, or null for the test set."""
        fold = F.lit(None).cast("int")
        for fold_index, start_hash in enumerate(self.fold_starts):
            fold = F.when(_hash_id(self.seed) >= start_hash, fold_index).otherwise(fold)
        return fold

    @property
    def is_test(self) -> Column:
        """Whether a row's ``id`` is held out for testing."""
        return (
            _hash_id(self.seed) < self.fold_starts[0]
            if self.fold_starts
            else F.lit(True)
        )


def build_exact_split(
    rows: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    folds: int = FOLDS,
) -> TrainTestSplit:
    """Hold out exactly ``ceil(test_share * n)`` of the ``n`` ids and split the rest evenly into folds."""
    _validate_test_share(test_share)
    if folds < 1:
        raise ValueError(f"folds must be at least 1, not {folds}")
    hashes_df = rows.select(_hash_id(seed).alias("ticket")).distinct()
    indexed_df, num_ids = add_row_index(hashes_df.orderBy("ticket"), "place")
    num_test_ids = math.ceil(num_ids * Fraction(str(test_share)))
    fold_size, remainder = divmod(num_ids - num_test_ids, folds)
    fold_offsets = [
        num_test_ids + fold * fold_size + min(fold, remainder) for fold in range(folds)
    ]
    boundary_rows = indexed_df.where(F.col("place").isin(fold_offsets)).collect()
    log.info(
        "held out %d of %d ids: test share %s, seed %d",
        num_test_ids,
        num_ids,
        test_share,
        seed,
    )
    return TrainTestSplit(
        test_share, seed, folds, tuple(sorted(row["ticket"] for row in boundary_rows))
    )
