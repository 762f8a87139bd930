"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child derives an exponential waiting time from the key, with a rate equal to its weight,
and the key is routed to the child with the shortest time (based on Weil et al., "CRUSH", 2006). A child's draw
is independent of its siblings, so changing a weight only moves keys into or out of the subtrees whose
weight changed.

A leaf can also be vacant: it keeps its weight but rejects keys, which are retried after advancing its region to
the next draw. Opening a vacant leaf changes no weights or draws, so keys only move into that shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.llm.corpus import count_duplicate_rows, row_hash, get_shuffle_partitions
from flaretag.operators.partitioning import expand_duplicates

_VACANT_SHARD = -1
_STRIPES_PER_TASK = 8


class ShardLeaf(NamedTuple):
    """A leaf of the shard tree. Open shards receive keys in proportion to their ``weight``."""

    region: str | int
    rack: str | int
    shard: int
    weight: float = 1.0
    is_open: bool = True


class _Node:
    def __init__(self, leaves: Sequence[ShardLeaf], depth: int):
        self.weight = sum(leaf.weight for leaf in leaves)
        self._salt = np.uint64(xxhash.xxh64_intdigest(repr(leaves[0][:depth]).encode()))
        self._shard = leaves[0].shard if leaves[0].is_open else _VACANT_SHARD
        leaves_by_child = defaultdict(list)
        for leaf in leaves if depth < 3 else ():
            leaves_by_child[leaf[depth]].append(leaf)
        self.children = [
            _Node(child_leaves, depth + 1) for child_leaves in leaves_by_child.values()
        ]

    def wait(self, hashes: np.ndarray) -> np.ndarray:
        uniform = (
            (arrays.random_bits(hashes ^ self._salt, 0) >> np.uint64(11)) + 1
        ) / 2.0**53
        return -np.log(uniform) / self.weight

    def descend(self, hashes: np.ndarray) -> np.ndarray:
        shards = np.full(len(hashes), self._shard, np.int32)
        if self.children:
            selected = np.argmin(
                [child.wait(hashes) for child in self.children], axis=0
            )
            for child_index in np.unique(selected):
                shards[selected == child_index] = self.children[child_index].descend(
                    hashes[selected == child_index]
                )
        return shards


class ShardTree:
    """Maps keys to shards deterministically, based only on the key and the tree's leaves."""

    def __init__(self, leaves: Iterable[ShardLeaf]):
        self.places = sorted(leaves, key=lambda leaf: leaf.shard)
        if not any(leaf.is_open for leaf in self.places):
            raise ValueError("the tree needs an open shard")
        if (
            len({leaf.shard for leaf in self.places}) < len(self.places)
            or self.places[0].shard < 0
        ):
            raise ValueError("shard numbers must be distinct and not negative")
        if not all(leaf.weight > 0 for leaf in self.places):
            raise ValueError("weights must be positive; close a place to empty it")
        self._regions = _Node(self.places, 0).children

    @classmethod
    def regular(
        cls, num_shards: int, racks_per_region: int = 3, shards_per_rack: int = 4
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0, that fill racks and regions in order.

        The rest of the last region is vacant. Adding one shard to a tree of any size only moves keys into the new shard.
        """
        shards_per_region = racks_per_region * shards_per_rack
        shard_ids = range(-(-num_shards // shards_per_region) * shards_per_region)
        return cls(
            ShardLeaf(
                shard // shards_per_region,
                shard // shards_per_rack,
                shard,
                is_open=shard < num_shards,
            )
            for shard in shard_ids
        )

    def locate(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard for each 64-bit key hash."""
        shards = np.full(len(hashes), _VACANT_SHARD, np.int32)
        attempts = np.zeros((len(self._regions), len(hashes)), np.int64)
        arrival_times = np.array(
            [region.wait(arrays.random_bits(hashes, 0)) for region in self._regions]
        )
        while len(pending := np.flatnonzero(shards == _VACANT_SHARD)):
            selected = arrival_times[:, pending].argmin(axis=0)
            for region_index in np.unique(selected):
                region, rows = (
                    self._regions[region_index],
                    pending[selected == region_index],
                )
                shards[rows] = region.descend(
                    arrays.random_bits(hashes[rows], attempts[region_index, rows])
                )
                attempts[region_index, rows] += 1
                arrival_times[region_index, rows] += region.wait(
                    arrays.random_bits(hashes[rows], attempts[region_index, rows])
                )
        return shards

    def shard_of(self, doc_id: Column) -> Column:
        """Return a column with the shard for each id. All null ids map to the same shard."""

        @F.arrow_udf("int")
        def locate(hashes: pa.Array) -> pa.Array:
            return pa.array(self.locate(hashes.to_numpy()))

        return locate(F.xxhash64(doc_id.cast("long")))


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, giving a pseudorandom read order independent of input partitioning
    and order. Duplicate rows get consecutive slots. Existing ``shard`` or ``slot`` columns are replaced. No task
    processes a whole shard or all rows of a null or repeated id: each stripe of the hash range is numbered
    separately and then offset, and duplicate rows are shuffled as one row with a count.
    """
    distinct_df, has_duplicates = count_duplicate_rows(docs.drop("shard", "slot"))
    sort_key = F.shiftrightunsigned(row_hash(distinct_df), 1)
    copies = F.col("copies")
    stripe = F.shiftright(
        F.shiftright(sort_key, 32) * (_STRIPES_PER_TASK * get_shuffle_partitions(docs)),
        31,
    )
    # Make the column non-nullable so the join below does not re-evaluate the UDF for an inferred null filter.
    shard = F.coalesce(tree.shard_of(F.col("row.doc_id")), F.lit(_VACANT_SHARD))
    sharded_df = distinct_df.withColumns(
        {"shard": shard, "stripe": stripe, "ticket": sort_key}
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("shard").orderBy("stripe"))
    stripe_sizes_df = sharded_df.groupBy("shard", "stripe").agg(
        F.sum(copies).alias("rows")
    )
    offsets_df = stripe_sizes_df.withColumn("offset", cumulative_rows - F.col("rows"))
    stripe_window = Window.partitionBy("shard", "stripe").orderBy(
        "ticket", "row.doc_id"
    )
    slot = (
        F.col("offset")
        + F.sum(copies).over(stripe_window.rowsBetween(Window.unboundedPreceding, 0))
        - copies
    )
    indexed_df = sharded_df.join(offsets_df, ["shard", "stripe"]).select(
        "row", "shard", slot.alias("slot"), copies
    )
    if has_duplicates:
        indexed_df = expand_duplicates(indexed_df).withColumn(
            "slot", F.col("slot") + F.col("copy_no")
        )
    return indexed_df.select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, tree: ShardTree, output_dir: str) -> None:
    """Write Parquet partitioned by shard, with each file sorted by slot. ``output_dir`` must not exist yet."""
    assign_shards(docs, tree).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
