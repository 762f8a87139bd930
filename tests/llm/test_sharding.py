import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from flaretag.llm import queries
from flaretag.llm.sharding import ShardLeaf, ShardTree, assign_shards, write_shards
from tests.llm.support import (
    documents,
    make_skewed_id_df,
    largest_task_share,
    make_edge_case_rows,
    read_stored_rows,
)
from tests.support import assert_same_rows, settings

KEYS = np.random.default_rng(5).integers(-(2**63), 2**63, 40_000)


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for row in sharded_df.select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def splitmix64(seed, step):
    bits = (seed + (step + 1) * 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> shift) * factor % 2**64
    return bits ^ bits >> 31


def reference_tree_descent(leaves, key):
    def rendezvous_score(path, key_hash):
        node_hash = splitmix64(
            key_hash ^ xxhash.xxh64_intdigest(repr(path).encode()), 0
        )
        return -math.log(((node_hash >> 11) + 1) / 2**53) / sum(
            leaf.weight for leaf in leaves if leaf[: len(path)] == path
        )

    region_states = {
        leaf[:1]: (rendezvous_score(leaf[:1], splitmix64(key, 0)), 0) for leaf in leaves
    }
    while True:
        region = path = min(region_states, key=region_states.get)
        cumulative_score, attempt = region_states[region]
        while len(path) < 3:
            children = {
                leaf[: len(path) + 1] for leaf in leaves if leaf[: len(path)] == path
            }
            path = min(
                children,
                key=lambda child: rendezvous_score(child, splitmix64(key, attempt)),
            )
        if next(leaf.is_open for leaf in leaves if leaf[:3] == path):
            return path[2]
        region_states[region] = (
            cumulative_score + rendezvous_score(region, splitmix64(key, attempt + 1)),
            attempt + 1,
        )


def test_shard_assignment_matches_reference_tree_descent():
    leaves = [
        ShardLeaf(f"region {i // 6}", i // 2, i, 1 + i % 3, is_open=i % 4 > 0)
        for i in range(16)
    ]
    expected = [
        reference_tree_descent(leaves, key % 2**64) for key in KEYS[:2000].tolist()
    ]
    assert ShardTree(leaves).locate(KEYS[:2000]).tolist() == expected


def test_task_skew_stays_below_2x_with_null_ids_and_duplicates(spark):
    sharded_df = assign_shards(make_skewed_id_df(spark), ShardTree.regular(40))
    assert largest_task_share(spark, lambda: sharded_df.where("slot >= 0")) < 2 / 8
    assert_contiguous_slots(sharded_df)


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard():
    before = ShardTree.regular(1).locate(KEYS)
    for num_shards in range(2, 51):
        after = ShardTree.regular(num_shards).locate(KEYS)
        assert set(after[after != before]) == {num_shards - 1}
        assert np.bincount(after) == pytest.approx(len(KEYS) / num_shards, rel=0.15)
        before = after


def test_reweighting_rebalances_by_moving_keys_only_into_changed_subtrees():
    leaves = [
        ShardLeaf(f"region {i // 6}", f"rack {i // 2}", i, 1 + i % 3) for i in range(18)
    ]
    reweighted_leaves = [leaves[0]._replace(weight=6), *leaves[1:]]
    before = ShardTree(leaves).locate(KEYS)
    after = ShardTree(reversed(reweighted_leaves)).locate(KEYS)
    weights = np.array([leaf.weight for leaf in reweighted_leaves])
    assert np.bincount(after) / len(KEYS) == pytest.approx(
        weights / weights.sum(), rel=0.12
    )

    sources = before[before != after]
    targets = after[before != after]
    assert (targets < 6).all()
    assert (targets[sources < 6] < 2).all()
    assert (targets[sources < 2] == 0).all()


@pytest.mark.parametrize(
    "places",
    [
        [],
        [ShardLeaf(0, 0, 0, is_open=False)],
        [ShardLeaf(0, 0, 0, 0.0)],
        [ShardLeaf(0, 0, 1), ShardLeaf(0, 1, 1)],
    ],
)
def test_rejects_invalid_trees(places):
    with pytest.raises(ValueError):
        ShardTree(places)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    rows = [(i, "text") for i in range(300)] + make_edge_case_rows()
    tree = ShardTree.regular(5)
    docs_df = documents(spark, rows, shard=["old"] * len(rows))
    write_shards(docs_df, tree, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(written_df)
    assert_same_rows(written_df.drop("shard", "slot"), docs_df.drop("shard"))
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        reassigned_df = assign_shards(documents(spark, rows[::-1], partitions=1), tree)
        assert_same_rows(
            *(
                df.select("doc_id", "text", "shard", "slot")
                for df in (reassigned_df, written_df)
            )
        )
    assert assign_shards(documents(spark, []), tree).count() == 0


def test_query_assigns_shard_to_every_document(spark, sample_dir):
    sharded_df = queries.hash_tree_shards(spark, sample_dir)
    texts = [(doc_id, text.encode()) for doc_id, text in read_stored_rows(sample_dir)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_contiguous_slots(sharded_df)
    assignments = sharded_df.select("shard", "grown_shard").collect()
    assert {shard for shard, _ in assignments} == set(range(40))
    assert {new_shard for shard, new_shard in assignments if new_shard != shard} == {40}
