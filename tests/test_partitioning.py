"""Test that partitioning, lookup and aggregation operators return exact results and spread hot keys across tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.operators.lookup import LookupTable, fits_broadcast_limit
from flaretag.operators.partitioning import (
    count_copies,
    add_row_index,
    expand_duplicates,
    salted_join,
    shuffle_into_waves,
    shuffle_rows,
    sort_by_hash,
)
from flaretag.operators.sums import TreeAggregator, weighted_mean_vectors
from flaretag.session import BROADCAST_BYTES_KEY
from tests.support import assert_same_rows, physical_plan, settings, tuples

NUM_ROWS = 60_000


@pytest.fixture
def fixed_partitions(spark):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
    ):
        yield


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    spark, as_if_large, fixed_partitions, how
):
    left_df = spark.range(NUM_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id AS payload"
    )
    right_df = spark.range(NUM_ROWS).selectExpr("id div 2 AS key", "id AS other")

    joined_df = salted_join(left_df, right_df, "key", how)

    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    assert largest_task_share(left_df.join(right_df, "key", how)) > 0.4
    assert largest_task_share(joined_df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_handles_skew_on_both_sides_with_single_join_and_scan(
    spark, as_if_large, fixed_partitions, how
):
    left_df = spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key", "id AS payload"
    )
    right_df = spark.range(NUM_ROWS // 2).selectExpr(
        "IF(id % 3 = 0, 8, id) AS key", "id AS other"
    )

    joined_df = salted_join(left_df, right_df, "key", how)

    assert [
        physical_plan(joined_df).count(node)
        for node in ("Join ", "Range (", "Scan ExistingRDD")
    ] == [1, 1, 1]
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    assert largest_task_share(joined_df) < 0.1


def test_salted_join_deduplicates_rows_for_skewed_and_unskewed_keys(spark, as_if_large):
    left_df = spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, 7, id div 4) AS key", "id % 2 AS payload"
    )
    right_df = spark.range(100).selectExpr("id AS key", "-id AS other")
    joined_df = salted_join(left_df, right_df, "key", "left", count_copies)
    assert_same_rows(joined_df, count_copies(left_df).join(right_df, "key", "left"))


def test_expand_duplicates_distributes_rows_across_partitions(spark, fixed_partitions):
    counts = {"hot": NUM_ROWS + 1, "edge": 1000, "over": 1001, None: 2, "one": 1}
    expanded_df = expand_duplicates(
        spark.createDataFrame(counts.items(), "text string, copies bigint")
    )
    assert_same_rows(
        expanded_df,
        [(text, i) for text, num_copies in counts.items() for i in range(num_copies)],
    )
    assert largest_task_share(expanded_df) < 0.15


def test_row_index_is_contiguous_across_partitions(spark, fixed_partitions):
    indexed_df, row_count = add_row_index(
        spark.range(NUM_ROWS).repartition(5).orderBy(F.desc("id")), "place"
    )
    assert row_count == NUM_ROWS
    assert indexed_df.where(F.col("id") + F.col("place") != NUM_ROWS - 1).isEmpty()
    assert largest_task_share(indexed_df) < 0.15


def test_sort_by_hash_orders_rows_across_partitions(spark):
    boundary_df = spark.createDataFrame(
        [(-(2**63),), (-1,), (0,), (2**63 - 1,)], "hash bigint"
    )
    rows = tuples(
        sort_by_hash(
            boundary_df.union(spark.range(1000).select(F.xxhash64("id"))), "hash"
        )
    )
    assert rows == sorted(rows)


def test_shuffled_order_is_independent_of_input_order_and_partitioning(spark):
    input_dfs = spark.range(6000), spark.range(6000).orderBy(F.desc("id")).repartition(
        3
    )
    first, second = (tuples(shuffle_rows(df, 6000, seed=1)) for df in input_dfs)
    assert first == second != sorted(first)


def test_broadcast_limit_is_measured_in_bytes(spark):
    with settings(spark, {BROADCAST_BYTES_KEY: 10_000}):
        assert fits_broadcast_limit(spark.range(100).selectExpr("string(id) AS word"))
        assert not fits_broadcast_limit(
            spark.range(1).selectExpr("repeat('é', 6000) AS word")
        )
        assert not fits_broadcast_limit(
            spark.range(1).selectExpr("array(repeat('a', 20000)) AS words")
        )
        assert not fits_broadcast_limit(
            spark.range(30).selectExpr("array_repeat(float(0), 100) AS vector")
        )


def look_up_squares(spark):
    lookup_df = spark.range(0, 3 * NUM_ROWS, 2).selectExpr(
        "id AS key", "id * id AS square"
    )
    df = spark.range(0, 3 * NUM_ROWS, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, array(2L, 2L), array(2L, id)) AS keys"
    )
    return LookupTable(lookup_df, "key").translate(df, "keys", "square", -1)


def assert_squares(df):
    expected_expr = "array(4L, CASE WHEN id % 3 = 0 THEN 4 WHEN id % 2 = 0 THEN id * id ELSE -1 END)"
    assert_same_rows(
        df.selectExpr("count(*)", f"count_if(keys = {expected_expr})"),
        [(3 * NUM_ROWS, 3 * NUM_ROWS)],
    )


def test_small_lookup_table_avoids_shuffle(spark):
    result_df = look_up_squares(spark)
    assert_squares(result_df)
    assert "Exchange" not in physical_plan(result_df)


def test_large_lookup_table_is_joined_in_blocks_without_skew(
    spark, as_if_large, fixed_partitions
):
    result_df = look_up_squares(spark)
    assert_squares(result_df)
    assert "Broadcast" not in physical_plan(result_df)
    assert largest_task_share(result_df) < 0.25


def test_lookup_limits_keys_per_block_for_long_arrays(spark, as_if_large):
    df = spark.range(0, 400, 1, 1).selectExpr(
        "array_repeat(1L, IF(id % 2 = 0, 10000, 1)) AS keys"
    )
    lookup = LookupTable(spark.range(5), "id")
    blocks_df = lookup.map(
        df,
        "keys",
        lambda _, matches: {"size": [len(matches.keys)]},
        "size int",
        block_rows=400,
    )
    block_sizes = [size for (size,) in tuples(blocks_df)]
    assert sum(block_sizes) == 200 * 10001 and max(block_sizes) <= 400 * 256


def test_tree_aggregator_merges_partial_sums(spark):
    aggregator = TreeAggregator(spark.range(0, 1000, 1, 20).where("id < 900"), fan_in=3)
    result = aggregator.of_batches(
        lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]), np.zeros(2)
    )
    assert result.tolist() == [900, sum(range(900))]


def test_weighted_means_span_arrow_batches(spark):
    vectors = np.arange(100, dtype=np.float32).reshape(50, 2)
    weights = 1.0 + np.arange(50) % 3
    rows = [(i % 4, vectors[i].tobytes(), float(weights[i])) for i in range(50)]
    expected = [
        (key, np.average(vectors[key::4], 0, weights[key::4]).astype("f").tobytes())
        for key in range(4)
    ]
    df = spark.createDataFrame(rows, "idx int, vector binary, weight float")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        assert_same_rows(weighted_mean_vectors(df, "idx"), expected)


def test_weighted_means_use_two_stage_aggregation_for_hot_keys(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 3)).astype("f")
    weights = rng.integers(1, 9, 600)
    rows = [(i % 2, vectors[i].tobytes(), float(weights[i])) for i in range(600)]
    df = spark.createDataFrame(rows, "idx int, vector binary, weight float")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        means_df = weighted_mean_vectors(df, "idx", most_copies=10**6)
        assert physical_plan(means_df).count("Exchange hashpartitioning") == 2
        actual = [
            np.frombuffer(vector, "f") for _, vector in sorted(means_df.collect())
        ]
    assert np.allclose(
        actual,
        [np.average(vectors[key::2], 0, weights[key::2]) for key in range(2)],
        atol=1e-6,
    )


def test_segment_sum_matches_naive_loop():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(9, 3))
    lengths = np.array([0, 5000, 1, 0, *[3] * 2000])
    indices = rng.integers(9, size=lengths.sum())
    expected = [
        matrix[segment].sum(axis=0)
        for segment in np.split(indices, np.cumsum(lengths)[:-1])
    ]
    assert np.allclose(arrays.segment_sum(matrix, indices, lengths), expected)


def test_waves_are_balanced_contain_each_row_once_and_use_partition_pruning(spark):
    waves = shuffle_into_waves(
        spark.range(6000), 6000, seed=1, rows_per_task=1000, rows_per_wave=2500
    )
    rows_by_wave = list(map(tuples, waves))
    assert list(map(len, rows_by_wave)) == pytest.approx([2000] * 3, rel=0.1)
    assert_same_rows([row for wave in rows_by_wave for row in wave], spark.range(6000))
    assert "PartitionFilters: [isnotnull(wave_no" in physical_plan(waves[0])


def test_tree_aggregator_combines_partial_sums_locally_without_repartition(
    spark, monkeypatch
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000, 1, num_partitions)
    monkeypatch.setattr(type(df), "repartition", None)
    result = TreeAggregator(df, fan_in=max(num_partitions - 1, 2)).of_batches(
        lambda batch: np.array([len(batch)]), np.zeros(1)
    )
    assert result.tolist() == [1000]


def test_large_lookup_excludes_most_frequent_keys_from_block_join(spark):
    with settings(spark, {BROADCAST_BYTES_KEY: 100}):
        result_df = look_up_squares(spark)
    assert_squares(result_df)
    plan = physical_plan(result_df)
    assert "CoGroups" in plan and "LeftAnti" in plan
