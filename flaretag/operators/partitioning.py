"""Partitioning utilities that mitigate data skew from hot keys and heavily duplicated rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flaretag.functions.columns import array_literal, get_hashable_columns
from flaretag.session import (
    SMALL_INPUT_BYTES_KEY,
    get_byte_limit,
    checkpoint,
    new_folder,
)

# Size range in which an input with few files is worth repartitioning across the cores.
_MIN_BYTES_PER_TASK = 64 << 10
_MAX_REPARTITION_BYTES_PER_CORE = 32 << 20

_MAX_HOT_KEYS = 10_000
_COPIES_PER_CHUNK = 1000

# Training defaults: the number of rows per task, and the number of rows processed before
# the per-task models are averaged (one wave).
ROWS_PER_TASK = 5_000
ROWS_PER_WAVE = 50_000_000


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. Used only to choose between equivalent plans."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the input is too small for skew to matter or to justify a skew detection pass."""
    return _estimate_size_bytes(rows) < get_byte_limit(
        rows.sparkSession, SMALL_INPUT_BYTES_KEY
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a few small files across the cores. Large inputs have enough splits and are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(rows)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    needs_repartition = (
        size_bytes < num_cores * _MAX_REPARTITION_BYTES_PER_CORE
        and max(len(rows.inputFiles()), 1) < num_partitions
    )
    return rows.repartition(num_partitions) if needs_repartition else rows


def shuffle_rows(
    rows: DataFrame, row_count: int, seed: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Shuffle rows so that their order and partitioning depend only on their content and the seed.

    Each partition holds about ``rows_per_task`` rows regardless of table or cluster size, so training
    produces the same model however the input was stored. Input rows should be distinct.
    """
    num_partitions = max(math.ceil(row_count / rows_per_task), 1)
    hashed_df = rows.withColumn("_ticket", F.xxhash64(F.lit(seed), *rows.columns))
    return (
        hashed_df.repartition(num_partitions, "_ticket")
        .sortWithinPartitions("_ticket")
        .drop("_ticket")
    )


def shuffle_into_waves(
    rows: DataFrame,
    row_count: int,
    seed: int,
    rows_per_task: int = ROWS_PER_TASK,
    rows_per_wave: int = ROWS_PER_WAVE,
) -> list[DataFrame]:
    """Randomly split rows into equal waves of up to about ``rows_per_wave`` and apply ``shuffle_rows`` to each.

    Training processes waves in order, so the number of sequential steps grows with the table. Multiple
    waves are written partitioned by wave, so reading one does not scan the others.
    """
    num_waves, waves = max(math.ceil(row_count / rows_per_wave), 1), [rows]
    if num_waves > 1:
        spark = rows.sparkSession
        row_hash = F.xxhash64(F.lit("wave"), F.lit(seed), *rows.columns)
        assigned_df = rows.withColumn("wave_no", F.pmod(row_hash, F.lit(num_waves)))
        path = new_folder(spark, "waves")
        assigned_df.hint("rebalance", "wave_no").write.partitionBy("wave_no").parquet(
            path
        )
        stored_df = spark.read.schema(assigned_df.schema).parquet(path)
        waves = [
            stored_df.where(F.col("wave_no") == wave_no).drop("wave_no")
            for wave_no in range(num_waves)
        ]
    return [
        shuffle_rows(wave, math.ceil(row_count / num_waves), seed, rows_per_task)
        for wave in waves
    ]


def drop_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Duplicates are combined map-side before the shuffle."""
    return rows.distinct()


def count_copies(rows: DataFrame, name: str = "copies") -> DataFrame:
    """Count the occurrences of each distinct row. Duplicates are combined map-side before the shuffle."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(name))


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy_no``.

    Rows with very many copies are first split into chunks that are distributed across partitions.
    """
    last_copy = F.col("copies") - 1
    first_copy = F.col("_first_copy")
    unchunked_df = rows.where(last_copy < _COPIES_PER_CHUNK).withColumn(
        "_first_copy", F.lit(0).cast("long")
    )
    chunk_size = F.greatest(F.ceil(F.sqrt("copies")), F.lit(_COPIES_PER_CHUNK))
    chunked_df = (
        rows.where(last_copy >= _COPIES_PER_CHUNK)
        .withColumn(
            "_first_copy", F.explode(F.sequence(F.lit(0), last_copy, chunk_size))
        )
        .repartition(
            _get_num_shuffle_partitions(rows), *get_hashable_columns(rows), first_copy
        )
    )
    copy_numbers = F.sequence(
        first_copy, F.least(first_copy + chunk_size - 1, last_copy)
    )
    return (
        unchunked_df.unionByName(chunked_df)
        .withColumn("copy_no", F.explode(copy_numbers))
        .drop("copies", first_copy)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    how: str = "inner",
    collapse: Callable[[DataFrame], DataFrame] = drop_copies,
) -> DataFrame:
    """Inner or left join ``collapse(left)`` to ``right``, salting hot keys to spread them across tasks.

    Uses one join over one full scan of each side; hot key detection rereads only the left join key.
    Each side has a salt, which is 0 for ordinary keys. When a key is hot on one side, that side's rows are
    salted by a hash of their content, and the key's rows on the other side are replicated to every salt.
    """
    if is_small_input(left):
        return collapse(left).join(right, join_key, how)
    num_salts, right = _get_num_shuffle_partitions(left), checkpoint(
        right.where(F.col(join_key).isNotNull())
    )
    left_hot_keys, right_hot_keys = (
        find_hot_keys(side, join_key, num_salts) for side in (left, right)
    )
    # Without hot keys, deduplication and the join share a single shuffle.
    deduplicated_df = collapse(
        left if left_hot_keys or right_hot_keys else left.repartition(join_key)
    )
    if not (left_hot_keys or right_hot_keys):
        return deduplicated_df.join(right, join_key, how)

    def is_hot_key(hot_keys: set) -> Column:
        return F.when(F.col(join_key).isNull(), None in hot_keys).otherwise(
            F.col(join_key).isin(hot_keys - {None})
        )

    def add_salts(
        rows: DataFrame,
        salt_col: str,
        hot_keys: set,
        other_salt_col: str,
        other_hot_keys: set,
    ) -> DataFrame:
        salt = F.when(
            is_hot_key(hot_keys), F.pmod(F.hash(*rows.columns), F.lit(num_salts))
        ).otherwise(0)
        exploded_salt = F.explode(
            F.sequence(
                F.lit(0), F.when(is_hot_key(other_hot_keys), num_salts - 1).otherwise(0)
            )
        )
        return rows.select(
            "*", salt.alias(salt_col), exploded_salt.alias(other_salt_col)
        )

    salted_right_df = add_salts(
        right, "_right_salt", right_hot_keys, "_left_salt", left_hot_keys
    ).withColumn("_matched", F.lit(True))
    salted_left_df = add_salts(
        deduplicated_df, "_left_salt", left_hot_keys, "_right_salt", right_hot_keys
    )
    joined_df = salted_left_df.join(
        salted_right_df, [join_key, "_left_salt", "_right_salt"], how
    )
    # A key that is hot on the right always has matches, but not necessarily under every salt.
    return joined_df.where(F.col("_matched") | ~is_hot_key(right_hot_keys)).drop(
        "_left_salt", "_right_salt", "_matched"
    )


def find_hot_keys(rows: DataFrame, key: str, num_partitions: int) -> set:
    """Return keys with more than one partition's share of the rows, using exact counts combined map-side."""
    max_keys = min(max(num_partitions, 20), _MAX_HOT_KEYS)
    counts_df = rows.rollup(key).agg(
        F.count("*").alias("_rows"), F.grouping(key).alias("_is_total")
    )
    top_counts = counts_df.orderBy(F.desc("_is_total"), F.desc("_rows")).take(
        max_keys + 1
    )
    return {
        row[key]
        for row in top_counts[1:]
        if row["_rows"] > max(top_counts[0]["_rows"] / max_keys, 1)
    }


def _get_num_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at one per core for small inputs."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_small_input(rows)
        else num_partitions
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a one-based ``rank``.

    Spark applies the limit within each partition before the shuffle, so very large groups stay cheap.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(F.col("rank") <= limit)


def sort_by_hash(rows: DataFrame, hash_col: str) -> DataFrame:
    """Sort by a 64-bit hash. Hashes are uniformly distributed, so range boundaries need no sampling pass."""
    num_partitions = _get_num_shuffle_partitions(rows)
    partition_id = F.shiftright(
        (F.shiftright(hash_col, 32) + (1 << 31)) * num_partitions, 32
    )
    return rows.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions(hash_col)


def add_row_index(sorted_df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based index to sorted rows and return them with the row count.

    Each partition is indexed locally; only one summary row per partition is collected. The checkpoint
    fixes the range boundaries, which Spark resamples every time a sort is executed.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    checkpointed_df = checkpoint(sorted_df.withColumns(position_cols))
    partition_stats = sorted(
        checkpointed_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    row_count = 0
    for partition_id, first_row_id, partition_size in partition_stats:
        offsets[partition_id] = row_count - first_row_id
        row_count += partition_size
    row_index = F.col("_serial") + array_literal(offsets, "bigint")[F.col("_range")]
    return (
        checkpointed_df.withColumn(name, row_index).drop("_range", "_serial"),
        row_count,
    )
