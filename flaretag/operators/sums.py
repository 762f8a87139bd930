"""Aggregation of NumPy arrays across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays

PartitionSummarizer = Callable[[Iterable[pa.RecordBatch]], np.ndarray]

_FAN_IN = 32
_COPIES_PER_SALT = 10_000


class TreeAggregator:
    """Reduces each partition of a DataFrame to a fixed-size array and sums the results.

    Uses tree aggregation, so at most ``fan_in`` arrays are merged in one place. With many partitions,
    each core first combines some of them locally, without a shuffle. The input is read for every
    sum, so it should be checkpointed.
    """

    def __init__(self, rows: DataFrame, fan_in: int = _FAN_IN):
        self._rows = rows
        self._tasks = rows.rdd.getNumPartitions()
        self._fan_in = fan_in

    def of_batches(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray], zero_value: np.ndarray
    ) -> np.ndarray:
        """Sum ``batch_fn`` over all Arrow batches. Its results must have the shape of ``zero_value``."""
        return self.of_tasks(lambda batches: sum(map(batch_fn, batches)), zero_value)

    def of_tasks(
        self, summarize: PartitionSummarizer, zero_value: np.ndarray
    ) -> np.ndarray:
        """Apply ``summarize`` to each partition's batches and sum the results."""
        dtype = zero_value.dtype

        def merge_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            return sum(
                np.frombuffer(value.as_buffer(), dtype)
                for batch in batches
                for value in batch["sum"]
            )

        def aggregate_partitions(
            rows: DataFrame, partition_fn: PartitionSummarizer
        ) -> DataFrame:
            def process_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                result = partition_fn(batches)
                if isinstance(result, np.ndarray):
                    yield pa.record_batch(
                        {"sum": [result.astype(dtype, copy=False).tobytes()]}
                    )

            return rows.mapInArrow(process_partition, "sum binary")

        sums_df = aggregate_partitions(self._rows, summarize)
        num_partitions = self._tasks
        num_cores = self._rows.sparkSession.sparkContext.defaultParallelism
        if num_partitions > max(self._fan_in, num_cores):
            num_partitions = num_cores * math.ceil(
                num_partitions / self._fan_in / num_cores
            )
            sums_df = aggregate_partitions(sums_df.coalesce(num_partitions), merge_sums)
        while num_partitions > self._fan_in:
            num_partitions = math.ceil(num_partitions / self._fan_in)
            sums_df = aggregate_partitions(
                sums_df.repartition(num_partitions), merge_sums
            )
        return (
            zero_value.ravel() + merge_sums(sums_df.toArrow().to_batches())
        ).reshape(zero_value.shape)


def weighted_mean_vectors(
    rows: DataFrame, key: str, most_copies: int = 1, input_dtype: type = np.float32
) -> DataFrame:
    """Compute the mean ``vector`` per integer ``key``, weighted by ``weight`` and packed as bytes.

    Each partition is sorted by key and aggregated as a stream, so a key's rows need not fit in memory.
    ``most_copies`` is the maximum number of rows per key. If it is large, rows are first salted and
    partially aggregated so that no single task processes all of a key's rows. Input vectors have type
    ``input_dtype``; the means are always single-precision.
    """
    schema = rows.select(key, "vector", F.col("weight").cast("double")).schema
    build_batch = arrays.make_batch_builder(schema)

    def compute_means(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        vectors = arrays.pack_rows(sums[:, 1:] / sums[:, :1])
        return build_batch(
            {key: keys, "vector": vectors, "weight": sums[:, 0].astype(np.float64)}
        )

    def aggregate(
        dtype: type, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending_key = pending_sum = None
        for batch in batches:
            weights = batch["weight"].to_numpy()[:, None]
            weighted_rows = np.hstack(
                [weights, weights * arrays.unpack_rows(batch["vector"], dtype)]
            )
            keys, lengths = np.unique(batch[key].to_numpy(), return_counts=True)
            sums = arrays.segment_sum(
                weighted_rows, np.arange(len(weighted_rows)), lengths
            )
            if pending_key is not None and pending_key[0] == keys[0]:
                sums[0] += pending_sum[0]
            elif pending_key is not None:
                yield compute_means(pending_key, pending_sum)
            yield compute_means(keys[:-1], sums[:-1])
            pending_key, pending_sum = keys[-1:], sums[-1:]
        if pending_key is not None:
            yield compute_means(pending_key, pending_sum)

    if most_copies > _COPIES_PER_SALT:
        salt = F.pmod(
            F.xxhash64("vector", "weight"),
            F.lit(math.ceil(most_copies / _COPIES_PER_SALT)),
        )
        rows = (
            rows.repartition(key, salt)
            .sortWithinPartitions(key)
            .mapInArrow(partial(aggregate, input_dtype), schema)
        )
        input_dtype = np.float32
    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(partial(aggregate, input_dtype), schema)
        .drop("weight")
    )
