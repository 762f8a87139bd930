"""Shared streaming helpers for deduplication and exactly-once writes to a store.

Each query keeps its checkpoint under its table's location. Spark reuses the batch ID when it replays
a micro-batch after a restart, and the store uses that ID as the load ID to make writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flaretag.functions import arrays
from flaretag.sources.store import ROWS, IncrementalTable, Store

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row for each key, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side combine. Duplicates are therefore dropped within each
    Arrow batch before the shuffle, so that a hot key does not overload its state partition.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> arrays.Columns:
        indexed_keys = pa.table(batch.select(key_columns)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        first_rows = indexed_keys.group_by(key_columns, use_threads=False).aggregate(
            [("row", "min")]
        )
        return arrays.batch_to_columns(
            batch.take(first_rows["row_min"].combine_chunks())
        )

    return arrays.map_batches(stream, deduplicate_batch, stream.schema).dropDuplicates(
        list(key_columns)
    )


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep deduplication state off the executor heap, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


def start(
    stream: DataFrame,
    location: str,
    batch_handler: Callable[[int, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_id, batch)`` for each micro-batch.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available input and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            # Stateful queries must consume each batch in full, and ``batch_handler`` may read it twice.
            batch.persist().count()
            batch_handler(batch_id, batch)
        finally:
            batch.unpersist()

    return _start_query(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        location,
        trigger_interval,
    )


def write_files(
    stream: DataFrame, location: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append rows to a Parquet directory using Spark's file sink. ``spark.read`` sees only committed batches."""
    return _start_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", location),
        location,
        trigger_interval,
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{location}/_progress")
    with _default_to_rocksdb_state_store(spark):
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()


def append_rows(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and append the result to the table at ``location``."""
    store = Store(stream.sparkSession, location)

    def append_batch(batch_id: int, batch: DataFrame) -> None:
        store.append(batch_id, {ROWS: transform(batch)})
        store.merge_recent_parts()

    return start(stream, location, append_batch, trigger_interval)


def update_totals(
    stream: DataFrame,
    compute_counts: Callable[[DataFrame], DataFrame],
    table: IncrementalTable,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Apply ``compute_counts`` to each micro-batch and merge the result into the running totals in ``table``."""
    return start(
        stream,
        table.store.location,
        lambda batch_id, batch: table.apply(batch_id, compute_counts(batch)),
        trigger_interval,
    )
