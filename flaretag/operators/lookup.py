"""Look up every token of a text in a lookup table of any size.

Exploding texts into tokens, joining and regrouping would shuffle every token twice and send all
occurrences of ``the`` to one task. Instead, token arrays stay intact and one of two strategies is used:

* If the table's measured size is within ``spark.flaretag.broadcastBytes``, it is broadcast, avoiding a shuffle.
* Otherwise rows are grouped into blocks of bounded size, and a join fetches only the entries each block needs.
  A key is fetched once per block however often it occurs, so neither frequent tokens nor heavily duplicated
  texts cause skew. Entries for hot keys (the most frequent keys shared across blocks) are broadcast instead,
  up to the size limit, so only rare keys are fetched. When row order does not matter, rows with no rare keys
  are processed map-side and only the remaining rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from flaretag.functions import arrays
from flaretag.functions.columns import named, total
from flaretag.operators.partitioning import is_small_input, salted_join
from flaretag.session import BROADCAST_BYTES_KEY, get_byte_limit, checkpoint

BLOCK_ROWS = 10_000

_MAX_HOT_KEYS = 200_000
_TYPICAL_KEYS_PER_ROW = 256
_OFFSET_BYTES = 4
_MAX_VALUE_BYTES = 16
_VALUE_BYTES = {
    BooleanType: 1,
    ByteType: 1,
    IntegerType: 4,
    FloatType: 4,
    LongType: 8,
    DoubleType: 8,
}


@dataclass(frozen=True)
class LookupMatches:
    """The result of matching a batch of key lists against a lookup table."""

    entries: pa.RecordBatch
    """Lookup table rows sorted by key, including at least those the batch needs."""
    keys: pa.Array
    """The flattened keys of all lists."""
    positions: pa.Array
    """Each key's row index in ``entries``, or null if unmatched."""
    lengths: np.ndarray
    """The number of keys in each list."""

    @property
    def rows(self) -> int:
        """The number of key lists in the batch."""
        return len(self.lengths)

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the list index and the ``entries`` row index of each matched key."""
        is_found = self.positions.is_valid().to_numpy(zero_copy_only=False)
        return (
            arrays.owners(self.lengths)[is_found],
            self.positions.drop_null().to_numpy(),
        )


def _match_keys(
    key_lists: pa.ListArray, entries: pa.RecordBatch, key: str
) -> LookupMatches:
    keys = key_lists.flatten()
    return LookupMatches(
        entries,
        keys,
        _find_key_positions(keys, entries[key]),
        arrays.list_lengths(key_lists),
    )


def _find_key_positions(keys: pa.Array, sorted_keys: pa.Array) -> pa.Array:
    """Return each key's index in ``sorted_keys``, or null if it is absent.

    Uses binary search instead of hashing when the table is larger than the batch.
    """
    if len(sorted_keys) <= len(keys):
        return pc.index_in(keys, sorted_keys)
    encoded = keys.dictionary_encode()
    distinct_keys = encoded.dictionary
    positions = np.zeros(len(encoded.dictionary), np.int32)
    for bit in reversed(range(len(sorted_keys).bit_length())):
        candidates = np.minimum(positions + (1 << bit), len(sorted_keys) - 1)
        positions = np.where(
            pc.less_equal(sorted_keys.take(candidates), distinct_keys),
            candidates,
            positions,
        )
    is_missing = pc.not_equal(sorted_keys.take(positions), distinct_keys).to_numpy(
        zero_copy_only=False
    )
    return pa.array(positions, mask=is_missing).take(encoded.indices)


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + _OFFSET_BYTES
    if isinstance(data_type, StructType):
        return sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return F.lit(_VALUE_BYTES.get(type(data_type), _MAX_VALUE_BYTES))
    element_type = data_type.elementType
    if type(element_type) in _VALUE_BYTES:
        content_bytes = F.array_size(value) * _VALUE_BYTES[type(element_type)]
    else:
        content_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _value_bytes(x, element_type)
        )
    return F.coalesce(content_bytes, F.lit(0)) + _OFFSET_BYTES


def fits_broadcast_limit(table: DataFrame, overhead_per_row: int = 0) -> bool:
    """Check whether the table's measured (not estimated) size is within the broadcast limit."""
    size_exprs = [
        total(_value_bytes(named(field.name), field.dataType)) for field in table.schema
    ]
    measured_bytes = table.agg(F.count("*") * overhead_per_row, *size_exprs).first()
    return sum(measured_bytes) < get_byte_limit(table.sparkSession, BROADCAST_BYTES_KEY)


def broadcast_or_salted_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join distinct rows to a checkpointed table, using a broadcast join if it fits or a salted join if not."""
    return (
        df.join(F.broadcast(table), key, how)
        if fits_broadcast_limit(table)
        else salted_join(df, table, key, how)
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose key is in the single-column ``keys``. With few keys, ``df`` is not shuffled."""
    (key,), distinct_keys = keys.columns, keys.distinct()
    return (
        df.join(distinct_keys, key)
        if is_small_input(df)
        else broadcast_or_salted_join(df, checkpoint(distinct_keys), key)
    )


def _assign_blocks(df: DataFrame, keys: str, block_rows: int) -> DataFrame:
    """Assign a shared ``_block`` id to consecutive rows. Rows with many keys go into separate, smaller blocks."""
    weight = F.pow(
        2, F.ceil(F.log2(F.greatest(F.size(keys) / _TYPICAL_KEYS_PER_ROW, F.lit(1))))
    )
    block_size = F.ceil(block_rows / weight)
    row_id = F.col("_block")
    with_row_ids = df.withColumn("_block", F.monotonically_increasing_id())
    return with_row_ids.withColumn(
        "_block", F.xxhash64(block_size, row_id - row_id % block_size)
    )


@dataclass(frozen=True)
class _HotKeys:
    """The most frequent keys, as a DataFrame and a sorted array, with their entries from a large table."""

    keys: DataFrame
    ordered_keys: Broadcast
    entries: Broadcast


def _find_hot_keys(
    table: DataFrame, key: str, blocks: DataFrame, keys: str
) -> _HotKeys | None:
    """Find the most frequent keys shared across blocks whose combined entries fit the broadcast limit."""
    spark = table.sparkSession
    if not (byte_limit := get_byte_limit(spark, BROADCAST_BYTES_KEY)):
        return None
    grouped = blocks.select("_block", F.explode(keys).alias(key)).groupBy(key)
    key_counts = grouped.agg(
        F.count("*").alias("_uses"),
        (F.min("_block") < F.max("_block")).alias("_is_shared"),
    )
    entry_bytes = sum(
        _value_bytes(named(field.name), field.dataType) for field in table.schema
    ).alias("_bytes")
    shared_keys = key_counts.where(F.col("_is_shared") & F.col(key).isNotNull())
    key_stats = shared_keys.join(
        table.select(key, entry_bytes).hint("merge"), key, "left"
    )
    key_stats = key_stats.withColumn(
        "_bytes",
        F.coalesce("_bytes", _value_bytes(F.col(key), table.schema[key].dataType)),
    )
    ranked = key_stats.orderBy(F.desc("_uses"), key).limit(_MAX_HOT_KEYS).toArrow()
    if not (
        num_hot_keys := int(
            np.searchsorted(
                np.cumsum(ranked["_bytes"].to_numpy(), dtype=np.int64), byte_limit
            )
        )
    ):
        return None
    sorted_keys = ranked.select([key]).slice(0, num_hot_keys).sort_by(key)
    hot_keys_df = F.broadcast(spark.createDataFrame(sorted_keys))
    entries = arrays.table_to_batch(
        table.join(hot_keys_df, key, "left_semi").select(*table.columns).toArrow()
    ).sort_by(key)
    return _HotKeys(
        hot_keys_df,
        *map(
            spark.sparkContext.broadcast, (sorted_keys[key].combine_chunks(), entries)
        ),
    )


def _filter_by_key_rarity(
    batches: Iterator[pa.RecordBatch], keys: str, common_keys: Broadcast, rare: bool
) -> Iterator[pa.RecordBatch]:
    """Keep rows with any key outside ``common_keys`` if ``rare`` is true; otherwise keep rows with none."""
    for batch in batches:
        is_rare = (
            _find_key_positions(batch[keys].flatten(), common_keys.value)
            .is_null()
            .to_numpy(zero_copy_only=False)
        )
        rare_key_counts = np.bincount(
            arrays.owners(arrays.list_lengths(batch[keys]))[is_rare],
            minlength=len(batch),
        )
        if len(filtered := batch.filter((rare_key_counts > 0) == rare)):
            yield filtered


class LookupTable:
    """A reusable lookup table with a unique, non-null ``key``.

    The table is read more than once, so it should be stored, checkpointed or cheap to compute.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        self._broadcast = self._common = None
        if fits_broadcast_limit(table):
            entries = arrays.table_to_batch(table.toArrow()).sort_by(key)
            self._broadcast = table.sparkSession.sparkContext.broadcast(entries)

    @property
    def is_broadcast(self) -> bool:
        """Whether the entire table is broadcast, so lookups need no shuffle."""
        return self._broadcast is not None

    def release(self) -> None:
        """Destroy the broadcast variables. DataFrames built on this lookup must not be evaluated afterwards."""
        if self._broadcast is not None:
            self._broadcast.destroy()
            self._broadcast = None
        if self._common is not None:
            self._common.ordered_keys.destroy()
            self._common.entries.destroy()
            self._common = None

    def map(
        self,
        df: DataFrame,
        keys: str | Callable[[pa.RecordBatch], pa.ListArray],
        compute: Callable[[pa.RecordBatch, LookupMatches], arrays.Columns],
        schema: StructType | str,
        block_rows: int = BLOCK_ROWS,
        block_id: Column | None = None,
        any_order: bool = False,
    ) -> DataFrame:
        """Apply ``compute`` to each block of rows and its lookup matches.

        Pass ``block_id`` if rows already have a deterministic block assignment. This avoids the checkpoint,
        and also the shuffle if the input is bucketed by it. In that case, ``keys`` may be a function that
        extracts the key lists from a batch instead of the name of an array column.

        With ``any_order``, blocks may be split so that rows that need no join are not shuffled.
        """
        key = self.key
        broadcast_table = self._broadcast
        build_batch = arrays.make_batch_builder(schema)
        get_keys = keys if callable(keys) else itemgetter(keys)

        def explode_block_keys(batch: pa.RecordBatch) -> arrays.Columns:
            key_lists = get_keys(batch)
            return {
                "_for_block": batch["_block"].take(
                    arrays.owners(arrays.list_lengths(key_lists))
                ),
                key: key_lists.flatten(),
            }

        def compute_block(
            block: pa.RecordBatch, entries: pa.RecordBatch
        ) -> pa.RecordBatch:
            return build_batch(
                compute(block, _match_keys(get_keys(block), entries, key))
            )

        def map_with_broadcast_table(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                compute_block(block, broadcast_table.value)
                for block in arrays.slice_batches(batches, block_rows)
            )

        def map_with_fetched_entries(block: pa.Table, fetched: pa.Table) -> pa.Table:
            batch = arrays.table_to_batch(block)
            entries = fetched.drop_columns("_for_block")
            if hot_entries is not None:
                matched = hot_entries.value.take(
                    _match_keys(get_keys(batch), hot_entries.value, key)
                    .positions.drop_null()
                    .unique()
                )
                entries = pa.concat_tables(
                    [entries, pa.table(matched).cast(entries.schema)]
                )
            return pa.table(
                compute_block(batch, arrays.table_to_batch(entries).sort_by(key))
            )

        def map_with_hot_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hot_key_blocks = arrays.slice_batches(
                rarity_filter(batches, rare=False), block_rows
            )
            return (compute_block(block, hot_entries.value) for block in hot_key_blocks)

        if broadcast_table is not None:
            return df.mapInArrow(map_with_broadcast_table, schema)
        if df.isStreaming:
            raise ValueError(
                f"a stream can look up only in tables within {BROADCAST_BYTES_KEY}; handle it batch by batch"
            )
        if block_id is None:
            # Checkpoint so both sides of the cogroup see the same block assignments, even after a retry.
            blocks = checkpoint(_assign_blocks(df, keys, block_rows))
        else:
            blocks = df.withColumn("_block", block_id)
        hot_entries = rarity_filter = None
        if callable(keys):
            block_key_schema = StructType(
                [StructField("_for_block", LongType()), self.table.schema[key]]
            )
            block_keys = arrays.map_batches(
                blocks, explode_block_keys, block_key_schema
            )
        else:
            block_keys = blocks.select(
                F.col("_block").alias("_for_block"), F.explode(keys).alias(key)
            )
            if hot_keys := self._common or _find_hot_keys(
                self.table, key, blocks, keys
            ):
                self._common, hot_entries, block_keys = (
                    hot_keys,
                    hot_keys.entries,
                    block_keys.join(hot_keys.keys, key, "left_anti"),
                )
                if any_order:
                    rarity_filter = partial(
                        _filter_by_key_rarity,
                        keys=keys,
                        common_keys=hot_keys.ordered_keys,
                    )
        # Force a sort-merge join: the table is too large to broadcast, but Spark may underestimate its size.
        fetched = (
            block_keys.distinct()
            .join(self.table.hint("merge"), key)
            .select("_for_block", *self.table.columns)
        )
        to_shuffle = (
            blocks.mapInArrow(partial(rarity_filter, rare=True), blocks.schema)
            if rarity_filter
            else blocks
        )
        joined = (
            to_shuffle.groupBy("_block")
            .cogroup(fetched.groupBy("_for_block"))
            .applyInArrow(map_with_fetched_entries, schema)
        )
        return (
            blocks.mapInArrow(map_with_hot_entries, schema).union(joined)
            if rarity_filter
            else joined
        )

    def derive(
        self,
        df: DataFrame,
        keys: str,
        compute: Callable[[LookupMatches], arrays.Columns],
        added_schema: StructType | str,
        any_order: bool = False,
    ) -> DataFrame:
        """Replace the array column ``keys`` with the columns in ``added_schema``, one output row per input row."""
        retained_fields = [field for field in df.schema if field.name != keys]
        return self.map(
            df,
            keys,
            lambda batch, matches: {
                **arrays.batch_to_columns(batch),
                **compute(matches),
            },
            StructType(retained_fields + arrays.to_struct_type(added_schema).fields),
            any_order=any_order,
        )

    def translate(
        self, df: DataFrame, keys: str, value_column: str, default: object
    ) -> DataFrame:
        """Map each key in the array column ``keys`` to its ``value_column``, falling back to ``default``."""
        return self._rewrite(df, keys, value_column, lambda matches: default)

    def substitute(self, df: DataFrame, keys: str, value_column: str) -> DataFrame:
        """Map each key in the array column ``keys`` to its ``value_column``, falling back to the key itself."""
        return self._rewrite(df, keys, value_column, lambda matches: matches.keys)

    def select_keys(self, df: DataFrame, keys: str, found: bool = True) -> DataFrame:
        """Filter the array column ``keys`` to matched keys, or to unmatched keys if ``found`` is false."""

        def filter_keys(matches: LookupMatches) -> arrays.Columns:
            keep_mask = (
                matches.positions.is_valid().to_numpy(zero_copy_only=False) == found
            )
            lengths = np.bincount(
                arrays.owners(matches.lengths)[keep_mask], minlength=matches.rows
            )
            return {
                keys: arrays.build_list_array(matches.keys.filter(keep_mask), lengths)
            }

        return self.derive(df, keys, filter_keys, f"{keys} {self._array_of(self.key)}")

    def _rewrite(
        self,
        df: DataFrame,
        keys: str,
        value_column: str,
        fallback: Callable[[LookupMatches], object],
    ) -> DataFrame:
        def replace_keys(matches: LookupMatches) -> arrays.Columns:
            values = (
                matches.entries[value_column]
                .take(matches.positions)
                .fill_null(fallback(matches))
            )
            return {keys: arrays.build_list_array(values, matches.lengths)}

        return self.derive(
            df, keys, replace_keys, f"{keys} {self._array_of(value_column)}"
        )

    def _array_of(self, column: str) -> str:
        return f"array<{self.table.schema[column].dataType.simpleString()}>"
