"""Executor-side conversions between Arrow batches and NumPy that avoid per-row Python objects."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

Columns = Mapping[str, "pa.Array | np.ndarray | list"]

_ELEMENTS_PER_CHUNK = 400_000
_VECTOR_ARROW_TYPE = to_arrow_type(VectorUDT())
_COUNTS_HEADER = "<IB"


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def make_batch_builder(schema: StructType | str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds an Arrow batch with the given Spark schema from named columns."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    return lambda columns: pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    bounded_by: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``rows`` and return its output columns as a DataFrame.

    ``bounded_by`` names an array column whose element count drives the memory usage of ``func``.
    Batches with too many elements are first split into chunks by ``pieces``.
    """
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_batch(func(batch))
            for batch in (pieces(batches, bounded_by) if bounded_by else batches)
        )

    return rows.mapInArrow(process_partition, schema)


def pieces(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of roughly ``_ELEMENTS_PER_CHUNK`` elements of an array column."""
    for batch in batches:
        chunk_ids = np.cumsum(list_lengths(batch[column])) // _ELEMENTS_PER_CHUNK
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``rows`` rows."""
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return the batch's columns keyed by name."""
    return dict(zip(batch.schema.names, batch.columns))


def table_to_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a table into one contiguous batch, even if the table is empty."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, using 0 for null lists."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each flattened element within its list, given the list lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def take_unchecked(values: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Return ``values[picks]``, skipping bounds checks for speed. All indices must be in range."""
    return values.take(picks, axis=0, mode="wrap")


def sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse boolean mask, skipping false entries eight at a time."""
    blocks = np.append(mask, np.zeros(-len(mask) % 8, bool)).view(np.uint64)
    block_ids = np.flatnonzero(blocks != 0)
    positions = np.flatnonzero(take_unchecked(blocks, block_ids).view(bool))
    return take_unchecked(block_ids << 3, positions >> 3) | positions & 7


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert equal-length lists to matrix rows. ``width`` is required when the input is empty."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(lists[0]) if width is None else width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return build_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def build_sparse_vectors(
    size: int, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Build MLlib sparse vectors with ``lengths[i]`` entries each. ``indices`` must be ascending within a vector."""
    entries = build_list_array(indices.astype(np.int32), lengths), build_list_array(
        values.astype(np.float64), lengths
    )
    is_dense = np.zeros(len(lengths), np.int8)
    sizes = np.full(len(lengths), size, np.int32)
    return pa.StructArray.from_arrays(
        [is_dense, sizes, *entries], _VECTOR_ARROW_TYPE.names
    ).cast(_VECTOR_ARROW_TYPE)


def sparse_vectors_to_coo(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert MLlib sparse vectors to COO format: (row indices, column indices, float32 values)."""
    indices = vectors.field("indices")
    values = vectors.field("values").flatten().to_numpy()
    return (
        owners(list_lengths(indices)),
        indices.flatten().to_numpy(),
        values.astype(np.float32),
    )


def pack_counts(counts: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, byte-shuffling first because the high-order bytes repeat."""
    dtype = np.min_scalar_type(int(counts.max(initial=0))).newbyteorder("<")
    planes = counts.astype(dtype).ravel().view(np.uint8).reshape(-1, dtype.itemsize).T
    compressed = pa.compress(planes.copy().ravel(), "zstd", asbytes=True)
    return struct.pack(_COUNTS_HEADER, counts.size, dtype.itemsize) + compressed


def unpack_counts(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_counts`` into a flat array."""
    size, itemsize = struct.unpack_from(_COUNTS_HEADER, packed)
    planes = np.frombuffer(
        pa.decompress(
            packed[struct.calcsize(_COUNTS_HEADER) :], size * itemsize, "zstd"
        ),
        np.uint8,
    )
    high_plane, *lower_planes = planes.reshape(itemsize, size)[::-1]
    counts = high_plane.astype(f"u{itemsize}")
    for plane in lower_planes:
        counts <<= 8
        counts |= plane
    return counts.astype(np.int64)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum positive ``counts`` by non-negative ``keys``, returning the sorted distinct keys and their sums."""
    if (max_key := int(keys.max(initial=0))) <= 4 * len(keys):
        sums = np.bincount(keys, counts)
        distinct_keys = sparse_flatnonzero(sums > 0)
        return distinct_keys, sums[distinct_keys].astype(np.int64)
    # Pack each count into the low bits of its key, since sort is several times faster than argsort.
    count_bits = int(counts.max()).bit_length()
    packed = keys.astype(
        np.int32 if max_key.bit_length() + count_bits < 32 else np.int64
    )
    packed <<= count_bits
    packed |= counts.astype(packed.dtype)
    packed.sort()
    sorted_keys = packed >> count_bits
    run_ends = np.flatnonzero(np.append(sorted_keys[1:] != sorted_keys[:-1], True))
    packed &= (1 << count_bits) - 1
    sums = packed.astype(np.int64, copy=False)
    return sorted_keys[run_ends].astype(np.int64), np.diff(
        np.cumsum(sums, out=sums)[run_ends], prepend=0
    )


def pack_rows(matrix: np.ndarray, dtype: type = np.float32) -> pa.BinaryArray:
    """Serialize each matrix row to binary, which Spark transfers much faster than arrays."""
    values = np.ascontiguousarray(matrix, dtype)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (
        values.shape[1] * values.itemsize
    )
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(values), [None, *map(pa.py_buffer, (offsets, values))]
    )


def unpack_rows(packed: pa.BinaryArray, dtype: type = np.float32) -> np.ndarray:
    """Deserialize the output of ``pack_rows`` into a matrix. Requires at least one row."""
    _, offsets, values = packed.buffers()
    start, end = np.frombuffer(offsets, np.int32, packed.offset + len(packed) + 1)[
        [packed.offset, -1]
    ]
    return np.frombuffer(values[start:end], dtype).reshape(len(packed), -1)


def segment_sum(
    matrix: np.ndarray, picks: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``matrix[picks]`` over consecutive segments of the given lengths, in double precision.

    Segments of equal length are summed together in chunks to avoid materializing all of
    ``matrix[picks]`` at once.
    """
    sums = np.zeros((len(lengths), matrix.shape[1]))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        segment_ids = np.flatnonzero(lengths == length)
        for chunk in np.array_split(segment_ids, -(-len(segment_ids) * length // 4096)):
            row_indices = picks[starts[chunk, None] + np.arange(length)]
            sums[chunk] = matrix[row_indices].sum(axis=1, dtype=np.float64)
    return sums


def add_to_rows(matrix: np.ndarray, picks: np.ndarray, terms: np.ndarray) -> None:
    """Scatter-add ``terms`` into a contiguous float ``matrix`` at the row indices ``picks``, which may repeat."""
    flat_matrix, terms = (
        matrix.reshape(-1),
        terms.astype(matrix.dtype, copy=False).ravel(),
    )
    if matrix.shape[1] % 2 == 0:
        # Viewing adjacent floats as one complex number gives the same sums with half as many indices.
        flat_matrix, terms = (
            values.view(f"c{2 * matrix.itemsize}") for values in (flat_matrix, terms)
        )
    width = len(flat_matrix) // len(matrix)
    np.add.at(
        flat_matrix,
        (picks[:, None].astype(np.int64) * width + np.arange(width)).ravel(),
        terms,
    )


def random_bits(seeds: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Generate 64 pseudo-random bits for each seed and counter using SplitMix64.

    The output depends only on these inputs, so it is unaffected by batch boundaries or task retries.
    """
    steps = np.atleast_1d(counters).astype(np.uint64) + np.uint64(1)
    bits = seeds.astype(np.uint64) + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def cross_entropy(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the summed binary cross-entropy, in nats, of ``sigmoid(logits)`` against 0/1 targets."""
    softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
    return float((softplus - logits * targets).sum(dtype=np.float64))
