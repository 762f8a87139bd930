"""Helpers for processing text and vectors within a task as flat arrays, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flaretag.functions import arrays


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their ``len(texts) + 1`` offsets."""
    _, offset_buffer, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes of ``data`` between consecutive offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row as its raw bytes."""
    return from_byte_buffer(
        matrix.ravel(), np.arange(len(matrix) + 1) * (matrix.shape[1] * matrix.itemsize)
    )


def to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack null-free vectors as matrix rows, right-padding shorter ones with zeros."""
    lengths = arrays.list_lengths(vectors)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def split_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with roughly ``chunk_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        _, offsets = to_byte_buffer(batch["text"])
        _, starts, sizes = np.unique(
            offsets[:-1] // chunk_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], arrays.Columns],
    added_schema: str,
    chunk_bytes: int = 1 << 18,
) -> DataFrame:
    """Apply ``func`` to the ``text`` column and replace it with the results, as declared in ``added_schema``."""
    schema = StructType([*df.drop("text").schema, *arrays.to_struct_type(added_schema)])
    build_batch = arrays.make_batch_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, chunk_bytes):
            yield build_batch({**arrays.batch_to_columns(chunk), **func(chunk["text"])})

    return df.mapInArrow(process_batches, schema)
