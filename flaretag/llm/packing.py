"""Pack token ids into fixed-length sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, and no tokens are dropped. Chunks are assigned longest
first to the fullest sequence that can hold them, found in logarithmic time with a segment tree over the
remaining capacities (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Each task packs
its own documents, a bounded number of tokens at a time, so token ids do not need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.llm.batches import to_byte_buffer, matrix_to_binary
from flaretag.llm.byte_pairs import BpeVocabulary
from flaretag.llm.corpus import select_texts

SEQUENCE_SCHEMA = (
    "matrix_id bigint, row_no int, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id: bigint, doc_no: int, piece_no: int>>"
)

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    ``end_id`` is the EOS token, appended to every document and also used for padding. As the largest id, it
    determines whether ids need 16 or 32 bits. Roughly ``matrix_tokens`` tokens are packed at a time.

    By default, each task packs its input partition. If ``groups`` is set, documents are first hash-partitioned by
    id and content into that many partitions, making the output independent of file layout and cluster configuration.
    """

    end_id: int
    sequence_length: int = 2048
    matrix_tokens: int = 4_000_000
    groups: int | None = None

    def __post_init__(self):
        if self.end_id < 0 or self.sequence_length < 1:
            raise ValueError(f"invalid settings: {self}")

    @property
    def dtype(self) -> np.dtype:
        """The storage dtype for token ids and position ids."""
        return np.dtype(
            "<u2" if max(self.end_id, self.sequence_length - 1) < 1 << 16 else "<u4"
        )


class CapacityTree:
    """A segment tree that indexes partially filled sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(self._leaves)]

    def put(self, sequence_id: int, remaining: int) -> None:
        """Insert a sequence with capacity for ``remaining`` more tokens."""
        self._sequences[remaining].append(sequence_id)
        self._count(remaining, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` tokens. Return its id and remaining capacity, or None if none fits."""
        node = self._leaves + size
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._sequences[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node >>= 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the chunk indices assigned to each sequence. Chunks of equal size are assigned in input order."""
    sequences: list[list[int]] = []
    tree = CapacityTree(capacity)
    for chunk_index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        sequence_id, remaining = tree.take(sizes[chunk_index]) or (
            len(sequences),
            capacity,
        )
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(chunk_index)
        if remaining > sizes[chunk_index]:
            tree.put(sequence_id, remaining - sizes[chunk_index])
    return sequences


def pack_sequences(encoded_docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Pack ``(doc_id, ids)`` rows into one row per sequence, with schema ``SEQUENCE_SCHEMA``.

    For each ``matrix_id``, the ``input_ids`` ordered by ``row_no`` form a matrix of ``settings.dtype``.
    ``cu_seqlens`` holds cumulative segment lengths from 0 to ``n_tokens``; the rest of the sequence is padding.
    ``position_ids`` restart at 0 for each segment and are 0 for padding. ``segments`` identifies each segment's
    source document and chunk. ``doc_no`` distinguishes documents within a matrix, even with null or duplicate ids.
    Null or empty ``ids`` produce only the EOS token, and token ids outside ``[0, end_id]`` raise an error.
    Unless ``settings.groups`` is set, which documents share a sequence depends on the input partitioning.
    """
    docs = encoded_docs.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return _shuffle_documents(docs, settings).mapInArrow(
        _make_packer(settings), SEQUENCE_SCHEMA
    )


def pack_texts(
    docs: DataFrame, vocabulary: BpeVocabulary, settings: PackingSettings
) -> DataFrame:
    """Tokenize texts and pack them as in ``pack_sequences``, in the same task to avoid materializing ids as rows."""
    texts = _shuffle_documents(select_texts(docs), settings)
    pack = _make_packer(settings)
    return texts.mapInArrow(
        lambda batches: pack(vocabulary.encode_batches(batches)), SEQUENCE_SCHEMA
    )


def write_sequences(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write packed sequences as Parquet and read them back. ``output_dir`` must not already exist."""
    sequences.write.option("parquet.enable.dictionary", "false").parquet(
        output_dir, compression="zstd"
    )
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(output_dir)


def unpack_sequences(sequences: DataFrame, settings: PackingSettings) -> DataFrame:
    """Reconstruct the ``(doc_id, ids)`` rows from packed sequences, dropping the appended EOS tokens."""
    itemsize = settings.dtype.itemsize
    segment_index = F.col("at")
    start = F.col("cu_seqlens")[segment_index]
    end = F.col("cu_seqlens")[segment_index + 1]
    ids = F.substring("input_ids", itemsize * start + 1, itemsize * (end - start))
    chunk = F.struct("segment.piece_no", ids.alias("ids"))
    documents = (
        sequences.select("*", F.posexplode("segments").alias("at", "segment"))
        .groupBy("matrix_id", "segment.doc_no", "segment.doc_id")
        .agg(F.sort_array(F.collect_list(chunk))["ids"].alias("pieces"))
    )

    def concat_chunks(batch: pa.RecordBatch) -> arrays.Columns:
        data, offsets = to_byte_buffer(batch["pieces"].flatten())
        doc_ends = offsets[np.cumsum(arrays.list_lengths(batch["pieces"]))] // itemsize
        ids = np.delete(data.view(settings.dtype), doc_ends - 1).astype(np.int32)
        return {
            "doc_id": batch["doc_id"],
            "ids": arrays.build_list_array(ids, np.diff(doc_ends, prepend=0) - 1),
        }

    return arrays.map_batches(
        documents.select("doc_id", "pieces"),
        concat_chunks,
        "doc_id bigint, ids array<int>",
    )


def _shuffle_documents(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    if settings.groups is None:
        return docs
    row_hash = F.xxhash64(*docs.columns)
    return docs.repartition(settings.groups, row_hash).sortWithinPartitions(
        row_hash, "doc_id"
    )


def _make_packer(
    settings: PackingSettings,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    build_batch = arrays.make_batch_builder(SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_matrix_id = TaskContext.get().partitionId() << 32
        for matrix_id, batch in enumerate(
            _rebatch_by_tokens(batches, settings.matrix_tokens), first_matrix_id
        ):
            yield from map(build_batch, _pack_matrix(batch, matrix_id, settings))

    return pack_partition


def _rebatch_by_tokens(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_tokens = [], 0
    for batch in arrays.pieces(batches, "ids"):
        buffer.append(batch)
        num_tokens += len(batch["ids"].flatten()) + len(batch)
        if num_tokens >= target_tokens:
            yield pa.concat_batches(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_matrix(
    docs: pa.RecordBatch, matrix_id: int, settings: PackingSettings
) -> Iterator[arrays.Columns]:
    sequence_length = settings.sequence_length
    doc_lengths = arrays.list_lengths(docs["ids"])
    raw_ids = docs["ids"].flatten().fill_null(-1).to_numpy()
    if raw_ids.min(initial=0) < 0 or raw_ids.max(initial=0) > settings.end_id:
        raise ValueError(f"token ids must lie between 0 and {settings.end_id}")
    tokens = np.insert(
        raw_ids.astype(settings.dtype), np.cumsum(doc_lengths), settings.end_id
    )

    chunks_per_doc = doc_lengths // sequence_length + 1
    doc_nos = arrays.owners(chunks_per_doc)
    chunk_nos = arrays.places(chunks_per_doc)
    chunk_sizes = np.minimum(
        doc_lengths[doc_nos] + 1 - chunk_nos * sequence_length, sequence_length
    )
    chunks = np.split(tokens, np.cumsum(chunk_sizes)[:-1])
    sequences = best_fit_decreasing(chunk_sizes.tolist(), sequence_length)

    for first_row in range(0, len(sequences), _ROWS_PER_BATCH):
        rows = sequences[first_row : first_row + _ROWS_PER_BATCH]
        indices = np.concatenate(rows)
        segment_fields = docs["doc_id"].take(doc_nos[indices]), *np.int32(
            [doc_nos[indices], chunk_nos[indices]]
        )
        segments = pa.StructArray.from_arrays(
            segment_fields, ["doc_id", "doc_no", "piece_no"]
        )
        yield {
            "matrix_id": [matrix_id] * len(rows),
            "row_no": list(range(first_row, first_row + len(rows))),
            "segments": arrays.build_list_array(segments, [len(row) for row in rows]),
            **_fill_rows([[chunks[index] for index in row] for row in rows], settings),
        }


def _fill_rows(
    rows: list[list[np.ndarray]], settings: PackingSettings
) -> arrays.Columns:
    ids = np.full(
        (len(rows), settings.sequence_length), settings.end_id, settings.dtype
    )
    positions = np.zeros_like(ids)
    position_range = np.arange(settings.sequence_length, dtype=settings.dtype)
    cu_seqlens = [[0] for _ in rows]
    for row_no, chunks in enumerate(rows):
        for chunk in chunks:
            start = cu_seqlens[row_no][-1]
            end = cu_seqlens[row_no][-1] + len(chunk)
            ids[row_no, start:end], positions[row_no, start:end] = (
                chunk,
                position_range[: len(chunk)],
            )
            cu_seqlens[row_no].append(end)
    return {
        "n_tokens": [offsets[-1] for offsets in cu_seqlens],
        "input_ids": matrix_to_binary(ids),
        "position_ids": matrix_to_binary(positions),
        "cu_seqlens": cu_seqlens,
    }
