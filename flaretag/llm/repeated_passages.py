"""Exact substring deduplication across documents, using a distributed suffix array.

1. Compute range bounds from a sorted sample of the suffixes (see ``suffixes``).
2. Range-partition all suffixes by their leading bytes. Ties are broken by origin to avoid skew, so even a
   passage found in a third of the corpus is split into buckets like any other range. With very many buckets,
   suffixes are first shuffled to groups of adjacent buckets so they can still be sent in compressed packets.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes.
4. Suffixes that share a prefix with a range bound may have a match in another bucket. Compare their
   windows across bucket boundaries in one small additional aggregation.

The result is exact because it compares raw bytes rather than hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    matrix_to_binary,
    split_text_batches,
)
from flaretag.llm.corpus import (
    salted_join,
    count_duplicate_rows,
    select_texts,
    write_staging_table,
)
from flaretag.llm.multikey_quicksort import PrefixIndex, multikey_quicksort
from flaretag.llm.suffixes import WindowLayout, Suffixes
from flaretag.operators.partitioning import add_row_index, expand_duplicates
from flaretag.session import BROADCAST_BYTES_KEY, get_byte_limit, checkpoint

_SAMPLES_PER_BUCKET = 64
_SUFFIXES_PER_BATCH = 400_000
_CHUNK_BYTES = 4 << 20

_PACKET_SCHEMA = "bucket int, passages binary, origins binary"
# A null ``window`` marks a confirmed duplicate. Other ranges still need a cross-bucket comparison.
_RANGE_SCHEMA = "doc_id bigint, checksum bigint, start int, size int, window binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary, copies bigint"


def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = 50,
    suffixes_per_bucket: int = 400_000,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove passages found in earlier documents and return ``(doc_id, n_bytes, removed, kept)`` per row.

    Texts are processed as UTF-8 bytes. A byte is removed if it is in a substring of ``window_bytes`` bytes
    that also occurs in a document with a smaller id. ``removed`` lists the maximal removed ranges as
    ``(start, end)``. ``kept`` holds the remaining bytes and may contain partial characters.

    Texts shorter than a window, including null and empty texts, are left intact. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Duplicate rows
    are processed only once.

    ``suffixes_per_bucket`` limits task memory, and ``fan_out`` limits the number of ranges that each task
    reading the texts writes to. Neither affects the result.
    """
    distinct_df, has_duplicates = count_duplicate_rows(select_texts(docs))
    layout = WindowLayout(window_bytes)
    texts = distinct_df.select("row.*", F.col("copies").cast("long"))
    texts_with_id = texts.where(F.col("doc_id").isNotNull()).drop("copies")
    range_bounds = docs.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(texts_with_id, layout, suffixes_per_bucket)
    )
    packets_df = _range_partition_suffixes(texts_with_id, layout, range_bounds, fan_out)
    ranges_df = write_staging_table(
        _compare_in_buckets(packets_df, layout, range_bounds), "repeats"
    )
    range_bounds.unpersist()

    boundary_df = ranges_df.where(F.col("window").isNotNull())
    earliest_df = boundary_df.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    cross_bucket_df = (
        salted_join(boundary_df, earliest_df, "window")
        .where(F.col("doc_id") > F.col("earliest"))
        .drop("earliest")
    )
    duplicate_ranges_df = (
        ranges_df.where(F.col("window").isNull())
        .unionByName(cross_bucket_df)
        # Each task has few ranges per document, so map-side aggregation would not reduce the shuffle.
        .repartition("doc_id", "checksum")
        .groupBy("doc_id", "checksum")
        .agg(F.collect_list(F.struct("start", "size")).alias("repeats"))
    )
    joined_df = texts.withColumn("checksum", F.crc32("text")).join(
        duplicate_ranges_df, ["doc_id", "checksum"], "left"
    )
    build_batch = arrays.make_batch_builder(_RESULT_SCHEMA)
    result_df = joined_df.mapInArrow(
        lambda batches: map(
            build_batch, map(_remove_ranges, split_text_batches(batches, _CHUNK_BYTES))
        ),
        _RESULT_SCHEMA,
    )
    return (
        expand_duplicates(result_df).drop("copy_no")
        if has_duplicates
        else result_df.drop("copies")
    )


def _build_range_keys(suffixes: Suffixes, layout: WindowLayout) -> np.ndarray:
    """Build each suffix's range-partitioning key: its leading bytes followed by its origin."""
    return np.hstack(
        [suffixes.passages[:, layout.reach :], suffixes.origin_bytes("doc_id", "start")]
    )


def _to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _extract_suffixes(
    text_batches: Iterable[pa.RecordBatch], layout: WindowLayout
) -> Iterator[Suffixes]:
    for batch in filter(len, text_batches):
        yield from layout.suffixes(batch)


def _unpack_suffixes(
    packets: Iterable[pa.RecordBatch], layout: WindowLayout
) -> Iterator[Suffixes]:
    for batch in packets:
        for passages, origins in zip(batch["passages"], batch["origins"]):
            yield layout.unpack(passages.as_py(), origins.as_py())


def _rebatch_suffixes(batches: Iterable[Suffixes]) -> Iterator[Suffixes]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch.origins)
        if size >= _SUFFIXES_PER_BATCH:
            merged = Suffixes.join(buffer)
            buffer = []
            size = 0
            yield merged
    if size:
        yield Suffixes.join(buffer)


def _compute_range_bounds(
    texts: DataFrame, layout: WindowLayout, suffixes_per_bucket: int
) -> list[bytes]:
    """Return the sorted bucket bounds, using larger buckets if there would be too many bounds to broadcast."""
    spark = texts.sparkSession
    estimated_suffixes = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / layout.bytes_per_suffix
    bucket_size = min(
        suffixes_per_bucket, estimated_suffixes / spark.sparkContext.defaultParallelism
    )
    sample_rate = _SAMPLES_PER_BUCKET / max(bucket_size, _SAMPLES_PER_BUCKET)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for docs in split_text_batches(batches, _CHUNK_BYTES):
            num_bytes = len(to_byte_buffer(docs["text"])[0])
            for sampled in layout.suffixes_at(
                docs,
                rng.choice(
                    num_bytes, rng.binomial(num_bytes, sample_rate), replace=False
                ),
            ):
                yield pa.record_batch(
                    {"key": matrix_to_binary(_build_range_keys(sampled, layout))}
                )

    ranked_df, num_samples = add_row_index(
        checkpoint(texts.mapInArrow(sample_keys, "key binary")).orderBy("key"), "place"
    )
    max_bounds = max(
        get_byte_limit(spark, BROADCAST_BYTES_KEY) // (2 * layout.window), 1024
    )
    stride = max(
        min(_SAMPLES_PER_BUCKET, suffixes_per_bucket),
        math.ceil(num_samples / max_bounds),
    )
    return sorted(
        ranked_df.where((F.col("place") + 1) % stride == 0).toArrow()["key"].to_pylist()
    )


def _range_partition_suffixes(
    texts: DataFrame, layout: WindowLayout, range_bounds: Broadcast, fan_out: int
) -> DataFrame:
    """Return packets of suffixes, range-partitioned into one partition per bucket."""
    build_batch = arrays.make_batch_builder(_PACKET_SCHEMA)
    num_buckets = len(range_bounds.value) + 1
    buckets_per_group = math.ceil(num_buckets / fan_out)

    def pack_by_bucket(
        suffix_batches: Iterable[Suffixes], stride: int
    ) -> Iterator[pa.RecordBatch]:
        bounds = np.array(range_bounds.value[stride - 1 :: stride], np.bytes_)
        for suffixes in _rebatch_suffixes(suffix_batches):
            buckets = np.searchsorted(
                bounds, _to_byte_strings(_build_range_keys(suffixes, layout))
            )
            order = np.argsort(buckets, kind="stable")
            bucket_ids, starts = np.unique(buckets[order], return_index=True)
            passages, origins = zip(
                *(
                    layout.pack(suffixes.take(indices))
                    for indices in np.split(order, starts[1:])
                )
            )
            yield build_batch(
                {
                    "bucket": bucket_ids.tolist(),
                    "passages": list(passages),
                    "origins": list(origins),
                }
            )

    packets_df = texts.mapInArrow(
        lambda batches: pack_by_bucket(
            _extract_suffixes(batches, layout), buckets_per_group
        ),
        _PACKET_SCHEMA,
    )
    if buckets_per_group > 1:
        bucket_groups_df = packets_df.repartitionById(
            math.ceil(num_buckets / buckets_per_group), F.col("bucket")
        )
        packets_df = bucket_groups_df.mapInArrow(
            lambda batches: pack_by_bucket(_unpack_suffixes(batches, layout), 1),
            _PACKET_SCHEMA,
        )
    return packets_df.repartitionById(num_buckets, F.col("bucket"))


def _compare_in_buckets(
    packets_df: DataFrame, layout: WindowLayout, range_bounds: Broadcast
) -> DataFrame:
    build_batch = arrays.make_batch_builder(_RANGE_SCHEMA)

    def process_bucket(packets: pa.Table) -> pa.Table:
        bucket = packets["bucket"][0].as_py()
        suffixes = Suffixes.join(_unpack_suffixes(packets.to_batches(), layout))
        bounds = range_bounds.value[max(bucket - 1, 0) : bucket + 1]
        return pa.Table.from_batches(
            map(build_batch, _compare_bucket(suffixes, bounds, layout))
        )

    return packets_df.groupBy("bucket").applyInArrow(process_bucket, _RANGE_SCHEMA)


def _compare_bucket(
    suffixes: Suffixes, bounds: list[bytes], layout: WindowLayout
) -> Iterator[arrays.Columns]:
    """Yield a bucket's duplicate ranges and the windows that may also occur in another bucket."""
    passages, origins = suffixes
    order, is_group_start = multikey_quicksort(
        passages[:, layout.reach :],
        passages[:, : layout.reach],
        suffixes.origin_bytes("first", "stop"),
    )
    has_earlier_doc = _has_earlier_document(origins["doc_id"][order], is_group_start)
    full_matches = origins[np.sort(order[has_earlier_doc])]
    yield _build_range_columns(
        full_matches,
        full_matches["start"],
        full_matches["stop"] - full_matches["first"],
    )

    # The remaining passages have no full match in an earlier document, but may share individual windows.
    distinct_rows = order[is_group_start]
    passage_indices = np.cumsum(is_group_start) - 1
    prefixes = _to_byte_strings(passages[distinct_rows, layout.reach : layout.window])
    at_boundary = np.isin(prefixes, np.array(bounds, prefixes.dtype))[passage_indices]
    is_candidate = ~has_earlier_doc & (
        at_boundary
        | _may_overlap(passages, distinct_rows, prefixes, layout)[passage_indices]
    )
    yield from _compare_windows(
        suffixes.take(order[is_candidate]), at_boundary[is_candidate], layout
    )


def _may_overlap(
    passages: np.ndarray,
    distinct_rows: np.ndarray,
    prefixes: np.ndarray,
    layout: WindowLayout,
) -> np.ndarray:
    """Return a mask of the sorted, distinct passages that may share a window with another passage.

    A shared window contains the suffix's leading bytes, with at least half of its other bytes on one side.
    """
    half_reach = (layout.reach + 1) // 2
    may_overlap = np.zeros(len(distinct_rows), bool)
    candidates = np.flatnonzero(
        _is_duplicate(np.append(True, prefixes[1:] != prefixes[:-1]))
    )
    for offset in (layout.reach, layout.reach - half_reach):
        order, is_group_start = multikey_quicksort(
            passages[
                distinct_rows[candidates], offset : offset + layout.lead + half_reach
            ]
        )
        may_overlap[candidates[order[_is_duplicate(is_group_start)]]] = True
    return may_overlap


def _compare_windows(
    suffixes: Suffixes, at_boundary: np.ndarray, layout: WindowLayout
) -> Iterator[arrays.Columns]:
    """Compare individual windows. Equal windows have the same anchor offset and match on both sides of the anchor."""
    passages, origins = suffixes
    backward_index = PrefixIndex(passages[:, layout.reach :: -1])
    forward_index = PrefixIndex(passages[:, layout.reach :])
    for offset in range(layout.reach + 1):
        keys = backward_index.classes(layout.reach - offset + 1) * (
            len(origins) + 1
        ) + forward_index.classes(offset + layout.lead)
        rows = np.flatnonzero(
            (origins["first"] <= offset) & (offset + layout.window <= origins["stop"])
        )
        rows = rows[np.argsort(keys[rows])]
        has_earlier_doc = _has_earlier_document(
            origins["doc_id"][rows], np.diff(keys[rows], prepend=-1) != 0
        )
        starts = origins["start"] + (offset - origins["first"])
        duplicate_rows = rows[has_earlier_doc]
        unresolved_rows = rows[~has_earlier_doc & at_boundary[rows]]
        windows = passages[unresolved_rows, offset : offset + layout.window]
        yield _build_range_columns(
            origins[duplicate_rows], starts[duplicate_rows], layout.window
        )
        yield _build_range_columns(
            origins[unresolved_rows], starts[unresolved_rows], layout.window, windows
        )


def _is_duplicate(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted values that occur more than once."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def _has_earlier_document(
    doc_ids: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the sorted values that also occur in a document with a smaller id."""
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _build_range_columns(
    origins: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray | int,
    windows: np.ndarray | None = None,
) -> arrays.Columns:
    return {
        "doc_id": origins["doc_id"].astype(np.int64),
        "checksum": origins["checksum"].astype(np.int64),
        "start": starts.astype(np.int32),
        "size": np.full(len(origins), sizes, np.int32),
        "window": (
            pa.nulls(len(origins), pa.binary())
            if windows is None
            else matrix_to_binary(windows)
        ),
    }


def _remove_ranges(docs: pa.RecordBatch) -> arrays.Columns:
    """Merge each document's overlapping or adjacent duplicate ranges and remove them from its text."""
    data, offsets = to_byte_buffer(docs["text"])
    ranges = docs["repeats"].flatten()
    doc_indices = arrays.owners(arrays.list_lengths(docs["repeats"]))
    starts = offsets[doc_indices] + ranges.field("start").to_numpy()
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + ranges.field("size").to_numpy())[order]
    )
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = (starts[1:] > ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]
    doc_indices = doc_indices[is_range_start]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_counts = np.bincount(doc_indices, ends - starts, len(docs)).astype(np.int64)
    merged_ranges = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return {
        "doc_id": docs["doc_id"],
        "copies": docs["copies"],
        "n_bytes": np.diff(offsets),
        "removed": arrays.build_list_array(
            merged_ranges, np.bincount(doc_indices, minlength=len(docs))
        ),
        "kept": from_byte_buffer(
            retained_bytes, offsets - np.append(0, np.cumsum(removed_counts))
        ),
    }
