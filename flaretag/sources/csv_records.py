"""Parse CSV files of any size into numbered records, using multiple tasks per file.

Spark splits text files on line boundaries, but a task cannot tell whether its split starts inside a quoted field.
Each task therefore parses speculatively from both initial quote states and stores both results with its lines. A
prefix scan over the file's splits then resolves the actual state. Each byte is read once, on an executor, and only
the few records that a task could not assemble locally are shuffled.

A quote opens a quoted field only at the start of the field. LF, CRLF and CR all terminate a record and may be
mixed. Files are split only at LF, so a file with CR-only line endings must fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.operators.lookup import broadcast_or_salted_join
from flaretag.session import checkpoint, write_scratch

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_FIELD_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_UNCLOSED_FIELD_PATTERN}",
    rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|"[^,]*+,{_UNCLOSED_FIELD_PATTERN})',
)

# Each array is indexed by the split's initial quote state: 0 for outside a quoted field, 1 for inside.
_FRAGMENT_SCHEMA = (
    "file string, split bigint, line_no bigint, text string, "
    "starts_inside array<boolean>, ends_inside array<boolean>, records_begun array<bigint>"
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``(file, record_no, record, is_complete)``, numbered from 0 within each file.

    ``record`` excludes the line terminator, and empty lines are skipped. Only the last record of a file can be
    incomplete, which happens when it has an unclosed quote.
    """
    build_batch = arrays.make_batch_builder(_FRAGMENT_SCHEMA)
    fragments = _read_lines(spark, path).mapInArrow(
        lambda batches: map(build_batch, _merge_lines_into_fragments(batches)),
        _FRAGMENT_SCHEMA,
    )
    fragments = write_scratch(fragments, "csv-pieces")
    if fragments.where(F.col("split") > 0).isEmpty():
        fragments = fragments.withColumns(
            {"start": F.lit(0), "records_before": F.lit(0)}
        )
    else:
        join_key = F.concat_ws(" ", "file", "split").alias("place")
        split_states = checkpoint(
            _scan_splits(fragments).select(join_key, "start", "records_before")
        )
        fragments = broadcast_or_salted_join(
            fragments.select("*", join_key), split_states, "place"
        )

    start_state = F.col("start")
    numbered = fragments.select(
        "file",
        (F.col("records_before") + F.col("records_begun")[start_state] - 1).alias(
            "record_no"
        ),
        F.struct(
            "split",
            "line_no",
            "text",
            F.col("ends_inside")[start_state].alias("is_open"),
        ).alias("piece"),
        (F.col("starts_inside")[start_state] | F.col("ends_inside")[start_state]).alias(
            "is_fragment"
        ),
    )
    unfragmented = numbered.where(
        ~F.col("is_fragment") & ~_is_blank(F.col("piece.text"))
    )
    sorted_fragments = F.sort_array(F.collect_list("piece"))
    reassembled = (
        numbered.where("is_fragment")
        .groupBy("file", "record_no")
        .agg(
            F.array_join(sorted_fragments["text"], "").alias("text"),
            F.element_at(sorted_fragments, -1)["is_open"].alias("is_open"),
        )
    )
    records = unfragmented.select(
        "file", "record_no", "piece.text", "piece.is_open"
    ).union(reassembled)
    record = F.when(F.col("is_open"), F.col("text")).otherwise(
        F.rtrim("text", F.lit("\r\n"))
    )
    return records.select(
        "file",
        "record_no",
        record.alias("record"),
        (~F.col("is_open")).alias("is_complete"),
    )


def _is_blank(line: Column) -> Column:
    return line.isin("\n", "\r\n", "\r")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their terminators, flagging whether each ends inside quotes for both initial quote states."""
    line = F.concat("value", F.lit("\n"))
    text = F.col("text")
    lines = F.when(
        F.col("value").like("%\r_%"),
        F.regexp_extract_all(line, F.lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0),
    )
    has_quote = text.contains('"')
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.explode(F.coalesce(lines, F.array(line))).alias("text"),
        )
        .withColumn("is_blank", _is_blank(text))
        .withColumn("from_outside", has_quote & text.rlike(_ENDS_IN_QUOTES_PATTERNS[0]))
        .withColumn("from_inside", ~has_quote | text.rlike(_ENDS_IN_QUOTES_PATTERNS[1]))
    )


def _merge_lines_into_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[arrays.Columns]:
    """Merge consecutive lines that belong to the same record regardless of the split's initial quote state."""
    current_split = None
    for lines in _slice_batches_by_split(batches):
        split = lines["file"][0], lines["split"][0]
        if split != current_split:
            current_split = split
            lines_read = 0
            in_quotes = np.array([False, True])
            records_started = np.zeros(2, np.int64)
        is_blank, *transitions = (
            np.asarray(lines[name])
            for name in ("is_blank", "from_outside", "from_inside")
        )
        end_states = _scan_quote_states(in_quotes, *transitions)
        start_states = np.vstack([in_quotes, end_states[:-1]])
        record_counts = records_started + np.cumsum(
            ~start_states & ~is_blank[:, None], axis=0
        )
        offsets = np.flatnonzero(np.append(True, ~start_states[1:].all(axis=1)))
        sizes = np.diff(offsets, append=len(lines))
        yield {
            **arrays.batch_to_columns(lines.select(["file", "split"]).take(offsets)),
            "line_no": lines_read + offsets,
            "text": pc.binary_join(arrays.build_list_array(lines["text"], sizes), ""),
            "starts_inside": arrays.from_matrix(start_states[offsets]),
            "ends_inside": arrays.from_matrix(end_states[offsets + sizes - 1]),
            "records_begun": arrays.from_matrix(record_counts[offsets]),
        }
        lines_read = lines_read + len(lines)
        in_quotes = end_states[-1]
        records_started = record_counts[-1]


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice batches at split boundaries so that each slice contains rows from a single split."""
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "split")
            )
        )
        offsets = np.flatnonzero(np.append(True, is_boundary))
        yield from map(batch.slice, offsets, np.diff(offsets, append=len(batch)))


def _scan_quote_states(
    initial_states: np.ndarray, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return whether each line ends inside a quoted field, for each initial quote state.

    A line either preserves the state, toggles it, or resets it to a fixed value. The result therefore depends only
    on the last reset and the parity of the toggles since then.
    """
    is_flipped = np.cumsum(from_outside & ~from_inside) % 2 == 1
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(is_flipped)), -1)
    )
    base_states = np.where(
        last_reset[:, None] < 0,
        initial_states,
        (from_outside ^ is_flipped)[last_reset, None],
    )
    return base_states ^ is_flipped[:, None]


def _scan_splits(fragments: DataFrame) -> DataFrame:
    """Resolve each split's ``start`` state (0 outside quotes, 1 inside) and its ``records_before`` count.

    This is the same prefix scan as ``_scan_quote_states``, applied to splits instead of lines.
    """
    final_values = (
        F.max_by(name, "line_no").alias(name)
        for name in ("ends_inside", "records_begun")
    )
    splits = fragments.groupBy("file", "split").agg(*final_values)
    file_window = Window.partitionBy("file").orderBy("split")
    from_outside, from_inside = (
        F.col("ends_inside")[start_state] for start_state in (0, 1)
    )
    base_state = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("is_flipped")),
        ignorenulls=True,
    )
    record_count = F.col("records_begun")[F.col("start")]
    return (
        splits.withColumn(
            "is_flipped",
            F.count_if(from_outside & ~from_inside).over(file_window) % 2 == 1,
        )
        .withColumn(
            "end",
            F.coalesce(base_state.over(file_window), F.lit(False))
            != F.col("is_flipped"),
        )
        .withColumn("start", F.lag("end", default=False).over(file_window).cast("int"))
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
    )
