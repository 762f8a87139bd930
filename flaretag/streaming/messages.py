"""Streaming jobs that update the cleaned messages and their overview counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flaretag.operators.cleaning import (
    MESSAGE_COLUMNS,
    LabelledData,
    parse_annotations,
    count_cleaned_rows,
    normalize_messages,
    hash_text_columns,
)
from flaretag.operators.label_statistics import compute_overview_counts
from flaretag.plans.incremental import CleanedMessages
from flaretag.session import create_small_dataframe
from flaretag.sources.store import IncrementalTable, Store
from flaretag.sources.tables import SCHEMAS
from flaretag.streaming.runner import deduplicate_stream, start, update_totals


def start_cleaning_stream(
    deliveries: DataFrame,
    labels: Sequence[str],
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming files into the ``CleanedMessages`` at ``location``, initializing it if needed.

    Unmatched rows from either side of the join are buffered in the store rather than in streaming state,
    so they never expire.
    """
    spark = deliveries.sparkSession
    table = CleanedMessages(spark, location)
    empty_labels = create_small_dataframe(
        spark, [], "id bigint, label_values array<int>"
    )
    table.start(
        create_small_dataframe(spark, [], SCHEMAS["messages"]),
        LabelledData(empty_labels, tuple(labels)),
    )
    return start(deliveries, location, table.merge, trigger_interval)


def get_overview_table(spark: SparkSession, location: str) -> IncrementalTable:
    """Return the small ``(series, name, total)`` table that ``start_overview_stream`` rewrites on each batch."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("series", "name").agg(F.sum("total").alias("total"))

    return IncrementalTable(Store(spark, location, max_parts=1), merge_counts)


def start_overview_stream(
    messages: DataFrame,
    categories: DataFrame,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of cleaned messages per genre and label. Streaming state stores hashes, not full texts."""
    ground_truth = parse_annotations(categories).checkpointed("id")

    def compute_counts(batch: DataFrame) -> DataFrame:
        return compute_overview_counts(
            count_cleaned_rows(batch, ground_truth.for_ids_of(batch))
        )

    hashed_messages = hash_text_columns(normalize_messages(messages)).where(
        F.col("id").isNotNull()
    )
    table = get_overview_table(messages.sparkSession, location)
    return update_totals(
        deduplicate_stream(hashed_messages, *MESSAGE_COLUMNS),
        compute_counts,
        table,
        trigger_interval,
    )
