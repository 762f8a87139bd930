"""Streaming jobs that monitor a prediction log. Entries are deduplicated and late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flaretag.operators.cleaning import parse_annotations
from flaretag.operators.metrics import (
    sum_confusion_counts,
    f1,
    compute_logged_label_scores,
)
from flaretag.sources.store import IncrementalTable, Store
from flaretag.streaming.runner import deduplicate_stream, update_totals


def get_hourly_counts_table(spark: SparkSession, location: str) -> IncrementalTable:
    """Return the ``(hour_start, model_name, label, predictions)`` table updated by ``start_hourly_counts_stream``."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start", "model_name", "label").agg(
            F.sum("predictions").alias("predictions")
        )

    return IncrementalTable(Store(spark, location), merge_counts)


def start_hourly_counts_stream(
    predictions: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count each model's flagged labels per UTC hour. Late entries update their event-time window."""

    def compute_counts(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.window("scored_at", "1 hour")["start"].alias("hour_start"),
            "model_name",
            F.array_distinct(F.array_compact("flagged")).alias("label"),
            F.lit(1).alias("predictions"),
        ).withColumn("label", F.explode("label"))

    table = get_hourly_counts_table(predictions.sparkSession, location)
    return update_totals(
        deduplicate_stream(predictions, "prediction_id"),
        compute_counts,
        table,
        trigger_interval,
    )


def get_scores_table(spark: SparkSession, location: str) -> IncrementalTable:
    """Return the small table of confusion counts and F1 per model and label that ``monitor_f1`` rewrites each batch."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return sum_confusion_counts(counts, ["model_name"]).select("*", f1())

    return IncrementalTable(Store(spark, location, max_parts=1), merge_counts)


def monitor_f1(
    predictions: DataFrame,
    categories: DataFrame,
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Evaluate incoming predictions against a static table of annotations."""
    ground_truth = parse_annotations(categories).checkpointed("id")

    def compute_scores(batch: DataFrame) -> DataFrame:
        return compute_logged_label_scores(batch, ground_truth.for_ids_of(batch))

    table = get_scores_table(predictions.sparkSession, location)
    return update_totals(
        deduplicate_stream(predictions, "prediction_id"),
        compute_scores,
        table,
        trigger_interval,
    )
