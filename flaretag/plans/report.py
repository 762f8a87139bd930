"""The overview report: messages per genre, positives per label, and the model's F1 per label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.operators.label_statistics import compute_overview_counts, explode_labels
from flaretag.plans.cleaning import TABLE_NAME, read_cleaned
from flaretag.plans.training import SCORES_DIR
from flaretag.sources.store import Store, overwrite_table


def read_f1(
    spark: SparkSession, location: str, model_name: str | None = None
) -> DataFrame:
    """Read ``(label, f1)`` from a saved model's scores, or for one ``model_name`` in a scored prediction log."""
    scores_df = Store(spark, location).read(SCORES_DIR)
    if "model_name" in scores_df.columns:
        if model_name is None and not scores_df.isEmpty():
            raise ValueError(
                f"{location} holds the scores of a prediction log: name one of its models"
            )
        scores_df = scores_df.where(F.col("model_name") == F.lit(model_name))
    return scores_df.select("label", "f1")


def write_overview(
    spark: SparkSession,
    table_location: str | None,
    scores_location: str,
    output_location: str,
    *,
    table_name: str = TABLE_NAME,
    model_name: str | None = None,
) -> DataFrame:
    """Write the genre, label and F1 series as ``(series, name, value)``. F1 defaults to 0 for unscored labels.

    If ``table_location`` is None, the table is looked up in the catalog by name.
    """
    data = read_cleaned(spark, table_location, table_name)
    counts_df = compute_overview_counts(data.tallied()).select(
        "series", "name", F.col("total").cast("double").alias("value")
    )
    scores_df = (
        spark.range(1)
        .select(explode_labels(data.labels))
        .join(read_f1(spark, scores_location, model_name), "label", "left")
        .select(F.lit("f1"), "label", F.coalesce("f1", F.lit(0.0)))
    )
    return overwrite_table(counts_df.union(scores_df), output_location)
