"""Queries that evaluate a prediction log against ground truth labels and report the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.operators import metrics
from flaretag.operators.cleaning import (
    LabelledData,
    parse_annotations,
    attach_labels,
    normalize_messages,
)
from flaretag.plans.incremental import latest_predictions
from flaretag.plans.ingestion import cut_into_loads
from flaretag.plans.lookups import lookup_by_id, write_bucketed_by_id
from flaretag.plans.report import write_overview
from flaretag.plans.scoring import score_prediction_log
from flaretag.queries import inputs
from flaretag.session import new_folder
from flaretag.sources.tables import read_table

# Number of incremental loads to split the prediction log into, in prediction_id order.
NUM_LOADS = 3


def f1_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label F1 for each logged model, then save the scores and read them back."""
    predictions_df, categories_df = (
        read_table(spark, data_dir, name) for name in ("prediction_log", "categories")
    )
    return score_prediction_log(
        predictions_df, categories_df, new_folder(spark, "scores")
    ).drop("tn")


def f1_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 by model, genre and label to show which channels each model performs poorly on."""
    messages_df, categories_df = inputs.read_raw_exports(spark, data_dir)
    ground_truth = parse_annotations(categories_df)
    genres_df = normalize_messages(messages_df).select("id", "genre").dropna()
    truth_by_genre = LabelledData(
        attach_labels(genres_df, ground_truth.rows), ground_truth.labels
    )
    predictions_df = read_table(spark, data_dir, "prediction_log")
    return metrics.compute_logged_label_scores(
        predictions_df, truth_by_genre, ["genre"]
    ).drop("tn")


def subset_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subset accuracy (exact match ratio) for each logged model and flag the best one."""
    return metrics.compare_models(*_read_predictions_and_truth(spark, data_dir))


def misclassified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incorrect logged prediction with its false negative and false positive labels."""
    misclassified_df = metrics.find_misclassified_rows(
        metrics.join_predictions_to_truth(*_read_predictions_and_truth(spark, data_dir))
    )
    return misclassified_df.select(
        "prediction_id", "id", "model_name", "missed", "spurious"
    )


def lookup_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rows bucketed by id, then left join the distinct logged predictions to them."""
    location = new_folder(spark, "by-id")
    write_bucketed_by_id(inputs.cleaned(spark, data_dir), location)
    return lookup_by_id(
        spark,
        location,
        read_table(spark, data_dir, "prediction_log").drop("scored_at").distinct(),
    ).rows


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the prediction log in incremental loads and return the latest prediction per id and model."""
    table = latest_predictions(spark, new_folder(spark, "latest-predictions"))
    predictions_df = read_table(spark, data_dir, "prediction_log")
    for load_id, load_df in cut_into_loads(
        predictions_df, F.col("prediction_id"), NUM_LOADS
    ).items():
        table.apply(load_id, load_df)
    table.compact()
    return table.store.read()


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages per genre, positives per label, and per-label F1 for the model with the latest prediction."""
    predictions_df = read_table(spark, data_dir, "prediction_log")
    latest_model_name = metrics.get_latest_model_name(predictions_df)
    scores_location = new_folder(spark, "scores")
    model_predictions_df = predictions_df.where(
        F.col("model_name") == F.lit(latest_model_name)
    )
    score_prediction_log(
        model_predictions_df, read_table(spark, data_dir, "categories"), scores_location
    )
    table_location = inputs.write_cleaned_table(spark, data_dir)
    return write_overview(
        spark,
        table_location,
        scores_location,
        new_folder(spark, "overview"),
        model_name=latest_model_name,
    )


def _read_predictions_and_truth(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LabelledData]:
    return read_table(spark, data_dir, "prediction_log"), parse_annotations(
        read_table(spark, data_dir, "categories")
    )
