"""Evaluation metrics for multi-label predictions, where the ``predicted`` array is aligned with ``label_values``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import total
from flaretag.functions.labels import get_label_name, decode_multi_hot, encode_multi_hot
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.label_statistics import sum_by_label, explode_labels
from flaretag.operators.partitioning import salted_join
from flaretag.session import checkpoint

OUTCOMES = ("tp", "fp", "fn", "tn")


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("id").isNotNull() & F.col("flagged").isNotNull())


def _encode_predictions(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    predicted = encode_multi_hot(F.col("flagged"), labels).alias("predicted")
    return _filter_valid_predictions(predictions).select(
        "prediction_id", "id", "model_name", predicted
    )


def join_predictions_to_truth(
    predictions: DataFrame, ground_truth: LabelledData
) -> LabelledData:
    """Join each distinct, valid logged prediction to every ground truth row with the same id."""
    return LabelledData(
        salted_join(
            _encode_predictions(predictions, ground_truth.labels),
            ground_truth.rows,
            "id",
        ),
        ground_truth.labels,
    )


def f1() -> Column:
    """Compute positive-class F1 from the ``tp``, ``fp`` and ``fn`` columns, or 0 where it is undefined."""
    twice_tp = 2 * F.col("tp")
    return F.coalesce(
        F.try_divide(twice_tp, twice_tp + F.col("fp") + F.col("fn")), F.lit(0.0)
    ).alias("f1")


def sum_confusion_counts(counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Sum partial confusion counts, such as those from separate batches."""
    return counts.groupBy(*group_by, "label").agg(
        *(total(name).alias(name) for name in OUTCOMES)
    )


def _compute_confusion_counts(
    scored: LabelledData, group_by: Sequence[str], truth_count: Column
) -> DataFrame:
    """Compute confusion counts per label.

    Each input row represents ``truth_count`` label sets, with their positive counts in ``label_values``.
    """
    positives = F.col("ones")
    pred = F.col("predicted")[F.col("label_no")]
    cells = [
        pred * positives,
        pred * (truth_count - positives),
        (1 - pred) * positives,
        (1 - pred) * (truth_count - positives),
    ]
    return (
        scored.rows.select("*", F.posexplode("label_values").alias("label_no", "ones"))
        .groupBy(*group_by, "label_no")
        .agg(*(F.sum(cell).alias(name) for name, cell in zip(OUTCOMES, cells)))
        .select(
            *group_by,
            get_label_name(F.col("label_no"), scored.labels).alias("label"),
            *OUTCOMES,
        )
    )


def compute_label_scores(scored: LabelledData) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and ``f1`` for every label, even for empty input."""
    all_labels = scored.rows.sparkSession.range(1).select(explode_labels(scored.labels))
    counts = _compute_confusion_counts(scored, [], F.lit(1)).unionByName(
        all_labels, allowMissingColumns=True
    )
    return sum_confusion_counts(counts).select("*", f1())


def compute_logged_label_scores(
    predictions: DataFrame, ground_truth: LabelledData, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-label scores for a prediction log, by model and the ground truth columns in ``group_by``.

    Each prediction is scored against every ground truth row for its id. These are pre-aggregated to avoid fan-out.
    """
    sums = F.count("*").alias("truths"), sum_by_label(ground_truth.labels).alias(
        "label_values"
    )
    aggregated_truth = LabelledData(
        ground_truth.rows.groupBy("id", *group_by).agg(*sums), ground_truth.labels
    )
    scored = join_predictions_to_truth(predictions, aggregated_truth)
    return _compute_confusion_counts(
        scored, ["model_name", *group_by], F.col("truths")
    ).select("*", f1())


def _accuracy() -> Column:
    return F.coalesce(F.try_divide("all_right", "pairs"), F.lit(0.0)).alias("accuracy")


def compute_subset_accuracy(scored: DataFrame) -> DataFrame:
    """Return one row: scored ``pairs``, exact matches (``all_right``) and ``accuracy`` (0 for empty input)."""
    exact_matches = F.count_if(F.col("predicted") == F.col("label_values")).alias(
        "all_right"
    )
    return scored.agg(F.count("*").alias("pairs"), exact_matches).select(
        "*", _accuracy()
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the positions at which two label arrays differ."""
    return F.size(F.array_remove(F.zip_with(left, right, lambda a, b: a == b), True))


def count_errors(scored: DataFrame) -> DataFrame:
    """Return the ``compute_subset_accuracy`` metrics plus ``wrong_values``, the error count across all labels."""
    distance = hamming_distance(F.col("predicted"), F.col("label_values"))
    counts = (
        F.count("*").alias("pairs"),
        F.count_if(distance == 0).alias("all_right"),
        total(distance).alias("wrong_values"),
    )
    return scored.agg(*counts).select("*", _accuracy())


def compare_models(predictions: DataFrame, ground_truth: LabelledData) -> DataFrame:
    """Compute subset accuracy for each logged model and flag the ``best``, breaking ties by ascending name.

    Each prediction is scored against every label set for its id but can match at most one, so the
    counts are computed without materializing the pairs.
    """
    encoded = _encode_predictions(predictions, ground_truth.labels).distinct()
    prediction_counts = encoded.groupBy(
        "id", "model_name", F.col("predicted").alias("label_values")
    ).count()
    exact_matches = prediction_counts.join(
        ground_truth.rows, ["id", "label_values"]
    ).select("model_name", F.col("count").alias("all_right"))
    pair_counts = (
        prediction_counts.groupBy("id", "model_name")
        .agg(F.sum("count").alias("entries"))
        .join(ground_truth.rows.groupBy("id").count(), "id")
        .select("model_name", (F.col("entries") * F.col("count")).alias("pairs"))
    )
    sums = [total(name).alias(name) for name in ("pairs", "all_right")]
    combined = pair_counts.unionByName(exact_matches, allowMissingColumns=True)
    scores = checkpoint(
        combined.groupBy("model_name").agg(*sums).select("*", _accuracy())
    )
    best_model = scores.orderBy(F.desc("accuracy"), "model_name").first()
    return scores.withColumn(
        "best", F.col("model_name") == F.lit(best_model and best_model["model_name"])
    )


def find_misclassified_rows(scored: LabelledData) -> DataFrame:
    """Return misclassified rows with their false negative (``missed``) and false positive (``spurious``) labels."""

    def subtract_labels(left: str, right: str) -> Column:
        return decode_multi_hot(
            F.zip_with(left, right, lambda a, b: a - b), scored.labels
        )

    return (
        scored.rows.where(F.col("predicted") != F.col("label_values"))
        .withColumn("missed", subtract_labels("label_values", "predicted"))
        .withColumn("spurious", subtract_labels("predicted", "label_values"))
        .drop("label_values", "predicted")
    )


def get_latest_model_name(predictions: DataFrame) -> str | None:
    """Return the model name from the latest prediction log entry, or ``None`` if the log is empty."""
    entries = predictions.select("scored_at", "prediction_id", "model_name")
    latest = entries.orderBy(F.desc("scored_at"), F.desc("prediction_id")).first()
    return latest and latest["model_name"]


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each message and model, ignoring failed predictions and null ids."""
    latest = F.max(F.struct("scored_at", "prediction_id", "flagged")).alias("newest")
    return (
        _filter_valid_predictions(predictions)
        .groupBy("id", "model_name")
        .agg(latest)
        .select(
            "id",
            "model_name",
            "newest.prediction_id",
            "newest.scored_at",
            "newest.flagged",
        )
    )
