"""Hyperparameter tuning with cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.functions.columns import hash_text
from flaretag.models.classifier import Candidate, Classifier
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.metrics import compute_subset_accuracy
from flaretag.operators.splits import (
    FOLDS,
    SEED,
    TEST_SHARE,
    TrainTestSplit,
    build_exact_split,
)
from flaretag.session import checkpoint, run_concurrently, create_small_dataframe


@dataclass(frozen=True)
class Experiment:
    """A cleaned, checkpointed dataset and its split into a test set and training folds."""

    data: LabelledData
    split: TrainTestSplit

    @classmethod
    def prepare(
        cls,
        data: LabelledData,
        test_fraction: float = TEST_SHARE,
        seed: int = SEED,
        folds: int = FOLDS,
    ) -> Experiment:
        """Checkpoint and split cleaned data. ``original`` is hashed, as it is only needed to distinguish rows."""
        df = checkpoint(data.rows.withColumn("original", hash_text(F.col("original"))))
        return cls(
            LabelledData(df, data.labels),
            build_exact_split(df, test_fraction, seed, folds),
        )

    @property
    def train(self) -> LabelledData:
        """The training set."""
        return self.data.where(~self.split.is_test)

    @property
    def test(self) -> LabelledData:
        """The test set, held out for final evaluation."""
        return self.data.where(self.split.is_test)


def score_model(model: Classifier, data: LabelledData) -> LabelledData:
    """Return the true ``label_values`` and the model's ``predicted`` labels for each row."""
    return LabelledData(
        model.predict(data.rows, F.col("message"), "label_values"), data.labels
    )


@dataclass(frozen=True)
class CrossValidationResult:
    """The subset accuracy of every candidate on every fold."""

    candidates: Sequence[Candidate]
    heldout_rows: Sequence[int]
    accuracies: Sequence[Sequence[float]]

    @property
    def best(self) -> Candidate:
        """The candidate with the highest mean accuracy. Ties go to the first candidate."""
        return max(
            zip(self.candidates, self.accuracies), key=lambda pair: fmean(pair[1])
        )[0]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per candidate and fold."""
        best = self.best
        param_fields = [
            f"{name} {'int' if isinstance(value, int) else 'string'}"
            for name, value in best.choices.items()
        ]
        metric_fields = "fold int, heldout_rows bigint, accuracy double, mean_accuracy double, chosen boolean"
        rows = [
            (
                *candidate.choices.values(),
                fold,
                self.heldout_rows[fold],
                accuracy,
                fmean(fold_accuracies),
                candidate is best,
            )
            for candidate, fold_accuracies in zip(self.candidates, self.accuracies)
            for fold, accuracy in enumerate(fold_accuracies)
        ]
        return create_small_dataframe(
            spark, rows, ", ".join([*param_fields, metric_fields])
        )


def cross_validate(
    classifier_cls: type[Classifier],
    experiment: Experiment,
    candidates: Sequence[Candidate] | None = None,
) -> CrossValidationResult:
    """Score each candidate on each training fold, after fitting it from scratch on the other folds."""
    candidates = candidates or classifier_cls.grid()
    spark = experiment.data.rows.sparkSession
    fold_col = experiment.split.fold

    def score_fold(fold: int) -> list:
        models = classifier_cls.fit_all(
            experiment.train.where(fold_col != fold),
            [candidate.settings for candidate in candidates],
        )
        validation_data = experiment.train.where(fold_col == fold)
        results = run_concurrently(
            spark,
            lambda model: compute_subset_accuracy(
                score_model(model, validation_data).rows
            ).first(),
            models,
        )
        for model in models:
            model.release()
        return results

    fold_results = run_concurrently(spark, score_fold, range(experiment.split.folds))
    accuracies = [
        [result["accuracy"] for result in results] for results in zip(*fold_results)
    ]
    return CrossValidationResult(
        candidates, [results[0]["pairs"] for results in fold_results], accuracies
    )
