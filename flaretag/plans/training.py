"""Training jobs that fit, evaluate and save models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.models.classifier import Classifier
from flaretag.models.embedding import EmbeddingSettings, EmbeddingTrainer
from flaretag.models.forest import Forest, ForestSettings
from flaretag.models.kinds import classifier_of_kind
from flaretag.models.multilabel import LabelSets
from flaretag.models.network import NetworkSettings, train_on_vectors
from flaretag.models.perceptron import PerceptronSettings
from flaretag.models.term_features import TrainingSet
from flaretag.models.thresholds import tune_thresholds
from flaretag.models.tuning import Experiment, cross_validate, score_model
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.metrics import OUTCOMES, count_errors, compute_label_scores
from flaretag.operators.splits import SEED, TEST_SHARE, split_name
from flaretag.operators.tokens import TextCleaner
from flaretag.operators.word_vectors import WordVectors
from flaretag.plans.cleaning import TABLE_NAME, read_cleaned
from flaretag.session import run_concurrently
from flaretag.sources.store import Store

log = logging.getLogger(__name__)

SCORES_DIR = "scores"
SEARCH_DIR = "search"
HISTORY_DIR = "history"
CURVES_DIR = "curves"


@dataclass(frozen=True)
class TrainingResult:
    """Saved per-label test scores, selected hyperparameters, split parameters and unrecognized label names."""

    scores: DataFrame
    choices: Mapping[str, str | int]
    test_share: float
    seed: int
    unknown_labels: Sequence[str]


def read_examples(
    spark: SparkSession,
    location: str | None,
    table_name: str,
    labels: Sequence[str] | None,
) -> LabelledData:
    """Read the stored rows with valid labels, selecting ``labels`` in the given order, or all labels if None."""
    valid_data = read_cleaned(spark, location, table_name).where(
        F.forall("label_values", lambda value: value.between(0, 1))
    )
    if unknown_labels := [
        label for label in labels or () if label not in valid_data.labels
    ]:
        log.warning(
            "left out, as they are no labels of %s: %s", table_name, unknown_labels
        )
    return valid_data if labels is None else valid_data.only(labels)


def train_classifier(
    spark: SparkSession,
    table_location: str | None,
    model_location: str,
    kind: str = Forest.kind,
    *,
    table_name: str = TABLE_NAME,
    cleaner: TextCleaner | None = None,
    labels: Sequence[str] | None = None,
    settings: ForestSettings | NetworkSettings | None = None,
    search: bool = True,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> TrainingResult:
    """Split a stored table, tune and fit on the training set, evaluate on the test set, and save the results.

    The model, its ``scores`` and the ``search`` results replace the contents of ``model_location`` in
    one step. If the table was written without the label filter, only rows with valid labels are used.
    If ``table_location`` is None, the table is looked up in the catalog by name.

    The model is trained on ``labels`` in the given order (all by default), using tokens from ``cleaner`` if
    provided. ``settings`` must match the model ``kind``; grid search overrides only the settings it tunes.
    """
    classifier_cls = classifier_of_kind(kind)
    settings = settings or classifier_cls.default().settings
    settings = replace(settings, cleaner=cleaner or settings.cleaner)
    experiment = Experiment.prepare(
        read_examples(spark, table_location, table_name, labels), test_share, seed
    )
    candidate, artifacts = classifier_cls.default(settings), {}
    if search:
        cv_results = cross_validate(
            classifier_cls, experiment, classifier_cls.grid(settings)
        )
        candidate, artifacts = cv_results.best, {SEARCH_DIR: cv_results.table(spark)}
    model = classifier_cls.fit(experiment.train, candidate.settings)
    param_cols = {name: F.lit(value) for name, value in candidate.choices.items()}
    scores_df = compute_label_scores(score_model(model, experiment.test)).withColumns(
        param_cols
    )
    store = Store(spark, model_location)
    model.save(store, {SCORES_DIR: scores_df, **artifacts})
    log.info("saved a %s with %s at %s", kind, candidate.choices, model_location)
    unknown_labels = [label for label in labels or () if label not in model.labels]
    return TrainingResult(
        store.read(SCORES_DIR), candidate.choices, test_share, seed, unknown_labels
    )


def predict_all(model: Classifier, experiment: Experiment) -> DataFrame:
    """Return each row's split (``side``), ``actual`` and ``predicted`` labels, and ``tokens`` if a cleaner is set."""
    df = experiment.data.only(model.labels).rows
    cleaner = model.settings.cleaner
    text = F.col("message")
    keep_cols = ["id", "message", "label_values"]
    token_cols = ["tokens"] if cleaner else []
    predictions_df = model.predict(df, text, *keep_cols)
    output_df = (
        cleaner.tokenize(predictions_df, text, *keep_cols, "predicted")
        if cleaner
        else predictions_df
    )
    split_col = split_name(experiment.split.is_test).alias("side")
    return output_df.select(
        "id",
        "message",
        split_col,
        *token_cols,
        F.col("label_values").alias("actual"),
        "predicted",
    )


def fit_and_predict(
    classifier_cls: type[Classifier], experiment: Experiment
) -> DataFrame:
    """Fit a classifier with default settings on the training set, then predict labels for all rows."""
    return predict_all(classifier_cls.fit(experiment.train), experiment)


def train_with_thresholds(
    experiment: Experiment, location: str, settings: ForestSettings | None = None
) -> DataFrame:
    """Save a forest with tuned per-label thresholds, its test ``scores`` and all ``curves``; return the curves."""
    model, curves_df = tune_thresholds(experiment, settings)
    store = Store(curves_df.sparkSession, location)
    scores_df = curves_df.where("chosen AND side = 'test'").select(
        "label", *OUTCOMES, "f1"
    )
    model.save(store, {SCORES_DIR: scores_df, CURVES_DIR: curves_df})
    return store.read(CURVES_DIR)


def compare_forest_layouts(
    experiment: Experiment, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compare the test errors of per-label forests and a single label powerset forest on the same features."""
    training_set = TrainingSet.prepare(experiment.train, settings.features)
    text = F.col("message")
    features = training_set.features
    examples_df = training_set.examples
    powerset_estimator = LabelSets(
        settings.learner(features.width), len(training_set.labels)
    )
    fit_tasks = lambda: Forest.grow_all(
        training_set, [settings]
    ), lambda: powerset_estimator.fit(examples_df)
    (per_label_model,), powerset_model = run_concurrently(
        examples_df.sparkSession, lambda fit: fit(), fit_tasks
    )
    predictions_by_layout = {
        "per_label": score_model(per_label_model, experiment.test).rows,
        "label_sets": powerset_model.transform(
            features.vectors(experiment.test.rows, text, "label_values")
        ),
    }
    error_counts = (
        count_errors(df).select(F.lit(name).alias("layout"), "*")
        for name, df in predictions_by_layout.items()
    )
    return reduce(DataFrame.union, error_counts).withColumnRenamed("pairs", "test_rows")


def compare_tokenizers(
    experiment: Experiment, cleaners: Mapping[str, TextCleaner | None]
) -> DataFrame:
    """Compare the test scores of forests that differ only in tokenization. A None cleaner uses raw terms."""
    forests = Forest.fit_all(
        experiment.train,
        [ForestSettings(cleaner=cleaner) for cleaner in cleaners.values()],
    )
    score_dfs = [
        compute_label_scores(score_model(forest, experiment.test)).select(
            F.lit(name).alias("tokenizer"), "*"
        )
        for name, forest in zip(cleaners, forests)
    ]
    return reduce(DataFrame.union, score_dfs)


def train_network_on_vectors(
    data: LabelledData,
    vectors: WordVectors,
    location: str,
    settings: PerceptronSettings = PerceptronSettings(),
) -> DataFrame:
    """Train a network on the given word vectors, save the best epoch's model, and return the training history."""
    spark = data.rows.sparkSession
    (training_run,) = train_on_vectors(data, vectors, [settings])
    store = Store(spark, location)
    store.replace(
        {
            "network": training_run.network.to_table(spark),
            HISTORY_DIR: training_run.history(spark),
        },
        {"labels": data.labels, "kept_epoch": training_run.kept_epoch},
    )
    return store.read(HISTORY_DIR)


def train_embedding(
    messages_df: DataFrame, location: str, settings: EmbeddingSettings
) -> DataFrame:
    """Train and save word vectors, and return the loss over all pairs before training and after each pass."""
    trainer = EmbeddingTrainer(messages_df, settings)
    loss_dfs = [trainer.loss()]
    for _ in range(settings.passes):
        trainer.train_pass()
        loss_dfs.append(trainer.loss())
    store = Store(messages_df.sparkSession, location)
    store.replace(
        {
            "word_vectors": trainer.vectors(),
            HISTORY_DIR: reduce(DataFrame.union, loss_dfs),
        }
    )
    return store.read(HISTORY_DIR)
