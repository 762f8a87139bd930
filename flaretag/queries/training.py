"""Queries that split the cleaned messages, and train, tune and apply classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.models.classifier import Classifier
from flaretag.models.forest import Forest, ForestSettings
from flaretag.models.kinds import KINDS, load_classifier
from flaretag.models.network import Network
from flaretag.models.tuning import Experiment, cross_validate
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.label_statistics import compute_split_balance
from flaretag.operators.metrics import OUTCOMES
from flaretag.operators.partitioning import count_copies
from flaretag.operators.splits import build_exact_split, is_stable_test_id, split_name
from flaretag.operators.tokens import TextCleaner
from flaretag.plans import scoring, training
from flaretag.plans.cleaning import read_cleaned
from flaretag.plans.files_to_report import files_to_report
from flaretag.plans.promotion import retrain_and_promote
from flaretag.queries import inputs
from flaretag.queries.deliveries import merged_table_and_model
from flaretag.session import checkpoint, new_folder, run_concurrently
from flaretag.sources.store import Store
from flaretag.sources.tables import read_requests, read_table

# Labels for the most urgent needs.
SELECTED_LABELS = ("shelter_need", "food_supply", "medical_care", "asks_for_help")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned id to train or test, using a reproducible random holdout of exactly 25%."""
    ids = _count_cleaned_rows_per_id(spark, data_dir)
    return ids.withColumn("side", split_name(build_exact_split(ids).is_test))


def stable_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message id to a split that stays stable as the table grows, holding out about 25%."""
    ids = count_copies(
        read_table(spark, data_dir, "messages").select("id").dropna(), "message_rows"
    )
    return ids.withColumn("side", split_name(is_stable_test_id()))


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned id to a cross-validation fold. Test ids get a null fold."""
    ids = _count_cleaned_rows_per_id(spark, data_dir)
    return ids.withColumn("fold", build_exact_split(ids).fold)


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each label has positive examples in both the training and test sets."""
    data = inputs.tallied(spark, data_dir).checkpointed("id", "cleaned_rows")
    return compute_split_balance(data, build_exact_split(data.rows).is_test)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default forest and return predictions for every cleaned message."""
    return training.fit_and_predict(Forest, inputs.experiment(spark, data_dir))


def network_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default network and return predictions for every cleaned message."""
    return training.fit_and_predict(Network, inputs.experiment(spark, data_dir))


def network_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on pretrained word vectors with early stopping and return its per-epoch history."""
    train_data = inputs.experiment(spark, data_dir).train
    vectors = inputs.load_pretrained_vectors(spark, data_dir)
    return training.train_network_on_vectors(
        train_data, vectors, new_folder(spark, "network")
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold accuracy of each split criterion."""
    return cross_validate(Forest, inputs.experiment(spark, data_dir)).table(spark)


def network_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold accuracy of each combination of activation, hidden layers and window size."""
    return cross_validate(Network, inputs.experiment(spark, data_dir)).table(spark)


def forest_tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test scores of forests trained on raw terms, lemmas and stems."""
    cleaners = {
        "raw": None,
        "lemmatized": inputs.build_lemmatizing_cleaner(spark, data_dir),
        "stemmed": inputs.build_stemming_cleaner(spark, data_dir),
    }
    return training.compare_tokenizers(inputs.experiment(spark, data_dir), cleaners)


def forest_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of per-label forests and a single forest that predicts whole label sets."""
    return training.compare_forest_layouts(inputs.experiment(spark, data_dir))


def forest_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit, evaluate and save a forest, and return its per-label scores."""
    return _run_training_job(spark, data_dir, Forest)


def network_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit, evaluate and save a network, and return its per-label scores."""
    scores = _run_training_job(spark, data_dir, Network)
    return scores.select(
        "label", *OUTCOMES, "f1", "window_size", "hidden_layers", "activation"
    )


def custom_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save 20-tree forests on lemmas for ``SELECTED_LABELS``, then reload them and score every row."""
    table_path = inputs.write_cleaned_table(spark, data_dir)
    model_path = new_folder(spark, "model")
    cleaner = TextCleaner.build(
        spark, lexicon=read_table(spark, data_dir, "lemma_lexicon")
    )
    settings = ForestSettings(trees=20)
    training.train_classifier(
        spark,
        table_path,
        model_path,
        cleaner=cleaner,
        labels=SELECTED_LABELS,
        settings=settings,
    )
    loaded_model = load_classifier(spark, model_path)
    predictions = training.predict_all(
        loaded_model, Experiment.prepare(read_cleaned(spark, table_path))
    )
    return predictions.where(F.lit(bool(loaded_model.labels)))


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a forest, retrain after merging the deliveries, and compare both on ids that neither was trained on."""
    active_model_path = new_folder(spark, "model")

    def save_forest(initial_data: LabelledData) -> str:
        Forest.fit(initial_data).save(Store(spark, active_model_path))
        return active_model_path

    return retrain_and_promote(
        spark, *merged_table_and_model(spark, data_dir, save_forest)
    )


def threshold_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's confusion counts at every threshold, and the threshold chosen for the saved forest."""
    return training.train_with_thresholds(
        inputs.experiment(spark, data_dir), new_folder(spark, "model")
    )


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request with a saved forest, reporting every label by its display name."""
    requests = read_table(spark, data_dir, "requests")
    return scoring.classify_requests(
        inputs.train_and_save_forest(spark, data_dir),
        requests,
        new_folder(spark, "classified"),
    )


def classify_unlabelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a saved forest to backfill labels for messages that have no valid label row."""
    model = inputs.train_and_save_forest(spark, data_dir)
    return scoring.backfill_labels(
        model, *inputs.read_raw_exports(spark, data_dir), new_folder(spark, "backfill")
    )


def model_reload_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify, per label, that each model type gives the same predictions after a save/load round trip."""
    train_data = inputs.experiment(spark, data_dir).train
    requests = read_requests(spark, data_dir)

    def verify(kind: type[Classifier]) -> DataFrame:
        # Materialize eagerly so the first model to finish is scored while the other is still training.
        return checkpoint(
            scoring.verify_export(
                kind.fit(train_data), requests, new_folder(spark, "model")
            )
        )

    return reduce(DataFrame.union, run_concurrently(spark, verify, KINDS.values()))


def files_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning, training and reporting end to end on the delivered files."""
    return files_to_report(
        read_table(spark, data_dir, "delivered_files"), new_folder(spark, "report-run")
    )


def _count_cleaned_rows_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    df = inputs.tallied(spark, data_dir).rows
    return checkpoint(df.groupBy("id").agg(F.sum("cleaned_rows").alias("cleaned_rows")))


def _run_training_job(
    spark: SparkSession, data_dir: str, kind: type[Classifier]
) -> DataFrame:
    table_path = inputs.write_cleaned_table(spark, data_dir)
    return training.train_classifier(
        spark, table_path, new_folder(spark, "model"), kind.kind
    ).scores
