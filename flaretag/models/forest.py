"""Random forests on TF-IDF features: one forest per label, all sharing one sparse vector (``term_features``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flaretag.functions import arrays
from flaretag.functions.columns import array_literal
from flaretag.functions.trees import ForestNodes, predict_class_probabilities
from flaretag.models.classifier import Candidate, Classifier
from flaretag.models.sparse_forests import (
    SparseForestClassifier,
    TreeSettings,
    grow_forests,
)
from flaretag.models.term_features import FeatureSettings, TermFeatures, TrainingSet
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.splits import SEED
from flaretag.operators.tokens import TextCleaner
from flaretag.session import run_concurrently
from flaretag.sources.store import Store

# Split criteria for grid search; the first is the default.
CRITERIA = ("gini", "entropy")

_FORESTS_SCHEMA = (
    "label_no int, roots array<bigint>, child array<bigint>, column array<int>, threshold array<float>, "
    "class_counts array<int>, classes array<int>, shares array<double>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for each label's forest.

    The features are ``own_columns`` individual terms, ``hashed_columns`` hash buckets for the remaining terms, and
    the pooled features of ``TermFeatures``. Each split considers ``split_columns`` of them. If ``cleaner`` is set,
    its tokens are used instead of raw terms. Term counts always cover all training rows, but above ``max_rows``
    rows the trees are trained on a random sample of about that size.
    """

    criterion: str = "gini"
    trees: int = 10
    max_depth: int = 30
    min_leaf_rows: int = 2
    max_bins: int = 4
    own_columns: int = 1000
    hashed_columns: int = 256
    split_columns: int = 128
    max_rows: int = 20_000_000
    cleaner: TextCleaner | None = None
    seed: int = SEED

    @property
    def features(self) -> FeatureSettings:
        """The settings that must match for forests to share feature vectors."""
        return FeatureSettings(
            self.cleaner, self.own_columns, self.hashed_columns, self.max_rows
        )

    @property
    def growth(self) -> TreeSettings:
        """The settings that must match, along with ``features``, for forests to train in the same Spark jobs."""
        tree_params = (
            self.trees,
            self.max_depth,
            self.min_leaf_rows,
            self.max_bins,
            self.split_columns,
        )
        return TreeSettings(*tree_params, self.seed)

    def learner(self, num_features: int) -> SparseForestClassifier:
        """Create an unfitted estimator with these settings for vectors of size ``num_features``."""
        return SparseForestClassifier(self.growth, self.criterion, num_features)


def _fit_forests(
    training_set: TrainingSet,
    label_indices: Sequence[int],
    settings: Sequence[ForestSettings],
) -> list[dict[int, ForestNodes]]:
    """Fit one forest per label for each entry in ``settings`` and return them keyed by label index."""
    if not label_indices:
        return [{} for _ in settings]
    targets = F.array(
        *(F.col("label_values")[label_idx] for label_idx in label_indices)
    ).alias("targets")
    examples_df = training_set.examples.select("features", targets)
    num_features = training_set.features.width
    forests_by_config = {}
    for tree_settings in dict.fromkeys(config.growth for config in settings):
        group = [config for config in settings if config.growth == tree_settings]
        criteria = [config.criterion for config in group]
        forests_by_config.update(
            zip(
                group,
                grow_forests(
                    examples_df,
                    num_features,
                    len(label_indices),
                    2,
                    tree_settings,
                    criteria,
                ),
            )
        )
    return [dict(zip(label_indices, forests_by_config[config])) for config in settings]


@dataclass(frozen=True)
class Forest(Classifier):
    """Fitted forests keyed by label index. Labels that were constant in the training data have no forest.

    A label is predicted when its probability is at least its entry in ``thresholds`` (default 0.5).
    """

    kind = "forest"

    labels: tuple[str, ...]
    settings: ForestSettings
    train_rows: int
    features: TermFeatures
    forests: Mapping[int, ForestNodes]
    constants: Mapping[str, int]
    thresholds: Mapping[str, float]

    @classmethod
    def default(cls, settings: ForestSettings | None = None) -> Candidate:
        settings = settings or ForestSettings()
        return Candidate({"criterion": settings.criterion}, settings)

    @classmethod
    def grid(cls, settings: ForestSettings | None = None) -> list[Candidate]:
        return [
            cls.default(replace(settings or ForestSettings(), criterion=name))
            for name in CRITERIA
        ]

    @classmethod
    def fit_all(
        cls, data: LabelledData, settings: Sequence[ForestSettings]
    ) -> list[Forest]:
        configs_by_features = {}
        for config in settings:
            configs_by_features.setdefault(config.features, []).append(config)

        def fit_group(feature_settings: FeatureSettings) -> list[Forest]:
            return cls.grow_all(
                TrainingSet.prepare(data, feature_settings),
                configs_by_features[feature_settings],
            )

        groups = run_concurrently(
            data.rows.sparkSession, fit_group, configs_by_features
        )
        models_by_config = {
            model.settings: model for group in groups for model in group
        }
        return [models_by_config[config] for config in settings]

    @classmethod
    def grow_all(
        cls, training_set: TrainingSet, settings: Sequence[ForestSettings]
    ) -> list[Forest]:
        """Fit models like ``fit_all``, on a training set already prepared with these settings' ``features``."""
        labels = training_set.labels
        num_rows = training_set.rows
        positive_counts = training_set.positives
        constants = {
            label: int(count > 0)
            for label, count in zip(labels, positive_counts)
            if count in (0, num_rows)
        }
        trainable_indices = [
            label_idx
            for label_idx, label in enumerate(labels)
            if label not in constants
        ]
        fitted = zip(settings, _fit_forests(training_set, trainable_indices, settings))
        return [
            cls(labels, config, num_rows, training_set.features, forests, constants, {})
            for config, forests in fitted
        ]

    @cached_property
    def _shared_forests(self) -> Broadcast:
        """The forests, broadcast once and reused across tasks and streaming micro-batches."""
        return self.features.vocabulary.sparkSession.sparkContext.broadcast(
            self.forests
        )

    def probabilities(self, rows: DataFrame, text: Column, *kept: str) -> DataFrame:
        """Return the ``kept`` columns and per-label ``probabilities`` (0 or 1 for constant labels)."""
        broadcast_forests = self._shared_forests
        constants = [float(self.constants.get(label, 0)) for label in self.labels]

        def add_probabilities(batch: pa.RecordBatch) -> arrays.Columns:
            forests = broadcast_forests.value
            label_probs = np.tile(constants, (len(batch), 1))
            for label_idx, class_probs in zip(
                forests,
                predict_class_probabilities(
                    list(forests.values()), batch["features"], 2
                ),
            ):
                label_probs[:, label_idx] = class_probs[:, 1]
            return {
                **arrays.batch_to_columns(batch),
                "probabilities": arrays.from_matrix(label_probs),
            }

        features_df = self.features.vectors(rows, text, *kept)
        added_fields = arrays.to_struct_type("probabilities array<double>")
        return arrays.map_batches(
            features_df,
            add_probabilities,
            StructType([*features_df.drop("features").schema, *added_fields]),
        )

    def predict(self, rows: DataFrame, text: Column, *kept: str) -> DataFrame:
        thresholds = array_literal(
            (self.thresholds.get(label, 0.5) for label in self.labels), "double"
        )
        predicted = F.zip_with(
            "probabilities",
            thresholds,
            lambda prob, threshold: (prob >= threshold).cast("int"),
        )
        return self.probabilities(rows, text, *kept).select(
            *kept, predicted.alias("predicted")
        )

    def release(self) -> None:
        self.features.lookup.release()
        if broadcast_forests := vars(self).pop("_shared_forests", None):
            broadcast_forests.destroy()

    def save(
        self, store: Store, extra_tables: Mapping[str, DataFrame] | None = None
    ) -> None:
        columns = {
            name: [getattr(forest, name) for forest in self.forests.values()]
            for name in ForestNodes._fields
        }
        forests = pa.table(
            arrays.make_batch_builder(_FORESTS_SCHEMA)(
                {"label_no": list(self.forests), **columns}
            )
        )
        # Spark cannot convert an empty Arrow table with list columns.
        forests_df = (
            store.spark.createDataFrame(forests)
            if self.forests
            else store.spark.createDataFrame([], _FORESTS_SCHEMA)
        )
        tables = {"vocabulary": self.features.vocabulary, "forests": forests_df}
        properties = {
            "settings": asdict(replace(self.settings, cleaner=None)),
            "constants": dict(self.constants),
            "thresholds": dict(self.thresholds),
        }
        self._store(store, {**tables, **(extra_tables or {})}, properties)

    @classmethod
    def load(cls, store: Store) -> Forest:
        properties = store.properties()
        forests = store.read("forests").toArrow()
        settings = replace(
            ForestSettings(**properties["settings"]), cleaner=cls._stored_cleaner(store)
        )
        fields = (
            [cell.values.to_numpy() for cell in forests[name]]
            for name in ForestNodes._fields
        )
        return cls(
            tuple(properties["labels"]),
            settings,
            properties["train_rows"],
            TermFeatures(store.read("vocabulary"), settings.cleaner),
            dict(zip(forests["label_no"].to_pylist(), map(ForestNodes, *fields))),
            properties["constants"],
            properties["thresholds"],
        )
