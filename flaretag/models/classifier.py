"""Base interface and shared persistence logic for multi-label text classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame

from flaretag.operators.cleaning import LabelledData
from flaretag.operators.tokens import Lemmatizer, StopWordFilter, TextCleaner
from flaretag.sources.store import Store


class Candidate(NamedTuple):
    """A grid search candidate: the hyperparameter values that identify it, and its full settings."""

    choices: dict[str, str | int]
    settings: Any


class Classifier(ABC):
    """Base class for models that predict all labels from message text alone."""

    kind: ClassVar[str]
    labels: tuple[str, ...]
    settings: Any
    train_rows: int

    @classmethod
    @abstractmethod
    def default(cls, settings: Any = None) -> Candidate:
        """Return the candidate to use without a grid search, built from ``settings`` or the defaults."""

    @classmethod
    @abstractmethod
    def grid(cls, settings: Any = None) -> list[Candidate]:
        """Return grid search candidates derived from ``settings`` or the defaults, in tie-breaking order."""

    @classmethod
    @abstractmethod
    def fit_all(cls, data: LabelledData, settings: Sequence[Any]) -> list[Classifier]:
        """Fit one model per entry in ``settings`` on distinct rows, reusing shared computation."""

    @classmethod
    def fit(cls, data: LabelledData, settings: Any = None) -> Classifier:
        """Fit one model on distinct rows with ``id``, ``message`` and ``label_values`` columns."""
        return cls.fit_all(data, [settings or cls.default().settings])[0]

    @abstractmethod
    def predict(self, df: DataFrame, text: Column, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` plus ``predicted`` (0 or 1 per label). Null text is treated as empty."""

    @abstractmethod
    def release(self) -> None:
        """Release the broadcast variables of this model and any models fitted with it.

        Earlier predictions must be materialized first.
        """

    @abstractmethod
    def save(
        self, store: Store, extra_tables: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Overwrite the store with the full model and any ``extra_tables``."""

    @classmethod
    @abstractmethod
    def load(cls, store: Store) -> Classifier:
        """Load a model written by ``save``."""

    def _store(
        self,
        store: Store,
        tables: Mapping[str, DataFrame],
        properties: Mapping,
        write_artifacts: Callable[[str], None] | None = None,
    ) -> None:
        """Save model-specific state along with the labels and text cleaning configuration."""
        cleaner = self.settings.cleaner
        cleaning_steps = (
            {"lemmas": cleaner.lemmatizer, "stop_words": cleaner.stop_words}
            if cleaner
            else {}
        )
        word_lists = {name: step.table for name, step in cleaning_steps.items() if step}
        base_properties = {
            "kind": self.kind,
            "labels": self.labels,
            "train_rows": self.train_rows,
            "cleaner": cleaner
            and {"replace_urls": cleaner.replace_urls, "stem": cleaner.stem},
            "word_lists": list(word_lists),
        }
        store.replace(
            {**word_lists, **tables}, {**base_properties, **properties}, write_artifacts
        )

    @staticmethod
    def _stored_cleaner(store: Store) -> TextCleaner | None:
        properties = store.properties()
        return properties["cleaner"] and TextCleaner(
            **properties["cleaner"],
            lemmatizer=(
                Lemmatizer(store.read("lemmas"))
                if "lemmas" in properties["word_lists"]
                else None
            ),
            stop_words=(
                StopWordFilter(store.read("stop_words"))
                if "stop_words" in properties["word_lists"]
                else None
            ),
        )
