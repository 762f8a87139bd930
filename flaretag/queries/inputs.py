"""Shared query inputs built from the tables in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flaretag.models.forest import Forest
from flaretag.models.tuning import Experiment
from flaretag.operators.cleaning import (
    LabelledData,
    clean_messages,
    count_cleaned_export_rows,
)
from flaretag.operators.tokens import Lemmatizer, StopWordFilter, TextCleaner
from flaretag.operators.word_vectors import WordVectors
from flaretag.plans.cleaning import CleaningOptions, store_cleaned
from flaretag.session import new_folder
from flaretag.sources.store import Store
from flaretag.sources.tables import WORD_VECTOR_DIMENSIONS, read_table


def read_raw_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw messages and their delimited label strings."""
    return read_table(spark, data_dir, "messages"), read_table(
        spark, data_dir, "categories"
    )


def cleaned(spark: SparkSession, data_dir: str) -> LabelledData:
    """Return the cleaned messages."""
    return clean_messages(*read_raw_exports(spark, data_dir))


def tallied(spark: SparkSession, data_dir: str) -> LabelledData:
    """Count the cleaned messages by id, genre and label set."""
    return count_cleaned_export_rows(*read_raw_exports(spark, data_dir))


def write_cleaned_table(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned messages without one-hot genre columns and return the table location."""
    location = new_folder(spark, "cleaned")
    store_cleaned(
        *read_raw_exports(spark, data_dir),
        location,
        CleaningOptions(genre_columns=False),
    )
    return location


def experiment(spark: SparkSession, data_dir: str) -> Experiment:
    """Prepare an experiment on the cleaned messages with the default train/test split."""
    return Experiment.prepare(cleaned(spark, data_dir))


def train_and_save_forest(spark: SparkSession, data_dir: str) -> str:
    """Fit the default forest on the training set, save it, and return the model location."""
    location = new_folder(spark, "model")
    Forest.fit(experiment(spark, data_dir).train).save(Store(spark, location))
    return location


def load_pretrained_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    """Load the pretrained word vectors."""
    return WordVectors(
        read_table(spark, data_dir, "word_vectors"), WORD_VECTOR_DIMENSIONS
    )


def lemmatizer(spark: SparkSession, data_dir: str) -> Lemmatizer:
    """Build a lemmatizer for all parts of speech."""
    return Lemmatizer.from_lexicon(read_table(spark, data_dir, "lemma_lexicon"))


def stop_words(spark: SparkSession, data_dir: str) -> StopWordFilter:
    """Build the stop word filter."""
    return StopWordFilter(read_table(spark, data_dir, "stop_words"))


def build_lemmatizing_cleaner(spark: SparkSession, data_dir: str) -> TextCleaner:
    """Build the full text cleaning pipeline with lemmatization."""
    return TextCleaner(
        lemmatizer=lemmatizer(spark, data_dir), stop_words=stop_words(spark, data_dir)
    )


def build_stemming_cleaner(spark: SparkSession, data_dir: str) -> TextCleaner:
    """Build the full text cleaning pipeline with stemming."""
    return TextCleaner(stem=True, stop_words=stop_words(spark, data_dir))
