"""Queries on the raw exports: label parsing, cleaning, and summary statistics of the cleaned data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.functions.labels import parse_label_values
from flaretag.operators import cleaning, label_statistics, labels
from flaretag.operators.cleaning import MESSAGE_COLUMNS, LabelledData
from flaretag.operators.wide_table import (
    LABEL_ROLE,
    columns_with_role,
    describe_columns,
    gather,
    one_hot,
    widen_labels,
)
from flaretag.plans.cleaning import (
    CleaningOptions,
    clean_files,
    quarantine_label_rows,
    store_cleaned,
)
from flaretag.queries import inputs
from flaretag.session import new_folder, run_concurrently
from flaretag.sources.csv_files import write_csv
from flaretag.sources.tables import read_repartitioned, read_table

log = logging.getLogger(__name__)


def label_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delimited label string into one typed row per item."""
    return labels.explode_label_items(read_repartitioned(spark, data_dir, "categories"))


def label_values_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each label row into one integer column per label, with null for unparseable values."""
    categories_df = read_repartitioned(spark, data_dir, "categories")
    label_names = labels.discover_labels(read_table(spark, data_dir, "categories"))
    label_values = parse_label_values(F.col("categories"), label_names).alias(
        "label_values"
    )
    return widen_labels(
        LabelledData(categories_df.select("id", label_values), label_names)
    )


def label_name_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all label names in use, to check those inferred from the first row against the other rows."""
    categories_df = read_table(spark, data_dir, "categories")
    return labels.profile_label_names(
        categories_df, labels.discover_labels(categories_df)
    )


def invalid_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the label rows dropped during cleaning, each with its rejection reason."""
    return quarantine_label_rows(
        read_table(spark, data_dir, "categories"), new_folder(spark, "quarantine")
    )


def conflicting_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with conflicting annotations and the labels that differ."""
    categories_df = read_table(spark, data_dir, "categories")
    return labels.find_label_conflicts(
        categories_df, labels.discover_labels(categories_df)
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the join of messages and labels on id: unlabelled messages, orphan labels and join fan-out."""
    return cleaning.compute_join_coverage(*inputs.read_raw_exports(spark, data_dir))


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each cleaning stage."""
    return cleaning.count_rows_by_stage(*inputs.read_raw_exports(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in the message export."""
    messages_df = cleaning.normalize_messages(read_table(spark, data_dir, "messages"))
    return cleaning.count_duplicates(cleaning.hash_text_columns(messages_df))


def genre_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its genre one-hot encoded."""
    encoded_df, genre_cols = one_hot(read_table(spark, data_dir, "messages"), "genre")
    log.info("new columns: %s", genre_cols)
    return encoded_df.select(
        "id", "message", "original", gather(genre_cols).alias("genre_flags")
    )


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned messages in each genre."""
    return label_statistics.count_by_genre(inputs.tallied(spark, data_dir).rows)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned messages that are positive for each label."""
    return label_statistics.count_by_label(inputs.tallied(spark, data_dir))


def genre_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned messages in each genre, along with the positives for each label."""
    return label_statistics.count_by_genre_and_label(inputs.tallied(spark, data_dir))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise label co-occurrence in the cleaned messages."""
    return label_statistics.compute_label_cooccurrence(inputs.tallied(spark, data_dir))


def label_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per label set. The share of the most frequent set is the baseline for subset accuracy."""
    return label_statistics.count_by_label_set(inputs.tallied(spark, data_dir))


def clean_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both tables as CSV, then clean the files and write a table of valid, deduplicated rows."""
    return _clean_via_csv(spark, data_dir, CleaningOptions())


def clean_table_keep_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job with label filtering and deduplication disabled, so no messages are dropped."""
    return _clean_via_csv(
        spark, data_dir, CleaningOptions(drop_invalid=False, drop_duplicates=False)
    )


def named_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned table in the catalog, then read it by name and describe its columns."""
    options = CleaningOptions(table_name="emergency_table", register=True)
    store_cleaned(
        *inputs.read_raw_exports(spark, data_dir),
        new_folder(spark, "published"),
        options,
    )
    return describe_columns(spark.table(options.table_name))


def _clean_via_csv(
    spark: SparkSession, data_dir: str, options: CleaningOptions
) -> DataFrame:
    paths = {
        name: new_folder(spark, f"{name}-csv") for name in ("messages", "categories")
    }
    run_concurrently(
        spark,
        lambda name: write_csv(read_repartitioned(spark, data_dir, name), paths[name]),
        paths,
    )
    cleaned_df = clean_files(
        spark, *paths.values(), new_folder(spark, "cleaned"), options
    ).table
    return cleaned_df.select(
        *MESSAGE_COLUMNS,
        gather(columns_with_role(cleaned_df, LABEL_ROLE)).alias("label_values"),
        gather(columns_with_role(cleaned_df, "genre")).alias("genre_flags"),
    )
