"""Join messages to their labels and track row counts through each cleaning stage.

Both sides are deduplicated before the join, so duplicate rows for an id in both tables produce
one row rather than a many-to-many fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import hash_text, null_if_empty, total
from flaretag.functions.labels import parse_label_values, parse_binary_labels
from flaretag.operators.labels import (
    discover_labels,
    label_sets,
    parse_valid_label_rows,
)
from flaretag.operators.lookup import filter_by_keys
from flaretag.operators.partitioning import (
    count_copies,
    salted_join,
    repartition_small_input,
)
from flaretag.session import checkpoint

MESSAGE_COLUMNS = ("id", "message", "original", "genre")


@dataclass(frozen=True)
class LabelledData:
    """A DataFrame with a ``label_values`` array column, and the label name for each array position."""

    rows: DataFrame
    labels: tuple[str, ...]

    def where(self, condition: Column) -> LabelledData:
        """Filter rows by a condition."""
        return LabelledData(self.rows.where(condition), self.labels)

    def only(self, labels: Sequence[str]) -> LabelledData:
        """Select the given labels in the given order, ignoring unknown names."""
        selected_labels = tuple(
            label for label in dict.fromkeys(labels) if label in self.labels
        )
        values = F.array(
            *(
                F.col("label_values")[self.labels.index(label)]
                for label in selected_labels
            )
        )
        return LabelledData(
            self.rows.withColumn("label_values", values.cast("array<int>")),
            selected_labels,
        )

    def checkpointed(self, *columns: str) -> LabelledData:
        """Checkpoint the given columns and ``label_values`` for reuse."""
        return LabelledData(
            checkpoint(self.rows.select(*columns, "label_values")), self.labels
        )

    def for_ids_of(self, other_df: DataFrame) -> LabelledData:
        """Keep rows whose ``id`` is in ``other_df``, so a small join does not have to shuffle every row."""
        return LabelledData(
            filter_by_keys(self.rows, other_df.select("id")), self.labels
        )

    def tallied(self) -> LabelledData:
        """Add the count columns of ``count_cleaned_rows``, counting each cleaned row once."""
        counts = {
            "cleaned_rows": F.lit(1),
            "messages": F.col("message").isNotNull().cast("int"),
        }
        return LabelledData(self.rows.withColumns(counts), self.labels)

    def totals(self) -> tuple[int, list[int]]:
        """Return the total row count and the number of positive rows for each label."""
        sums = [total(F.col("label_values")[i]) for i in range(len(self.labels))]
        row_count, *positives = self.rows.agg(F.count("*"), *sums).first()
        return row_count, positives


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Select the message columns and convert empty strings to null, since CSV cannot distinguish them."""
    text_columns = [
        null_if_empty(F.col(name)).alias(name) for name in MESSAGE_COLUMNS[1:]
    ]
    return messages.select("id", *text_columns)


def hash_text_columns(df: DataFrame) -> DataFrame:
    """Replace both text columns with hashes to reduce shuffle size when only counts are needed."""
    return df.withColumns(
        {name: hash_text(F.col(name)) for name in ("message", "original")}
    )


def parse_annotations(categories: DataFrame) -> LabelledData:
    """Infer the label names from ``categories`` and return the distinct valid label sets for each id."""
    labels = discover_labels(categories)
    return LabelledData(label_sets(categories, labels), labels)


def attach_labels(messages: DataFrame, label_sets: DataFrame) -> DataFrame:
    """Join deduplicated messages to distinct label sets on ``id``. The result has no duplicates."""
    return salted_join(messages.where(F.col("id").isNotNull()), label_sets, "id")


def clean_messages(messages: DataFrame, categories: DataFrame) -> LabelledData:
    """Normalize and deduplicate messages, then join them to the distinct valid label sets on ``id``."""
    ground_truth = parse_annotations(categories)
    return LabelledData(
        attach_labels(normalize_messages(messages), ground_truth.rows),
        ground_truth.labels,
    )


def count_cleaned_rows(messages: DataFrame, ground_truth: LabelledData) -> LabelledData:
    """Count the rows that ``clean_messages`` would produce.

    Returns one row per id, genre and label set, with the row count in ``cleaned_rows`` and the non-null
    message count in ``messages``. Messages are aggregated before the join to avoid fan-out.
    """

    def count_distinct(df: DataFrame) -> DataFrame:
        counts = F.count("*").alias("cleaned_rows"), F.count("message").alias(
            "messages"
        )
        return df.distinct().groupBy("id", "genre").agg(*counts)

    messages_with_id = messages.where(F.col("id").isNotNull())
    return LabelledData(
        salted_join(messages_with_id, ground_truth.rows, "id", collapse=count_distinct),
        ground_truth.labels,
    )


def count_cleaned_export_rows(
    messages: DataFrame, categories: DataFrame
) -> LabelledData:
    """Run ``count_cleaned_rows`` on the raw exports, shuffling hashes instead of the full text."""
    return count_cleaned_rows(
        hash_text_columns(normalize_messages(messages)), parse_annotations(categories)
    )


def join_with_duplicate_counts(
    messages: DataFrame,
    categories: DataFrame,
    labels: Sequence[str],
    drop_invalid: bool = True,
) -> DataFrame:
    """Return the distinct joined rows, each with the number of ``copies`` a plain join would produce.

    If ``drop_invalid`` is false, a left join keeps every message: label values above 1 are preserved,
    and missing or unparseable values are null.
    """
    if drop_invalid:
        label_rows = parse_valid_label_rows(categories, labels)
    else:
        values = parse_label_values(F.col("categories"), labels)
        label_rows = repartition_small_input(categories).select(
            "id", _coalesce_label_values(values, labels).alias("label_values")
        )
    joined = salted_join(
        normalize_messages(messages),
        count_copies(label_rows, "label_copies"),
        "id",
        "inner" if drop_invalid else "left",
        collapse=lambda df: count_copies(df, "message_copies"),
    )
    return joined.select(
        *MESSAGE_COLUMNS,
        _coalesce_label_values(F.col("label_values"), labels).alias("label_values"),
        (F.col("message_copies") * F.coalesce("label_copies", F.lit(1))).alias(
            "copies"
        ),
    )


def _coalesce_label_values(values: Column, labels: Sequence[str]) -> Column:
    return F.coalesce(values, F.array_repeat(F.lit(None).cast("int"), len(labels)))


def find_unlabelled_messages(
    messages: DataFrame, categories: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return the distinct ``(id, message)`` rows whose id is null or has no valid label row."""
    labelled_ids = parse_valid_label_rows(categories, labels).select(
        "id", F.lit(True).alias("labelled")
    )
    texts = messages.select("id", "message")
    joined = salted_join(texts, labelled_ids.distinct(), "id", "left")
    return joined.where(F.col("labelled").isNull()).drop("labelled")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row of counts: ``all_rows``, ``distinct_rows`` and ``surplus_rows`` (duplicates)."""
    return count_copies(df).agg(
        total("copies").alias("all_rows"),
        F.count("*").alias("distinct_rows"),
        total(F.col("copies") - 1).alias("surplus_rows"),
    )


def _count_rows_per_id(
    messages: DataFrame, categories: DataFrame, **label_counts: Column
) -> DataFrame:
    count_columns = {"label_rows": F.lit(1), **label_counts}
    combined = messages.select("id", F.lit(1).alias("message_rows")).unionByName(
        categories.withColumns(count_columns).select("id", *count_columns),
        allowMissingColumns=True,
    )
    return combined.groupBy("id").agg(
        *(total(name).alias(name) for name in combined.columns[1:])
    )


def _left_join_row_count() -> Column:
    return F.col("message_rows") * F.greatest("label_rows", F.lit(1))


def compute_join_coverage(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Count ids and left-join output rows for each combination of message and label row counts."""
    return (
        _count_rows_per_id(messages, categories)
        .where(F.col("id").isNotNull())
        .groupBy("message_rows", "label_rows")
        .agg(
            F.count("*").alias("ids"),
            F.sum(_left_join_row_count()).alias("joined_rows"),
        )
    )


def count_rows_by_stage(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row of counts for the input, join, label validation and deduplication stages."""
    cleaned = count_cleaned_export_rows(messages, categories)
    is_valid = parse_binary_labels(F.col("categories"), cleaned.labels).isNotNull()
    has_id = F.col("id").isNotNull()
    before_dedup = _count_rows_per_id(
        messages, categories, valid_labels=(has_id & is_valid).cast("int")
    ).select(
        "message_rows",
        "label_rows",
        F.when(has_id, _left_join_row_count())
        .otherwise(F.col("message_rows"))
        .alias("joined_rows"),
        (F.col("message_rows") * F.col("valid_labels")).alias("valid_rows"),
    )
    after_dedup = cleaned.rows.select("cleaned_rows")
    return before_dedup.unionByName(after_dedup, allowMissingColumns=True).agg(
        *(total(name).alias(name) for name in [*before_dedup.columns, "cleaned_rows"]),
        (total("valid_rows") - total("cleaned_rows")).alias("duplicates_before"),
        # Cleaned rows are distinct by construction; the cleaning job validates the table it writes.
        F.lit(0).cast("bigint").alias("duplicates_after"),
    )
