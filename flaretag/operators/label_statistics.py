"""Summary statistics over ``count_cleaned_rows`` output. Result sizes depend only on the labels and genres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import array_literal, total
from flaretag.functions.labels import ITEM_SEPARATOR, get_label_name, decode_multi_hot
from flaretag.operators.cleaning import LabelledData
from flaretag.session import checkpoint


def _rows() -> Column:
    return F.col("cleaned_rows")


def sum_by_label(labels: Sequence[str], weight: Column | None = None) -> Column:
    """Build an aggregate expression that sums ``weight`` (default 1) over each label's positive rows."""
    values = [F.col("label_values")[i] for i in range(len(labels))]
    sums = [total(value if weight is None else value * weight) for value in values]
    return F.array(*sums) if sums else array_literal([], "bigint")


def explode_labels(labels: Sequence[str], *array_columns: str) -> Column:
    """Build a generator expression that explodes label-ordered arrays into one row per ``label``."""
    return F.inline(
        F.arrays_zip(array_literal(labels, "string").alias("label"), *array_columns)
    )


def count_by_genre(df: DataFrame) -> DataFrame:
    """Count the rows with a non-null message for each genre."""
    with_genre = df.where(F.col("genre").isNotNull())
    return with_genre.groupBy("genre").agg(total("messages").alias("messages"))


def _count_positives_per_label(
    df: DataFrame, labels: Sequence[str], weight: Column | None = None
) -> DataFrame:
    return df.agg(sum_by_label(labels, weight).alias("positives")).select(
        explode_labels(labels, "positives")
    )


def count_by_label(data: LabelledData) -> DataFrame:
    """Count the positive rows for each label."""
    return _count_positives_per_label(data.rows, data.labels, _rows())


def compute_overview_counts(data: LabelledData) -> DataFrame:
    """Compute ``count_by_genre`` and ``count_by_label`` in one pass, as ``(series, name, total)`` rows."""
    sums = total("messages").alias("messages"), sum_by_label(
        data.labels, _rows()
    ).alias("positives")
    per_genre = checkpoint(data.rows.groupBy("genre").agg(*sums))
    genre_series = per_genre.where(F.col("genre").isNotNull()).select(
        F.lit("genre"), "genre", "messages"
    )
    # Per-genre subtotals can be summed with the same aggregation as binary label values.
    label_totals = _count_positives_per_label(
        per_genre.withColumnRenamed("positives", "label_values"), data.labels
    )
    label_series = label_totals.select(F.lit("label"), "label", "positives")
    return genre_series.union(label_series).toDF("series", "name", "total")


def count_by_genre_and_label(data: LabelledData) -> DataFrame:
    """Return the count and share of positive rows for each label within each genre."""
    return (
        data.rows.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(
            total(_rows()).alias("cleaned_rows"),
            total("messages").alias("messages"),
            sum_by_label(data.labels, _rows()).alias("positives"),
        )
        .select(
            "genre",
            "cleaned_rows",
            "messages",
            explode_labels(data.labels, "positives"),
        )
        .select("genre", "label", "cleaned_rows", "messages", "positives")
        .withColumn("share", F.col("positives") / F.col("cleaned_rows"))
    )


def _count_rows_per_label_set(data: LabelledData) -> DataFrame:
    return data.rows.groupBy("label_values").agg(total(_rows()).alias("cleaned_rows"))


def count_by_label_set(data: LabelledData) -> DataFrame:
    """Return the count and share of rows for each observed label combination."""
    counts = checkpoint(_count_rows_per_label_set(data))
    total_rows = counts.agg(total(_rows())).first()[0]
    label_names = decode_multi_hot(F.col("label_values"), data.labels)
    return counts.select(
        F.array_join(label_names, ITEM_SEPARATOR).alias("label_set"),
        F.size(label_names).alias("label_count"),
        _rows(),
        (_rows() / total_rows).alias("share"),
    )


def compute_label_cooccurrence(data: LabelledData) -> DataFrame:
    """For each ordered label pair, compute how often ``label_b`` is positive when ``label_a`` is."""
    labels = data.labels
    # A zero-count placeholder row keeps every pair in the result, even for empty input.
    placeholder_df = data.rows.sparkSession.range(1).select(
        F.array_repeat(F.lit(0), len(labels)), F.lit(0)
    )
    rows_with_a = _rows() * F.col("a_value")
    return (
        _count_rows_per_label_set(data)
        .union(placeholder_df)
        .select("*", F.posexplode("label_values").alias("a", "a_value"))
        .groupBy(get_label_name(F.col("a"), labels).alias("label_a"))
        .agg(
            total(rows_with_a).alias("a_rows"),
            sum_by_label(labels, rows_with_a).alias("both_rows"),
        )
        .select("label_a", "a_rows", explode_labels(labels, "both_rows"))
        .where(F.col("label") != F.col("label_a"))
        .select("label_a", F.col("label").alias("label_b"), "a_rows", "both_rows")
        .withColumn("share", F.try_divide("both_rows", "a_rows"))
    )


def compute_split_balance(data: LabelledData, is_test: Column) -> DataFrame:
    """Count each label's positives in the train and test splits."""
    test_weight = _rows() * is_test.cast("int")
    sums = data.rows.agg(
        total(_rows()).alias("cleaned_rows"),
        total(test_weight).alias("test_rows"),
        sum_by_label(data.labels, _rows()).alias("positives"),
        sum_by_label(data.labels, test_weight).alias("test_positives"),
    )
    train_positives = F.col("positives") - F.col("test_positives")
    return sums.select(
        "cleaned_rows",
        "test_rows",
        explode_labels(data.labels, "positives", "test_positives"),
    ).select(
        "label",
        "cleaned_rows",
        "test_rows",
        "positives",
        train_positives.alias("train_positives"),
        "test_positives",
        ((train_positives > 0) & (F.col("test_positives") > 0)).alias("usable"),
    )
