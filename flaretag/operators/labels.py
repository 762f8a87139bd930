"""Parse and validate the label export: one row per annotation, with its labels in a delimited string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions import labels as packed
from flaretag.functions.columns import array_literal, evaluate_once
from flaretag.operators.partitioning import repartition_small_input

_REJECT_REASONS_BY_PRIORITY = ("repeated", "missing", "above_one", "bad_value")


def discover_labels(categories: DataFrame) -> tuple[str, ...]:
    """Infer the ordered label names from the non-empty row with the smallest id."""
    non_empty = categories.where(F.col("categories") != "")
    first_row = non_empty.orderBy(F.asc_nulls_last("id"), "categories").first()
    items = first_row["categories"].split(packed.ITEM_SEPARATOR) if first_row else []
    names = (item.partition(packed.VALUE_SEPARATOR)[0] for item in items)
    return tuple(dict.fromkeys(name for name in names if name))


def parse_valid_label_rows(categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return ``(id, label_values)`` for rows that have an id and contain each label once, as 0 or 1."""
    values = packed.parse_binary_labels(F.col("categories"), labels)
    parsed = (
        repartition_small_input(categories)
        .where(F.col("id").isNotNull())
        .select("id", values.alias("parsed"))
    )
    # Drop nulls with explode rather than a filter: predicate pushdown would parse each row twice.
    return parsed.select(
        "id", F.explode(F.array_compact(F.array("parsed"))).alias("label_values")
    )


def label_sets(categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the distinct valid ``(id, label_values)`` rows, the ground truth for messages and scoring."""
    return parse_valid_label_rows(categories, labels).distinct()


def explode_label_items(categories: DataFrame, strict: bool = False) -> DataFrame:
    """Explode the label string into one ``(id, item_no, name, value)`` row per item.

    A non-numeric value becomes null, or fails the job if ``strict`` is set.
    """
    item = F.col("item")
    value = packed.parse_item_value(item)
    if strict:
        value = F.coalesce(
            value, F.raise_error(F.concat(F.lit("label is not a number: "), item))
        )
    return (
        categories.where(F.col("categories") != "")
        .select(
            "id", F.posexplode(packed.items(F.col("categories"))).alias("place", "item")
        )
        .select(
            "id",
            (F.col("place") + 1).alias("item_no"),
            packed.item_name(item).alias("name"),
            value.alias("value"),
        )
    )


def profile_label_names(categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return every observed label name with its position in ``labels`` and its value counts."""
    string_counts = (
        categories.where(F.col("categories") != "").groupBy("categories").count()
    )
    items = packed.items(F.col("categories"))
    exploded_items = (
        string_counts.select(
            "count",
            F.transform(items, packed.item_name).alias("names"),
            items.alias("items"),
        )
        .select("count", "names", F.posexplode("items").alias("place", "item"))
        .withColumn("name", F.col("names")[F.col("place")])
        .where(F.col("name") != "")
    )
    name = F.col("name")
    is_zero, is_one = (
        F.col("item") == F.concat(name, F.lit(suffix)) for suffix in ("-0", "-1")
    )
    conditions = {
        "source_rows": F.array_position("names", name) == F.col("place") + 1,
        "zeros": is_zero,
        "ones": is_one,
        "other_items": ~is_zero & ~is_one,
    }
    label_no = F.nullifzero(
        F.array_position(array_literal(labels, "string"), name)
    ).cast("int")
    return (
        exploded_items.groupBy("name")
        .agg(
            *(
                F.sum(F.col("count") * condition.cast("int")).alias(key)
                for key, condition in conditions.items()
            )
        )
        .select("name", label_no.alias("label_no"), *conditions)
    )


def find_rejected_label_rows(categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the rows ``parse_valid_label_rows`` rejects, with a ``reason`` and the offending ``label``."""
    text = F.col("categories")

    def get_reject_reason(label_items: Column) -> Column:
        return (
            F.when(F.size(label_items) > 1, "repeated")
            .when(F.size(label_items) == 0, "missing")
            .when(
                label_items[0].rlike(r"\A[^-]*-0*(?:[2-9]|[1-9][0-9]+)\z"), "above_one"
            )
            .when(~label_items[0].rlike(r"\A[^-]*-[01]\z"), "bad_value")
        )

    def build_rejection(reason: str, label: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), label.alias("label"))

    def select_by_priority(reasons: Column) -> Column:
        positions = {
            reason: F.array_position(reasons, reason)
            for reason in _REJECT_REASONS_BY_PRIORITY
        }
        return F.coalesce(
            *(
                F.when(
                    position > 0,
                    build_rejection(
                        reason, packed.get_label_name(position - 1, labels)
                    ),
                )
                for reason, position in positions.items()
            )
        )

    is_missing_id = F.col("id").isNull()
    is_empty = text.isNull() | (text == "")
    null_label = F.lit(None).cast("string")
    rejection = (
        F.when(is_missing_id, build_rejection("no_id", null_label))
        .when(is_empty, build_rejection("empty", null_label))
        .otherwise(
            evaluate_once(
                packed.per_label(text, labels, get_reject_reason), select_by_priority
            )
        )
    )
    rejected_df = categories.where(
        is_missing_id | is_empty | packed.parse_binary_labels(text, labels).isNull()
    )
    return rejected_df.select("*", F.inline(F.array(rejection)))


def find_label_conflicts(categories: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the ids with multiple distinct valid label sets, along with the conflicting labels."""
    values = F.col("label_values")
    value_ranges = [F.max(values[i]) - F.min(values[i]) for i in range(len(labels))]
    return (
        label_sets(categories, labels)
        .groupBy("id")
        .agg(F.count("*").alias("label_sets"), F.array(*value_ranges).alias("spreads"))
        .where(F.col("label_sets") > 1)
        .select(
            "id",
            "label_sets",
            packed.decode_multi_hot(F.col("spreads"), labels).alias("disputed"),
        )
    )
