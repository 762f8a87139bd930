"""Column expressions for label arrays and packed label strings such as ``water-1;food-0``."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from flaretag.functions.columns import array_literal, evaluate_once

ITEM_SEPARATOR = ";"
VALUE_SEPARATOR = "-"


def items(packed: Column) -> Column:
    """Split a packed label string into items, keeping empty ones."""
    return F.split(packed, ITEM_SEPARATOR)


def item_name(item: Column) -> Column:
    """Return the text before the first ``-``, or the whole item if there is no separator."""
    return F.substring_index(item, VALUE_SEPARATOR, 1)


def parse_item_value(item: Column) -> Column:
    """Parse the text after the first ``-`` as an integer, returning null unless it is one to nine digits."""
    return F.regexp_extract(item, r"\A[^-]*-([0-9]{1,9})\z", 1).try_cast("int")


def per_label(
    packed: Column, labels: Sequence[str], func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the array of items matching each label name, returning one result per label."""
    prefixes = array_literal([label + VALUE_SEPARATOR for label in labels], "string")

    def map_labels(label_items: Column) -> Column:
        def map_label(label: Column, prefix: Column) -> Column:
            matches = F.filter(
                label_items, lambda item: item.startswith(prefix) | (item == label)
            )
            return evaluate_once(matches, func)

        return F.zip_with(array_literal(labels, "string"), prefixes, map_label)

    return evaluate_once(items(packed), map_labels)


def _parse_canonical_labels(packed: Column, labels: Sequence[str]) -> Column:
    """Parse a string that lists exactly ``labels``, in order and with 0/1 values; otherwise return null.

    This fast path covers nearly all rows and reads digits at fixed offsets, avoiding a lookup by name.
    """
    pattern = ITEM_SEPARATOR.join(f"{re.escape(label)}-[01]" for label in labels)
    item_ends = accumulate(
        len(f"{label}-0{ITEM_SEPARATOR}".encode()) for label in labels
    )
    packed_bytes = packed.cast("binary")
    digits = F.array(*(F.substring(packed_bytes, end - 1, 1) for end in item_ends))
    return F.when(
        packed.rlike(rf"\A{pattern}\z"), digits.cast("array<string>").cast("array<int>")
    )


def parse_label_values(packed: Column, labels: Sequence[str]) -> Column:
    """Parse each label's integer value, using null for missing, duplicate or non-numeric entries."""
    fallback = per_label(
        packed,
        labels,
        lambda matches: F.when(F.size(matches) == 1, parse_item_value(matches[0])),
    )
    return F.coalesce(_parse_canonical_labels(packed, labels), fallback)


def parse_binary_labels(packed: Column, labels: Sequence[str]) -> Column:
    """Parse binary values in label order, returning null unless every label occurs exactly once with 0 or 1."""
    return F.coalesce(
        _parse_canonical_labels(packed, labels), _parse_labels_by_name(packed, labels)
    )


def _parse_labels_by_name(packed: Column, labels: Sequence[str]) -> Column:
    zero_items, one_items = (
        array_literal([f"{label}-{bit}" for label in labels], "string") for bit in "01"
    )

    def parse_items(label_items: Column) -> Column:
        def lookup_value(zero_item: Column, one_item: Column) -> Column:
            return F.when(F.array_contains(label_items, zero_item), 0).when(
                F.array_contains(label_items, one_item), 1
            )

        def null_if_invalid(values: Column) -> Column:
            match_count = F.size(
                F.filter(label_items, lambda item: item_name(item).isin(*labels))
            )
            return F.when(
                F.forall(values, F.isnotnull) & (match_count == len(labels)), values
            )

        return evaluate_once(
            F.zip_with(zero_items, one_items, lookup_value), null_if_invalid
        )

    return evaluate_once(items(packed), parse_items)


def get_label_name(label_index: Column, labels: Sequence[str]) -> Column:
    """Return the label name at the given zero-based index."""
    return array_literal(labels, "string")[label_index]


def decode_multi_hot(values: Column, labels: Sequence[str]) -> Column:
    """Return the names of the labels whose value is 1, in label order."""
    names = array_literal(labels, "string")
    return F.array_compact(
        F.zip_with(names, values, lambda name, value: F.when(value == 1, name))
    )


def encode_multi_hot(positive_labels: Column, labels: Sequence[str]) -> Column:
    """Encode an array of label names as 0/1 values in label order, ignoring unknown names."""
    names = array_literal(labels, "string")
    return F.transform(
        names,
        lambda name: F.when(F.array_contains(positive_labels, name), 1).otherwise(0),
    )


def display_name(label: str) -> str:
    """Format a label for display: ``urgent_24h`` becomes ``Urgent 24H``."""
    runs = ("".join(run) for _, run in groupby(label.replace("_", " "), str.isalpha))
    return "".join(
        run[0].upper() + run[1:].lower() if run.isalpha() else run for run in runs
    )
