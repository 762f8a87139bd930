"""General-purpose column helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is typed even when empty, using one ``lit`` call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row even if ``func`` references it per array element."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns Spark can hash and compare, excluding any that contain a map or variant."""
    return [
        named(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def hash_text(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text for equality comparisons. Nulls are preserved."""
    return F.unhex(F.sha2(text, 256))


def deterministic_uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
