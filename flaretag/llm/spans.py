"""Column expressions for finding, extracting and masking text spans.

A span is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets, end exclusive.
All expressions here run in subquadratic time in both the text length and the number of spans.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flaretag.functions.columns import evaluate_once


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, doubling the stride at each step."""

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")),
            array,
            apply_stride,
        )

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return evaluate_once(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``(start, end, value)`` for the leftmost non-overlapping matches of ``pattern``.

    The pattern must never match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def exclude_overlapping(spans: Column, existing_spans: Column) -> Column:
    """Return the ``spans`` that overlap none of ``existing_spans``. The ``spans`` must be mutually disjoint."""

    def to_interval(span: Column, index: Column) -> Column:
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), index.alias("place")
        )

    def sweep(candidates: Column, merged: Column, max_ends: Column) -> Column:
        def has_no_overlap(span: Column, i: Column) -> Column:
            is_after_previous = F.coalesce(
                F.get(max_ends, i - 1) <= span["start"], F.lit(True)
            )
            is_before_next = F.coalesce(
                F.get(merged, i + 1)["start"] >= span["end"], F.lit(True)
            )
            return (span["place"] >= 0) & is_after_previous & is_before_next

        return F.transform(
            F.filter(merged, has_no_overlap), lambda span: candidates[span["place"]]
        )

    def filter_candidates(candidates: Column) -> Column:
        intervals = F.concat(
            F.transform(candidates, to_interval),
            F.transform(existing_spans, lambda span: to_interval(span, F.lit(-1))),
        )
        return evaluate_once(
            F.sort_array(intervals),
            lambda merged: evaluate_once(
                _running_max_end(merged),
                lambda max_ends: sweep(candidates, merged, max_ends),
            ),
        )

    return evaluate_once(spans, filter_candidates)


def with_excerpts(
    text: Column, build_expr: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``build_expr(extract)``, where ``extract(start, end)`` slices ``text`` without a scan from offset 0."""

    def build_from_utf32(encoded: Column) -> Column:
        def extract(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            span_bytes = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

        return build_expr(extract)

    return evaluate_once(F.encode(text, "UTF-32"), build_from_utf32)


def mask(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping spans with one ``marker``. Null ``spans`` leave ``text`` unchanged."""

    def rebuild_text(
        sorted_spans: Column,
        max_ends: Column,
        extract: Callable[[Column, Column], Column],
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(extract(prev_end, span["start"]), F.lit(marker)),
            )

        tail = extract(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, build_segment), tail)

    def apply_mask(sorted_spans: Column) -> Column:
        return evaluate_once(
            _running_max_end(sorted_spans),
            lambda max_ends: with_excerpts(
                text, lambda extract: rebuild_text(sorted_spans, max_ends, extract)
            ),
        )

    return F.when(
        F.size(spans) > 0, evaluate_once(F.sort_array(spans), apply_mask)
    ).otherwise(text)


def filter_by_kind(spans: Column, kind: str) -> Column:
    """Return the spans of the given ``kind``."""
    return F.filter(spans, lambda span: span["kind"] == kind)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries. Requires a ``kind`` field."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def _running_max_end(sorted_spans: Column) -> Column:
    return prefix_scan(sorted_spans["end"], F.greatest)
