"""Index benchmark items by hashed token windows, using only built-in Spark functions.

An item has up to three variants, or forms (see ``templates``): its literal tokens, its template, and its template
in single-case text, where names cannot be detected. Each form is split into overlapping windows. Windows shared by
many items, such as an instruction before every question, do not identify any one item and are excluded.
A form that loses windows this way is also indexed in full, once per equivalence class of items sharing that form.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.llm import templates
from flaretag.llm.corpus import salted_join, text_or_empty
from flaretag.llm.spans import prefix_scan
from flaretag.session import checkpoint

PREFIX_TOKENS = 4


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a benchmark item to a document.

    Windows are ``window`` tokens long, or the item's length if shorter. A template window is extended until its
    ``templates.weight`` reaches ``min_weight``, so items below that weight only match verbatim. A window is shared
    if it occurs more than ``max_sharing`` times in the benchmark. Matched windows must cover ``min_tokens`` words,
    a ``min_share`` fraction of the tokens outside shared windows, or the whole item.

    Very short items can appear in any text by chance. An item with fewer than ``min_words`` words, or only digits,
    must therefore match a document's entire text, unless it has at least ``min_characters`` letters and digits.
    """

    window: int = 8
    min_weight: int = 6
    max_sharing: int = 3
    min_tokens: int = 13
    min_share: float = 0.8
    min_words: int = 3
    min_characters: int = 16

    def __post_init__(self):
        if min(self.window, self.min_weight, self.max_sharing) < 1:
            raise ValueError(f"invalid settings: {self}")


def find_unsearchable_items(benchmark: DataFrame) -> DataFrame:
    """Return the benchmark rows that can never match because they contain no word, number or unit symbol."""
    return benchmark.where(F.size(templates.tokenize_lowercase(text_or_empty())) == 0)


def window_hash(tokens: Column) -> Column:
    """Return the join key for item and document windows. Requires an ``is_template`` column."""
    return F.xxhash64("is_template", tokens)


def collect_array_union(array_col: Column) -> Column:
    """Collect the distinct elements of a group's arrays. As used here, the size is bounded by one item's token count."""
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def index_benchmark(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Build an index with one row per ``window`` of each ``form`` of an item.

    ``form`` is ``(item_id, item_hash, form_no, length, words)``. The window spans ``size`` tokens from ``item_start``,
    and ``lead`` is its prefix. ``evidence`` lists the form positions covered by this window but by no shared window;
    a match requires ``needed`` such positions. ``slots`` holds each slot's position (``at``), type (``slot``) and
    original value (``was``).
    """
    forms = checkpoint(_build_item_variants(benchmark, settings))
    start = F.col("item_start")
    size = F.col("size")
    covered = F.sequence(start, start + size - 1)

    def extract_windows(spans: DataFrame) -> DataFrame:
        tokens, parts = (
            F.slice(name, start + 1, size).alias(name) for name in ("tokens", "parts")
        )
        window = window_hash(tokens).alias("window")
        return spans.select(
            "form", "is_template", "is_whole_text", start, size, window, tokens, parts
        )

    windows = extract_windows(forms.select("*", F.inline("spans"))).withColumn(
        "place", F.struct("form.form_no", "window")
    )
    frequent_windows = (
        windows.groupBy("place").count().where(F.col("count") > settings.max_sharing)
    )
    shared = salted_join(
        windows.select("form", "place", start, size), frequent_windows, "place"
    )
    shared = checkpoint(
        shared.groupBy("form").agg(collect_array_union(covered).alias("shared"))
    )
    length = F.col("form.length")
    shared_positions = F.coalesce("shared", F.array())
    min_evidence = F.least(
        settings.min_tokens * length / F.col("form.words"),
        settings.min_share * (length - F.size(shared_positions)),
    )
    distinctive_windows = (
        windows.join(shared, "form", "left")
        .withColumns(
            {
                "evidence": F.array_except(covered, shared_positions),
                "needed": min_evidence,
            }
        )
        .where(F.size("evidence") > 0)
    )

    full_forms = extract_windows(
        forms.join(shared, "form").withColumns(
            {"item_start": F.lit(0), "size": F.col("form.length")}
        )
    )
    repetition_pattern = F.transform(
        "values", lambda value: F.array_position("values", value)
    )
    representatives = (
        full_forms.withColumn("values", _extract_slots()["was"])
        .groupBy("window", repetition_pattern)
        .agg(
            F.min(
                F.struct(
                    F.col("form.item_id").isNull(),
                    F.struct(*full_forms.columns).alias("row"),
                )
            ).alias("first")
        )
        .select("first.row.*", F.array().alias("evidence"), F.lit(0.0).alias("needed"))
    )
    return checkpoint(
        representatives.union(distinctive_windows.select(representatives.columns))
        .withColumns(
            {"lead": F.slice("tokens", 1, PREFIX_TOKENS), "slots": _extract_slots()}
        )
        .drop("tokens", "parts")
    )


def _extract_slots() -> Column:
    def build_slot(token: Column, pos: Column) -> Column:
        slot = F.struct(
            pos.alias("at"),
            token.alias("slot"),
            templates.slot_value(F.col("parts")[pos]).alias("was"),
        )
        return F.when(token.isin(*templates.SLOTS), slot)

    return F.array_compact(F.transform("tokens", build_slot))


def _build_item_variants(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Deduplicate items by tokenized text and return each ``form`` with its ``tokens``, ``parts`` and window ``spans``."""
    text = F.col("text")
    tokens = F.col("tokens")
    is_template = F.col("is_template")
    first_item = F.min(
        F.struct(F.col("item_id").isNull(), "item_id", text_or_empty().alias("text"))
    ).alias("first")
    items = (
        benchmark.groupBy(
            templates.tokenize_lowercase(text_or_empty()).alias("wording")
        )
        .agg(first_item)
        .select("wording", "first.*")
    )
    is_short = (
        templates.word_count(F.col("wording")) < settings.min_words
    ) | text.rlike(r"^[0-9\s]*+$")
    is_whole_text = is_short & (
        F.length(F.array_join("wording", "")) < settings.min_characters
    )
    variants = F.array_prepend(
        F.array_distinct(F.array(templates.parts(text), "wording")), F.col("wording")
    )
    size_cols = F.size(tokens).alias("length"), templates.word_count(tokens).alias(
        "words"
    )
    form = F.struct(
        "item_id", F.xxhash64("wording").alias("item_hash"), "form_no", *size_cols
    )
    return (
        items.select(
            "*",
            is_whole_text.alias("is_whole_text"),
            F.posexplode(variants).alias("form_no", "parts"),
        )
        .withColumn("is_template", F.col("form_no") > 0)
        .withColumn(
            "tokens",
            F.when(is_template, templates.build_template(F.col("parts"))).otherwise(
                F.col("parts")
            ),
        )
        .where((F.size(tokens) > 0) & (~is_template | (tokens != F.col("wording"))))
        .transform(_with_window_spans, settings)
        .select(
            form.alias("form"), is_template, "is_whole_text", tokens, "parts", "spans"
        )
    )


def _with_window_spans(forms: DataFrame, settings: MatchSettings) -> DataFrame:
    """Add each window's ``(item_start, size)``. Windows below the minimum weight extend right, or left at the end."""
    length = F.size("tokens")
    min_weight = F.when(F.col("is_template"), settings.min_weight).otherwise(1)
    # Repeat each token's position once per unit of weight.
    positions = F.flatten(
        F.transform("weights", lambda weight, pos: F.array_repeat(pos, weight))
    )
    last_start = F.get("units", F.size("units") - min_weight)

    def build_span(pos: Column) -> Column:
        start = F.least(pos, last_start)
        min_weight_end = F.coalesce(
            F.get("units", F.col("weight_before")[pos] + min_weight - 1) + 1, length
        )
        end = F.greatest(F.least(pos + settings.window, length), min_weight_end)
        return F.struct(start.alias("item_start"), (end - start).alias("size"))

    spans = F.transform(
        F.sequence(F.lit(0), F.greatest(length - settings.window, F.lit(0))), build_span
    )
    return (
        forms.withColumn("weights", F.transform("tokens", templates.weight))
        .withColumns(
            {
                "units": positions,
                "weight_before": F.array_prepend(
                    prefix_scan(F.col("weights"), operator.add), 0
                ),
            }
        )
        .withColumn("spans", F.when(last_start.isNotNull(), F.array_distinct(spans)))
    )
