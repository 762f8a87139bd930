"""Detect benchmark items in a corpus, including copies with substituted numbers, names or units.

Items and documents are normalized to literal tokens and templates (see ``templates``), whose windows are hashed
and joined (see ``benchmark_index``). Slots are then compared across the windows that align an item to the same
document offset: a question that was only reparameterised substitutes each value consistently throughout.
All steps use built-in Spark functions.

The corpus is scanned once, regardless of window lengths. Only a short token prefix is hashed at each position,
and that prefix determines which window lengths to try there.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import total
from flaretag.llm import templates
from flaretag.llm.benchmark_index import (
    PREFIX_TOKENS,
    MatchSettings,
    index_benchmark,
    collect_array_union,
    find_unsearchable_items,
    window_hash,
)
from flaretag.llm.corpus import (
    salted_join,
    document_key,
    select_texts,
    exclude_documents,
    write_staging_table,
)
from flaretag.llm.sieve import apply_bloom_filter
from flaretag.session import BROADCAST_BYTES_KEY, get_byte_limit

log = logging.getLogger(__name__)

_BYTES_PER_WINDOW = 200
_BYTES_PER_SLOT = 64
_BYTES_PER_LEAD = 64


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``(doc, item_id, matched_tokens, coverage, reparameterised)`` for each item found in a document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Windows with substituted values match only if the slots at
    that offset are consistent. Verbatim matching ignores punctuation, whitespace and case. Items with identical
    tokens are reported under their smallest id, as are items with identical templates when only the template matches.
    Null and empty texts never match; the number of items returned by ``find_unsearchable_items`` is logged.
    Duplicate documents are reported once.
    """
    if num_unsearchable := find_unsearchable_items(benchmark).count():
        log.warning(
            "%d benchmark items have no word, number or unit sign, and are not searched for",
            num_unsearchable,
        )

    def add_document_value(slot: Column) -> Column:
        return slot.withField(
            "now", templates.slot_value(F.col("parts")[slot["at"]])
        ).dropFields("at")

    covered = F.sequence("item_start", F.col("item_start") + F.col("size") - 1)
    evidence_aggs = *(
        collect_array_union(F.col(name)).alias(name) for name in ("covered", "evidence")
    ), F.min("needed").alias("needed")
    has_substitution = F.exists("slots", lambda slot: slot["was"] != slot["now"])
    return (
        _join_windows_to_index(docs, index_benchmark(benchmark, settings))
        .withColumns(
            {"slots": F.transform("slots", add_document_value), "covered": covered}
        )
        .groupBy("doc", "form", F.col("start") - F.col("item_start"))
        .agg(*evidence_aggs, collect_array_union(F.col("slots")).alias("slots"))
        .where(_is_consistent_substitution(F.col("slots")))
        .groupBy("doc", "form")
        .agg(*evidence_aggs, F.bool_or(has_substitution).alias("reparameterised"))
        .where(F.size("evidence") >= F.col("needed"))
        .withColumns(
            {
                "matched_tokens": F.size("covered"),
                "coverage": F.size("covered") / F.col("form.length"),
            }
        )
        .groupBy("doc", "form.item_id", "form.item_hash")
        .agg(F.min(_match_sort_key("form.form_no", "matched_tokens")).alias("best"))
        .select(
            "doc",
            "item_id",
            "best.matched_tokens",
            "best.coverage",
            "best.reparameterised",
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, best_item_id, coverage, reparameterised)`` for every row.

    The last three describe the item with the highest coverage. Ties prefer a verbatim match, then the smallest id.
    """
    matches_by_doc = find_contamination(docs, benchmark, settings).groupBy("doc")
    summary = matches_by_doc.agg(
        F.count("*").alias("n_items"), F.min(_match_sort_key("item_id")).alias("best")
    )
    return (
        docs.select(document_key())
        .join(summary, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.col("best.item_id").alias("best_item_id"),
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, keeping all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, settings))


def _match_sort_key(*tie_breakers: str) -> Column:
    return F.struct(-F.col("coverage"), "reparameterised", *tie_breakers, "coverage")


def _join_windows_to_index(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Join document windows to index windows on their hash.

    The index is broadcast if its measured size fits the limit. Otherwise document windows are prefiltered with
    ``apply_bloom_filter`` before a salted join, so the shuffle scales with the matches rather than the corpus.
    """
    slot_bytes = _BYTES_PER_SLOT * F.size("slots") + F.octet_length(
        F.array_join("slots.was", "")
    )
    row_bytes = _BYTES_PER_WINDOW + 4 * F.size("evidence") + slot_bytes
    index_bytes, num_sizes = index.agg(
        total(row_bytes), F.count_distinct("size")
    ).first()
    lookup_df = index.drop("is_template", "lead", "size")
    limit = get_byte_limit(docs.sparkSession, BROADCAST_BYTES_KEY)
    if index_bytes <= limit:
        matches = _extract_candidate_windows(docs, index, None).join(
            F.broadcast(lookup_df), "window"
        )
    else:
        windows = _extract_candidate_windows(
            docs, index, max(limit // (_BYTES_PER_LEAD * num_sizes), 1)
        )
        candidates = write_staging_table(
            apply_bloom_filter(windows, index, "window", limit), "suspects"
        )
        matches = salted_join(candidates, lookup_df.hint("merge"), "window")
    return matches.where(~F.col("is_whole_text") | F.col("fills_text"))


def _extract_candidate_windows(
    docs: DataFrame, index: DataFrame, num_buckets: int | None
) -> DataFrame:
    """Extract document windows with the same prefix and length as some index window.

    Prefixes are broadcast. For a large index, they are first hashed into ``num_buckets`` buckets.
    """
    start = F.col("start")
    size = F.col("size")
    length = F.size("tokens")
    min_prefix_size = F.min(
        F.when(F.col("is_whole_text"), PREFIX_TOKENS).otherwise(F.size("lead"))
    )
    prefix_sizes = dict(
        index.groupBy("is_template").agg(min_prefix_size).collect()
    ) or {False: PREFIX_TOKENS}
    prefix_size = F.create_map(
        *(F.lit(value) for entry in prefix_sizes.items() for value in entry)
    )[F.col("is_template")]

    def hash_prefix(tokens_col: str, offset: Column | int) -> Column:
        hashed = window_hash(F.slice(tokens_col, offset + 1, "lead_size"))
        return (F.pmod(hashed, F.lit(num_buckets)) if num_buckets else hashed).alias(
            "lead"
        )

    def build_variant(is_template: bool) -> Column:
        parts = F.col("text_parts") if is_template else F.array().cast("array<string>")
        tokens = (
            templates.build_template(parts)
            if is_template
            else templates.tokenize_lowercase(F.col("text"))
        )
        return F.struct(
            F.lit(is_template).alias("is_template"),
            tokens.alias("tokens"),
            parts.alias("parts"),
        )

    prefixes = (
        index.withColumn("lead_size", prefix_size)
        .groupBy(hash_prefix("lead", 0))
        .agg(F.collect_set(size).alias("sizes"))
    )
    # Avoid higher-order functions after the explode: without codegen, each window would copy its entire text.
    return (
        select_texts(docs)
        .withColumn("text_parts", templates.parts(F.col("text")))
        .select(
            document_key(), F.array(*map(build_variant, prefix_sizes)).alias("readings")
        )
        .select("doc", F.inline_outer("readings"))
        .withColumn("lead_size", prefix_size)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0))))
        )
        .withColumn("lead", hash_prefix("tokens", start))
        .join(F.broadcast(prefixes), "lead")
        .withColumn("size", F.explode("sizes"))
        .where(start + size <= length)
        .select(
            "doc",
            start,
            size,
            (size == length).alias("fills_text"),
            window_hash(F.slice("tokens", start + 1, size)).alias("window"),
            F.slice("parts", start + 1, size).alias("parts"),
        )
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that each original value has exactly one replacement and that distinct names remain distinct."""
    originals = F.transform(slots, lambda slot: F.concat(slot["slot"], slot["was"]))
    names = F.filter(slots, lambda slot: slot["slot"] == templates.NAME)["now"]
    return (F.size(F.array_distinct(originals)) == F.size(slots)) & (
        F.size(F.array_distinct(names)) == F.size(names)
    )
