"""Personal data (PII) detection, bootstrapped from well-formed identifiers.

Validated emails, IP addresses, card numbers and phone numbers serve as seeds. The words around each
identifier-like string (an instance) form context patterns, such as ``call _`` or ``card number _``.
Patterns and instances form a bipartite graph that is scored iteratively, as in Agichtein and Gravano,
"Snowball" (2000): a pattern is trusted if it matches enough labeled instances of one kind, and its label
then propagates to the other instances it matches. All steps use built-in Spark functions. Texts are
scanned once, and only hashes of the instances are shuffled or stored.
"""

from __future__ import annotations

import itertools
import operator
import warnings
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import hash_text, evaluate_once
from flaretag.llm import spans
from flaretag.llm.corpus import (
    salted_join,
    document_key,
    select_texts,
    join_findings,
    write_staging_table,
)
from flaretag.session import checkpoint

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking
# and stack overflows on long character runs.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

KINDS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class BootstrapSettings:
    """Configuration for candidate extraction, pattern scoring and the iteration limit.

    A pattern's confidence is ``support / (num_labeled + unknown_weight * num_unlabeled + prior)``, where
    ``support`` is the total confidence of its distinct instances of the dominant kind. With the defaults,
    a pattern needs at least five instances of one kind to be trusted.

    Bootstrapping runs until an iteration adds no instances, and warns if ``iterations`` stops it earlier.

    Seeds can be any length. Other candidates must have ``min_chars`` to ``max_chars`` characters and be either
    digit groups with at least ``min_digits`` digits in total, or a single token containing a digit, "@" or "_".
    Context patterns are built from the words within ``context_chars`` characters on either side.
    """

    iterations: int | None = None
    min_confidence: float = 0.65
    unknown_weight: float = 0.25
    prior: float = 2.0
    min_chars: int = 6
    max_chars: int = 128
    min_digits: int = 6
    context_chars: int = 48

    @property
    def candidate_pattern(self) -> str:
        """The regex for candidate identifiers, applied before length filtering."""
        digit_groups = rf"\(?[0-9](?:[ ().-]{{0,2}}[0-9]){{{self.min_digits - 1},{self.max_chars}}}+(?!\w)"
        mixed_word = (
            rf"(?=[A-Za-z.+-]{{0,{self.max_chars}}}+[0-9@_])@?\w++(?:[.:@+-]\w++)*+"
        )
        return rf"(?<!\w)(?:{digit_groups}|{mixed_word})"


class PersonalDataResult(NamedTuple):
    """The result of ``find_personal_data``.

    ``documents`` has ``doc_id`` and ``spans``, an array of ``(start, end, kind, confidence, is_seed)`` sorted
    in ``KINDS`` order, then by start offset. ``patterns`` has the trusted ``(pattern, kind, confidence)`` rows.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> PersonalDataResult:
    """Find each document's seed spans and all other occurrences of instances labeled during bootstrapping.

    Seeds of different kinds may overlap, but discovered spans never overlap another span. Null and empty texts
    have no spans. Duplicate texts add no evidence because pattern-instance edges are deduplicated.
    Ties between kinds resolve to the alphabetically last kind.
    """
    findings, patterns = _detect_spans(docs, settings)
    return PersonalDataResult(findings.select("doc.doc_id", "spans"), patterns)


def redact_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    marker: str = "[PERSONAL]",
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with ``marker``, merging overlapping spans.

    The row count, all other columns and null texts are preserved.
    """
    findings = _detect_spans(docs, settings)[0].where(F.size("spans") > 0).distinct()
    redacted = F.col("row").withField(
        "text", spans.mask(F.col("row.text"), F.col("spans"), marker)
    )
    return join_findings(docs, findings).select(redacted.alias("row")).select("row.*")


def _detect_spans(
    docs: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc, spans)`` for each input row, along with the trusted patterns."""
    if settings.iterations is not None and settings.iterations < 1:
        raise ValueError("bootstrapping needs at least one iteration")
    doc_mentions = checkpoint(
        select_texts(docs).select(
            document_key(), _extract_mentions(F.col("text"), settings).alias("mentions")
        )
    )
    mentions = doc_mentions.select("doc", F.inline("mentions"))
    labels, patterns = _bootstrap(mentions, settings)

    candidates = mentions.where(F.col("kind").isNull()).select(
        "doc", "start", "end", "instance"
    )
    span = _make_span(
        F.col("start"), F.col("end"), F.col("kind"), F.col("confidence"), is_seed=False
    )
    discovered = (
        salted_join(candidates, labels, "instance")
        .groupBy("doc")
        .agg(F.collect_set(span).alias("discovered"))
    )
    seeds = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: _make_span(
            seed["start"], seed["end"], seed["kind"], F.lit(1.0), is_seed=True
        ),
    )
    spans_by_start = F.sort_array(F.concat(seeds, F.coalesce("discovered", F.array())))
    spans_by_kind = evaluate_once(
        spans_by_start,
        lambda ordered: F.concat(
            *(spans.filter_by_kind(ordered, kind) for kind in KINDS)
        ),
    )
    return (
        doc_mentions.join(discovered, "doc", "left").select(
            "doc", spans_by_kind.alias("spans")
        ),
        patterns,
    )


def _make_span(
    start: Column, end: Column, kind: Column, confidence: Column, is_seed: bool
) -> Column:
    fields = {
        "start": start,
        "end": end,
        "kind": kind,
        "confidence": confidence,
        "is_seed": F.lit(is_seed),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19),
        F.aggregate(terms, F.lit(0), operator.add) % 10 == 0,
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _find_valid_matches(
    text: Column, pattern: str, kind: str | None, is_valid: Callable[[Column], Column]
) -> Column:
    valid_matches = F.filter(
        spans.find_matches(text, pattern), lambda match: is_valid(match["value"])
    )
    return F.transform(
        valid_matches, lambda match: match.withField("kind", F.lit(kind).cast("string"))
    )


def _extract_mentions(text: Column, settings: BootstrapSettings) -> Column:
    """Extract ``(start, end, kind, instance, patterns)`` for seeds and candidates. Candidates have a null ``kind``."""
    seeds = F.concat(
        _find_valid_matches(
            F.when(text.contains("@"), text).otherwise(""),
            _EMAIL,
            "email",
            lambda _: F.lit(True),
        ),
        _find_valid_matches(text, _IP, "ip", _is_ip),
        _find_valid_matches(text, _CARD, "card", _is_card),
        _find_valid_matches(text, _PHONE, "phone", _is_phone),
    )
    length_bounds = settings.min_chars, settings.max_chars
    candidates = _find_valid_matches(
        text,
        settings.candidate_pattern,
        None,
        lambda value: F.length(value).between(*length_bounds),
    )
    matches = evaluate_once(
        seeds,
        lambda seed_spans: F.concat(
            seed_spans, spans.exclude_overlapping(candidates, seed_spans)
        ),
    )

    def build_mention(
        match: Column, get_excerpt: Callable[[Column, Column], Column]
    ) -> Column:
        left_context = get_excerpt(
            F.greatest(match["start"] - settings.context_chars, F.lit(0)),
            match["start"],
        )
        right_context = get_excerpt(match["end"], match["end"] + settings.context_chars)
        span_fields = (match[name].alias(name) for name in ("start", "end", "kind"))
        instance = hash_text(F.lower(match["value"]))
        return F.struct(
            *span_fields,
            instance.alias("instance"),
            _build_context_patterns(left_context, right_context).alias("patterns"),
        )

    mentions = spans.with_excerpts(
        text,
        lambda get_excerpt: F.transform(
            matches, lambda match: build_mention(match, get_excerpt)
        ),
    )
    # Skip texts without these characters, since every seed and candidate contains at least one.
    return F.when(text.rlike("[0-9@_]"), mentions).otherwise(F.array())


def _build_context_patterns(left_context: Column, right_context: Column) -> Column:
    """Build patterns from the previous word, the previous two, the next two, and one word on each side."""

    def build_patterns(words: Column) -> Column:
        left, far_left, right, far_right = (
            F.get(words[side], index) for side in (0, 1) for index in (0, 1)
        )
        space = F.lit(" ")
        patterns = F.array(
            F.concat(left, F.lit(" _")),
            F.concat(far_left, space, left, F.lit(" _")),
            F.concat(F.lit("_ "), right, space, far_right),
            F.concat(left, F.lit(" _ "), right),
        )
        return F.filter(patterns, lambda pattern: pattern.isNotNull())

    left_words, right_words = (
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        for context in (left_context, right_context)
    )
    return evaluate_once(F.array(F.reverse(left_words), right_words), build_patterns)


def _bootstrap(
    mentions: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Propagate labels until no new instances are found or the iteration limit is reached.

    Return the ``(instance, kind, confidence)`` labels and the trusted patterns.
    """
    edges = checkpoint(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.where(F.col("kind").isNotNull()).select(
        "instance", "kind", F.lit(1.0).alias("confidence")
    )
    labels = checkpoint(_select_most_confident(seeds))
    label_count = labels.count()
    for iteration in itertools.count(1):
        patterns = checkpoint(
            _select_trusted_patterns(
                salted_join(edges, labels, "instance", "left"), settings
            )
        )
        candidate_labels = labels.unionByName(
            salted_join(edges, patterns, "pattern").drop("pattern")
        )
        labels = write_staging_table(
            _select_most_confident(candidate_labels), "instances"
        )
        previous_count = label_count
        label_count = labels.count()
        if label_count == previous_count:
            break
        if iteration == settings.iterations:
            warnings.warn(
                f"the search for personal data was still growing when it ended at turn {iteration}",
                stacklevel=4,
            )
            break
    return labels, patterns


def _select_most_confident(candidate_labels: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return (
        candidate_labels.groupBy("instance")
        .agg(best)
        .select("instance", "best.kind", "best.confidence")
    )


def _select_trusted_patterns(
    scored_edges: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    def compute_support(kind: str) -> Column:
        total_confidence = F.sum(
            F.when(F.col("kind") == kind, F.col("confidence")).otherwise(0.0)
        )
        # Round so that floating-point summation order cannot push a pattern over the threshold.
        return F.struct(
            F.round(total_confidence, 6).alias("support"), F.lit(kind).alias("kind")
        )

    evidence = (
        F.count("kind")
        + settings.unknown_weight * F.count_if(F.col("kind").isNull())
        + settings.prior
    )
    return (
        scored_edges.groupBy("pattern")
        .agg(
            F.greatest(*map(compute_support, KINDS)).alias("best"),
            evidence.alias("evidence"),
        )
        .select(
            "pattern",
            "best.kind",
            (F.col("best.support") / F.col("evidence")).alias("confidence"),
        )
        .where(F.col("confidence") >= settings.min_confidence)
    )
