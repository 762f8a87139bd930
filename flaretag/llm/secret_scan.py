"""Detect secrets and classify them by how widely they occur in the corpus.

A tutorial key appears under many unrelated owners, while a leaked credential belongs to a single owner.
Candidates are therefore hashed and counted over the whole corpus by distinct repositories and owners.
All steps use built-in Spark functions, and candidate values are only shuffled or checkpointed as hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import hash_text, evaluate_once
from flaretag.llm import spans
from flaretag.llm.corpus import salted_join, document_key, select_texts, join_findings
from flaretag.session import checkpoint

# These kinds are reported regardless of verdict. ``opaque`` tokens are reported only if live or shared.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "opaque")

_ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
_OPAQUE = r"(?<![\w+-])[\w+-]{20,}+"

_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"


@dataclass(frozen=True)
class SecretScanSettings:
    """Thresholds for classifying candidate secrets.

    A value is an ``example`` if it occurs under at least ``example_owners`` owners and ``example_repositories``
    repositories. Otherwise it is ``weak`` if it contains a placeholder word or has less than ``min_entropy``
    bits per character, ``live`` if it has a single owner, and ``shared`` if it has several.
    """

    example_owners: int = 5
    example_repositories: int = 10
    min_entropy: float = 2.5


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    settings: SecretScanSettings = SecretScanSettings(),
) -> DataFrame:
    """Return ``(doc, secrets)`` for every row, with findings sorted by start offset, then in ``KINDS`` order.

    A finding is ``(start, end, kind, value_start, repositories, owners, verdict)``. An assignment spans
    its name and its value, which begins at ``value_start``. Findings of different kinds may overlap.
    Null and empty texts have no findings. All null owners count as one owner, and an owner's null
    repositories count as one repository. Duplicate rows do not affect the counts.
    """
    scanned_df = _scan_documents(docs, repository, owner, settings)
    joined_df = scanned_df.select("doc").join(
        _classify_candidates(scanned_df, settings), "doc", "left"
    )
    return joined_df.select("doc", F.coalesce("secrets", F.array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    settings: SecretScanSettings = SecretScanSettings(),
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace every detected secret value with ``replacement``, except values classified as ``example``.

    All rows and other columns are preserved, and null texts stay null.
    """
    value_spans = F.transform(
        F.filter("secrets", lambda secret: secret["verdict"] != "example"),
        lambda secret: F.struct(
            secret["value_start"].alias("start"), secret["end"].alias("end")
        ),
    )
    redacted_row = F.col("row").withField(
        "text", spans.mask(F.col("row.text"), value_spans, replacement)
    )
    findings_df = _classify_candidates(
        _scan_documents(docs, repository, owner, settings), settings
    )
    return (
        join_findings(docs, findings_df)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.octet_length(F.replace(value, character)) / F.octet_length(
            value
        )
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )


def _extract_candidates(text: Column, settings: SecretScanSettings) -> Column:
    def build_candidate(match: Column, kind: str, value: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(kind).alias("kind"),
            (match["end"] - F.length(value)).alias("value_start"),
            hash_text(value).alias("value_hash"),
            (
                ~value.rlike(_PLACEHOLDER) & (_entropy(value) >= settings.min_entropy)
            ).alias("looks_live"),
        )

    def build_full_match_candidates(matches: Column, kind: str) -> Column:
        return F.transform(
            matches, lambda match: build_candidate(match, kind, match["value"])
        )

    def build_assignment_candidate(match: Column) -> Column:
        return evaluate_once(
            F.regexp_extract(match["value"], _ASSIGN, 1),
            lambda value: build_candidate(match, "assign", value),
        )

    def has_digit_and_mixed_case(match: Column) -> Column:
        return (
            match["value"].rlike("[0-9]")
            & match["value"].rlike("[a-z]")
            & match["value"].rlike("[A-Z]")
        )

    assignments = F.filter(
        F.transform(spans.find_matches(text, _ASSIGN), build_assignment_candidate),
        lambda candidate: candidate["end"] - candidate["value_start"]
        >= _MIN_ASSIGNED_VALUE_LENGTH,
    )
    pattern_candidates = F.concat(
        assignments,
        build_full_match_candidates(spans.find_matches(text, _ACCESS), "access"),
        build_full_match_candidates(spans.find_matches(text, _HEX), "hex"),
    )
    opaque_matches = F.filter(
        spans.find_matches(text, _OPAQUE), has_digit_and_mixed_case
    )
    return evaluate_once(
        pattern_candidates,
        lambda candidates: F.concat(
            candidates,
            build_full_match_candidates(
                spans.exclude_overlapping(opaque_matches, candidates), "opaque"
            ),
        ),
    )


def _scan_documents(
    docs: DataFrame, repository: Column, owner: Column, settings: SecretScanSettings
) -> DataFrame:
    texts = select_texts(docs, repository.alias("repository"), owner.alias("owner"))
    candidates = _extract_candidates(F.col("text"), settings).alias("candidates")
    return checkpoint(texts.select(document_key(), "repository", "owner", candidates))


def _classify_candidates(
    scanned_df: DataFrame, settings: SecretScanSettings
) -> DataFrame:
    """Assign a verdict to each candidate and return ``(doc, secrets)`` for documents with findings."""
    candidates_df = scanned_df.select(
        "doc", "repository", "owner", F.inline("candidates")
    )
    value_counts_df = (
        candidates_df.groupBy("value_hash", "owner")
        .agg(F.count_distinct(F.struct("repository")).alias("repositories"))
        .groupBy("value_hash")
        .agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )
    num_owners = F.col("owners")
    num_repositories = F.col("repositories")
    verdict = (
        F.when(
            (num_owners >= settings.example_owners)
            & (num_repositories >= settings.example_repositories),
            "example",
        )
        .when(~F.col("looks_live"), "weak")
        .when(num_owners == 1, "live")
        .otherwise("shared")
    )
    finding = F.struct(
        "start", "end", "kind", "value_start", num_repositories, num_owners, "verdict"
    ).alias("finding")
    sortable_finding = F.struct(
        "start", F.array_position(F.lit(list(KINDS)), F.col("kind")), finding
    )
    return (
        salted_join(
            candidates_df.drop("repository", "owner"), value_counts_df, "value_hash"
        )
        .withColumn("verdict", verdict)
        .where(
            F.col("kind").isin(*PATTERN_KINDS) | F.col("verdict").isin("live", "shared")
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(sortable_finding))["finding"].alias("secrets"))
    )
