"""Quality selection by importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on high-quality target texts and
one on the full raw corpus. A document's importance weight is the ratio of its target likelihood to its raw
likelihood. Adding Gumbel noise to the log weights and taking the top ``k`` samples ``k`` documents
without replacement in proportion to their weights (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.functions.columns import deterministic_uniform
from flaretag.llm.batches import to_byte_buffer, map_texts, split_text_batches
from flaretag.llm.corpus import (
    document_key,
    select_texts,
    text_or_empty,
    exclude_documents,
)
from flaretag.operators.partitioning import (
    count_copies,
    add_row_index,
    expand_duplicates,
)
from flaretag.session import checkpoint, run_concurrently

_WORD, _PUNCTUATION, _SPACE = range(3)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE

_HASH_BASE = 0x9E3779B97F4A7C15
_REPEAT_MARKER = 1
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class ResamplingSettings:
    """Model size, thresholds and random seed for importance resampling.

    The target set is a random sample of at most ``max_target_documents`` documents labelled good.
    Only their ids are broadcast. The raw model is always fitted on every document. A document is considered
    low quality only if its weight is below ``min_weight``, since short texts give little evidence either way.
    A small target set underestimates the weights of all texts outside it, so the threshold is lowered per n-gram
    until only a ``missed_good`` fraction of target documents would fall below it under leave-one-out scoring.
    """

    buckets: int = 1 << 14
    max_target_documents: int = 1_000_000
    min_weight: float = 0.01
    seed: int = 0
    missed_good: float = 0.01


def hash_ngrams(texts: pa.Array, bucket_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    A token is a case-sensitive run of ASCII punctuation or of other non-whitespace bytes. A token equal to
    the previous one is replaced with a repeat marker, so the models can detect repetition of any word.
    """
    data, offsets = to_byte_buffer(texts)
    classes = _BYTE_CLASSES[data]
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])

    # Compute a polynomial hash of each run modulo 2**64, shifted so it does not depend on the run's position.
    powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    shifts = powers[::-1][starts] * np.uint64(pow(_HASH_BASE, -len(data), 1 << 64))
    is_token = classes[starts] != _SPACE
    unigrams = arrays.random_bits(
        (np.add.reduceat(data * powers, starts) * shifts)[is_token], 0
    )

    text_indices = arrays.owners(np.diff(np.searchsorted(starts[is_token], offsets)))
    has_predecessor = text_indices[1:] == text_indices[:-1]
    unigrams[1:][has_predecessor & (unigrams[1:] == unigrams[:-1])] = _REPEAT_MARKER
    bigrams = (unigrams[:-1] * np.uint64(_HASH_BASE) + unigrams[1:])[has_predecessor]
    hashes = np.concatenate([unigrams, bigrams]) >> np.uint64(32)
    return (
        np.concatenate([text_indices, text_indices[1:][has_predecessor]]),
        (hashes.view(np.int64) * bucket_count) >> 32,
    )


def count_ngrams(docs: DataFrame, bucket_count: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Each task emits at most one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(bucket_count, np.int64)
        for chunk in split_text_batches(batches, _CHUNK_BYTES):
            counts += np.bincount(
                hash_ngrams(chunk["text"], bucket_count)[1], minlength=bucket_count
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, ngrams bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), bucket_count
    )


def fit_log_ratios(raw: DataFrame, target: DataFrame, bucket_count: int) -> np.ndarray:
    """Return the log ratio of ``target`` probability to ``raw`` probability for each bucket.

    The target model is smoothed towards the raw one, so an empty target gives ratios of exactly 1.
    """
    return _NgramModels.fit(raw, target, bucket_count).log_ratios()


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``(doc, ngrams, log_weight)`` for each row. Texts with no tokens have a log weight of 0."""

    def compute_weights(texts: pa.Array) -> arrays.Columns:
        text_indices, buckets = hash_ngrams(texts, len(log_ratios))
        log_weights = np.bincount(text_indices, log_ratios[buckets], len(texts)).astype(
            np.float64
        )
        return {
            "ngrams": np.bincount(text_indices, minlength=len(texts)),
            "log_weight": log_weights,
        }

    keyed_texts = select_texts(docs).select(document_key(), "text")
    return map_texts(
        keyed_texts, compute_weights, "ngrams bigint, log_weight double", _CHUNK_BYTES
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``draw_no``, the zero-based sampling order, and ``keep``, which flags the first ``k`` rows.

    The noise is deterministic for a given seed and document, and ties are broken by ``doc``. Texts with no
    tokens sort last and are never kept. The sort is distributed, so ``k`` can cover most of the corpus.
    """
    noise = -F.log(
        -F.log(
            F.greatest(
                deterministic_uniform(F.lit(seed), F.col("doc")), F.lit(2.0**-53)
            )
        )
    )
    has_tokens = F.col("ngrams") > 0
    ranked, _ = add_row_index(
        weights.orderBy(~has_tokens, -(F.col("log_weight") + noise), "doc"), "draw_no"
    )
    return ranked.withColumn("keep", has_tokens & (F.col("draw_no") < k))


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return ``(doc, ngrams, log_weight, draw_no, keep)`` per row, using documents labelled good as the target.

    ``labels`` must have ``doc_id`` and ``quality``. Null ids and labels are ignored, and an id is good only if
    all its labels are 1. ``k`` defaults to the number of documents whose weight meets the threshold described
    in ``ResamplingSettings``, so the labels need not be a representative sample of the corpus. If there are no
    good documents, all weights are 1 and every text with at least one token is kept. Duplicate rows are treated
    as one document: they count once towards ``k`` and get the same result.
    """
    return expand_duplicates(_draw(docs, labels, k, settings)).drop("copy_no")


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows that ``resample_by_quality`` keeps, with all their columns."""
    return exclude_documents(
        docs, _draw(docs, labels, None, settings).where(~F.col("keep"))
    )


def _draw(
    docs: DataFrame, labels: DataFrame, k: int | None, settings: ResamplingSettings
) -> DataFrame:
    """Return the resampling result for each distinct document, with its row count in ``copies``."""
    doc_quality = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    good_ids = doc_quality.where(F.col("quality") == 1).select("doc_id")
    if good_ids.count() > settings.max_target_documents:
        shuffled, _ = add_row_index(
            good_ids.orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"),
            "place",
        )
        good_ids = shuffled.where(
            F.col("place") < settings.max_target_documents
        ).select("doc_id")

    texts = select_texts(docs)
    target = texts.join(F.broadcast(good_ids), "doc_id", "left_semi")
    models = _NgramModels.fit(texts, target, settings.buckets)
    weights = checkpoint(
        count_copies(compute_importance_weights(docs, models.log_ratios()))
    )
    if k is None:
        margin = F.col("ngrams") * _estimate_margin_per_ngram(target, models, settings)
        meets_threshold = F.col("log_weight") + margin >= math.log(settings.min_weight)
        k = weights.where((F.col("ngrams") > 0) & meets_threshold).count()
    return gumbel_top_k(weights, k, settings.seed)


@dataclass(frozen=True)
class _NgramModels:
    """Per-bucket n-gram probabilities for the raw corpus and counts for the target set."""

    raw_model: np.ndarray
    in_target: np.ndarray

    @classmethod
    def fit(cls, raw: DataFrame, target: DataFrame, bucket_count: int) -> _NgramModels:
        raw_counts, target_counts = run_concurrently(
            raw.sparkSession,
            lambda docs: count_ngrams(docs, bucket_count),
            [raw, target],
        )
        return cls((raw_counts + 1) / (raw_counts.sum() + bucket_count), target_counts)

    def log_ratios(self) -> np.ndarray:
        return self._log_ratio(self.in_target, self.in_target.sum(), self.raw_model)

    def weigh_left_out(self, texts: pa.Array) -> arrays.Columns:
        """Compute leave-one-out log weights, excluding each target text's own n-grams from the target model."""
        text_indices, buckets = hash_ngrams(texts, len(self.raw_model))
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        text_bucket_keys, held_out_counts = np.unique(
            text_indices.astype(np.int64) * len(self.raw_model) + buckets,
            return_counts=True,
        )
        text_indices, buckets = np.divmod(text_bucket_keys, len(self.raw_model))
        remaining_counts = self.in_target[buckets] - held_out_counts
        total = self.in_target.sum() - ngram_counts[text_indices]
        log_weights = np.bincount(
            text_indices,
            held_out_counts
            * self._log_ratio(remaining_counts, total, self.raw_model[buckets]),
            len(texts),
        )
        return {"ngrams": ngram_counts, "log_weight": log_weights.astype(np.float64)}

    def _log_ratio(
        self, count: np.ndarray, total: np.ndarray, raw_probs: np.ndarray
    ) -> np.ndarray:
        return np.log(
            (count / raw_probs + len(self.raw_model)) / (total + len(self.raw_model))
        )


def _estimate_margin_per_ngram(
    target: DataFrame, models: _NgramModels, settings: ResamplingSettings
) -> float:
    """Estimate how far, per n-gram, a good held-out text's log weight may fall below ``log(min_weight)``."""
    held_out_weights = map_texts(
        target, models.weigh_left_out, "ngrams bigint, log_weight double", _CHUNK_BYTES
    )
    shortfall = (math.log(settings.min_weight) - F.col("log_weight")) / F.col("ngrams")
    # Round up to limit the number of distinct values the exact percentile has to track.
    rounded = F.ceil(F.greatest(shortfall, F.lit(0.0)) * 1000) / 1000
    return (
        held_out_weights.where("ngrams > 0")
        .agg(F.percentile(rounded, 1 - settings.missed_good))
        .first()[0]
        or 0.0
    )
