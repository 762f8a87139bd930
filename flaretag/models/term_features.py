"""TF-IDF features as a single sparse vector shared by the forests of all labels.

Each split considers only a subset of the features, which rules out one feature per term, and limited tree
depth rules out testing hundreds of terms in sequence. The vector therefore has three kinds of feature:

* Dedicated features for the most frequent terms and those most strongly associated with a label.
* Hash buckets for all remaining terms, so that every term is represented.
* Pooled features that sum the weights of all terms that are individually predictive of a label.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.functions.columns import array_literal, deterministic_uniform
from flaretag.functions.text import terms
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.label_statistics import sum_by_label
from flaretag.operators.lookup import LookupTable, LookupMatches
from flaretag.operators.partitioning import shuffle_rows, top_n_per_group
from flaretag.operators.splits import SEED
from flaretag.operators.tfidf import FEATURES_SCHEMA, idf, compute_normalized_tfidf
from flaretag.operators.tokens import TextCleaner
from flaretag.session import checkpoint, create_small_dataframe

# Log-likelihood ratios against the label's base rate. Each label has a positive and a negative pool per threshold.
POOL_EVIDENCE_THRESHOLDS = (3.0, 8.0)

_ROWS_PER_TASK = 20_000


class FeatureSettings(NamedTuple):
    """Text vectorization settings and the approximate maximum number of training rows."""

    cleaner: TextCleaner | None
    own_columns: int
    hashed_columns: int
    max_rows: int


class TermFeatures:
    """A TF-IDF vectorizer.

    ``vocabulary`` has the schema ``(term, idf, columns)``. A term's weight is added at each index in ``columns``.
    """

    def __init__(self, vocabulary: DataFrame, cleaner: TextCleaner | None):
        self.vocabulary = vocabulary
        self._cleaner = cleaner
        self.width = (vocabulary.agg(F.max(F.array_max("columns"))).first()[0] or 0) + 1
        self.lookup = LookupTable(vocabulary, "term")

    @classmethod
    def fit(
        cls,
        tokens: LabelledData,
        rows: int,
        positives: Sequence[int],
        settings: FeatureSettings,
    ) -> TermFeatures:
        """Compute document frequencies and assign feature indices for every term in ``tokens``.

        ``rows`` is the total row count, and ``positives`` holds the positive count for each label.
        """
        cleaner, max_top_terms, num_buckets, _ = settings
        base_rates = array_literal(
            (count / max(rows, 1) for count in positives), "double"
        )
        term_counts_df = checkpoint(
            tokens.rows.select(
                "label_values", F.explode(F.array_distinct("tokens")).alias("term")
            )
            .groupBy("term")
            .agg(
                F.count("*").alias("documents"),
                sum_by_label(tokens.labels).alias("with_labels"),
            )
        )
        top_terms = _select_top_terms(term_counts_df, rows, base_rates, max_top_terms)
        top_terms_df = create_small_dataframe(
            term_counts_df.sparkSession,
            list(enumerate(top_terms)),
            "own int, term string",
        )
        hashed_idx = len(top_terms) + F.pmod(F.hash("term"), F.lit(num_buckets))
        pool_offset = len(top_terms) + (
            num_buckets if len(top_terms) == max_top_terms else 0
        )
        pool_indices = F.transform(
            "with_labels",
            lambda count, i: _assign_pools(count, base_rates[i], pool_offset, i),
        )
        feature_indices = F.array_prepend(
            F.flatten(pool_indices), F.coalesce("own", hashed_idx)
        ).alias("columns")
        joined_df = term_counts_df.join(F.broadcast(top_terms_df), "term", "left")
        return cls(
            checkpoint(joined_df.select("term", idf(rows), feature_indices)), cleaner
        )

    def vectors(self, rows: DataFrame, text: Column, *kept: str) -> DataFrame:
        """Vectorize ``text`` and return the ``kept`` columns with ``features``."""
        return self.weigh(_tokenize(self._cleaner, rows, text, *kept))

    def weigh(self, rows: DataFrame) -> DataFrame:
        """Replace the ``tokens`` column with a TF-IDF ``features`` vector."""
        num_features = self.width

        def vectorize(matches: LookupMatches) -> arrays.Columns:
            doc_indices, term_indices, weights = compute_normalized_tfidf(matches)
            feature_indices = matches.entries["columns"].take(term_indices)
            features_per_term = arrays.list_lengths(feature_indices)
            keys, inverse = np.unique(
                doc_indices.repeat(features_per_term) * num_features
                + feature_indices.flatten(),
                return_inverse=True,
            )
            lengths = np.bincount(keys // num_features, minlength=matches.rows)
            weight_sums = np.bincount(inverse, weights.repeat(features_per_term))
            return {
                "features": arrays.build_sparse_vectors(
                    num_features, lengths, keys % num_features, weight_sums
                )
            }

        return self.lookup.derive(rows, "tokens", vectorize, FEATURES_SCHEMA)

    def examples(self, data: LabelledData, rows: int, max_rows: int) -> DataFrame:
        """Return ``(label_values, features)`` in a seeded random order.

        Downsamples to about ``max_rows`` if the row count, ``rows``, exceeds it.
        """
        return checkpoint(
            self.weigh(_tokenize_examples(self._cleaner, data, rows, max_rows))
        )


class TrainingSet(NamedTuple):
    """The fitted ``features``, vectorized ``examples``, and row and positive counts of a labelled dataset."""

    labels: tuple[str, ...]
    rows: int
    positives: Sequence[int]
    features: TermFeatures
    examples: DataFrame

    @classmethod
    def prepare(cls, data: LabelledData, settings: FeatureSettings) -> TrainingSet:
        """Vectorize the data once for reuse across estimators.

        Cleaning text costs more than checkpointing its tokens, so fitting and vectorization share the tokens
        unless the data is downsampled.
        """
        (num_rows, positive_counts), cleaner, max_rows = (
            data.totals(),
            settings.cleaner,
            settings.max_rows,
        )
        if reuse_tokens := cleaner is not None and num_rows <= max_rows:
            tokens_df = checkpoint(
                _tokenize_examples(cleaner, data, num_rows, max_rows)
            )
        else:
            tokens_df = _tokenize(cleaner, data.rows, F.col("message"), "label_values")
        features = TermFeatures.fit(
            LabelledData(tokens_df, data.labels), num_rows, positive_counts, settings
        )
        examples_df = (
            checkpoint(features.weigh(tokens_df))
            if reuse_tokens
            else features.examples(data, num_rows, max_rows)
        )
        return cls(data.labels, num_rows, positive_counts, features, examples_df)


def _tokenize_examples(
    cleaner: TextCleaner | None, data: LabelledData, rows: int, max_rows: int
) -> DataFrame:
    sample_df = data.rows
    if rows > max_rows:
        sample_df = sample_df.where(
            deterministic_uniform(F.lit("examples"), *sample_df.columns)
            < max_rows / rows
        )
    shuffled_df = shuffle_rows(sample_df, min(rows, max_rows), SEED, _ROWS_PER_TASK)
    return _tokenize(cleaner, shuffled_df, F.col("message"), "label_values")


def _tokenize(
    cleaner: TextCleaner | None, rows: DataFrame, text: Column, *kept: str
) -> DataFrame:
    return (
        cleaner.tokenize(rows, text, *kept)
        if cleaner
        else rows.select(*kept, terms(text).alias("tokens"))
    )


def _select_top_terms(
    term_counts_df: DataFrame, rows: int, base_rates: Column, limit: int
) -> list[str]:
    """Select up to ``limit`` terms by interleaving the document frequency and per-label chi-squared rankings."""
    doc_fraction = F.col("documents") / max(rows, 1)

    def compute_chi_squared(positive_count: Column, label_no: Column) -> Column:
        residual = positive_count - F.col("documents") * base_rates[label_no]
        return F.try_divide(residual * residual, doc_fraction * (1 - doc_fraction))

    scores = F.array_append(
        F.transform("with_labels", compute_chi_squared), doc_fraction
    )
    scores_df = term_counts_df.select(
        "term", F.posexplode(scores).alias("ranking", "merit")
    ).where(F.col("merit") > 0)
    ranked_df = top_n_per_group(
        scores_df, ["ranking"], [F.desc("merit"), "term"], limit
    )
    return [
        row["term"]
        for row in ranked_df.groupBy("term")
        .min("rank")
        .orderBy("min(rank)", "term")
        .take(limit)
    ]


def _assign_pools(
    positive_count: Column, base_rate: Column, pool_offset: int, label_no: Column
) -> Column:
    """Return a term's pooled feature indices for one label.

    To qualify, the term's positive rate must be at least halfway from the label's base rate to either 0 or 1.
    """
    doc_count = F.col("documents")
    positive_rate = positive_count / doc_count

    def weighted_log_ratio(observed: Column, expected: Column) -> Column:
        return F.coalesce(
            doc_count * observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
        )

    llr = F.when(
        doc_count > 1,
        weighted_log_ratio(positive_rate, base_rate)
        + weighted_log_ratio(1 - positive_rate, 1 - base_rate),
    )
    direction = F.when(2 * positive_rate >= 1 + base_rate, 0).when(
        2 * positive_rate <= base_rate, 1
    )
    start_idx = pool_offset + (2 * label_no + direction) * len(POOL_EVIDENCE_THRESHOLDS)
    pool_indices = (
        F.when(llr >= threshold, start_idx + i)
        for i, threshold in enumerate(POOL_EVIDENCE_THRESHOLDS)
    )
    return F.array_compact(F.array(*pool_indices))
