"""TF-IDF weighting with an uncapped vocabulary, stored as a DataFrame regardless of size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flaretag.functions import arrays
from flaretag.functions.columns import array_literal, total
from flaretag.functions.labels import get_label_name
from flaretag.functions.text import terms, ensure_term_tokens
from flaretag.functions.vectors import SCORE_DECIMALS
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.label_statistics import sum_by_label
from flaretag.operators.lookup import LookupTable, LookupMatches
from flaretag.operators.partitioning import add_row_index, top_n_per_group
from flaretag.operators.vocabulary import count_tokens
from flaretag.session import checkpoint

FEATURES_SCHEMA = StructType().add("features", VectorUDT())

_MICROSECONDS_PER_DAY = 86_400_000_000


def idf(num_documents: int) -> Column:
    """Compute smoothed IDF from the ``documents`` column. It is at least 1, so no term has zero weight."""
    return (F.log((1 + num_documents) / (1 + F.col("documents"))) + 1).alias("idf")


def compute_term_statistics(documents: DataFrame, text_col: str) -> DataFrame:
    """Return ``(term, occurrences, documents)`` counts, which are additive across subsets of a corpus."""
    return count_tokens(documents, terms(F.col(text_col))).withColumnRenamed(
        "token", "term"
    )


def fit_idf(documents: DataFrame, text_col: str) -> DataFrame:
    """Return ``(term, documents, idf)`` for every term. Each row counts as a document, even with null text."""
    terms_df = documents.select(
        F.explode(
            F.array_distinct(ensure_term_tokens(documents, F.col(text_col)))
        ).alias("term")
    )
    counts_df = terms_df.groupBy("term").agg(F.count("*").alias("documents"))
    return counts_df.select("*", idf(documents.count()))


def index_terms(vocabulary: DataFrame) -> DataFrame:
    """Add a zero-based ``term_index``, assigned in code point order."""
    indexed_df, _ = add_row_index(vocabulary.orderBy("term"), "term_index")
    return indexed_df.withColumn("term_index", F.col("term_index").cast("int"))


def compute_normalized_tfidf(
    matches: LookupMatches,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's sparse TF-IDF matrix as (document, vocabulary entry, weight), with L2-normalized rows.

    Cells are sorted by term, so word order within a text cannot affect floating-point rounding.
    """
    num_entries = max(matches.entries.num_rows, 1)
    token_documents, token_entries = matches.found()
    flat_indices, counts = np.unique(
        token_documents * num_entries + token_entries, return_counts=True
    )
    doc_indices, entry_indices = np.divmod(flat_indices, num_entries)
    weights = counts * matches.entries["idf"].to_numpy()[entry_indices]
    return (
        doc_indices,
        entry_indices,
        weights / np.sqrt(np.bincount(doc_indices, weights * weights))[doc_indices],
    )


def _build_weight_lists(matches: LookupMatches) -> arrays.Columns:
    doc_indices, entry_indices, weights = compute_normalized_tfidf(matches)
    lengths = np.bincount(doc_indices, minlength=matches.rows)
    return {
        "term": arrays.build_list_array(
            matches.entries["term"].take(entry_indices), lengths
        ),
        "weight": arrays.build_list_array(weights, lengths),
    }


def weigh(
    documents: DataFrame, text_col: str, vocabulary: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return TF-IDF weights as one ``(*keep_cols, term, weight)`` row per document and distinct in-vocabulary term."""
    tokenized_df = documents.select(*keep_cols, terms(F.col(text_col)).alias("tokens"))
    lookup = LookupTable(vocabulary.select("term", "idf"), "term")
    weighted_df = lookup.derive(
        tokenized_df,
        "tokens",
        _build_weight_lists,
        "term array<string>, weight array<double>",
    )
    return weighted_df.select(*keep_cols, F.inline(F.arrays_zip("term", "weight")))


class TfidfVectorizer:
    """Converts texts to sparse TF-IDF vectors over a full ``(term, term_index, idf)`` vocabulary."""

    def __init__(self, vocabulary: DataFrame):
        self.size = vocabulary.count()
        self._lookup = LookupTable(
            vocabulary.select("term", "term_index", "idf"), "term"
        )

    def weigh(self, rows: DataFrame, text: Column, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and TF-IDF ``features`` for the in-vocabulary terms of a text or token array."""
        vocabulary_size = self.size

        def build_vectors(matches: LookupMatches) -> arrays.Columns:
            doc_indices, entry_indices, weights = compute_normalized_tfidf(matches)
            lengths = np.bincount(doc_indices, minlength=matches.rows)
            term_indices = matches.entries["term_index"].to_numpy()
            return {
                "features": arrays.build_sparse_vectors(
                    vocabulary_size, lengths, term_indices[entry_indices], weights
                )
            }

        tokenized_df = rows.select(
            *keep_cols, ensure_term_tokens(rows, text).alias("tokens")
        )
        return self._lookup.derive(
            tokenized_df, "tokens", build_vectors, FEATURES_SCHEMA
        )


def find_top_terms_per_label(data: LabelledData, limit: int = 20) -> DataFrame:
    """Return each label's top terms, ranked by mean weight in its rows minus mean weight in all other rows."""
    data = data.checkpointed("message")
    row_count, positive_counts = data.totals()
    weights_df = weigh(
        data.rows,
        "message",
        checkpoint(fit_idf(data.rows, "message")),
        ["label_values"],
    )
    label_count = array_literal(positive_counts, "bigint")[F.col("label_no")]
    label_weight = F.col("inside")
    scores_df = (
        weights_df.groupBy("term")
        .agg(
            F.sum("weight").alias("overall"),
            sum_by_label(data.labels, F.col("weight")).alias("sums"),
        )
        .select("term", "overall", F.posexplode("sums").alias("label_no", "inside"))
        .where((label_weight > 0) & (label_count < row_count))
        .withColumn(
            "score",
            label_weight / label_count
            - (F.col("overall") - label_weight) / (row_count - label_count),
        )
    )
    top_terms_df = top_n_per_group(
        scores_df,
        ["label_no"],
        [F.round("score", SCORE_DECIMALS).desc(), "term"],
        limit,
    )
    return top_terms_df.select(
        get_label_name(F.col("label_no"), data.labels).alias("label"),
        "rank",
        "term",
        "score",
    )


def compute_daily_coverage(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the out-of-vocabulary rate of requests per UTC day, relative to the terms in ``messages``."""
    vocabulary = checkpoint(
        messages.select(F.explode(terms(F.col("message"))).alias("term")).distinct()
    )
    epoch_micros = F.unix_micros("received_at")
    epoch_day = (
        epoch_micros - F.pmod(epoch_micros, F.lit(_MICROSECONDS_PER_DAY))
    ) / _MICROSECONDS_PER_DAY
    tokenized_df = requests.select(
        F.date_from_unix_date(epoch_day.cast("int")).alias("day"),
        terms(F.col("query_text")).alias("tokens"),
    ).withColumn("terms", F.size("tokens"))
    return (
        LookupTable(vocabulary, "term")
        .select_keys(tokenized_df, "tokens")
        .groupBy("day")
        .agg(
            F.count("*").alias("requests"),
            total("terms").alias("terms"),
            total(F.col("terms") - F.size("tokens")).alias("unknown_terms"),
            F.count_if(F.size("tokens") == 0).alias("blind_requests"),
        )
        .withColumn("unknown_share", F.try_divide("unknown_terms", "terms"))
        .select(
            "day",
            "requests",
            "terms",
            "unknown_terms",
            "unknown_share",
            "blind_requests",
        )
    )
