"""Build text, label and query embeddings from a ``(word, vector)`` table of word vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.functions.text import extract_words, ensure_word_tokens
from flaretag.functions.vectors import NEGLIGIBLE_LENGTH, add_all, norm, scale, unit
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.lookup import LookupTable, LookupMatches
from flaretag.operators.partitioning import salted_join
from flaretag.session import create_small_dataframe

STATUS_OK = "ok"


def compute_mean_vectors(
    matches: LookupMatches, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-vocabulary word count and mean word vector for each text in a batch."""
    text_indices, entry_indices = matches.found()
    counts = np.bincount(text_indices, minlength=matches.rows)
    vectors = arrays.to_matrix(matches.entries["vector"], dimensions)
    return (
        counts,
        arrays.segment_sum(vectors, entry_indices, counts)
        / np.maximum(counts, 1)[:, None],
    )


class WordVectors:
    """A word vector lookup table for computing mean text embeddings."""

    def __init__(self, table: DataFrame, dimensions: int):
        self.table = table
        self.dimensions = dimensions
        self.lookup = LookupTable(table.select("word", "vector"), "word")

    def average(
        self,
        df: DataFrame,
        text: Column,
        *keep_cols: str,
        precision: str = "double",
        allow_reorder: bool = True,
    ) -> DataFrame:
        """Return ``keep_cols`` with each text's ``known_words`` count and mean word ``vector``.

        Repeated words count each time; out-of-vocabulary words are excluded from both the sum and the divisor.
        Texts with no known words get a zero vector. With ``allow_reorder``, texts containing rare words may
        be moved to the end; disable it when rows must stay in random order.
        """
        dimensions = self.dimensions

        def average_batch(matches: LookupMatches) -> arrays.Columns:
            counts, matrix = compute_mean_vectors(matches, dimensions)
            return {"known_words": counts, "vector": arrays.from_matrix(matrix)}

        tokenized_df = df.select(
            *keep_cols, ensure_word_tokens(df, text).alias("tokens")
        )
        return self.lookup.derive(
            tokenized_df,
            "tokens",
            average_batch,
            f"known_words int, vector array<{precision}>",
            allow_reorder,
        )


def filter_known_words(
    df: DataFrame, text: Column, vectors_df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` with each text's in-vocabulary ``tokens`` and its ``unknown_words`` count."""
    tokenized_df = df.select(
        *keep_cols, extract_words(text).alias("tokens")
    ).withColumn("all_words", F.size("tokens"))
    filtered_df = LookupTable(vectors_df.select("word"), "word").select_keys(
        tokenized_df, "tokens"
    )
    return filtered_df.select(
        *keep_cols,
        "tokens",
        (F.col("all_words") - F.size("tokens")).alias("unknown_words"),
    )


def normalize_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return the ``norm`` and ``unit_vector`` for each word. Zero vectors remain zero."""
    vector = F.col("vector")
    return vectors_df.select(
        "word", norm(vector).alias("norm"), unit(vector).alias("unit_vector")
    )


def words_or_empty(column: str) -> Column:
    """Return a word list column with nulls replaced by empty arrays."""
    return F.coalesce(column, F.array().cast("array<string>"))


def build_query_vectors(searches_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each search, and a normalized query ``vector`` when the status is ``ok``.

    The query vector is the normalized mean of the words' unit vectors, with ``negative_words`` negated.
    Rejected searches have the status ``empty`` or ``unknown_word``.
    """
    positive = words_or_empty("positive_words")
    negative = words_or_empty("negative_words")
    query_words_df = searches_df.select(
        "query_id",
        F.size(positive).alias("positives"),
        F.posexplode(F.concat(positive, negative)).alias("place", "word"),
    )
    sign = F.when(F.col("place") < F.col("positives"), 1).otherwise(-1)
    term = F.struct(
        "word", scale(unit(F.col("vector"), NEGLIGIBLE_LENGTH), sign).alias("signed")
    )
    # Group size is bounded by one search's word lists. Sorting makes the summation order deterministic.
    matched_df = (
        salted_join(query_words_df, vectors_df.select("word", "vector"), "word")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(term))["signed"].alias("terms"))
    )
    word_count = F.size(positive) + F.size(negative)
    status = (
        F.when(word_count == 0, "empty")
        .when(F.array_size("terms") == word_count, STATUS_OK)
        .otherwise("unknown_word")
    )
    query_vector = unit(
        scale(add_all(F.col("terms")), 1 / word_count), NEGLIGIBLE_LENGTH
    )
    return searches_df.join(matched_df, "query_id", "left").select(
        *searches_df.columns,
        status.alias("status"),
        F.when(status == STATUS_OK, query_vector).alias("vector"),
    )


def compute_label_directions(data: LabelledData, vectors: WordVectors) -> DataFrame:
    """Return ``(label, vector)``: the mean text vector of each label's positive rows minus that of its negatives.

    Labels that are constant, or whose two means are nearly identical, have no direction and are omitted.
    """
    label_count = len(data.labels)
    dimensions = vectors.dimensions

    def sum_by_label_value(
        batch: pa.RecordBatch, matches: LookupMatches
    ) -> arrays.Columns:
        """Return the row count followed by the vector sum for each label and value (0 or 1), flattened."""
        label_values = arrays.to_matrix(batch["label_values"], label_count).T.astype(
            np.float64
        )
        augmented_vectors = np.insert(
            compute_mean_vectors(matches, dimensions)[1], 0, 1.0, axis=1
        )
        partial_sums = (
            np.stack([1 - label_values, label_values]) @ augmented_vectors
        ).ravel()
        return {"cell": np.arange(len(partial_sums)), "value": partial_sums}

    tokenized_df = data.rows.select(
        "label_values", extract_words(F.col("message")).alias("tokens")
    )
    totals_df = (
        vectors.lookup.map(
            tokenized_df, "tokens", sum_by_label_value, "cell int, value double"
        )
        .groupBy("cell")
        .sum("value")
    )
    sums = np.zeros((2, label_count, 1 + dimensions))
    for flat_index, value in totals_df.collect():
        sums.flat[flat_index] = value
    directions = [
        (label, positive[1:] / positive[0] - negative[1:] / negative[0])
        for label, negative, positive in zip(data.labels, *sums)
        if negative[0] and positive[0]
    ]
    nonzero_directions = [
        (label, v.tolist())
        for label, v in directions
        if np.linalg.norm(v) >= NEGLIGIBLE_LENGTH
    ]
    return create_small_dataframe(
        data.rows.sparkSession, nonzero_directions, "label string, vector array<double>"
    )
