"""Word counting and vocabulary indexing for embedding training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.text import ensure_word_tokens
from flaretag.operators.lookup import LookupTable, filter_by_keys
from flaretag.operators.partitioning import add_row_index, repartition_small_input
from flaretag.session import checkpoint, checkpoint_and_clean_shuffles

# Placeholder entry for all out-of-vocabulary words.
UNKNOWN_WORD = "unk"
UNKNOWN_INDEX = 0

# Minimum number of occurrences for a word to be indexed.
MIN_COUNT = 2

# Upper bound on the number of words a string can hold.
_MAX_WORDS_PER_TEXT = 1 << 30


def count_tokens(rows: DataFrame, tokens: Column) -> DataFrame:
    """Return each distinct ``token`` with its ``occurrences`` and the number of ``documents`` containing it."""
    sorted_tokens = F.col("ordered")
    is_first_occurrence = ~F.col("token").eqNullSafe(
        F.get(sorted_tokens, F.col("place") - 1)
    )
    return (
        rows.select(F.sort_array(tokens).alias("ordered"))
        # With a non-outer explode, the optimizer would add a non-empty filter that repeats tokenization.
        .select(
            sorted_tokens, F.posexplode_outer(sorted_tokens).alias("place", "token")
        )
        .where(F.col("token").isNotNull())
        .groupBy("token")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_occurrence).alias("documents"),
        )
    )


def count_words(rows: DataFrame, text_col: str) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``word`` in a text column."""
    words_df = rows.select(
        F.explode(ensure_word_tokens(rows, F.col(text_col))).alias("word")
    )
    return words_df.groupBy("word").agg(F.count("*").alias("occurrences"))


@dataclass(frozen=True)
class Vocabulary:
    """A ``(word, occurrences, idx)`` table with indices from 0 to ``greatest_index``."""

    table: DataFrame
    greatest_index: int

    @property
    def known(self) -> DataFrame:
        """The vocabulary rows, excluding the out-of-vocabulary placeholder."""
        return self.table.where(F.col("idx") != UNKNOWN_INDEX)

    def encode(self, rows: DataFrame, text: Column, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the vocabulary ``indices`` of the words in ``text``, preserving word order."""
        tokenized_df = rows.select(
            *keep_cols, ensure_word_tokens(rows, text).alias("indices")
        )
        lookup = LookupTable(self.table.select("word", "idx"), "word")
        return lookup.translate(tokenized_df, "indices", "idx", UNKNOWN_INDEX)


def build_vocabulary(
    messages: DataFrame, min_count: int = MIN_COUNT, by_frequency: bool = True
) -> Vocabulary:
    """Assign one-based indices to words that occur at least ``min_count`` times.

    Words are ordered by descending frequency with ties broken by first occurrence, or by first occurrence alone.
    Texts are ordered by ``id`` and ``message``. To avoid sorting the whole corpus, the counting pass also
    finds each word's minimum id, and only the distinct texts with those ids are sorted.
    """
    tokens = ensure_word_tokens(messages, F.col("message"))
    word_stats_df = checkpoint(
        repartition_small_input(messages)
        .select("id", F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"), F.xxhash64(F.min("id")).alias("id_hash")
        )
    )
    # Use the id's hash as the join key so that null ids also match.
    first_ids_df = word_stats_df.where(F.col("occurrences") >= min_count).select(
        "id_hash"
    )
    texts_df = filter_by_keys(
        messages.select("id", "message", F.xxhash64("id").alias("id_hash")),
        first_ids_df,
    ).distinct()
    indexed_df, _ = add_row_index(
        texts_df.orderBy(F.asc_nulls_last("id"), "message"), "text_no"
    )
    first_positions_df = (
        indexed_df.select("text_no", F.posexplode(tokens).alias("word_no", "word"))
        .groupBy("word")
        .agg(
            F.min(F.col("text_no") * _MAX_WORDS_PER_TEXT + F.col("word_no")).alias(
                "place"
            )
        )
    )
    counts_df = word_stats_df.drop("id_hash").join(first_positions_df, "word", "left")
    return _index_words(
        counts_df,
        min_count,
        [F.desc("occurrences"), "place"] if by_frequency else ["place"],
    )


def build_ranked_vocabulary(
    messages: DataFrame, min_count: int = MIN_COUNT
) -> Vocabulary:
    """Like ``build_vocabulary``, but break ties alphabetically to avoid a second pass."""
    counts_df = checkpoint_and_clean_shuffles(
        count_words(repartition_small_input(messages), "message")
    ).withColumn("place", F.lit(0))
    return _index_words(counts_df, min_count, [F.desc("occurrences"), "word"])


def _index_words(
    counts_df: DataFrame, min_count: int, order_by: list[Column | str]
) -> Vocabulary:
    placeholder_df = counts_df.sparkSession.range(1).select(
        F.lit(UNKNOWN_WORD), F.lit(0), F.lit(0)
    )
    word_or_unknown = F.when(
        F.col("occurrences") >= min_count, F.col("word")
    ).otherwise(UNKNOWN_WORD)
    entries_df = (
        counts_df.union(placeholder_df)
        .groupBy(word_or_unknown.alias("word"))
        .agg(F.sum("occurrences").alias("occurrences"), F.min("place").alias("place"))
    )
    indexed_df, vocabulary_size = add_row_index(
        entries_df.orderBy(F.col("word") != UNKNOWN_WORD, *order_by), "idx"
    )
    return Vocabulary(
        indexed_df.select("word", "occurrences", F.col("idx").cast("int")),
        vocabulary_size - 1,
    )
