"""Word and term frequency queries: vocabularies, TF-IDF weights and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.functions import text
from flaretag.operators import sketches, tfidf
from flaretag.operators.vocabulary import build_vocabulary, count_tokens
from flaretag.queries import inputs
from flaretag.session import checkpoint, new_folder
from flaretag.sources.store import overwrite_table
from flaretag.sources.tables import read_requests, read_repartitioned, read_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and document frequency of each word."""
    counts = count_tokens(
        read_repartitioned(spark, data_dir, "messages"),
        text.extract_words(F.col("message")),
    )
    return counts.toDF("word", "occurrences", "texts")


def vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the embedding vocabulary, indexed by frequency. Index 0 is reserved for out-of-vocabulary words."""
    return build_vocabulary(read_table(spark, data_dir, "messages")).table


def vocabulary_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the embedding vocabulary, indexed by first occurrence."""
    return build_vocabulary(
        read_table(spark, data_dir, "messages"), by_frequency=False
    ).table


def texts_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message as a sequence of vocabulary indices."""
    vocabulary = build_vocabulary(read_table(spark, data_dir, "messages"))
    return vocabulary.encode(
        read_repartitioned(spark, data_dir, "messages"), F.col("message"), "id"
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message as a sparse vector of distinct terms and their counts."""
    bag_of_words = text.count_terms(text.terms(F.col("message")))
    return read_repartitioned(spark, data_dir, "messages").select(
        "id", F.inline(F.array(bag_of_words))
    )


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index, document count and inverse document frequency of each term."""
    vocabulary = tfidf.fit_idf(
        read_repartitioned(spark, data_dir, "messages"), "message"
    )
    return tfidf.index_terms(vocabulary).select(
        "term", "term_index", "documents", "idf"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF matrix of the corpus, with one row per message and term."""
    messages = read_repartitioned(spark, data_dir, "messages")
    return tfidf.weigh(
        messages, "message", checkpoint(tfidf.fit_idf(messages, "message")), ["id"]
    )


def tfidf_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary on the corpus, then use it to compute TF-IDF weights for the requests."""
    fitted_idf = tfidf.fit_idf(
        read_repartitioned(spark, data_dir, "messages"), "message"
    )
    saved_idf = overwrite_table(fitted_idf, new_folder(spark, "idf"))
    return tfidf.weigh(
        read_requests(spark, data_dir), "query_text", saved_idf, ["request_id"]
    )


def top_terms_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most discriminative terms for each label."""
    return tfidf.find_top_terms_per_label(inputs.cleaned(spark, data_dir))


def request_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of requests against the corpus. A high rate suggests retraining."""
    return tfidf.compute_daily_coverage(
        read_requests(spark, data_dir), read_repartitioned(spark, data_dir, "messages")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms, per genre and overall."""
    return sketches.estimate_vocabulary_size(
        read_repartitioned(spark, data_dir, "messages")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the corpus, with estimated counts."""
    return sketches.estimate_frequent_words(
        read_repartitioned(spark, data_dir, "messages")
    )
