"""Queries for the individual text cleaning steps and the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.functions import text
from flaretag.functions.stemming import stem
from flaretag.operators.tokens import tokenize_lightly
from flaretag.operators.vocabulary import count_words
from flaretag.queries import inputs
from flaretag.sources.tables import read_requests, read_repartitioned, read_table


def extract_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all URLs, numbered from 1 within each message."""
    exploded_urls = F.posexplode(text.urls(F.col("message"))).alias("place", "url")
    urls = read_table(spark, data_dir, "messages").select("id", exploded_urls)
    return urls.select("id", (F.col("place") + 1).alias("url_no"), "url")


def replace_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the URLs in each message with a placeholder and count the replacements."""
    message = F.col("message")
    return read_table(spark, data_dir, "messages").select(
        "id",
        text.replace_urls(message).alias("replaced"),
        F.size(text.urls(message)).alias("urls"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each message and replace everything except ASCII letters and digits with spaces."""
    normalized = text.normalize(F.col("message")).alias("normalized")
    return read_repartitioned(spark, data_dir, "messages").select("id", normalized)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into word tokens."""
    tokens = text.word_tokens(F.col("message")).alias("tokens")
    return read_repartitioned(spark, data_dir, "messages").select("id", tokens)


def stem_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stem and occurrence count of each distinct word in the corpus."""
    counts = count_words(read_repartitioned(spark, data_dir, "messages"), "message")
    return counts.select("word", stem(F.col("word")).alias("stem"), "occurrences")


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize the words of each message."""
    return inputs.lemmatizer(spark, data_dir).apply(
        _read_message_words(spark, data_dir), "tokens"
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each message and count how many were removed."""
    words_df = _read_message_words(spark, data_dir).withColumn(
        "all_words", F.size("tokens")
    )
    filtered_df = inputs.stop_words(spark, data_dir).apply(words_df, "tokens")
    return filtered_df.select(
        "id", "tokens", (F.col("all_words") - F.size("tokens")).alias("removed")
    )


def tokenize_lemmatized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each message using the full cleaning pipeline with lemmatization."""
    messages = read_repartitioned(spark, data_dir, "messages")
    return inputs.build_lemmatizing_cleaner(spark, data_dir).tokenize(
        messages, F.col("message"), "id"
    )


def tokenize_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each message using the full cleaning pipeline with stemming."""
    messages = read_repartitioned(spark, data_dir, "messages")
    return inputs.build_stemming_cleaner(spark, data_dir).tokenize(
        messages, F.col("message"), "id"
    )


def tokenize_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request into word and punctuation tokens, lemmatizing only nouns."""
    lexicon = read_table(spark, data_dir, "lemma_lexicon")
    return tokenize_lightly(
        read_requests(spark, data_dir), F.col("query_text"), lexicon, "request_id"
    )


def _read_message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "messages").select(
        "id", text.extract_words(F.col("message")).alias("tokens")
    )
