"""Batch job that runs a table of word similarity searches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flaretag.operators.similarity import most_similar_words
from flaretag.sources.store import Store

RESULTS_DIR = "answers"
REJECTED_DIR = "rejected"


def run_similarity_searches(
    searches_df: DataFrame, vectors_df: DataFrame, location: str
) -> DataFrame:
    """Write the search results and the rejected searches with their reasons, then return the results."""
    results_df, rejected_df = most_similar_words(searches_df, vectors_df)
    store = Store(searches_df.sparkSession, location)
    store.replace({RESULTS_DIR: results_df, REJECTED_DIR: rejected_df})
    return store.read(RESULTS_DIR)
