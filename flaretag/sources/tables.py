"""Schemas and Parquet readers for the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from flaretag.operators.partitioning import repartition_small_input

SCHEMAS = {
    "messages": "id bigint, message string, original string, genre string",
    "categories": "id bigint, categories string",
    "delivered_files": "file_id bigint, kind string, delivered_at timestamp, csv_text string",
    "requests": "request_id bigint, received_at timestamp, query_text string",
    "prediction_log": (
        "prediction_id bigint, id bigint, model_name string, scored_at timestamp, "
        "flagged array<string>"
    ),
    "word_vectors": "word string, vector array<float>",
    "similarity_queries": (
        "query_id bigint, positive_words array<string>, negative_words array<string>, topn int"
    ),
    "lemma_lexicon": "form string, pos string, lemma string",
    "stop_words": "word string",
}

WORD_VECTOR_DIMENSIONS = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but repartition small tables across all cores for expensive per-row work."""
    return repartition_small_input(read_table(spark, data_dir, name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the requests table."""
    return repartition_small_input(read_table(spark, data_dir, "requests").distinct())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # The file source requires a directory or a glob; a single-alternative glob also matches a single file.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
