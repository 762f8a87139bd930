"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns, including extra ones.
Every stage accepts an empty DataFrame and processes texts of any length without truncation. Duplicate
rows are treated identically, except that deduplication keeps only one of them.

Only secrets are redacted. PII is encoded as is, unless ``flaretag.llm.personal_data`` has been
applied to the documents first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.llm.byte_pairs import BpeVocabulary, encode_documents
from flaretag.llm.corpus import read_table, write_staging_table
from flaretag.llm.decontamination import decontaminate
from flaretag.llm.importance import filter_by_quality
from flaretag.llm.secret_scan import redact_secrets
from flaretag.llm.simhash import drop_near_duplicates


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by importance resampling, including those with null or blank text."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates and SimHash near-duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied examples, and recompute ``n_chars`` for non-null text."""
    redacted_df = redact_secrets(
        docs, repository=F.col("doc_id"), owner=F.col("source")
    )
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row into ``(doc_id, ids, n_tokens)``. Null or empty text yields no token IDs."""
    return encode_documents(docs, BpeVocabulary.load()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared staging directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_staging_table(stage(spark, docs, sf_dir), name)
    return docs
