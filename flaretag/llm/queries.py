"""Queries that run the corpus operators with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flaretag.llm import personal_data, secret_scan, spans
from flaretag.llm.byte_pairs import BpeVocabulary, encode_and_decode
from flaretag.llm.corpus import read_table, text_or_empty
from flaretag.llm.decontamination import flag_contamination
from flaretag.llm.embedding_duplicates import find_embedding_duplicates
from flaretag.llm.hard_negatives import mine_hard_negatives
from flaretag.llm.importance import resample_by_quality
from flaretag.llm.packing import PackingSettings, pack_texts, write_sequences
from flaretag.llm.repeated_passages import remove_repeated_passages
from flaretag.llm.sharding import ShardTree, assign_shards
from flaretag.llm.simhash import find_near_duplicates
from flaretag.session import new_folder

NUM_SHARDS = 40
IDS_PER_ANCHOR = 100


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different parameters."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated identifier counts by kind and all spans, including discovered ones."""
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).documents
    seeds = F.filter("spans", lambda span: span["is_seed"])
    return findings.select(
        "doc_id", *_summarize_spans(F.col("spans"), seeds, personal_data.KINDS)
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample toward documents labeled high quality, returning each document's keep flag and importance weight."""
    resampled = resample_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return resampled.select("doc.doc_id", "keep", "log_weight", "draw_no")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), BpeVocabulary.load()
    ).select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents into 2,048-token sequences, write them to Parquet and read them back."""
    vocabulary = BpeVocabulary.load()
    sequences = pack_texts(
        read_table(spark, data_dir, "documents"),
        vocabulary,
        PackingSettings(end_id=len(vocabulary)),
    )
    return write_sequences(sequences, new_folder(spark, "sequences"))


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets by kind and verdict, treating each document as a repository owned by its source."""
    findings = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), F.col("doc_id"), F.col("source")
    )
    secrets = F.col("secrets")
    pattern_matches = F.filter(
        secrets, lambda secret: secret["kind"].isin(*secret_scan.PATTERN_KINDS)
    )
    return findings.select(
        "doc.doc_id",
        *_summarize_spans(secrets, pattern_matches, secret_scan.PATTERN_KINDS),
        F.size(F.filter(secrets, lambda secret: secret["verdict"] == "live"))
        .cast("long")
        .alias("n_live"),
        F.array_join(secrets["verdict"], ",").alias("verdicts"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling out to 41."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_shards(doc_sizes, ShardTree.regular(NUM_SHARDS))
    return assignments.withColumn(
        "grown_shard", ShardTree.regular(NUM_SHARDS + 1).shard_of(F.col("doc_id"))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and summarize the result for each document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9 and the minimum id in its connected component."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five same-label positives per anchor (every 100th id), each with ten hard negatives."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % IDS_PER_ANCHOR == 0
    )


def _summarize_spans(
    all_spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build summary columns: counts and a digest of fixed-pattern spans, all spans, and the additional span count."""
    return [
        *(
            F.size(spans.filter_by_kind(base_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
        (F.size(all_spans) - F.size(base_spans)).cast("long").alias("n_added"),
    ]
