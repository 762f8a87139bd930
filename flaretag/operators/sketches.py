"""Approximate corpus statistics from sketches, using one scan and memory independent of vocabulary size.

Sketches are merged in two stages, first within groups of partitions, so that no single task has to read
the sketch of every input split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import total
from flaretag.functions.text import terms, extract_words

_MERGE_GROUPS = 256
_MAX_TRACKED_WORDS = 1_000_000


def _with_merge_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def estimate_vocabulary_size(
    messages: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct terms per genre and overall using HyperLogLog, with exact row counts.

    The standard error is ``1.04 / sqrt(2 ** precision_bits)``, or 0.8% by default.
    """
    tokens_df = _with_merge_group(messages.select("genre", "message")).select(
        "merge_group",
        F.coalesce("genre", F.lit("")).alias("genre"),
        F.posexplode_outer(terms(F.col("message"))).alias("place", "term"),
    )
    sketches_df = tokens_df.groupBy("genre", "merge_group").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("documents"),
        F.hll_sketch_agg("term", precision_bits).alias("sketch"),
    )
    aggregations = [
        total("documents").alias("documents"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
    ]
    per_genre_df = (
        sketches_df.groupBy("genre")
        .agg(*aggregations)
        .select(F.lit("genre").alias("scope"), "*")
    )
    return per_genre_df.union(
        sketches_df.agg(*aggregations).select(F.lit("all"), F.lit(""), "*")
    )


def estimate_frequent_words(
    messages: DataFrame, support: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find words with a relative frequency of at least ``support`` using a frequent-items sketch.

    There are no false negatives. No word below ``support - error`` is reported, and each ``estimate`` is
    within ``error`` times ``total_words`` of the true count.
    """
    if not 0 < error < support:
        raise ValueError("error must be above 0 and below support")
    # The sketch's worst-case error is 3.5 / sketch_size; half the error budget is reserved for the threshold.
    sketch_size = math.ceil(3.5 / (error / 2))
    if sketch_size > _MAX_TRACKED_WORDS:
        raise ValueError(
            f"an error of {error} is finer than a sketch can give; count exactly"
        )
    top_k = math.ceil(1 / (support - error))
    return (
        _with_merge_group(messages.select("message"))
        .select("merge_group", F.explode(extract_words(F.col("message"))).alias("word"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {sketch_size})").alias("sketch"),
            F.count("*").alias("n"),
        )
        # Without a grouping key, combining sketches would fail on an empty partition.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("n").alias("total_words"),
        )
        .select(
            "total_words", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .where(F.col("count") >= (support - error / 2) * F.col("total_words"))
        .select(
            F.col("item").alias("word"), F.col("count").alias("estimate"), "total_words"
        )
    )
