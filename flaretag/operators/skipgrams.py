"""Skip-gram training pair generation for word embeddings."""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flaretag.functions import arrays, skipgrams
from flaretag.functions.columns import deterministic_uniform
from flaretag.functions.skipgrams import PairSettings, keep_probability
from flaretag.operators.partitioning import (
    count_copies,
    add_row_index,
    expand_duplicates,
    sort_by_hash,
    repartition_small_input,
)
from flaretag.operators.splits import SEED
from flaretag.operators.vocabulary import Vocabulary
from flaretag.session import checkpoint

_FIRST_WAVE_STEPS = 16
_LONGEST_WAVE_STEPS = 1024


def add_text_seeds(
    messages: DataFrame, vocabulary: Vocabulary, seed: int, *keep_cols: str
) -> DataFrame:
    """Return one row per message with its ``indices``, a ``text_seed`` and ``keep_cols``.

    Duplicate rows are numbered by ``copy_no``, so each gets its own seed. Seeds depend only on the
    table's content, not on row order or partitioning.
    """
    expanded_df = repartition_small_input(
        expand_duplicates(count_copies(messages.select("id", "message")))
    )
    seeded_df = expanded_df.withColumn(
        "text_seed", F.xxhash64(F.lit(seed), "copy_no", "id", "message")
    )
    return vocabulary.encode(seeded_df, F.col("message"), *keep_cols, "text_seed")


def _right_context(position: Column, window_size: int) -> Column:
    return F.slice("indices", position + 2, window_size)


def count_skipgram_pairs(
    messages: DataFrame, vocabulary: Vocabulary, window_size: int = 5
) -> DataFrame:
    """Count co-occurrences of in-vocabulary words within a window, as ``(center, context, pairs)``.

    Counts are symmetric, so each pair of positions is counted once and mirrored after the shuffle.
    """
    low = F.col("low")
    high = F.col("high")
    pair_count = F.col("count")
    unordered_pairs_df = (
        vocabulary.encode(messages, F.col("message"))
        .select("indices", F.posexplode("indices").alias("place", "word"))
        .where(F.col("word") > 0)
        .select(
            "word",
            F.explode(_right_context(F.col("place"), window_size)).alias("partner"),
        )
        .where(F.col("partner") > 0)
        .groupBy(
            F.least("word", "partner").alias("low"),
            F.greatest("word", "partner").alias("high"),
        )
        .count()
    )
    return unordered_pairs_df.withColumn(
        "center", F.explode(F.array_distinct(F.array(low, high)))
    ).select(
        "center",
        F.when(F.col("center") == low, high).otherwise(low).alias("context"),
        F.when(low == high, 2 * pair_count).otherwise(pair_count).alias("pairs"),
    )


def subsample_centers(
    messages: DataFrame, vocabulary: Vocabulary, seed: int = SEED
) -> DataFrame:
    """Subsample each text's center words into ``kept``, an array of ``(place, idx)`` structs."""

    def sample_center(index: Column, position: Column) -> Column:
        is_sampled = deterministic_uniform(
            F.col("text_seed"), position
        ) < keep_probability(index)
        return F.when(
            (index > 0) & is_sampled,
            F.struct((position + 1).alias("place"), index.alias("idx")),
        )

    key_cols = ("id", "message", "copy_no")
    texts_df = add_text_seeds(messages, vocabulary, seed, *key_cols)
    return texts_df.select(
        *key_cols, F.array_compact(F.transform("indices", sample_center)).alias("kept")
    )


def count_subsampled_words(
    subsampled_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count the occurrences of each in-vocabulary word retained by ``subsample_centers``."""
    counts_df = (
        subsampled_df.select(F.explode("kept.idx").alias("idx")).groupBy("idx").count()
    )
    return vocabulary.known.join(counts_df, "idx", "left").select(
        "word", "idx", "occurrences", F.coalesce("count", F.lit(0)).alias("kept")
    )


def negative_samples(
    messages: DataFrame,
    vocabulary: Vocabulary,
    settings: PairSettings = PairSettings(subsample=False),
    seed: int = SEED,
) -> DataFrame:
    """Return each message with its positive pair count and the corresponding negative samples."""
    max_index = vocabulary.greatest_index

    def sample_negatives(batch: pa.RecordBatch) -> arrays.Columns:
        seeds = batch["text_seed"].to_numpy()
        positive_pairs = skipgrams.generate_positive_pairs(
            batch["indices"], seeds, settings
        )
        negative_pairs = skipgrams.sample_negative_pairs(
            positive_pairs, seeds, settings, max_index
        )
        negative_counts = np.bincount(negative_pairs.text, minlength=len(seeds))
        return {
            **arrays.batch_to_columns(batch),
            "positive_pairs": np.bincount(positive_pairs.text, minlength=len(seeds)),
            "centers": arrays.build_list_array(negative_pairs.center, negative_counts),
            "contexts": arrays.build_list_array(
                negative_pairs.context, negative_counts
            ),
        }

    return arrays.map_batches(
        add_text_seeds(messages, vocabulary, seed, "id", "message"),
        sample_negatives,
        "id bigint, message string, positive_pairs bigint, centers array<int>, contexts array<int>",
        bounded_by="indices",
    )


def training_batches(
    messages: DataFrame,
    vocabulary: Vocabulary,
    batches: int = 5000,
    batch_size: int = 64,
    settings: PairSettings = PairSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Build independent batches of positive and negative pairs: ``(batch_no, slot, id, center, context, label)``.

    Texts are shuffled and indexed once. Each batch iterates over them with its own start offset and
    stride, modulo a prime, so it visits each text at most once. All batches advance together in waves
    of increasing length until they are full or have visited every text.
    """
    texts_df = add_text_seeds(messages, vocabulary, seed, "id").where(
        _has_pair(settings.window_size)
    )
    indexed_df, text_count = add_row_index(
        sort_by_hash(texts_df, "text_seed"), "text_no"
    )
    modulus = _next_prime(text_count)
    spark = messages.sparkSession
    pending_df = spark.range(1, batches + 1).select(
        F.col("id").cast("int").alias("batch_no"), F.lit(0).alias("filled")
    )
    waves = []
    first_step = 0
    num_steps = _FIRST_WAVE_STEPS
    while True:
        visits_df = _schedule_text_visits(
            pending_df,
            range(first_step, min(first_step + num_steps, modulus)),
            modulus,
            seed,
        )
        candidates_df = _generate_candidate_pairs(
            visits_df.join(indexed_df, "text_no"), batch_size, settings, vocabulary
        )
        waves.append(checkpoint(_limit_to_batch_capacity(candidates_df, batch_size)))
        progress_df = waves[-1].select(
            "batch_no", (F.col("filled") + F.size("label")).alias("filled")
        )
        first_step = first_step + num_steps
        num_steps = min(num_steps * 4, _LONGEST_WAVE_STEPS)
        pending_df = checkpoint(
            pending_df.union(progress_df)
            .groupBy("batch_no")
            .agg(F.max("filled").alias("filled"))
            .where(F.col("filled") < batch_size)
        )
        if first_step >= modulus or pending_df.isEmpty():
            break
    pairs = F.posexplode(F.arrays_zip("center", "context", "label")).alias(
        "place", "pair"
    )
    return (
        reduce(DataFrame.union, waves)
        .select("batch_no", "filled", "id", pairs)
        .select(
            "batch_no",
            (F.col("filled") + F.col("place") + 1).alias("slot"),
            "id",
            "pair.*",
        )
        .where(F.col("slot") <= batch_size)
    )


def _has_pair(window_size: int) -> Column:
    def has_context_word(index: Column, position: Column) -> Column:
        return (index > 0) & (F.array_max(_right_context(position, window_size)) > 0)

    positions = F.sequence(F.lit(0), F.size("indices"))
    return F.exists(
        positions,
        lambda position: has_context_word(F.get("indices", position), position),
    )


def _next_prime(lower_bound: int) -> int:
    return next(
        n
        for n in count(max(lower_bound, 2))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def _schedule_text_visits(
    pending_df: DataFrame, steps: range, modulus: int, seed: int
) -> DataFrame:
    """Assign each batch a ``text_no`` for each ``step``. Out-of-range indices are dropped by the later join."""
    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), "batch_no"), F.lit(modulus))
    stride = 1 + F.pmod(
        F.xxhash64(F.lit(seed), F.lit("stride"), "batch_no"), F.lit(modulus - 1)
    )
    text_no = ((start + stride.cast("decimal(19)") * F.col("step")) % modulus).cast(
        "bigint"
    )
    step = F.explode(F.sequence(F.lit(steps[0]).cast("bigint"), F.lit(steps[-1])))
    return pending_df.withColumn("step", step).withColumn("text_no", text_no)


def _generate_candidate_pairs(
    visits_df: DataFrame,
    batch_size: int,
    settings: PairSettings,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Resample a text's pairs for each visit and return up to ``batch_size`` of them in random order."""
    max_index = vocabulary.greatest_index

    def sample_pairs(batch: pa.RecordBatch) -> arrays.Columns:
        seeds = batch["text_seed"].to_numpy()
        all_pairs = skipgrams.generate_training_pairs(
            batch["indices"], seeds, settings, max_index
        )
        counts = np.bincount(all_pairs.text, minlength=len(seeds))
        pairs = skipgrams.shuffle_within_texts(all_pairs, seeds).take(
            arrays.places(counts) < batch_size
        )
        lengths = np.minimum(counts, batch_size)
        list_arrays = {
            name: arrays.build_list_array(values, lengths)
            for name, values in pairs._asdict().items()
        }
        return {**arrays.batch_to_columns(batch), **list_arrays}

    return arrays.map_batches(
        visits_df.withColumn("text_seed", F.xxhash64("text_seed", "batch_no")),
        sample_pairs,
        "batch_no int, filled int, step bigint, id bigint, "
        "center array<int>, context array<int>, label array<int>",
        bounded_by="indices",
    )


def _limit_to_batch_capacity(candidates_df: DataFrame, batch_size: int) -> DataFrame:
    """Keep candidates until their batch is full, setting ``filled`` to the number of slots used before each."""
    running_total = F.sum(F.size("label")).over(
        Window.partitionBy("batch_no").orderBy("step")
    )
    return (
        candidates_df.where(F.size("label") > 0)
        .withColumn(
            "filled", (F.col("filled") + running_total - F.size("label")).cast("int")
        )
        .where(F.col("filled") < batch_size)
    )
