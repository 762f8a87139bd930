"""Tests for skip-gram pair sampling against a pure-Python reference and the expected distributions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flaretag.functions.skipgrams import (
    PairSettings,
    generate_positive_pairs,
    generate_training_pairs,
)
from flaretag.operators import skipgrams
from flaretag.operators.vocabulary import build_vocabulary
from flaretag.queries.embeddings_sql import SAMPLING_TABLE
from flaretag.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_sql,
    settings,
    read_table_rows,
    tuples,
    tokenize_words,
)

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


class ReferenceCorpus:
    def __init__(self, data_dir):
        sampling_table = tuples(run_sql(data_dir, SAMPLING_TABLE))
        self.index = {word: idx for word, idx, _ in sampling_table}
        self.keep = {idx: probability for _, idx, probability in sampling_table}
        self.texts = [row[:2] for row in read_table_rows(data_dir, "messages")]

    def pairs(self, message):
        indices = [self.index.get(word, 0) for word in tokenize_words(message)]
        return [
            (center, indices[context_pos])
            for center_pos, center in enumerate(indices)
            for context_pos in range(
                max(center_pos - 5, 0), min(center_pos + 6, len(indices))
            )
            if context_pos != center_pos and center and indices[context_pos]
        ]


def is_within_sampling_error(observed, mean, variance):
    return abs(observed - mean) <= 5 * math.sqrt(variance) + 5


def make_messages_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id bigint, message string")


def test_context_window_counts_oov_tokens_and_respects_text_boundaries():
    texts = pa.array([[1, 2, 0, 3], [], [4]], pa.list_(pa.int32()))
    pairs = generate_training_pairs(
        texts, np.arange(3), PairSettings(2, 1.5, subsample=False), greatest_index=4
    )
    assert list(zip(pairs.center[:4], pairs.context[:4])) == [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 2),
    ]
    assert pairs.label.tolist() == [1] * 4 + [0] * 6
    assert set(pairs.context) <= {1, 2, 3, 4} and set(pairs.text) == {0}


def test_center_subsampling_rates_match_sampling_table(sample_dir):
    keep_probs = ReferenceCorpus(sample_dir).keep
    trials = 50_000
    pairs = generate_positive_pairs(
        pa.array([[1, 900]] * trials, pa.list_(pa.int32())),
        np.arange(trials),
        PairSettings(),
    )
    for idx, count in Counter(pairs.center.tolist()).items():
        assert is_within_sampling_error(
            count,
            trials * keep_probs[idx],
            trials * keep_probs[idx] * (1 - keep_probs[idx]),
        )


def test_subsampled_centers_reference_source_text_and_position(spark, small_dir):
    messages_df = read_table(spark, small_dir, "messages")
    corpus = ReferenceCorpus(small_dir)
    rows = tuples(
        skipgrams.subsample_centers(messages_df, build_vocabulary(messages_df))
    )
    assert_same_rows([row[:2] for row in rows], corpus.texts)
    sampled = [
        (tokenize_words(message)[center["place"] - 1], center["idx"])
        for _, message, _, centers in rows
        for center in centers
    ]
    assert sampled and all(corpus.index[word] == idx for word, idx in sampled)


def test_duplicate_rows_are_sampled_independently(spark):
    messages_df = spark.range(3000).select(
        F.lit(1).cast("long").alias("id"), F.lit("a b c d e f g h").alias("message")
    )
    rows = tuples(
        skipgrams.negative_samples(messages_df, build_vocabulary(messages_df))
    )
    assert len({tuple(row[4]) for row in rows}) == 3000
    center_counts = Counter(center for row in rows for center in row[3])
    for idx, num_contexts in enumerate([5, 6, 7, 7, 7, 7, 6, 5], 1):
        assert is_within_sampling_error(
            center_counts[idx], 3000 * num_contexts / 2, 3000 * num_contexts / 4
        )


@pytest.mark.parametrize(
    "draw",
    [
        skipgrams.subsample_centers,
        skipgrams.negative_samples,
        skipgrams.training_batches,
    ],
)
def test_sampling_depends_on_seed_not_partitioning(spark, awkward_dir, draw):
    messages_df = read_table(spark, awkward_dir, "messages")
    vocabulary = build_vocabulary(messages_df)
    options = {"batches": 50} if draw is skipgrams.training_batches else {}
    baseline = tuples(draw(messages_df, vocabulary, **options))
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        assert_same_rows(
            draw(
                messages_df.orderBy(F.desc("message")).repartition(5),
                vocabulary,
                **options,
            ),
            baseline,
        )
    assert sorted(
        map(repr, tuples(draw(messages_df, vocabulary, seed=1, **options)))
    ) != sorted(map(repr, baseline))


def test_batch_is_partial_only_after_sampling_every_text_once(spark):
    messages_df = make_messages_df(spark, ["a b"] * 40 + ["a", None, "x y"])
    no_subsampling = PairSettings(subsample=False)
    batches_df = skipgrams.training_batches(
        messages_df, build_vocabulary(messages_df), 6, 1000, no_subsampling
    )
    ids_by_batch = defaultdict(list)
    for batch_no, slot, message_id, *_ in sorted(tuples(batches_df)):
        ids_by_batch[batch_no].append(message_id)
        assert slot == len(ids_by_batch[batch_no])
    assert [sorted(ids) for ids in ids_by_batch.values()] == [
        sorted(list(range(40)) * 3)
    ] * 6
    assert len({tuple(ids) for ids in ids_by_batch.values()}) == 6


@pytest.mark.parametrize("texts", [[], ["a", "a", None], ["a q r s t u a"]])
def test_training_batches_are_empty_when_no_pairs_exist(spark, texts):
    messages_df = make_messages_df(spark, texts)
    assert skipgrams.training_batches(
        messages_df, build_vocabulary(messages_df)
    ).isEmpty()
