import math
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from flaretag.functions import arrays
from flaretag.models import embedding
from flaretag.models.embedding import (
    EmbeddingSettings,
    EmbeddingTrainer,
    descend,
    train_word_vectors,
)
from flaretag.operators.sums import weighted_mean_vectors
from flaretag.plans.training import train_embedding
from flaretag.queries.terms_sql import VOCABULARY_BY_FREQUENCY
from flaretag.session import BROADCAST_BYTES_KEY
from flaretag.sources.store import Store
from flaretag.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    exchanged_columns,
    settings,
    shuffle_files,
    total_bytes,
    tuples,
)


def cosine_similarity_matrix(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def test_small_shards_cover_all_training_pairs(spark, small_dir):
    messages_df = read_table(spark, small_dir, "messages")
    baseline = (
        EmbeddingTrainer(messages_df, EmbeddingSettings(subsample=False)).loss().first()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        trainer = EmbeddingTrainer(
            messages_df, EmbeddingSettings(subsample=False, shard_words=1500)
        )
        trainer.train_pass()
        sharded = trainer.loss().first()
    assert sharded[1:3] == baseline[1:3] and sharded["loss"] < baseline["loss"]


def test_gradient_step_with_repeated_words_matches_numerical_gradient():
    before = np.random.default_rng(0).normal(size=(4, 3))
    pairs = np.array([[0, 0, 0, 1, 0], [1, 2, 1, 2, 0]])
    labels = np.array([1, 0, 1, 1, 0])

    def compute_loss(vectors):
        logits = 1.5 * np.vecdot(*vectors[pairs]) - 0.2
        return (np.logaddexp(0, logits) - labels * logits).sum()

    deltas = 1e-6 * np.eye(12).reshape(12, 4, 3)
    gradient = np.reshape(
        [
            (compute_loss(before + dx) - compute_loss(before - dx)) / 2e-6
            for dx in deltas
        ],
        (4, 3),
    )
    after = before.copy()
    descend(after, 1.5, -0.2, pairs, labels, learning_rate=0.1)
    assert after == pytest.approx(
        before - 0.1 * gradient / [[5], [3], [2], [1]], abs=1e-7
    )


def test_negative_samples_from_one_shard_cover_large_vocabulary(spark):
    single_word_df = spark.range(20_000).selectExpr(
        "id", "concat('w', id div 2) AS message"
    )
    messages_df = single_word_df.union(
        spark.range(1).selectExpr("id", "repeat('a b ', 15000)")
    )
    trainer = EmbeddingTrainer(
        messages_df, EmbeddingSettings(dimensions=2, subsample=False)
    )
    before = {word: vector for word, _, vector in tuples(trainer.vectors())}
    trainer.train_pass()
    max_deltas = [
        np.abs(np.subtract(vector, before[word])).max()
        for word, _, vector in tuples(trainer.vectors())
    ]
    assert len(max_deltas) == 10_002 and np.mean(np.greater(max_deltas, 1e-6)) > 0.99


def test_vectors_are_initialized_with_small_uniform_values(spark, small_dir):
    trainer = EmbeddingTrainer(read_table(spark, small_dir, "messages"))
    vectors = np.array([row[2] for row in tuples(trainer.vectors())])
    assert np.quantile(vectors, [0, 0.25, 0.5, 1]) == pytest.approx(
        [-0.05, -0.025, 0, 0.05], abs=0.001
    )


def test_vectors_are_independent_of_partitioning_and_vocabulary_join_strategy(
    spark, small_dir
):
    messages_df = read_table(spark, small_dir, "messages")
    config = EmbeddingSettings(dimensions=8, passes=2)
    broadcast_result = sorted(tuples(train_word_vectors(messages_df, config)))
    with settings(spark, {BROADCAST_BYTES_KEY: 0}):
        join_result = sorted(
            tuples(train_word_vectors(messages_df.repartition(5), config))
        )
    assert broadcast_result == join_result


def test_training_pass_without_broadcast_does_not_checkpoint_texts_again(
    spark, small_dir, monkeypatch
):
    messages_df = read_table(spark, small_dir, "messages")
    small_shard_config = EmbeddingSettings(
        dimensions=4, subsample=False, rows_per_task=200, shard_words=1500
    )

    def train_and_get_loss(trainer):
        trainer.train_pass()
        return trainer.loss()

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        expected_df = train_and_get_loss(
            EmbeddingTrainer(messages_df, small_shard_config)
        )
        with settings(spark, {BROADCAST_BYTES_KEY: 0}):
            join_trainer = EmbeddingTrainer(messages_df, small_shard_config)
            monkeypatch.setattr("flaretag.operators.lookup.checkpoint", None)
            assert_same_rows(train_and_get_loss(join_trainer), expected_df)


def test_training_pass_without_broadcast_does_not_shuffle_texts(
    spark, small_dir, as_if_large, monkeypatch
):
    trainer = EmbeddingTrainer(
        read_table(spark, small_dir, "messages"),
        EmbeddingSettings(4, rows_per_task=200),
    )
    shuffled_columns = []

    def spy_checkpoint(df):
        shuffled_columns.extend(exchanged_columns(df))
        return df.checkpoint()

    monkeypatch.setattr("flaretag.models.embedding.checkpoint", spy_checkpoint)
    trainer.train_pass()
    assert "vector" in shuffled_columns and not {"indices", "text_seed"} & set(
        shuffled_columns
    )


def test_word_vectors_are_saved_even_without_training_pairs(spark, tmp_path):
    messages_df = spark.createDataFrame(
        [(1, "alone"), (None, "alone"), (2, None)], "id bigint, message string"
    )
    assert train_embedding(
        messages_df, str(tmp_path), EmbeddingSettings(passes=1)
    ).isEmpty()
    assert_same_rows(
        Store(spark, str(tmp_path)).read("word_vectors").drop("vector"), [("alone", 2)]
    )


def test_empty_input_returns_no_vectors(spark, empty_dir):
    assert train_word_vectors(
        read_table(spark, empty_dir, "messages"), EmbeddingSettings(passes=1)
    ).isEmpty()


def test_training_in_waves_covers_same_pairs_with_lower_loss(spark, small_dir):
    def train_and_get_loss(rows_per_wave):
        config = EmbeddingSettings(
            dimensions=16,
            subsample=False,
            rows_per_task=125,
            rows_per_wave=rows_per_wave,
        )
        trainer = EmbeddingTrainer(read_table(spark, small_dir, "messages"), config)
        trainer.train_pass()
        return trainer.loss().first()

    single_wave = train_and_get_loss(10**6)
    multi_wave = train_and_get_loss(150)
    assert (
        multi_wave[:3] == single_wave[:3] and multi_wave["loss"] < single_wave["loss"]
    )


def test_vector_copies_per_pass_do_not_scale_with_task_count(spark, monkeypatch):
    words_expr = "transform(sequence(1, 15), no -> concat('w', id % 20, 'x', pmod(hash(id, no), 10)))"
    messages_df = spark.range(800).selectExpr(
        "id", f"array_join({words_expr}, ' ') AS message"
    )
    calls = []
    many_tasks_config = EmbeddingSettings(
        dimensions=8, subsample=False, rows_per_task=100
    )
    untrained = EmbeddingTrainer(messages_df, many_tasks_config).loss().first()

    def spy_weighted_mean_vectors(copies_df, *args, **kwargs):
        calls.append((copies_df.count(), exchanged_columns(copies_df)))
        return weighted_mean_vectors(copies_df, *args, **kwargs)

    monkeypatch.setattr(
        "flaretag.models.embedding.weighted_mean_vectors", spy_weighted_mean_vectors
    )
    monkeypatch.setattr("flaretag.models.embedding._SPARE_COPY_BYTES", 0)
    trainer = EmbeddingTrainer(messages_df, many_tasks_config)
    assert tuple(trainer.loss().first()) == pytest.approx(tuple(untrained))
    trainer.train_pass()

    trained = trainer.loss().first()
    assert calls == [(2 * 201, set())]
    assert (
        trained[1:3] == untrained[1:3]
        and trained["loss"] < untrained["loss"]
        and trainer.vectors().count() == 200
    )


def test_training_passes_clean_up_vector_shuffle_files(spark):
    messages_df = spark.range(4000).selectExpr(
        "id", "concat('w', id % 2000, ' w', id div 2) AS message"
    )
    trainer = EmbeddingTrainer(messages_df, EmbeddingSettings(subsample=False))
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    for _ in range(2):
        trainer.train_pass()
    remaining_bytes = sum(
        file.stat().st_size
        for file in list_shuffle_files() - files_before
        if file.exists()
    )
    assert remaining_bytes < 2000 * 100 and trainer.vectors().count() == 2000


@pytest.mark.parametrize("precision", [np.float32, np.float64])
@pytest.mark.parametrize("dimensions", [3, 4])
def test_add_to_rows_with_duplicate_indices_matches_sequential_addition(
    dimensions, precision
):
    rng = np.random.default_rng(1)
    matrix, updates = (
        rng.normal(size=(num_rows, dimensions)).astype(precision)
        for num_rows in (5, 40)
    )
    indices = rng.integers(5, size=40)
    expected = matrix.copy()
    for index, update in zip(indices, updates):
        expected[index] += update
    arrays.add_to_rows(matrix, indices, updates)
    assert np.array_equal(matrix, expected)


def test_gradient_step_does_not_allocate_per_element_indices():
    vectors = np.ones((4096, 100), np.float32)
    pairs = np.arange(4096).reshape(2, -1)
    tracemalloc.start()
    try:
        descend(vectors, 1.0, 0.0, pairs, np.zeros(2048, np.int8), learning_rate=0.1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3.5 * vectors.nbytes


def test_text_shuffle_files_are_cleaned_up_after_shards_are_stored(spark):
    messages_df = spark.range(20_000).selectExpr(
        "id", "concat('w', id % 20, ' w', id % 7) AS message"
    )
    files_before = shuffle_files(spark)
    trainer = EmbeddingTrainer(
        messages_df, EmbeddingSettings(dimensions=4, subsample=False)
    )
    assert total_bytes(shuffle_files(spark) - files_before) < 20_000
    assert trainer.loss().first()["positives"] == 2 * 20_000


def test_header_row_uses_empty_arrays_instead_of_nulls(spark):
    shards_df = spark.range(0, 1, 1, 1).selectExpr(
        "id AS shard_id", "array(array(1)) indices", "array(7L) text_seed"
    )
    assert tuples(embedding._with_headers(shards_df)) == [
        (None, [], []),
        (0, [[1]], [7]),
    ]


def test_gradient_step_uses_scatter_add_only_for_repeated_words(monkeypatch):
    indices, add_to_rows = [], arrays.add_to_rows
    monkeypatch.setattr(
        arrays,
        "add_to_rows",
        lambda *args: indices.extend(args[1]) or add_to_rows(*args),
    )
    vectors = np.eye(5, dtype=np.float32)
    descend(
        vectors,
        1.0,
        0.0,
        np.array([[0, 0, 3], [1, 2, 4]]),
        np.ones(3, np.int8),
        learning_rate=1.0,
    )
    expected_scaled = [
        [4, 1, 1, 0, 0],
        [2, 4, 0, 0, 0],
        [2, 0, 4, 0, 0],
        [0, 0, 0, 4, 2],
        [0, 0, 0, 2, 4],
    ]
    assert indices == [0] and (4 * vectors).tolist() == expected_scaled
