"""Tests for averaging word vectors when the embedding table is too large to broadcast."""

import numpy as np
from pyspark.sql import functions as F

from flaretag.operators.word_vectors import WordVectors
from flaretag.session import BROADCAST_BYTES_KEY, create_small_dataframe
from tests.support import assert_same_rows, settings


def test_only_texts_with_rare_words_are_shuffled(spark, monkeypatch):
    embeddings = {f"w{i}": [float(i), 1.0] for i in range(100)}
    rare_word_texts = [["w0", f"w{i}", f"unknown{i}"] for i in range(50, 55)]
    texts = [
        *(["w0", "w1", "unknown", "w1"] for _ in range(200)),
        *rare_word_texts,
        ["w1", None],
        ["unknown"],
        [],
        None,
    ]
    messages_df = create_small_dataframe(
        spark, list(enumerate(texts)), "id bigint, message array<string>"
    ).repartition(2)
    original_cogroup = type(messages_df.groupBy()).cogroup
    shuffled_row_counts = []

    def cogroup_spy(left, right):
        shuffled_row_counts.append(left.count().agg(F.sum("count")).first()[0])
        return original_cogroup(left, right)

    monkeypatch.setattr(type(messages_df.groupBy()), "cogroup", cogroup_spy)
    with settings(spark, {BROADCAST_BYTES_KEY: 200}):
        word_vectors = WordVectors(
            create_small_dataframe(
                spark, list(embeddings.items()), "word string, vector array<float>"
            ),
            2,
        )
        actual_df = word_vectors.average(messages_df, F.col("message"), "id")

    vectors_by_text = [
        [embeddings[word] for word in text or () if word in embeddings]
        for text in texts
    ]
    assert_same_rows(
        actual_df,
        [
            (i, len(vectors), np.mean(vectors or [[0, 0]], axis=0).tolist())
            for i, vectors in enumerate(vectors_by_text)
        ],
    )
    assert shuffled_row_counts == [6]
