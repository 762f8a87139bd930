import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from flaretag.llm import queries
from flaretag.llm.corpus import read_table
from flaretag.llm.importance import (
    ResamplingSettings,
    fit_log_ratios,
    gumbel_top_k,
    hash_ngrams,
    compute_importance_weights,
    filter_by_quality,
    resample_by_quality,
)
from flaretag.session import create_small_dataframe
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.llm.test_sharding import splitmix64
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def get_ngram_buckets(text, num_buckets):
    return hash_ngrams(pa.array([text or ""]), num_buckets)[1]


def test_identical_ngrams_hash_to_same_bucket_at_any_position():
    texts = [
        "",
        "no no no, no!! Yes",
        " é.é\n",
        generate_text(1),
        "Yes",
        "Yes no",
        generate_text(2),
        " ",
    ]
    punctuation, seen = re.escape(string.punctuation), set()
    text_indices, buckets = hash_ngrams(pa.array(texts), 1 << 30)
    for text_index, text in enumerate(texts):
        words = re.findall(rf"(?a)[{punctuation}]+|[^\s{punctuation}]+", text)
        tokens = [
            word if word != previous else None
            for word, previous in zip(words, ["", *words])
        ]
        seen |= set(
            zip(
                [*tokens, *zip(tokens, tokens[1:])],
                buckets[text_indices == text_index],
                strict=True,
            )
        )
    assert (
        len(seen)
        == len({ngram for ngram, _ in seen})
        == len({bucket for _, bucket in seen})
    )


def test_weights_are_likelihood_ratios(spark):
    rows = [(i, generate_text(i)) for i in range(12)] + make_edge_case_rows()
    num_buckets = 64
    raw_counts, target_counts = (
        Counter(b for _, text in corpus for b in get_ngram_buckets(text, num_buckets))
        for corpus in (rows, rows[:4])
    )

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[bucket] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    docs_df = documents(spark, rows)
    log_ratios = np.array([log_ratio(bucket) for bucket in range(num_buckets)])
    weights = compute_importance_weights(
        docs_df, fit_log_ratios(docs_df, documents(spark, rows[:4]), num_buckets)
    ).collect()
    expected = [
        log_ratios[get_ngram_buckets(text, num_buckets)].sum() for _, text in rows
    ]
    assert sorted(row.log_weight for row in weights) == pytest.approx(sorted(expected))


def test_gumbel_top_k_samples_k_rows_proportionally_to_weight(spark):
    log_weight = F.log(1 + 2 * (F.col("id") % 2)).alias("log_weight")
    weights_df = spark.range(100_000).select(
        F.col("id").alias("doc"), F.lit(1).alias("ngrams"), log_weight
    )
    sample, repartitioned_sample = (
        {row.doc for row in gumbel_top_k(df, 2000, 7).where("keep").collect()}
        for df in (weights_df, weights_df.repartition(3))
    )
    assert len(sample) == 2000 and sample == repartitioned_sample
    assert sum(doc % 2 for doc in sample) / 2000 == pytest.approx(0.75, abs=0.03)


def reference_buckets(text, num_buckets):
    punctuation = re.escape(string.punctuation.encode())
    base = 0x9E3779B97F4A7C15
    words = re.findall(
        rb"[%s]+|[^\s%s]+" % (punctuation, punctuation), (text or "").encode()
    )
    hashes = [
        splitmix64(
            sum(byte * pow(base, pos, 2**64) for pos, byte in enumerate(word, 1)), 0
        )
        for word in words
    ]
    unigrams = [
        1 if current == previous else current
        for current, previous in zip(hashes, [None, *hashes])
    ]
    bigrams = [
        (first * base + second) % 2**64 for first, second in zip(unigrams, unigrams[1:])
    ]
    return [(ngram >> 32) * num_buckets >> 32 for ngram in unigrams + bigrams]


def reference_gumbel_noise(doc_id, text):
    state = xxhash.xxh64_intdigest(bytes(4), 42)
    for value in (doc_id, xxhash.xxh64_intdigest(text.encode(), 42)):
        state = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), state)
    return -math.log(-math.log((state >> 11) / 2**53))


def test_resampling_matches_reference_and_treats_duplicates_consistently(spark):
    distinct_rows = [
        (i, generate_text(i, 30, 40 if i % 2 else 3000)) for i in range(40)
    ]
    rows = distinct_rows + distinct_rows[:20] + [(50, None)]
    target_rows = distinct_rows[1:20:2]
    num_buckets = 256
    raw_counts, target_counts = (
        Counter(b for _, text in corpus for b in reference_buckets(text, num_buckets))
        for corpus in (rows, target_rows * 2)
    )

    def perturbed_log_weight(row):
        raw_probs = [
            (b, (raw_counts[b] + 1) / (raw_counts.total() + num_buckets))
            for b in reference_buckets(row[1], num_buckets)
        ]
        ratios = (
            (target_counts[b] + num_buckets * prob)
            / (target_counts.total() + num_buckets)
            / prob
            for b, prob in raw_probs
        )
        return sum(map(math.log, ratios)) + reference_gumbel_noise(*row)

    ranked_rows = [
        *sorted(distinct_rows, key=perturbed_log_weight, reverse=True),
        (50, None),
    ]
    labels_df = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id, _ in target_rows], LABELS_SCHEMA
    )
    resampled_df = resample_by_quality(
        documents(spark, rows), labels_df, 15, ResamplingSettings(buckets=num_buckets)
    )
    expected = [
        (row[0], ranked_rows.index(row), ranked_rows.index(row) < 15) for row in rows
    ]
    assert_same_rows(resampled_df.select("doc.doc_id", "draw_no", "keep"), expected)


def test_resampling_predicts_held_out_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    resampled_df = resample_by_quality(
        read_table(spark, sample_dir, "documents"), labels_df.where("doc_id % 3 > 0")
    )
    held_out = (
        resampled_df.select("doc.doc_id", "keep")
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.keep for row in held_out if row.quality == 1]) > 0.97
    assert np.mean([row.keep for row in held_out if row.quality == 0]) < 0.2


def test_query_returns_keep_flag_for_every_document(spark, small_dir):
    keep_flags = [
        row.keep for row in queries.quality_resampling(spark, small_dir).collect()
    ]
    assert (
        len(keep_flags) == read_table(spark, small_dir, "documents").count()
        and 0.75 < np.mean(keep_flags) < 0.95
    )


def test_drops_low_quality_rows_with_capped_target_and_noisy_labels(spark):
    high_quality = [(i, generate_text(i, 300, 200)) for i in range(60)] + [
        (None, generate_text("no id", 300, 200))
    ] * 2
    # Deliberately corrupted text.
    low_quality = [
        (100 + i, generate_text(i, 600, 200).upper().replace(" ", "!! "))
        for i in range(40)
    ] + [(200, None), (201, "")]
    labels = (
        [(i, 1) for i in range(30)]
        + [(100 + i, 0) for i in range(30)]
        + [(None, 1), (5, None), (100, 1)]
    )
    settings = ResamplingSettings(buckets=1024, max_target_documents=25)
    filtered_df = filter_by_quality(
        documents(spark, high_quality + low_quality),
        create_small_dataframe(spark, labels * 2, LABELS_SCHEMA),
        settings,
    )
    assert_same_rows(filtered_df, documents(spark, high_quality))


@pytest.mark.parametrize("labelled_bad", [0, 3])
def test_drops_low_quality_rows_underrepresented_in_labels(spark, labelled_bad):
    high_quality = [(i, generate_text(i, 300, 200)) for i in range(60)]
    # Deliberately corrupted synthetic text.
    low_quality = [
        (100 + i, generate_text(i, 600, 200).upper().replace(" ", "!! "))
        for i in range(80)
    ]
    labels = [(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(labelled_bad)]
    filtered_df = filter_by_quality(
        documents(spark, high_quality + low_quality),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert_same_rows(filtered_df, documents(spark, high_quality))


def test_keeps_all_non_blank_documents_when_labels_are_empty(spark):
    empty_labels_df = create_small_dataframe(spark, [(1, 1)], LABELS_SCHEMA).limit(0)
    non_blank_rows = [row for row in make_edge_case_rows() if (row[1] or "").strip()]
    assert_same_rows(
        filter_by_quality(documents(spark, make_edge_case_rows()), empty_labels_df),
        documents(spark, non_blank_rows),
    )
    assert resample_by_quality(documents(spark, []), empty_labels_df).count() == 0
