import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flaretag.llm import queries
from flaretag.llm.hard_negatives import MiningSettings, mine_hard_negatives
from flaretag.llm.queries_sql import HARD_NEGATIVES
from flaretag.llm.shared_lists import (
    LabeledVectors,
    RangeQueries,
    InnerProductIndex,
    spherical_kmeans,
)
from tests.llm.support import make_embeddings_df
from tests.support import assert_same_rows, run_sql


def reference_negatives(rows, anchor_modulus):
    valid_rows = [
        (vec_id, label, [math.floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    ]
    triplets = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if row[0] % anchor_modulus == 0
    ):
        scored = [
            (sum(map(int.__mul__, anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in valid_rows
        ]
        candidates = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in candidates if row[2] == anchor_label
        ][:5]:
            negatives = [
                row
                for row in candidates
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives[:10], 1)
            ]
    return triplets


def make_mixed_rows():
    """Build random vectors of varying norm, coarse vectors with frequent ties, duplicates (a third) and edge cases."""
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(300, 6)) * rng.uniform(0.1, 2, (300, 1))
    vectors = [
        *random_vectors,
        *rng.integers(-2, 3, (300, 6)) / 256,
        *[random_vectors[0]] * 300,
    ]
    rows = [
        (i - 100, vector.tolist(), int(rng.choice([0, 0, 0, 1, 2])))
        for i, vector in enumerate(vectors)
    ]
    return rows + [
        *rows[::50],
        (2000, None, 1),
        (2020, [1.0, None, 0.0], 1),
        (2040, [math.nan] * 6, 1),
        (2060, [math.inf] * 6, 1),
        (2080, [1.0] * 6, None),
        (2100, [0.0] * 6, 1),
        (2120, [], 2),
        (2140, [0.5, 0.25], 2),
        (2140, [-0.5] * 9, 0),
        (2160, [0.5] * 6, 9),
        (2180, [1e30] * 6, 1),
        (None, [9.0] * 6, 0),
    ]


@pytest.mark.parametrize(
    "mining",
    [MiningSettings(), MiningSettings(cluster_size=4, tile_values=400)],
    ids=["one tile", "waves"],
)
def test_mined_negatives_match_brute_force(spark, mining):
    rows = make_mixed_rows()
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") % 20 == 0, mining
    )
    assert_same_rows(triplets_df, reference_negatives(rows, 20))


def test_score_range_is_inclusive_and_scores_are_exact_beyond_53_bits(spark):
    boundary_rows = [
        (i, [value / 256, 0.0], 1) for i, value in enumerate([29, 30, 90, 91], 2)
    ]
    large_norm_rows = [
        (10, [1 / 256, 4_000_001.0], 2),
        (11, [3 / 256, 4_000_003.0], 2),
        (12, [7 / 256, 2_000_001.0], 3),
    ]
    rows = [
        (0, [1 / 256, 0.0], 0),
        (1, [100 / 256, 0.0], 0),
        *boundary_rows,
        *large_norm_rows,
    ]
    expected = reference_negatives(rows, 10)
    assert [row[3] for row in expected] == [4, 3, 12] and expected[2][4] % 4 == 3
    assert_same_rows(
        mine_hard_negatives(make_embeddings_df(spark, rows), F.col("vec_id") % 10 == 0),
        expected,
    )


def test_search_terminates_early_with_exact_top_k_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.rint(
        100 * rng.normal(size=(20, 16))[np.arange(8000) // 400]
        + 9 * rng.normal(size=(8000, 16))
    )
    rows = LabeledVectors(
        np.arange(8000), np.zeros(8000, int), vectors.astype(np.int32)
    )
    anchors = rows.take(np.s_[::20])
    index = InnerProductIndex(rows, same_label=True, limit=5)
    num_dot_products = 0
    clusters = spherical_kmeans(anchors.vectors, 10)
    for cluster in np.unique(clusters):
        members = anchors.take(clusters == cluster)
        max_score = np.full(len(members.ids), 1 << 62)
        result = index.walk(
            RangeQueries(members, np.arange(len(members.ids)), -max_score, max_score)
        )
        rankings = np.argsort(-members.vectors @ rows.vectors.T, kind="stable")
        assert result.ids.tolist() == [
            i
            for anchor_id, ranking in zip(members.ids, rankings)
            for i in ranking[ranking != anchor_id][:5]
        ]
        num_dot_products += result.products
    assert num_dot_products < 0.15 * len(anchors.ids) * len(rows.ids)


@pytest.mark.parametrize("size", [3, 1400, 3000, 1 << 24, 1 << 29])
def test_multiple_range_queries_per_anchor_are_exact_at_any_magnitude(size):
    rng = np.random.default_rng(size)
    rows = LabeledVectors(
        np.arange(300), np.arange(300) % 3, size + rng.integers(-2, 3, (300, 4))
    )
    anchor_indices = rng.permutation(np.arange(40) % 8)
    score_matrix = rows.vectors[anchor_indices] @ rows.vectors.T
    low, high = np.sort(rng.permuted(score_matrix, axis=1)[:, :2]).T + rng.integers(
        -1, 2, (2, 40)
    )
    result = InnerProductIndex(rows, same_label=False, limit=7).walk(
        RangeQueries(rows.take(np.s_[:8]), anchor_indices, low, high)
    )
    expected = []
    for i, scores in enumerate(score_matrix):
        candidates = np.flatnonzero(
            (low[i] <= scores)
            & (scores <= high[i])
            & (rows.labels != rows.labels[anchor_indices[i]])
        )
        expected += [
            (i, scores[vec_id], vec_id)
            for vec_id in candidates[np.argsort(-scores[candidates], kind="stable")][:7]
        ]
    assert list(zip(result.search_nos, result.scores, result.ids)) == expected


@pytest.mark.parametrize(
    "rows", [[], [(0, None, 1)], [(0, [1.0], 1)], [(1, [1.0], 1), (3, [0.5], 2)]]
)
def test_returns_no_rows_without_valid_triplets(spark, rows):
    assert (
        mine_hard_negatives(
            make_embeddings_df(spark, rows), F.col("vec_id") % 2 == 0
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.hard_negatives(spark, sample_dir)
    expected = run_sql(sample_dir, HARD_NEGATIVES)
    assert result_df.columns == expected.column_names and expected.num_rows
    assert_same_rows(result_df, expected)
