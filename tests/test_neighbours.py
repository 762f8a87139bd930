"""Compare nearest-neighbour search results with a brute-force matrix product."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from flaretag.plans.searching import REJECTED_DIR, run_similarity_searches
from flaretag.sources.store import Store
from flaretag.sources.tables import SCHEMAS, read_table
from tests.support import assert_same_rows, settings, tuples

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


def normalize_vectors(vectors):
    arrays = {key: np.asarray(vector, np.float64) for key, vector in vectors.items()}
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in arrays.items()
        if vector.any()
    }


def validate_and_compute_recall(
    results, queries, candidates, tolerance, skip_self=False
):
    """Validate the result structure and scores, and return recall@10 against the exact nearest neighbours."""
    by_query = {query: [] for query in queries}
    for query, *neighbour in sorted(tuples(results)):
        by_query[query].append(neighbour)
    matrix = np.array(list(candidates.values()))
    hits = []
    for query, neighbours in by_query.items():
        top_scores = np.sort(matrix @ queries[query])[::-1][int(skip_self) :][:10]
        ranks, names, scores = zip(*neighbours)
        assert ranks == tuple(range(1, len(top_scores) + 1)) and len(set(names)) == len(
            top_scores
        )
        assert not (skip_self and query in names)
        assert list(scores) == sorted(scores, reverse=True)
        assert np.allclose(
            scores,
            [candidates[name] @ queries[query] for name in names],
            rtol=0,
            atol=1e-6,
        )
        hits += [score >= top_scores[-1] - tolerance for score in scores]
    return np.mean(hits) if hits else 1.0


def make_vector_table(spark, matrix):
    vectors = {f"w{i:05d}": row for i, row in enumerate(matrix.astype(np.float32))}
    table = pa.table({"word": list(vectors), "vector": list(vectors.values())})
    return spark.createDataFrame(table, SCHEMAS["word_vectors"]), normalize_vectors(
        vectors
    )


def make_clustered_vectors(num_vectors, seed):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(num_vectors, 24)) + np.repeat(
        3 * rng.normal(size=(num_vectors // 20, 24)), 20, axis=0
    )


def test_rejected_searches_are_stored_with_their_reason(spark, awkward_dir, tmp_path):
    queries_df, vectors_df = (
        read_table(spark, awkward_dir, name)
        for name in ("similarity_queries", "word_vectors")
    )
    assert not run_similarity_searches(queries_df, vectors_df, str(tmp_path)).isEmpty()
    rejected_df = Store(spark, str(tmp_path)).read(REJECTED_DIR)
    assert_same_rows(
        rejected_df, [(4, "empty"), (5, "unknown_word"), (6, "unknown_word")]
    )
