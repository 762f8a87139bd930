from collections import Counter

import pytest

from flaretag.operators import sketches
from flaretag.queries.terms import approx_frequent_words, approx_vocabulary_size
from flaretag.queries.terms_sql import EXACT_VOCABULARY_SIZES
from tests.support import run_sql, read_table_rows, tuples, tokenize_words

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


def assert_within_bounds(estimates, exact_counts):
    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= 0.001 * total} <= {
        word for word, _, _ in estimates
    }
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert exact_counts[word] >= 0.0008 * total
        assert abs(estimate - exact_counts[word]) <= 0.0002 * total


@parametrize_data_dirs
def test_approx_vocabulary_size_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimated = sorted(tuples(approx_vocabulary_size(spark, data_dir)))
    exact = tuples(run_sql(data_dir, EXACT_VOCABULARY_SIZES))
    assert [row[:3] for row in estimated] == [row[:3] for row in sorted(exact)]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in sorted(exact)], rel=0.05
    )


@parametrize_data_dirs
def test_approx_frequent_words_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = Counter(
        word
        for row in read_table_rows(data_dir, "messages")
        for word in tokenize_words(row[1])
    )
    assert_within_bounds(tuples(approx_frequent_words(spark, data_dir)), exact_counts)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    message_expr = (
        "concat_ws(' ', 'a' || id, 'b' || id, 'c' || int(sqrt(id * 7919 % 250000)))"
    )
    messages_df = spark.range(0, 250_000, 1, 3).selectExpr(f"{message_expr} AS message")
    exact_counts = Counter(
        word for (message,) in tuples(messages_df) for word in message.split()
    )
    estimates = tuples(sketches.estimate_frequent_words(messages_df))
    assert len(estimates) > 100
    assert_within_bounds(estimates, exact_counts)
