"""Scalability tests for query physical plans, skewed join keys and long inputs."""

import re

import pytest

from flaretag.queries import cleaning, evaluation, terms, text
from tests import awkward
from tests.support import assert_same_rows, physical_plan, write_tables

LONG_TEXT_WORDS = 300_000


def get_query_name(query):
    return query.__name__


def test_join_coverage_scans_only_id_columns(spark, awkward_dir):
    schemas = re.findall(
        "ReadSchema: (.*)", physical_plan(cleaning.join_coverage(spark, awkward_dir))
    )
    assert schemas == ["struct<id:bigint>"] * 2


def test_top_terms_applies_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(terms.top_terms_per_label(spark, awkward_dir)),
    )


def test_counts_avoid_join_explosion_on_skewed_id(spark, tmp_path):
    num_messages, num_labels = 100_000, 14
    category_strings = [
        ";".join(f"l{bit}-{mask >> bit & 1}" for bit in range(num_labels))
        for mask in range(2**num_labels)
    ]
    tables = {
        "messages": [(1, str(i), None, "news") for i in range(num_messages)],
        "categories": [(1, categories) for categories in category_strings],
        "prediction_log": [
            (i, 1, "a", awkward.START, ["l0"]) for i in range(num_messages)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    expected_positives = num_messages * len(category_strings) // 2
    assert_same_rows(
        cleaning.genre_label_counts(spark, data_dir).select("positives"),
        [(expected_positives,)] * num_labels,
    )
    assert_same_rows(
        evaluation.f1_per_label(spark, data_dir).selectExpr("tp + fn"),
        [(expected_positives,)] * num_labels,
    )


@pytest.fixture(scope="module")
def long_text_dir(tmp_path_factory):
    message = " ".join(["water", "food", "road"] * (LONG_TEXT_WORDS // 3))
    return write_tables(
        tmp_path_factory.mktemp("long"),
        {**awkward.TABLES, "messages": [(1, message, None, None)]},
    )


@pytest.mark.parametrize(
    "query, measure, expected",
    [
        (text.tokenize_lemmatized, "size(tokens)", LONG_TEXT_WORDS),
        (terms.word_counts, "occurrences", LONG_TEXT_WORDS),
        (terms.term_counts, "counts[2]", LONG_TEXT_WORDS // 3),
    ],
)
def test_long_text_is_not_truncated(spark, long_text_dir, query, measure, expected):
    assert_same_rows(
        query(spark, long_text_dir).selectExpr(f"sum({measure})"), [(expected,)]
    )
