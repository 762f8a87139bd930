import pytest
from pyspark.errors import SparkRuntimeException

from flaretag.operators.cleaning import find_unlabelled_messages
from flaretag.operators.labels import (
    discover_labels,
    explode_label_items,
    find_rejected_label_rows,
)
from flaretag.queries.cleaning import label_values_wide
from flaretag.sources.csv_files import read_csv
from flaretag.sources.tables import SCHEMAS
from tests.support import assert_same_rows

MESSAGES_CSV = """id,message,original,genre
1,"We need water, now",,direct
1,"We need water, now",,direct
2,Road closed,Route fermée,news
3,Bad label,,social
4,No label row,,social
5,Send food,,direct
6,No genre,,
"""

CATEGORIES_CSV = """id,categories
1,water-1;food-0
1,water-1;food-0
2,water-0;food-0
3,water-2;food-0
5,water-0;food-1
5,water-1;food-1
6,water-0;food-0
9,water-1;food-1
"""


@pytest.fixture(params=["\n", "\r\n"], ids=["lf", "crlf"])
def exports(tmp_path, request):
    paths = tmp_path / "messages.csv", tmp_path / "categories.csv"
    for path, text in zip(paths, (MESSAGES_CSV, CATEGORIES_CSV)):
        path.write_text(text, encoding="utf-8", newline=request.param)
    return [str(path) for path in paths]


def categories(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["categories"])


def test_read_csv_infers_schema(spark, exports):
    assert read_csv(spark, exports[1], None).dtypes == [
        ("id", "int"),
        ("categories", "string"),
    ]


def test_discover_labels_uses_smallest_id_then_smallest_string(spark):
    categories_df = categories(
        spark, (None, "a-1"), (1, ""), (2, "z-1;y-0"), (2, "c-1;;b;c-0;-1"), (3, "a-1")
    )
    assert discover_labels(categories_df) == ("c", "b")


def test_strict_label_parsing_raises_on_non_numeric_value(spark):
    categories_df = categories(spark, (1, "a-10;b-x"))
    assert_same_rows(
        explode_label_items(categories_df), [(1, 1, "a", 10), (1, 2, "b", None)]
    )
    with pytest.raises(SparkRuntimeException, match="not a number: b-x"):
        explode_label_items(categories_df, strict=True).collect()


def test_rejected_rows_report_most_severe_reason(spark):
    expected = [
        (None, "", "no_id", None),
        (1, None, "empty", None),
        (2, "b-1;b-1", "repeated", "b"),
        (3, "a-2", "missing", "b"),
        (4, "a-x;b-0010", "above_one", "b"),
        (5, "a-01;b", "bad_value", "a"),
    ]
    categories_df = categories(
        spark, (6, "b-0;c-9;a-1"), *(row[:2] for row in expected)
    )
    assert_same_rows(find_rejected_label_rows(categories_df, ["a", "b"]), expected)


def test_finds_messages_without_valid_label_row(spark, as_if_large):
    rows = [(1, "a"), (2, ""), (2, None), (2, None), (3, "c"), (None, "d")]
    messages_df = spark.createDataFrame(rows, "id bigint, message string")
    labels_df = categories(spark, (1, "x-1"), (1, "x-0"), (2, "x-2"), (None, "x-1"))
    assert_same_rows(
        find_unlabelled_messages(messages_df, labels_df, ["x"]),
        [(2, ""), (2, None), (3, "c"), (None, "d")],
    )
