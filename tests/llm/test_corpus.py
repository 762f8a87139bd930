"""Tests for joining findings to documents and counting duplicate rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flaretag.llm.corpus import (
    count_duplicate_rows,
    document_key,
    join_findings,
    exclude_documents,
)
from flaretag.session import BROADCAST_BYTES_KEY
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_same_rows, exchanged_columns, settings

ROWS = (
    make_edge_case_rows()
    + [(i, f"text {i}") for i in range(300)]
    + [(4, "text 4")] * 2500
)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS).withColumn(
        "tags", F.create_map(F.lit("id"), "doc_id")
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 0], ids=["broadcast", "Bloom filter"]
)
def test_findings_apply_to_all_rows_with_matching_document_key(
    spark, docs, broadcast_bytes
):
    findings_df = (
        docs.where("nvl(doc_id, 0) % 2 = 0")
        .select(document_key(), F.lit([7]).alias("found"))
        .distinct()
    )
    with settings(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}):
        joined_df = join_findings(docs, findings_df)
        unmatched_df = exclude_documents(docs, findings_df)
    assert_same_rows(
        joined_df.select("row.doc_id", "found"),
        [(doc_id, None if (doc_id or 0) % 2 else [7]) for doc_id, _ in ROWS],
    )
    assert_same_rows(unmatched_df, docs.where("doc_id % 2 = 1"))
    assert exchanged_columns(unmatched_df).isdisjoint({"row", "text", "content"}) == (
        broadcast_bytes > 0
    )


def test_counts_duplicate_rows(docs):
    distinct_df, has_duplicates = count_duplicate_rows(docs)
    assert_same_rows(
        distinct_df.select("row.doc_id", "row.text", "copies"),
        [(*r, n) for r, n in Counter(ROWS).items()],
    )
    assert (
        has_duplicates
        and not count_duplicate_rows(docs.where("doc_id BETWEEN 5 AND 300"))[1]
    )
