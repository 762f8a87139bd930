"""Tests for jobs that accept user-supplied names, labels, settings and classifiers."""

from collections import Counter

import numpy as np
import pytest
from flaretag.plans.training import SCORES_DIR, train_classifier
from flaretag.queries import cleaning, inputs, training
from flaretag.queries.cleaning_sql import CLEANED_TABLE
from flaretag.queries.deliveries_sql import MERGED_TABLE
from flaretag.queries.text_sql import CLEANED_MESSAGE_TOKENS
from flaretag.queries.training_sql import ORDERED_LABELS
from flaretag.sources.store import Store
from tests.support import assert_same_rows, run_sql, tuples


@pytest.fixture
def model_folder(tmp_path, monkeypatch):
    """Redirect the model output of training queries to a temporary directory and return its path."""
    monkeypatch.setattr(training, "new_folder", lambda *_: str(tmp_path))
    return str(tmp_path)


def error_ratio_to_baseline(rows):
    majority_baseline = (
        np.mean([row.actual for row in rows if row.side == "train"], axis=0) > 0.5
    )
    actual, predicted = np.array(
        [(row.actual, row.predicted) for row in rows if row.side == "test"]
    ).swapaxes(0, 1)
    return (actual != predicted).sum() / (actual != majority_baseline).sum()


def test_published_table_overwrites_existing_table_and_is_readable_with_plain_spark(
    spark, awkward_dir
):
    spark.range(3).write.saveAsTable("emergency_table")
    summary, rerun_summary = (
        sorted(tuples(cleaning.named_table_job(spark, awkward_dir))) for _ in range(2)
    )

    rows = tuples(run_sql(awkward_dir, CLEANED_TABLE))
    columns = ["id", "message", "original", "genre"]
    num_rows = len(rows)
    labels = [row[0] for row in tuples(run_sql(awkward_dir, ORDERED_LABELS))]
    genre_counts = Counter(row[3] for row in rows if row[3] is not None)
    assert summary == rerun_summary and [
        (row[1], row[2], *row[5:]) for row in summary
    ] == [
        *(
            ("message", name, sum(row[i] is not None for row in rows), None)
            for i, name in enumerate(columns)
        ),
        *(
            ("label", label, num_rows, sum(row[4][i] for row in rows))
            for i, label in enumerate(labels)
        ),
        *(
            ("genre", genre, num_rows, genre_counts[genre])
            for genre in sorted(genre_counts)
        ),
    ]
    location = (
        spark.sql("DESCRIBE EXTENDED emergency_table")
        .where("col_name = 'Location'")
        .first()["data_type"]
    )
    for df in (
        spark.sql("SELECT * FROM emergency_table"),
        spark.read.parquet(location),
    ):
        assert df.columns == [row[3] for row in summary]
        assert_same_rows(df.select(columns), [row[:4] for row in rows])


def test_more_accurate_model_is_promoted_with_its_scores(
    spark, small_dir, model_folder
):
    rows = training.retrain_and_promote_job(spark, small_dir).collect()

    by_model = {row.model: row for row in rows}
    current = by_model["current"]
    candidate = by_model["candidate"]
    best = candidate if candidate.accuracy > current.accuracy else current
    num_merged_rows = run_sql(small_dir, MERGED_TABLE).num_rows
    assert {
        row.tp + row.fp + row.fn + row.tn + candidate.train_rows for row in rows
    } == {num_merged_rows}
    assert len({(row.label, row.tp + row.fn) for row in rows}) == len(rows) // 2
    assert all(row.in_use == (row.model == best.model) for row in rows)
    store = Store(spark, model_folder)
    assert (
        current.train_rows < candidate.train_rows
        and store.properties()["train_rows"] == best.train_rows
    )
    assert_same_rows(
        store.read(SCORES_DIR).select("label", "f1"),
        [(row.label, row.f1) for row in rows if row.in_use],
    )


@pytest.mark.parametrize(
    "query",
    [
        training.custom_training_job,
        training.retrain_and_promote_job,
        training.threshold_tuning_job,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
