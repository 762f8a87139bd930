"""Classifier tests that compare held-out accuracy with a per-label majority-class baseline."""

import random
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from flaretag.models.classifier import Candidate
from flaretag.models.forest import Forest, ForestSettings
from flaretag.models.tuning import CrossValidationResult, cross_validate, score_model
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.metrics import compute_label_scores, compute_subset_accuracy
from flaretag.plans.training import train_classifier
from flaretag.queries import inputs, training
from flaretag.queries.cleaning_sql import CLEANED_TABLE
from flaretag.queries.training_sql import ORDERED_LABELS, UNLABELLED_MESSAGES
from flaretag.session import create_small_dataframe
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_sql,
    read_table_rows,
    tuples,
)


class GroundTruth:
    def __init__(self, spark, data_dir):
        self.rows = tuples(run_sql(data_dir, CLEANED_TABLE))
        self.labels = [row[0] for row in tuples(run_sql(data_dir, ORDERED_LABELS))]
        self.folds = {
            id: fold
            for id, _, fold in tuples(training.kfold_assignment(spark, data_dir))
        }
        self.train = np.array(
            [row[4] for row in self.rows if self.folds[row[0]] is not None]
        )
        self.test = np.array(
            [row[4] for row in self.rows if self.folds[row[0]] is None]
        )
        self.commoner = self.train.mean(axis=0) > 0.5

    def assert_good_scores(self, scores):
        """Assert that (label, tp, fp, fn, tn, f1) rows are consistent with the test set and beat the baseline."""
        assert sorted(row[0] for row in scores) == sorted(self.labels)
        for label, tp, fp, fn, tn, f1 in scores:
            assert (tp + fn, tp + fp + fn + tn) == (
                self.test[:, self.labels.index(label)].sum(),
                len(self.test),
            )
            assert f1 == pytest.approx(2 * tp / max(2 * tp + fp + fn, 1))
        assert (
            sum(row[2] + row[3] for row in scores)
            < 0.6 * (self.test != self.commoner).sum()
        )


@pytest.fixture(scope="module")
def truth(spark, sample_dir):
    return GroundTruth(spark, sample_dir)


def test_metrics_match_hand_computed_values(spark):
    rows = [
        ([1, 1, 0], [1, 1, 0]),
        ([1, 0, 0], [0, 0, 0]),
        ([0, 0, 0], [1, 0, 0]),
        ([0, 1, 0], [0, 1, 0]),
    ]
    scored_df = spark.createDataFrame(
        rows, "label_values array<int>, predicted array<int>"
    )
    expected = [("x", 1, 1, 1, 1, 0.5), ("y", 2, 0, 0, 2, 1.0), ("z", 0, 0, 0, 4, 0.0)]
    assert_same_rows(
        compute_label_scores(LabelledData(scored_df, ("x", "y", "z"))), expected
    )
    assert_same_rows(
        compute_label_scores(LabelledData(scored_df.limit(0), ("x",))),
        [("x", 0, 0, 0, 0, 0.0)],
    )
    assert_same_rows(compute_subset_accuracy(scored_df), [(4, 2, 0.5)])


@pytest.mark.parametrize(
    "query", [training.forest_predictions, training.network_predictions]
)
def test_default_models_beat_majority_baseline_on_test_set(
    spark, sample_dir, truth, query
):
    rows = tuples(query(spark, sample_dir))
    expected = [
        (row[0], row[1], "test" if truth.folds[row[0]] is None else "train", row[4])
        for row in truth.rows
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    actual, predicted = (
        np.array([row[col_idx] for row in rows if row[2] == "test"])
        for col_idx in (3, 4)
    )
    assert (actual != predicted).sum() < 0.6 * (actual != truth.commoner).sum()
    assert not predicted[:, ~truth.train.any(axis=0)].any()


@pytest.mark.parametrize(
    "query, grid",
    [
        (training.forest_grid_search, [["gini", "entropy"]]),
        (
            training.network_grid_search,
            [["relu", "tanh"], ["200", "400", "200,200"], [3, 5]],
        ),
    ],
)
def test_grid_search_scores_every_candidate_on_every_fold(
    spark, sample_dir, truth, query, grid
):
    by_candidate = defaultdict(list)
    for row in sorted(tuples(query(spark, sample_dir))):
        by_candidate[row[:-5]].append(row[-5:])
    fold_sizes = Counter(truth.folds[row[0]] for row in truth.rows)
    assert set(by_candidate) == set(product(*grid))
    best = max(product(*grid), key=lambda candidate: by_candidate[candidate][0][3])
    for candidate, rows in by_candidate.items():
        mean = fmean(row[2] for row in rows)
        assert [(*row[:2], *row[3:]) for row in rows] == [
            (n, fold_sizes[n], mean, candidate == best) for n in range(3)
        ]
        assert mean > (truth.train == truth.commoner).all(axis=1).mean() + 0.2


def test_forest_learns_two_word_and_rare_labels_without_pruning_vocabulary(spark):
    rng = random.Random(0)
    keyword_probs = {"north": 0.35, "bridge": 0.35, "ash": 0.01}
    rows = []
    for id in range(4000):
        keywords = [word for word, prob in keyword_probs.items() if rng.random() < prob]
        filler = [f"w{int(5000 ** rng.random())}" for _ in range(15)]
        label_values = [
            int("north" in keywords and "bridge" in keywords),
            int("ash" in keywords),
        ]
        rows.append((id, " ".join(keywords + filler), label_values))
    data = LabelledData(
        create_small_dataframe(
            spark, rows, "id bigint, message string, label_values array<int>"
        ),
        ("both", "rare"),
    )

    model = Forest.fit(data.where(F.col("id") < 3000))

    both, rare = (
        compute_label_scores(score_model(model, data.where(F.col("id") >= 3000)))
        .orderBy("label")
        .collect()
    )
    assert both.fp + both.fn <= 5 and rare.f1 > 0.9
    assert model.features.vocabulary.count() == len(
        {word for _, text, _ in rows[:3000] for word in text.split()}
    )


def make_keyword_injector(num_keywords):
    def inject_keywords(draw):
        return (
            ([f"key{draw.randrange(num_keywords)}"], 1)
            if draw.random() < 0.3
            else ([], 0)
        )

    return inject_keywords


def exactly_one_of_two(draw):
    words = [word for word in ("north", "bridge") if draw.random() < 0.5]
    return words, len(words) % 2


def make_synthetic_table(spark, inject_keywords, num_rows):
    """Return train and test sets of common and rare filler words, with injected keywords determining the only label."""
    rng, rows = random.Random(1), []
    for id in range(num_rows):
        keywords, label_value = inject_keywords(rng)
        rows.append(
            (
                id,
                " ".join(
                    keywords + [f"w{int(5000 ** rng.random())}" for _ in range(15)]
                ),
                [label_value],
            )
        )
    data = LabelledData(
        create_small_dataframe(
            spark, rows, "id bigint, message string, label_values array<int>"
        ),
        ("planted",),
    )
    return data.where(F.col("id") % 4 > 0), data.where(F.col("id") % 4 == 0)


@pytest.mark.parametrize(
    "plant, count, most_wrong",
    [
        (make_keyword_injector(100), 8000, 0.1),
        (make_keyword_injector(400), 8000, 0.5),
        (exactly_one_of_two, 4000, 0.7),
    ],
    ids=["100 keywords", "400 keywords", "exactly one of two"],
)
def test_default_forest_learns_many_keywords_and_feature_interactions(
    spark, plant, count, most_wrong
):
    train, test = make_synthetic_table(spark, plant, count)
    (row,) = compute_label_scores(score_model(Forest.fit(train), test)).collect()
    assert row.fp + row.fn < most_wrong * min(row.tp + row.fn, row.tn + row.fp)


def test_max_rows_limits_training_examples_but_not_vocabulary(spark):
    train, test = make_synthetic_table(spark, make_keyword_injector(5), 4000)
    model = Forest.fit(train, ForestSettings(max_rows=600))
    assert 500 < model.features.examples(train, 3000, 600).count() < 700
    assert model.features.vocabulary.count() == len(
        {word for row in train.rows.collect() for word in row[1].split()}
    )
    assert compute_label_scores(score_model(model, test)).first().f1 > 0.95


def test_per_label_and_label_set_forests_beat_majority_baseline(
    spark, sample_dir, truth
):
    by_layout = {
        row.layout: row
        for row in training.forest_layout_comparison(spark, sample_dir).collect()
    }
    assert {row.test_rows for row in by_layout.values()} == {len(truth.test)}
    baseline_accuracy = (truth.test == truth.commoner).all(axis=1).mean()
    assert (
        min(by_layout["per_label"].accuracy, by_layout["label_sets"].accuracy)
        > baseline_accuracy + 0.2
    )


def test_cross_validation_selects_first_candidate_on_tie():
    candidates = [Candidate({"name": name}, None) for name in "abc"]
    assert (
        CrossValidationResult(
            candidates, [1, 1], [[0.25, 0.25], [0.25, 0.75], [0.5, 0.5]]
        ).best
        is candidates[1]
    )


def test_cross_validation_excludes_validation_fold_and_test_set_from_training(
    spark, small_dir
):
    experiment = inputs.experiment(spark, small_dir)
    training_folds = []

    class SpyForest(Forest):
        @classmethod
        def fit_all(cls, data, settings):
            training_folds.append(
                {fold for (fold,) in tuples(data.rows.select(experiment.split.fold))}
            )
            return super().fit_all(data, settings)

    cross_validate(SpyForest, experiment, [Forest.default()])
    assert sorted(map(sorted, training_folds)) == [[0, 1], [0, 2], [1, 2]]


@pytest.mark.parametrize(
    "query", [training.forest_training_job, training.network_training_job]
)
def test_training_jobs_beat_baseline_and_report_one_selected_candidate(
    spark, sample_dir, truth, query
):
    rows = tuples(query(spark, sample_dir))
    truth.assert_good_scores([row[:6] for row in rows])
    assert len({row[6:] for row in rows}) == 1


def test_forest_beats_baseline_with_every_tokenizer(spark, sample_dir, truth):
    rows = tuples(training.forest_tokenizer_comparison(spark, sample_dir))
    scores = [
        sorted(row[1:] for row in rows if row[0] == name)
        for name in ("raw", "lemmatized", "stemmed")
    ]
    for tokenizer_scores in scores:
        truth.assert_good_scores(tokenizer_scores)
    assert scores[0] != scores[1] != scores[2]


def test_training_rejects_unknown_model_kind_and_invalid_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown model kind"):
        train_classifier(spark, str(tmp_path), str(tmp_path), "boosting")
    with pytest.raises(ValueError, match="invalid table name"):
        train_classifier(spark, str(tmp_path), str(tmp_path), table_name="../x")


def test_backfill_covers_exactly_the_unlabelled_messages(
    spark, awkward_dir, as_if_large
):
    rows = tuples(training.classify_unlabelled_messages(spark, awkward_dir))
    assert_same_rows(
        [row[:2] for row in rows], run_sql(awkward_dir, UNLABELLED_MESSAGES)
    )
    assert all(
        flagged[-1] == "urgent_24h" and "never" not in flagged for _, _, flagged in rows
    )


def test_forest_and_network_predictions_are_unchanged_after_reload(
    spark, small_dir, truth
):
    rows = tuples(training.model_reload_predictions(spark, small_dir))
    num_requests = len(set(read_table_rows(small_dir, "requests")))
    expected = [
        (kind, label, n, num_requests)
        for kind in ("forest", "network")
        for n, label in enumerate(truth.labels, 1)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        before == after and num_mismatches == 0
        for *_, before, after, num_mismatches in rows
    )
    assert any(0 < row[4] < num_requests for row in rows)


@pytest.mark.parametrize("kind", [Forest])
def test_predict_ignores_case_and_word_order_and_treats_null_as_empty(
    spark, awkward_dir, kind
):
    model = kind.fit(inputs.experiment(spark, awkward_dir).train)
    texts_df = spark.createDataFrame(
        [("We need water",), ("WATER, we need",), ("",), (None,)], "text string"
    )
    first, second, empty, null = (
        row["predicted"] for row in model.predict(texts_df, F.col("text")).collect()
    )
    assert first == second and empty == null
    assert first[2:] == empty[2:] == [1, 0]


@pytest.mark.parametrize("kind", [Forest])
def test_predictions_are_unchanged_after_model_release(spark, awkward_dir, kind):
    data = inputs.experiment(spark, awkward_dir).train
    model = kind.fit(data)
    expected = tuples(score_model(model, data).rows)
    model.release()
    scored_df = score_model(model, data).rows
    assert "CoGroups" in physical_plan(scored_df)
    assert_same_rows(scored_df, expected)


@pytest.mark.parametrize(
    "query",
    [
        training.forest_training_job,
        training.network_predictions,
        training.network_early_stopping,
        training.classify_requests,
        training.files_to_report_job,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
