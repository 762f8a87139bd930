"""Tests that training jobs reuse intermediate results and run independent steps concurrently."""

import threading
import time
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark import SparkContext

from flaretag.models import forest, term_features
from flaretag.models.forest import Forest, ForestSettings
from flaretag.models.tuning import Experiment, score_model
from flaretag.operators.cleaning import LabelledData
from flaretag.operators.tokens import TextCleaner
from flaretag.plans.training import compare_forest_layouts
from flaretag.queries import training
from tests.support import tuples

STUMP_SETTINGS = ForestSettings(max_depth=1)


@pytest.fixture(scope="module")
def experiment(spark):
    """Return an experiment with a single label that is fully determined by one word."""
    message_expr = "IF(id % 2 = 0, 'floods', 'roads') AS message"
    labels_expr = "array(int(id % 2 = 0)) AS label_values"
    df = spark.range(0, 200, 1, 1).selectExpr(
        "id", message_expr, "'' AS original", labels_expr
    )
    return Experiment.prepare(LabelledData(df, ("flooding",)), folds=2)


def spy_on(monkeypatch, target, name):
    """Patch a function or method and return a list that records the arguments of each call."""
    original, calls = getattr(target, name), []
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def make_barrier_decorator(parties):
    """Return a decorator that blocks each call until ``parties`` concurrent calls reach a shared barrier."""
    barrier = threading.Barrier(parties, timeout=120)

    def decorator(func):
        def wait_and_call(*args):
            barrier.wait()
            return func(*args)

        return wait_and_call

    return decorator


def test_forest_layouts_share_training_examples(experiment, monkeypatch):
    shuffle_calls = spy_on(monkeypatch, term_features, "shuffle_rows")
    errors_df = compare_forest_layouts(experiment, STUMP_SETTINGS).select(
        "layout", "wrong_values"
    )
    assert len(shuffle_calls) == 1 and sorted(tuples(errors_df)) == [
        ("label_sets", 0),
        ("per_label", 0),
    ]


def all_predictions_correct(model, data):
    return all(
        actual == predicted
        for actual, predicted in tuples(score_model(model, data).rows)
    )


def test_fit_tokenizes_each_text_once(experiment, monkeypatch):
    tokenize_calls = spy_on(monkeypatch, TextCleaner, "tokenize")
    model = Forest.fit(
        experiment.train, replace(STUMP_SETTINGS, cleaner=TextCleaner(stem=True))
    )
    assert len(tokenize_calls) == 1 and sorted(
        tuples(model.features.vocabulary.select("term"))
    ) == [("flood",), ("road",)]
    assert all_predictions_correct(model, experiment.test)


def test_forests_with_different_tokenization_train_concurrently(
    experiment, monkeypatch
):
    monkeypatch.setattr(
        forest, "grow_forests", make_barrier_decorator(2)(forest.grow_forests)
    )
    settings = [STUMP_SETTINGS, replace(STUMP_SETTINGS, cleaner=TextCleaner())]
    models = Forest.fit_all(experiment.train, settings)
    assert [model.settings for model in models] == settings
    assert all(all_predictions_correct(model, experiment.test) for model in models)


def test_forest_broadcast_is_reused_across_batches_until_released(
    experiment, monkeypatch
):
    model = Forest.fit(experiment.train, STUMP_SETTINGS)
    broadcast_calls = spy_on(monkeypatch, SparkContext, "broadcast")
    for expected_broadcasts in (1, 2):
        assert all_predictions_correct(
            model, experiment.train
        ) and all_predictions_correct(model, experiment.test)
        assert (
            sum(value is model.forests for _, value in broadcast_calls)
            == expected_broadcasts
        )
        model.release()


def test_first_export_is_verified_while_second_model_trains(
    spark, awkward_dir, monkeypatch
):
    scored_partitions = spark.sparkContext.accumulator(0)
    deadline = time.monotonic() + 120

    def fake_verify_export(*_):
        return spark.range(0, 1, 1, 1).mapInArrow(
            lambda batches: scored_partitions.add(1) or batches, "id bigint"
        )

    def wait_for_verification(_):
        while not scored_partitions.value:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    monkeypatch.setattr(training.inputs, "experiment", Mock())
    monkeypatch.setattr(
        training, "KINDS", {"quick": Mock(), "slow": Mock(fit=wait_for_verification)}
    )
    monkeypatch.setattr(training.scoring, "verify_export", fake_verify_export)
    assert training.model_reload_predictions(spark, awkward_dir).count() == 2
