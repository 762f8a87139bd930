import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flaretag.operators.splits import build_exact_split, is_stable_test_id
from flaretag.queries import training
from flaretag.queries.cleaning_sql import CLEANED_TABLE
from flaretag.queries.training_sql import ORDERED_LABELS, ROWS_PER_MESSAGE_ID
from tests.support import assert_same_rows, run_sql, tuples

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


@pytest.mark.parametrize(
    "ids, share, held_out",
    [(1, 0.25, 1), (2, 0.25, 1), (3, 0, 0), (5, 1, 5), (100, 0.07, 7)],
)
def test_splits_and_folds_have_exact_sizes(spark, ids, share, held_out):
    df = spark.range(ids).union(spark.range(1))
    split = build_exact_split(df, share)
    assignments = tuples(df.distinct().select(split.fold, split.is_test))
    fold_sizes = Counter(fold for fold, _ in assignments)
    assert all(is_test == (fold is None) for fold, is_test in assignments)
    assert fold_sizes[None] == held_out
    assert (
        max(fold_sizes[fold] for fold in range(3))
        - min(fold_sizes[fold] for fold in range(3))
        <= 1
    )


def test_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(1000)
    assert build_exact_split(df) == build_exact_split(df.union(df).repartition(7))
    reseeded_split = build_exact_split(df, seed=1)
    assert (
        reseeded_split.seed == 1
        and not df.where(
            reseeded_split.is_test != build_exact_split(df).is_test
        ).isEmpty()
    )


@parametrize_data_dirs
def test_split_queries_are_consistent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cleaned = tuples(run_sql(data_dir, CLEANED_TABLE))
    splits = sorted(tuples(training.train_test_split(spark, data_dir)))
    folds = sorted(tuples(training.kfold_assignment(spark, data_dir)))
    test_ids = {message_id for message_id, _, split in splits if split == "test"}

    assert {message_id: row_count for message_id, row_count, _ in splits} == Counter(
        row[0] for row in cleaned
    )
    assert len(test_ids) == math.ceil(len(splits) / 4)
    assert [
        (message_id, row_count, "test" if fold is None else "train")
        for message_id, row_count, fold in folds
    ] == splits
    for size in Counter(row[2] for row in folds[: len(folds) // 2]).values():
        assert abs(size - len(folds) / 8) <= 2 * math.sqrt(len(folds))

    expected = []
    for label, label_no in tuples(run_sql(data_dir, ORDERED_LABELS)):
        positives_by_split = Counter(
            row[0] in test_ids for row in cleaned if row[4][label_no - 1]
        )
        test_row_count = sum(row[0] in test_ids for row in cleaned)
        expected.append(
            (
                label,
                len(cleaned),
                test_row_count,
                positives_by_split.total(),
                positives_by_split[False],
                positives_by_split[True],
                len(positives_by_split) == 2,
            )
        )
    assert_same_rows(training.split_label_balance(spark, data_dir), expected)


@parametrize_data_dirs
def test_stable_split_holds_out_about_a_quarter_of_each_id_subset(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    splits = sorted(tuples(training.stable_test_split(spark, data_dir)))
    expected_counts = run_sql(data_dir, ROWS_PER_MESSAGE_ID)
    assert_same_rows([row[:2] for row in splits], expected_counts)
    for subset in (
        splits,
        splits[: len(splits) // 2],
        [row for row in splits if row[0] % 2 == 0],
    ):
        assert abs(
            sum(row[2] == "test" for row in subset) - len(subset) / 4
        ) <= 3 * math.sqrt(len(subset))


def test_stable_split_respects_fraction_and_seed(spark):
    is_test_seed1 = is_stable_test_id(0.1, seed=1)
    is_test_seed2 = is_stable_test_id(0.1, seed=2)
    test_count, overlap_count = (
        spark.range(100_000)
        .agg(F.count_if(is_test_seed1), F.count_if(is_test_seed1 & is_test_seed2))
        .first()
    )
    assert (test_count, overlap_count) == (
        pytest.approx(10_000, abs=400),
        pytest.approx(1000, abs=150),
    )
    with pytest.raises(ValueError):
        is_stable_test_id(1.5)
