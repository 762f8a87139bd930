from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from flaretag.queries.cleaning_sql import CLEANED_TABLE
from flaretag.queries.training import network_early_stopping
from flaretag.session import checkpoint
from tests.support import run_sql, tuples


@pytest.fixture(scope="module")
def quadrants(spark):
    """Generate 2D points far from the origin with one XOR label, one linearly separable label and two constant labels."""
    points = np.random.default_rng(0).normal(size=(4000, 2))
    x_pos, y_pos = points.T > 0
    labels = np.column_stack(
        [x_pos ^ y_pos, x_pos, x_pos & ~x_pos, x_pos | ~x_pos]
    ).astype(np.int32)
    features = (points + 50).astype(np.float32)
    table = pa.table({"vector": list(features), "label_values": list(labels)})
    return spark.createDataFrame(table).coalesce(2), features, labels


def test_training_on_pretrained_vectors_stops_after_eleven_epochs_without_improvement(
    spark, sample_dir
):
    epochs, losses, accuracies, selected_flags = zip(
        *sorted(tuples(network_early_stopping(spark, sample_dir)))
    )
    label_set_counts = Counter(
        tuple(row[4]) for row in tuples(run_sql(sample_dir, CLEANED_TABLE))
    )
    best_idx = accuracies.index(max(accuracies))
    assert epochs == tuple(range(1, best_idx + 13))
    assert selected_flags == tuple(i == best_idx for i in range(len(epochs)))
    assert 0 < losses[-1] < losses[0] < np.log(2)
    assert (
        accuracies[best_idx]
        > max(label_set_counts.values()) / label_set_counts.total() + 0.25
    )
