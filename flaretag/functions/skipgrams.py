"""Generate skip-gram pairs as flat NumPy arrays from a batch of texts encoded as token IDs.

Sampling is seeded per text, so a text produces the same pairs regardless of its batch,
task or retry attempt.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flaretag.functions.arrays import list_lengths, owners, places, random_bits

# Subsampling constants: the sampling factor, and Euler's constant for the Zipf frequency estimate.
SAMPLING_FACTOR = 1e-5
EULER_GAMMA = 0.577

_KEEP_DRAWS, _CENTER_DRAWS, _CONTEXT_DRAWS, _ORDER_DRAWS = range(4)


@dataclass(frozen=True)
class PairSettings:
    """Settings for skip-gram pair generation."""

    window_size: int = 5
    negative_ratio: float = 0.5
    subsample: bool = True


class Pairs(NamedTuple):
    """Parallel arrays with one entry per pair; ``text`` is the row index within the batch."""

    text: np.ndarray
    center: np.ndarray
    context: np.ndarray
    label: np.ndarray

    def take(self, indices: np.ndarray) -> Pairs:
        """Return the pairs at the given indices."""
        return Pairs(*(column[indices] for column in self))


def _scaled_inverse_frequency(rank, log_rank):
    """Divide the sampling factor by the word frequency estimated from its rank using Zipf's law."""
    return SAMPLING_FACTOR * (rank * (log_rank + EULER_GAMMA) + 0.5 - 1 / (12 * rank))


def keep_probability(index: Column) -> Column:
    """Return the probability that subsampling keeps a token of this frequency rank as a center word."""
    rank = F.greatest(index, F.lit(1)).cast("double")
    return F.least(F.lit(1.0), F.sqrt(_scaled_inverse_frequency(rank, F.log(rank))))


def _draw_random_bits(
    seeds: np.ndarray, stream_id: int, counts: np.ndarray
) -> np.ndarray:
    """Draw ``counts[i]`` random uint64 values for each text ``i``. Each ``stream_id`` gives independent draws."""
    return random_bits(np.repeat(random_bits(seeds, stream_id), counts), places(counts))


def _segment_permutation(
    seeds: np.ndarray, stream_id: int, counts: np.ndarray
) -> np.ndarray:
    """Return a permutation that shuffles within each text's segment of ``counts[i]`` entries."""
    prefix_bits = np.uint64(len(counts).bit_length())
    prefixes = owners(counts).astype(np.uint64) << (np.uint64(64) - prefix_bits)
    return np.argsort(
        prefixes | (_draw_random_bits(seeds, stream_id, counts) >> prefix_bits),
        kind="stable",
    )


def generate_positive_pairs(
    texts: pa.ListArray, seeds: np.ndarray, settings: PairSettings
) -> Pairs:
    """Pair in-vocabulary tokens within the context window, grouped by text. OOV tokens still occupy a position."""
    token_ids = texts.flatten().to_numpy()
    lengths = list_lengths(texts)
    is_center = token_ids > 0
    if settings.subsample:
        rank = np.maximum(token_ids, 1.0)
        keep_prob = np.sqrt(_scaled_inverse_frequency(rank, np.log(rank)))
        is_center &= (
            _draw_random_bits(seeds, _KEEP_DRAWS, lengths) / 2.0**64 <= keep_prob
        )
    # Pad each text with a full window of OOV tokens so pairs cannot cross text boundaries.
    window_size = settings.window_size
    text_ids = owners(lengths)
    padded_positions = np.arange(len(token_ids)) + (text_ids + 1) * window_size
    padded_ids = np.zeros(
        len(token_ids) + (len(lengths) + 1) * window_size, token_ids.dtype
    )
    padded_ids[padded_positions] = token_ids
    contexts = padded_ids[
        padded_positions[is_center, None] + np.r_[-window_size:0, 1 : window_size + 1]
    ]
    context_counts = np.count_nonzero(contexts, axis=1)
    return Pairs(
        np.repeat(text_ids[is_center], context_counts),
        np.repeat(token_ids[is_center], context_counts),
        contexts[contexts > 0],
        np.ones(context_counts.sum(), np.int8),
    )


def sample_negative_contexts(
    positives: Pairs, seeds: np.ndarray, settings: PairSettings, greatest_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative pair count per text and context IDs sampled uniformly from 1 to ``greatest_index``."""
    negative_counts = (
        np.bincount(positives.text, minlength=len(seeds)) * settings.negative_ratio
    ).astype(np.int64)
    contexts = 1 + _draw_random_bits(
        seeds, _CONTEXT_DRAWS, negative_counts
    ) % np.uint64(max(greatest_index, 1))
    return negative_counts, contexts.astype(positives.center.dtype)


def sample_negative_pairs(
    positives: Pairs, seeds: np.ndarray, settings: PairSettings, greatest_index: int
) -> Pairs:
    """Pair uniformly sampled contexts with centers drawn without replacement from each text's positive pairs."""
    positive_counts = np.bincount(positives.text, minlength=len(seeds))
    negative_counts, contexts = sample_negative_contexts(
        positives, seeds, settings, greatest_index
    )
    text_ids = owners(negative_counts)
    # When negative_ratio exceeds 1, wrap around and reuse the shuffled centers.
    indices = (np.cumsum(positive_counts) - positive_counts)[text_ids] + places(
        negative_counts
    ) % positive_counts[text_ids]
    centers = positives.center[
        _segment_permutation(seeds, _CENTER_DRAWS, positive_counts)[indices]
    ]
    return Pairs(text_ids, centers, contexts, np.zeros(len(text_ids), np.int8))


def generate_training_pairs(
    texts: pa.ListArray, seeds: np.ndarray, settings: PairSettings, greatest_index: int
) -> Pairs:
    """Return all positive pairs for the batch, followed by all negative pairs."""
    positives = generate_positive_pairs(texts, seeds, settings)
    negatives = sample_negative_pairs(positives, seeds, settings, greatest_index)
    return Pairs(*map(np.concatenate, zip(positives, negatives)))


def shuffle_within_texts(pairs: Pairs, seeds: np.ndarray) -> Pairs:
    """Group pairs by text and shuffle them within each group."""
    sort_indices = np.argsort(pairs.text, kind="stable")
    counts = np.bincount(pairs.text, minlength=len(seeds))
    return pairs.take(sort_indices[_segment_permutation(seeds, _ORDER_DRAWS, counts)])
