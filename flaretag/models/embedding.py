"""Skip-gram word vectors with tied center and context embeddings, trained by local SGD with parameter averaging.

The probability that a word pair is observed rather than randomly sampled is modelled as
``sigmoid(scale * dot(center, context) + bias)``. In each pass, every shard of texts fetches only the vectors
it needs and trains them on its own pairs. After each wave (a fixed number of texts), a shuffle averages each
word's replicas, weighted by how often each shard saw the word. The vectors stay in a DataFrame throughout, so
the vocabulary need not fit on one machine. Shards are stored once and never reshuffled: if the vectors are too
large to broadcast, they are shuffled to the shards' buckets.

Negative sampling is uniform, so every shard emits much of the vocabulary, and shuffle size would grow as corpus
size times vocabulary size. A large corpus is therefore partitioned into fewer tasks, each with many tokens per
vector. Each such task streams the stored vectors into one local replica, trains it on all of its shards
sequentially, and emits it once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.functions.columns import total
from flaretag.functions.skipgrams import (
    PairSettings,
    sample_negative_contexts,
    generate_positive_pairs,
    generate_training_pairs,
)
from flaretag.operators.lookup import BLOCK_ROWS, LookupTable, LookupMatches
from flaretag.operators.partitioning import (
    ROWS_PER_TASK,
    ROWS_PER_WAVE,
    shuffle_into_waves,
)
from flaretag.operators.skipgrams import add_text_seeds
from flaretag.operators.splits import SEED
from flaretag.operators.sums import weighted_mean_vectors
from flaretag.operators.vocabulary import (
    MIN_COUNT,
    UNKNOWN_INDEX,
    build_vocabulary,
    build_ranked_vocabulary,
)
from flaretag.session import (
    checkpoint,
    checkpoint_and_clean_shuffles,
    clean_shuffle_files,
    new_folder,
)
from flaretag.sources.bucketed import MAX_BUCKETS, read_buckets, write_buckets

# Vector entries are initialized uniformly in [-INITIAL_RANGE, INITIAL_RANGE].
INITIAL_RANGE = 0.05

_INITIAL_SCALE_AND_BIAS = (1.0, 0.0)
_OUTPUT_LEARNING_RATE = 0.05
_TOKEN_WEIGHT = 1e-3

# Shuffle budget per wave: one vector replica per this many words of text, or this many bytes, whichever is larger.
_WORDS_PER_REPLICA = 30
_SPARE_COPY_BYTES = 256 << 20

# Above this embedding table size, a task loads only the vectors needed by one shard.
_MAX_REPLICA_BYTES = 1 << 30

_PARAMETER_SCHEMA = "idx int, vector binary"
_REPLICA_SCHEMA = f"{_PARAMETER_SCHEMA}, weight float"
_METRICS_SCHEMA = "pairs bigint, positives bigint, loss double"
_SHARD_SCHEMA = "shard_id bigint, indices array<array<int>>, text_seed array<bigint>"


@dataclass(frozen=True)
class EmbeddingSettings:
    """Hyperparameters and partitioning settings for embedding training.

    Subsampling uses frequency ranks, so it applies only when ``by_frequency`` is set. Each task trains on about
    ``rows_per_task`` texts, split into shards of about ``shard_words`` words. Each shard holds the vectors of its
    words and negative samples. If these replicas would be too large relative to the corpus, each task processes
    more texts with a single replica. Replicas are averaged every ``rows_per_wave`` texts and at the end of a pass.
    """

    dimensions: int = 100
    window_size: int = 5
    negative_ratio: float = 0.5
    subsample: bool = True
    min_count: int = MIN_COUNT
    by_frequency: bool = True
    passes: int = 5
    batch_size: int = 512
    learning_rate: float = 0.2
    rows_per_task: int = ROWS_PER_TASK
    rows_per_wave: int = ROWS_PER_WAVE
    shard_words: int = 250_000
    seed: int = SEED

    @property
    def pairs(self) -> PairSettings:
        """The settings for skip-gram pair generation."""
        return PairSettings(
            self.window_size, self.negative_ratio, self.subsample and self.by_frequency
        )


def _group_texts(
    batches: Iterable[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    group, num_words = [], 0
    for chunk in arrays.pieces(batches, "indices"):
        group.append(chunk)
        num_words += len(chunk["indices"].flatten())
        if num_words >= shard_words:
            yield pa.concat_batches(group)
            group, num_words = [], 0
    if group:
        yield pa.concat_batches(group)


def _build_shards(texts: DataFrame, shard_words: int) -> DataFrame:
    """Group each partition's texts into shard rows of about ``shard_words`` words, preserving order."""
    build_batch = arrays.make_batch_builder(_SHARD_SCHEMA)

    def shard_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, group in enumerate(
            _group_texts(batches, shard_words), TaskContext.get().partitionId() << 32
        ):
            list_columns = {
                name: arrays.build_list_array(group[name], [len(group)])
                for name in ("indices", "text_seed")
            }
            yield build_batch({"shard_id": [shard_id], **list_columns})

    return texts.mapInArrow(shard_partition, _SHARD_SCHEMA)


def _get_required_words(
    texts: pa.RecordBatch, greatest_index: int, settings: PairSettings
) -> pa.Array:
    """Return the distinct indices of the unknown word, the words in ``texts`` and their negative samples."""
    indices = texts["indices"]
    seeds = texts["text_seed"].to_numpy()
    _, negatives = sample_negative_contexts(
        generate_positive_pairs(indices, seeds, settings),
        seeds,
        settings,
        greatest_index,
    )
    return pa.array(
        np.concatenate([[UNKNOWN_INDEX], indices.flatten(), negatives], dtype=np.int32)
    ).unique()


def descend(
    vectors: np.ndarray,
    scale: float,
    bias: float,
    pair_indices: np.ndarray,
    labels: np.ndarray,
    learning_rate: float,
) -> tuple[float, float]:
    """Apply one SGD step to ``vectors`` in place and return the updated scale and bias.

    ``pair_indices`` has two rows of indices into ``vectors``: centers and contexts. Each word is updated by the
    mean gradient over its pairs, so every pair contributes and frequent words do not overshoot.
    """
    pair_vectors = vectors.take(pair_indices, axis=0)
    dots = np.vecdot(*pair_vectors)
    errors = labels - arrays.sigmoid(scale * dots + bias)
    _, first_indices, inverse, counts = np.unique(
        pair_indices, return_index=True, return_inverse=True, return_counts=True
    )
    step_sizes = (
        learning_rate * scale * errors / counts[inverse].reshape(pair_indices.shape)
    ).astype(vectors.dtype)
    deltas = np.einsum(
        "spd,sp->spd", pair_vectors[::-1], step_sizes, order="C"
    ).reshape(pair_indices.size, -1)
    # Scatter-add is slow, so apply each word's first update by row assignment and scatter-add only the few duplicates.
    words = pair_indices.ravel()
    updated = pair_vectors.reshape(deltas.shape)
    duplicates = np.delete(np.arange(pair_indices.size), first_indices)
    updated += deltas
    updated[duplicates] = updated[first_indices[inverse.ravel()[duplicates]]]
    vectors[words] = updated
    arrays.add_to_rows(vectors, words[duplicates], deltas[duplicates])
    output_rate = _OUTPUT_LEARNING_RATE / len(errors)
    return scale + output_rate * float(errors @ dots), bias + output_rate * float(
        errors.sum()
    )


def _with_headers(shards: DataFrame) -> DataFrame:
    """Prepend a header row with a null shard ID and no texts to each non-empty partition.

    The header is joined to every vector. Its lists are empty rather than null because Spark takes quadratic time
    to write a run of null lists to Arrow.
    """

    def add_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(batches):
            if not batch_idx:
                yield pa.RecordBatch.from_pylist(
                    [{"indices": [], "text_seed": []}], batch.schema
                )
            yield batch

    return shards.mapInArrow(add_header, _SHARD_SCHEMA)


def _unpack_shard_texts(row: pa.RecordBatch, sampling_round: int) -> pa.RecordBatch:
    seeds = arrays.random_bits(row["text_seed"].flatten().to_numpy(), sampling_round)
    return pa.record_batch({"indices": row["indices"].flatten(), "text_seed": seeds})


class _Shard:
    """Task-local texts with a replica of the parameters for ``words``, or for all words if ``words`` is None."""

    def __init__(
        self,
        texts: Sequence[pa.RecordBatch],
        words: pa.Array | None,
        vectors: np.ndarray,
        scale_and_bias: np.ndarray,
        settings: EmbeddingSettings,
        greatest_index: int,
    ):
        self._settings = settings
        self._texts = texts
        self._greatest_index = greatest_index
        self._words = words
        self._vectors = vectors
        self._scale, self._bias = scale_and_bias.tolist()

    def train(self, pass_no: int, dtype: type) -> Iterator[arrays.Columns]:
        """Train for one pass over the pairs and yield each word's parameters, with its pair count as the weight."""
        rng = np.random.default_rng([self._settings.seed, pass_no])
        weights = np.zeros(len(self._vectors), np.float32)
        for pair_indices, labels in self._pairs():
            weights += np.bincount(pair_indices.ravel(), minlength=len(weights))
            weights[0] += len(labels)
            order = rng.permutation(len(labels))
            for minibatch in self._minibatches(
                pair_indices.take(order, axis=1), labels.take(order)
            ):
                self._scale, self._bias = descend(
                    self._vectors,
                    self._scale,
                    self._bias,
                    *minibatch,
                    self._settings.learning_rate,
                )
        if self._words is None:
            weights = np.maximum(weights, _TOKEN_WEIGHT)
        output_rows = np.flatnonzero(weights)
        for block in np.split(
            output_rows, range(BLOCK_ROWS, len(output_rows), BLOCK_ROWS)
        ):
            scale_and_bias = np.tile(
                np.float32([self._scale, self._bias]), (len(block), 1)
            )
            parameters = arrays.pack_rows(
                np.hstack([self._vectors[block], scale_and_bias]), dtype
            )
            indices = block if self._words is None else self._words.take(block)
            yield {"idx": indices, "vector": parameters, "weight": weights[block]}

    def measure(self) -> Iterator[arrays.Columns]:
        """Yield the pair count, positive pair count and total cross-entropy loss."""
        num_pairs, num_positives, loss = 0, 0, 0.0
        for pair_indices, labels in self._pairs():
            dots = [
                np.vecdot(*self._vectors.take(batch, axis=0))
                for batch, _ in self._minibatches(pair_indices, labels)
            ]
            loss += arrays.cross_entropy(
                self._scale * np.concatenate(dots) + self._bias, labels
            )
            num_pairs = num_pairs + len(labels)
            num_positives = num_positives + np.count_nonzero(labels)
        yield {"pairs": [num_pairs], "positives": [num_positives], "loss": [loss]}

    def _pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of pairs and labels, with centers and contexts as two rows of local vector indices."""
        for texts in arrays.pieces(self._texts, "indices"):
            seeds = texts["text_seed"].to_numpy()
            pairs = generate_training_pairs(
                texts["indices"], seeds, self._settings.pairs, self._greatest_index
            )
            if len(pairs.label):
                indices = np.concatenate([pairs.center, pairs.context])
                local_indices = (
                    indices
                    if self._words is None
                    else pc.index_in(indices, self._words).to_numpy()
                )
                yield local_indices.reshape(2, -1), pairs.label

    def _minibatches(
        self, pair_indices: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = self._settings.batch_size
        return (
            (pair_indices[:, i : i + size], labels[i : i + size])
            for i in range(0, len(labels), size)
        )


_ShardWork = Callable[[_Shard], Iterator[arrays.Columns]]


class EmbeddingTrainer:
    """Trains word vectors on ``(id, message)`` rows, one pass at a time.

    A ``message`` is either a string or an array of tokens.

    Parameters are stored in a checkpointed ``(idx, vector)`` table, with a scale and bias appended to each vector.
    The model uses the scale and bias from the unknown word's row, which is in every shard but in no training pair.
    """

    def __init__(
        self, messages: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
    ):
        self.settings = settings
        self.passes_made = 0
        if settings.by_frequency:
            self.vocabulary = build_ranked_vocabulary(messages, settings.min_count)
        else:
            self.vocabulary = build_vocabulary(
                messages, settings.min_count, by_frequency=False
            )
        texts = add_text_seeds(messages, self.vocabulary, settings.seed)
        num_rows = messages.count()
        wave_rows = min(num_rows, settings.rows_per_wave)
        rows_per_task = settings.rows_per_task
        self._tasks = max(math.ceil(wave_rows / rows_per_task), 1)
        max_replicas = self._affordable_copies(wave_rows / max(num_rows, 1))
        self._copies_all = max_replicas < self._tasks
        if self._copies_all:
            self._tasks = max_replicas
            rows_per_task = math.ceil(wave_rows / max_replicas)
        self._keep(self._initial_parameters())
        waves = shuffle_into_waves(
            texts, num_rows, settings.seed, rows_per_task, settings.rows_per_wave
        )
        self._waves = [
            self._store(_build_shards(wave, settings.shard_words)) for wave in waves
        ]

    def train_pass(self) -> None:
        """Run one training pass over all texts."""
        for shards in self._waves:
            self._train_wave(shards)
        self.passes_made += 1

    def loss(self) -> DataFrame:
        """Return the current ``(pass_no, positives, negatives, loss)`` row, or no rows if there are no pairs."""
        wave_metrics = (
            self._over_shards(shards, _Shard.measure, _METRICS_SCHEMA)
            for shards in self._waves
        )
        summary = reduce(DataFrame.union, wave_metrics).agg(
            F.lit(self.passes_made).alias("pass_no"),
            F.sum("positives").alias("positives"),
            (F.sum("pairs") - F.sum("positives")).alias("negatives"),
            F.try_divide(F.sum("loss"), F.sum("pairs")).alias("loss"),
        )
        return checkpoint(summary.where(F.col("positives") > 0))

    def vectors(self) -> DataFrame:
        """Return the current ``(word, occurrences, vector)`` for every known word."""

        def unpack_vectors(batch: pa.RecordBatch) -> arrays.Columns:
            vectors = arrays.unpack_rows(batch["vector"])[:, :-2]
            return {
                **arrays.batch_to_columns(batch),
                "vector": arrays.from_matrix(vectors),
            }

        packed = self.vocabulary.known.join(self._parameters.hint("merge"), "idx")
        return arrays.map_batches(
            packed,
            unpack_vectors,
            "word string, occurrences bigint, vector array<float>",
        )

    def _affordable_copies(self, wave_fraction: float) -> int:
        """Return how many tasks per wave can emit replicas while keeping shuffle size linear in corpus size."""
        vocab_size = self.vocabulary.greatest_index + 1
        table_bytes = (
            vocab_size * (self.settings.dimensions + 2) * np.float32().itemsize
        )
        if (
            table_bytes > _MAX_REPLICA_BYTES
            or self._tasks * table_bytes <= _SPARE_COPY_BYTES
        ):
            return self._tasks
        (num_words,) = self.vocabulary.table.agg(total("occurrences")).first()
        return max(
            _SPARE_COPY_BYTES // table_bytes,
            math.ceil(num_words * wave_fraction / vocab_size / _WORDS_PER_REPLICA),
            1,
        )

    def _keep(self, parameters: DataFrame) -> None:
        self._parameters = checkpoint(parameters)
        self._lookup = (
            None if self._copies_all else LookupTable(self._parameters, "idx")
        )

    def _store(self, shards: DataFrame) -> DataFrame:
        if self._copies_all:
            return checkpoint_and_clean_shuffles(_with_headers(shards))
        if self._lookup.is_broadcast:
            return checkpoint_and_clean_shuffles(shards)
        bucket_spec = (
            "shard_id",
            min(self._tasks, MAX_BUCKETS),
            new_folder(shards.sparkSession, "shards"),
        )
        write_buckets(shards, *bucket_spec)
        return read_buckets(shards.sparkSession, shards.schema, *bucket_spec)

    def _train_wave(self, shards: DataFrame) -> None:
        pass_no = self.passes_made
        previous_lookup = self._lookup
        # After many local steps, replicas diverge by far more than the float16 rounding error.
        dtype = np.float16 if self._copies_all else np.float32
        replicas = self._over_shards(
            shards, lambda shard: shard.train(pass_no, dtype), _REPLICA_SCHEMA
        )
        if not self._copies_all:
            # Give the previous vectors a negligible weight, so they only matter for words that no shard updated.
            replicas = replicas.union(
                self._parameters.withColumn(
                    "weight", F.lit(_TOKEN_WEIGHT).cast("float")
                )
            )
        averaged = weighted_mean_vectors(replicas, "idx", self._tasks, dtype)
        self._keep(averaged)
        clean_shuffle_files(averaged)
        if previous_lookup:
            previous_lookup.release()

    def _initial_parameters(self) -> DataFrame:
        dimensions = self.settings.dimensions
        seed = np.array([self.settings.seed])

        def initialize_batch(batch: pa.RecordBatch) -> arrays.Columns:
            word_seeds = arrays.random_bits(seed, batch["idx"].to_numpy())
            uniform = (
                arrays.random_bits(word_seeds[:, None], np.arange(dimensions)) / 2.0**64
            )
            scale_and_bias = np.tile(_INITIAL_SCALE_AND_BIAS, (len(batch), 1))
            parameters = np.hstack([INITIAL_RANGE * (2 * uniform - 1), scale_and_bias])
            return {"idx": batch["idx"], "vector": arrays.pack_rows(parameters)}

        return arrays.map_batches(
            self.vocabulary.table.select("idx"), initialize_batch, _PARAMETER_SCHEMA
        )

    def _over_shards(
        self, shards: DataFrame, shard_fn: _ShardWork, schema: str
    ) -> DataFrame:
        # Subsampling drops most pairs, so resample on each pass. Without it, every pass uses the same pairs.
        sampling_round = self.passes_made if self.settings.pairs.subsample else 0
        map_shards = (
            self._with_copy_per_task if self._copies_all else self._with_copy_per_shard
        )
        return map_shards(shards, shard_fn, schema, sampling_round)

    def _with_copy_per_shard(
        self, shards: DataFrame, shard_fn: _ShardWork, schema: str, sampling_round: int
    ) -> DataFrame:
        settings = self.settings
        greatest_index = self.vocabulary.greatest_index
        build_batch = arrays.make_batch_builder(schema)

        def get_lookup_keys(batch: pa.RecordBatch) -> pa.ListArray:
            texts_by_shard = (
                _unpack_shard_texts(row, sampling_round)
                for row in arrays.slice_batches([batch], 1)
            )
            words = [
                _get_required_words(texts, greatest_index, settings.pairs)
                for texts in texts_by_shard
            ]
            return arrays.build_list_array(
                pa.concat_arrays(words), list(map(len, words))
            )

        def process_shard(
            row: pa.RecordBatch, matches: LookupMatches
        ) -> arrays.Columns:
            parameters = arrays.unpack_rows(
                matches.entries["vector"].take(matches.positions)
            )
            replica = matches.keys, parameters[:, :-2].copy(), parameters[0, -2:]
            results = shard_fn(
                _Shard(
                    [_unpack_shard_texts(row, sampling_round)],
                    *replica,
                    settings,
                    greatest_index,
                )
            )
            return arrays.batch_to_columns(pa.concat_batches(map(build_batch, results)))

        return self._lookup.map(
            shards,
            get_lookup_keys,
            process_shard,
            schema,
            block_rows=1,
            block_id=F.col("shard_id"),
        )

    def _with_copy_per_task(
        self, shards: DataFrame, shard_fn: _ShardWork, schema: str, sampling_round: int
    ) -> DataFrame:
        settings = self.settings
        greatest_index = self.vocabulary.greatest_index
        build_batch = arrays.make_batch_builder(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            texts, vocab_size = [], greatest_index + 1
            vectors, scale_and_bias = (
                np.empty((vocab_size, width), np.float32)
                for width in (settings.dimensions, 2)
            )
            for batch in batches:
                if len(vector_rows := batch.filter(batch["idx"].is_valid())):
                    indices = vector_rows["idx"].to_numpy()
                    parameters = arrays.unpack_rows(vector_rows["vector"])
                    vectors[indices], scale_and_bias[indices] = (
                        parameters[:, :-2],
                        parameters[:, -2:],
                    )
                texts += [
                    _unpack_shard_texts(row, sampling_round)
                    for row in arrays.slice_batches(
                        [batch.filter(batch["idx"].is_null())], 1
                    )
                ]
            if texts:
                yield from map(
                    build_batch,
                    shard_fn(
                        _Shard(
                            texts,
                            None,
                            vectors,
                            scale_and_bias[0],
                            settings,
                            greatest_index,
                        )
                    ),
                )

        # This join runs one task per shard partition, each reading the stored vectors directly. Vectors match only
        # the partition's header row, and shards match only the single null row, so no task gets duplicates.
        null_row = shards.sparkSession.range(0, 1, 1, 1).select(
            F.lit(None).cast("int"), F.lit(None).cast("binary")
        )
        streamed = (
            self._parameters.union(null_row).coalesce(1).hint("shuffle_replicate_nl")
        )
        return streamed.join(
            shards, F.col("idx").isNull() != F.col("shard_id").isNull()
        ).mapInArrow(process_partition, schema)


def train_word_vectors(
    messages: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Train word vectors on ``(id, message)`` rows and return ``(word, occurrences, vector)``."""
    trainer = EmbeddingTrainer(messages, settings)
    for _ in range(settings.passes):
        trainer.train_pass()
    return trainer.vectors()
