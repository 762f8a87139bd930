"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Anchors are partitioned into blocks and clustered within each block, and all rows are partitioned into shards.
Each task searches one shard for one block, both bounded in size regardless of label skew or duplicates. Within a
task, each cluster scans its shared list (see ``shared_lists``). Shards are searched in waves of increasing size.
Earlier waves raise the score threshold for later ones, whose scans then stop sooner and return only improvements.

Scores are integer inner products, so ranks and ties are exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.functions.columns import total
from flaretag.llm.batches import to_padded_matrix
from flaretag.llm.corpus import write_staging_table
from flaretag.llm.shared_lists import (
    LabeledVectors,
    RangeQueries,
    InnerProductIndex,
    spherical_kmeans,
)
from flaretag.operators.partitioning import top_n_per_group

_MAX_SCORE = 1 << 62
_MIN_ROWS_PER_SHARD = 1024
_SEARCHES_PER_SCAN = 1024
_WAVE_GROWTH = 8

_SEARCH_KEYS = ("anchor_no", "search_no")
_SEARCH_RESULT_SCHEMA = "anchor_no bigint, search_no int, found_id bigint, score bigint"


@dataclass(frozen=True)
class MiningSettings:
    """Settings for selecting the top ``positives`` per anchor and the top ``negatives`` per positive.

    Negatives must score between ``min_percent`` and ``max_percent`` of the positive's score, inclusive. Each vector
    element ``x`` is quantized to ``floor(scale * x)``. ``cluster_size`` (the typical number of anchors sharing a
    list) and ``tile_values`` (the number of vector elements per block or shard) affect performance only.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    cluster_size: int = 64
    tile_values: int = 1 << 22

    def __post_init__(self):
        sizes = (
            self.positives,
            self.negatives,
            self.scale,
            self.cluster_size,
            self.tile_values,
        )
        if min(sizes) < 1 or not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(f"invalid settings: {self}")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Search all rows and return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``; other columns are read only by ``is_anchor``.
    An anchor's positives are the highest-scoring rows with the same label, with ties broken by the smaller id.
    ``rank`` numbers each positive's negatives from 1 in the same order. A positive with no negatives produces no
    rows, which is always the case when its score is below zero.

    A row is excluded if its id, label or vector is null, if an element is null or non-finite, or if its norm is so
    large that scores could overflow 64 bits. Shorter vectors are zero-padded. Rows are not deduplicated: duplicate
    anchors get the same results, and duplicate matches each get their own rank. A row with the anchor's own id is
    never its positive or negative. Empty input returns an empty result.
    """
    index = _Index(
        write_staging_table(
            _quantize(embeddings, is_anchor, settings.scale), "quantized"
        ),
        settings,
    )
    unbounded_query = {
        "search_no": F.lit(0),
        "low": F.lit(-_MAX_SCORE),
        "high": F.lit(_MAX_SCORE),
    }
    positives = index.search(
        index.anchors.withColumns(unbounded_query), True, settings.positives
    ).select(
        "anchor_no",
        F.col("rank").alias("search_no"),
        F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    one_percent = F.col("positive_score").cast("decimal(20, 0)") / 100
    score_bounds = {
        "low": F.ceil(one_percent * settings.min_percent).cast("long"),
        "high": F.floor(one_percent * settings.max_percent).cast("long"),
    }
    pairs = positives.join(index.anchors, "anchor_no").withColumns(score_bounds)
    return pairs.join(
        index.search(pairs, False, settings.negatives), list(_SEARCH_KEYS)
    ).select(
        F.col("vec_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _quantize(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Quantize vectors to integers and return ``(row_no, vec_id, label, is_anchor, vector)`` for valid rows."""
    scaled_vector = F.transform("embedding", lambda x: x.cast("double") * scale).alias(
        "vector"
    )
    scaled_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        is_anchor.alias("is_anchor"),
        scaled_vector,
    )
    # A null element makes this null and a non-finite one makes it NaN or infinite, so both fail the filter below.
    score_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid_df = scaled_df.where(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (score_bound < _MAX_SCORE)
    )
    quantized_vector = F.transform("vector", lambda x: F.floor(x).cast("int"))
    return valid_df.withColumns(
        {"vector": quantized_vector, "row_no": F.monotonically_increasing_id()}
    )


class _Index:
    """Search index that assigns staged rows to a ``shard``, and ``anchors`` to a ``block`` and ``cluster``."""

    def __init__(self, rows: DataFrame, settings: MiningSettings):
        self._cores = rows.sparkSession.sparkContext.defaultParallelism
        row_size = F.size("vector") + 1
        row_count, total_size, total_anchor_size = rows.agg(
            F.count("*"), total(row_size), total(F.when(F.col("is_anchor"), row_size))
        ).first()
        usable_cores = min(self._cores, row_count // _MIN_ROWS_PER_SHARD)
        self._shards = max(
            math.ceil(total_size / settings.tile_values), usable_cores, 1
        )
        self._blocks = max(
            math.ceil(total_anchor_size * settings.positives / settings.tile_values), 1
        )
        self._rows = rows.select(
            "vec_id", "label", "vector", _hash_partition_id(self._shards).alias("shard")
        )
        anchors = rows.where("is_anchor").select(
            F.col("row_no").alias("anchor_no"),
            "vec_id",
            "label",
            "vector",
            _hash_partition_id(self._blocks).alias("block"),
        )
        self.anchors = write_staging_table(
            _with_clusters(anchors, settings.cluster_size), "anchors"
        )

    def search(self, queries: DataFrame, same_label: bool, limit: int) -> DataFrame:
        """Return the ranked top ``limit`` matches per query (an anchor with ``search_no``, ``low`` and ``high``)."""
        queries = queries.select(*self.anchors.columns, "search_no", "low", "high")
        top_matches, start = None, 0
        while start < self._shards:
            stop = min(max(start * _WAVE_GROWTH, self._cores), self._shards)
            if top_matches is None:
                matches = self._search_wave(queries, start, stop, same_label, limit)
            else:
                thresholds = top_matches.where(F.col("rank") == limit).select(
                    *_SEARCH_KEYS, "score"
                )
                narrowed_queries = queries.join(
                    thresholds, list(_SEARCH_KEYS), "left"
                ).withColumn("low", F.greatest("low", "score"))
                matches = self._search_wave(
                    narrowed_queries, start, stop, same_label, limit
                ).unionByName(top_matches.drop("rank"))
            top_matches = write_staging_table(
                top_n_per_group(
                    matches, _SEARCH_KEYS, [F.desc("score"), "found_id"], limit
                ),
                "found",
            )
            start = stop
        return top_matches

    def _search_wave(
        self, queries: DataFrame, start: int, stop: int, same_label: bool, limit: int
    ) -> DataFrame:
        """Return the matches for each block of queries against each shard in ``[start, stop)``."""
        tile_id = ((F.col("shard") - start) * self._blocks + F.col("block")).cast("int")
        shard_queries = queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
        )
        candidates = self._rows.where(F.col("shard").between(start, stop - 1))
        candidates = candidates.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(self._blocks - 1)))
        )
        tile_count = (stop - start) * self._blocks
        left, right = (
            df.withColumn("tile", tile_id).repartitionById(tile_count, "tile")
            for df in (shard_queries, candidates)
        )
        build_batch = arrays.make_batch_builder(_SEARCH_RESULT_SCHEMA)

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            empty_batch = build_batch(
                dict.fromkeys(("anchor_no", "search_no", "found_id", "score"), [])
            )
            matches = _search_tile(
                arrays.table_to_batch(block),
                arrays.table_to_batch(shard),
                same_label,
                limit,
            )
            return pa.Table.from_batches(
                [empty_batch, *map(build_batch, matches)]
            ).combine_chunks()

        return (
            left.groupBy("tile")
            .cogroup(right.groupBy("tile"))
            .applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
        )


def _hash_partition_id(partition_count: int) -> Column:
    return F.pmod(F.xxhash64("row_no"), F.lit(partition_count))


def _with_clusters(anchors: DataFrame, cluster_size: int) -> DataFrame:
    def assign_clusters(block: pa.Table) -> pa.Table:
        clusters = spherical_kmeans(
            to_padded_matrix(block["vector"].combine_chunks()), cluster_size
        )
        return block.append_column("cluster", pa.array(clusters, pa.int32()))

    return anchors.groupBy("block").applyInArrow(
        assign_clusters, anchors.withColumn("cluster", F.lit(None).cast("int")).schema
    )


def _search_tile(
    block: pa.RecordBatch, shard: pa.RecordBatch, same_label: bool, limit: int
) -> list[arrays.Columns]:
    ids, labels, vectors = (
        pa.concat_arrays([block[name], shard[name]])
        for name in ("vec_id", "label", "vector")
    )
    combined = LabeledVectors(
        ids.to_numpy(),
        labels.dictionary_encode().indices.to_numpy(),
        to_padded_matrix(vectors),
    )
    index = InnerProductIndex(combined.take(np.s_[len(block) :]), same_label, limit)
    results = []
    anchor_nos, search_nos, clusters, low, high = (
        block[name].to_numpy() for name in (*_SEARCH_KEYS, "cluster", "low", "high")
    )
    for cluster in np.unique(clusters):
        # Duplicate anchors can make a cluster arbitrarily large, so process its queries in chunks.
        members = np.flatnonzero(clusters == cluster)
        members = members[np.argsort(anchor_nos[members])]
        for chunk in np.array_split(
            members, math.ceil(len(members) / _SEARCHES_PER_SCAN)
        ):
            _, first_indices, anchor_indices = np.unique(
                anchor_nos[chunk], return_index=True, return_inverse=True
            )
            matches = index.walk(
                RangeQueries(
                    combined.take(chunk[first_indices]),
                    anchor_indices,
                    low[chunk],
                    high[chunk],
                )
            )
            query_indices = chunk[matches.search_nos]
            keys = {
                "anchor_no": anchor_nos[query_indices],
                "search_no": search_nos[query_indices],
            }
            results.append({**keys, "found_id": matches.ids, "score": matches.scores})
    return results
