"""Find near-duplicate embeddings with a subspace pigeonhole join (see ``subspaces``), with no false negatives.

1. Deduplicate identical vectors, then rotate each distinct vector and split it into blocks.
2. Run a range self-join on each block, cell by cell, shuffling only that block's slice of the code. Large cells
   are split into parts, and a task compares one pair of parts (a tile) at a time.
3. Fetch the full vectors for the candidates in each tile and verify their cosine similarity. A candidate pair is
   assigned to the first block that produces it, so it appears only once across all blocks.

Pairs are never shuffled. Each task emits a link count per vector and one edge that preserves connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.functions.columns import deterministic_uniform
from flaretag.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    to_padded_matrix,
    matrix_to_binary,
)
from flaretag.llm.components import connected_components, compute_spanning_edges
from flaretag.llm.corpus import salted_join, get_shuffle_partitions, write_staging_table
from flaretag.llm.subspaces import (
    MAX_BLOCK_WIDTH,
    KdTreeCells,
    RangeMatcher,
    Subspaces,
    rescale_vectors,
)

_SAMPLES_PER_CELL = 32
_ROUTES_PER_BATCH = 1 << 21
_TILES_PER_TASK = 256
_SLAB_ROWS, _SLAB_COLUMNS = 256, 1024

_TILE_KEYS = ("cell", "first_part", "second_part")
_PACKET_SCHEMA = "cell int, part int, partners int, keys binary, points binary"
_CANDIDATE_SCHEMA = "cell int, first_part int, second_part int, part int, key bigint"
_EDGE_SCHEMA = "key bigint, links bigint, linked_to bigint"


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Deduplication settings. Vectors are linked when their cosine similarity is at least ``min_cosine``.

    The other fields affect performance only, never the result. They cap the dimensions per block, the vectors per
    part of a cell, and the size in bytes of the code sample used to build the cells.
    """

    min_cosine: float = 0.9
    block_dimensions: int = 16
    part_size: int = 16_384
    sample_bytes: int = 16 << 20

    def __post_init__(self):
        if not (
            -1 <= self.min_cosine <= 1 <= self.block_dimensions <= MAX_BLOCK_WIDTH
            and self.part_size >= 1
        ):
            raise ValueError(f"invalid settings: {self}")


def find_embedding_duplicates(
    embeddings: DataFrame, settings: EmbeddingDedupSettings = EmbeddingDedupSettings()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each row of a table with ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows linked directly to the row, using double-precision cosine similarity.
    ``component_id`` is the smallest id in its connected component, and ``kept`` is true if that is the row's own id.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked. Shorter vectors
    are zero-padded. Identical vectors are always linked, so duplicate rows link to each other and get the same
    result. A null id is the component id only if the component has no other id. No other columns are read, and
    empty input returns an empty result.
    """
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    hashed = embeddings.select(
        F.col("vec_id").cast("long"),
        vector,
        F.when(is_valid, _hash_vector(vector)).alias("digest"),
    )
    dimensions = hashed.agg(F.max(F.array_size(vector))).first()[0] or 1
    subspaces = Subspaces.of(dimensions, settings.block_dimensions, settings.min_cosine)
    distinct_vectors = _deduplicate_vectors(hashed.where(is_valid), subspaces)
    candidates = _range_join(distinct_vectors, subspaces, settings)
    edges = write_staging_table(
        _verify_candidates(
            candidates, distinct_vectors, subspaces, settings.min_cosine
        ),
        "vector-links",
    )

    roots = connected_components(
        edges.selectExpr("key AS node", "linked_to AS other")
    ).withColumnRenamed("node", "key")
    by_key = edges.unionByName(roots, allowMissingColumns=True).groupBy("key")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    members = write_staging_table(
        distinct_vectors.join(
            by_key.agg(F.sum("links").alias("links"), F.max("root").alias("root")),
            "key",
            "left",
        )
        .where(n_links > 0)
        .select(
            "digest",
            "first_id",
            n_links.alias("n_links"),
            F.coalesce("root", "key").alias("root"),
        ),
        "members",
    )
    assignments = salted_join(
        members,
        members.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(hashed.drop("embedding"), assignments, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return F.array(*(F.xxhash64(F.lit(seed), vector) for seed in range(2)))


def _deduplicate_vectors(df: DataFrame, subspaces: Subspaces) -> DataFrame:
    """Write a staging table with one row per distinct ``embedding``, a unique ``key`` and its ``code``."""
    counted = df.groupBy("embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )

    def encode(batch: pa.RecordBatch) -> arrays.Columns:
        return {
            **arrays.batch_to_columns(batch),
            "code": matrix_to_binary(
                subspaces.encode(to_padded_matrix(batch["embedding"]))
            ),
        }

    encoded = arrays.map_batches(
        counted, encode, counted.withColumn("code", F.lit(b"")).schema, "embedding"
    )
    key_columns = {
        "key": F.monotonically_increasing_id(),
        "digest": _hash_vector(F.col("embedding")),
    }
    return write_staging_table(encoded.withColumns(key_columns), "vectors")


def _unpack_matrix(packed: pa.Array, dtype: type, width: int) -> np.ndarray:
    return to_byte_buffer(packed)[0].view(dtype).reshape(-1, width)


class _Grid:
    """The k-d tree cells of all blocks. Cell ``n`` belongs to block ``n`` modulo the number of blocks."""

    def __init__(
        self,
        distinct_vectors: DataFrame,
        subspaces: Subspaces,
        settings: EmbeddingDedupSettings,
    ):
        vector_count = distinct_vectors.count()
        code_bytes = subspaces.count * subspaces.width
        max_depth = (
            settings.sample_bytes // (code_bytes * _SAMPLES_PER_CELL * 2)
        ).bit_length()
        depth = min(
            (max(vector_count - 1, 0) // settings.part_size).bit_length(), max_depth
        )
        is_sampled = deterministic_uniform(F.col("key")) * vector_count < (
            _SAMPLES_PER_CELL << depth
        )
        sample_batch = arrays.table_to_batch(
            distinct_vectors.where(is_sampled).select("code").toArrow()
        )
        sample = _unpack_matrix(sample_batch["code"], np.int8, code_bytes)
        self.cell_count = subspaces.count << depth
        self._subspaces = subspaces
        self._trees = [
            KdTreeCells(subspaces.block(sample, block_idx), depth)
            for block_idx in range(subspaces.count)
        ]

    def routes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded chunks of keys, their points in one block, cell ids and replica flags (0 in the home cell)."""
        subspaces = self._subspaces
        for batch in arrays.slice_batches(
            batches, max(_ROUTES_PER_BATCH // self._trees[0].count, 1)
        ):
            keys = batch["key"].to_numpy()
            codes = _unpack_matrix(
                batch["code"], np.int8, subspaces.count * subspaces.width
            )
            for block_idx, tree in enumerate(self._trees):
                points = subspaces.block(codes, block_idx)
                rows, cells, is_home = tree.route(points, subspaces.budget)
                yield keys[rows], points[rows], cells * subspaces.count + block_idx, (
                    ~is_home
                ).astype(int)


def _partition_vectors(
    distinct_vectors: DataFrame, subspaces: Subspaces, settings: EmbeddingDedupSettings
) -> tuple[DataFrame, int]:
    """Split each cell into parts, and return their packed keys and points along with the total tile count.

    A cell's first parts hold its home vectors, and the rest hold replicas from other cells. Each part is compared
    with the first ``partners`` parts of its cell, since replicas need not be compared with each other.
    """
    sc = distinct_vectors.sparkSession.sparkContext
    encoded = distinct_vectors.select("key", "code")
    grid = sc.broadcast(_Grid(distinct_vectors, subspaces, settings))
    build_batch = arrays.make_batch_builder(_PACKET_SCHEMA)

    def count_per_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * grid.value.cell_count, np.int64)
        for _, _, cells, is_replica in grid.value.routes(batches):
            counts += np.bincount(2 * cells + is_replica, minlength=len(counts))
        yield pa.record_batch(
            {"side": np.flatnonzero(counts), "crowd": counts[counts > 0]}
        )

    cell_sizes = (
        encoded.mapInArrow(count_per_cell, "side bigint, crowd bigint")
        .groupBy("side")
        .sum("crowd")
        .toArrow()
    )
    part_counts = np.zeros((grid.value.cell_count, 2), np.int64)
    part_counts.flat[cell_sizes[0].to_numpy()] = -(
        -cell_sizes[1].to_numpy() // settings.part_size
    )

    def assign_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, points, cells, is_replica in grid.value.routes(batches):
            hashes = (arrays.random_bits(keys, 0) >> 1).view(np.int64)
            part_ids = (
                cells << 32
                | hashes % part_counts[cells, is_replica]
                + is_replica * part_counts[cells, 0]
            )
            order = np.argsort(part_ids, kind="stable")
            unique_part_ids, starts = np.unique(part_ids[order], return_index=True)
            (cell, part), offsets = np.divmod(unique_part_ids, 1 << 32), np.append(
                starts, len(order)
            )
            home_parts, replica_parts = part_counts[cell].T
            yield build_batch(
                {
                    "cell": cell,
                    "part": part,
                    "partners": home_parts + (part < home_parts) * replica_parts,
                    "keys": from_byte_buffer(keys[order], offsets * keys.itemsize),
                    "points": from_byte_buffer(
                        points[order], offsets * subspaces.width
                    ),
                }
            )

    n_home, n_replica = part_counts.T
    return encoded.mapInArrow(assign_parts, _PACKET_SCHEMA), int(
        (n_home * (n_home + 1) // 2 + n_home * n_replica).sum()
    )


def _range_join(
    distinct_vectors: DataFrame, subspaces: Subspaces, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Return, for each tile, the vectors within the distance budget of another vector in that tile."""
    packets, tile_count = _partition_vectors(distinct_vectors, subspaces, settings)
    build_batch = arrays.make_batch_builder(_CANDIDATE_SCHEMA)

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = arrays.table_to_batch(tile.sort_by("part"))
        keys, offsets = to_byte_buffer(tile["keys"])
        keys = keys.view(np.int64)
        packet_indices = arrays.owners(np.diff(offsets) // 8)
        matcher = RangeMatcher(
            _unpack_matrix(tile["points"], np.int8, subspaces.width), subspaces.budget
        )
        members = tile.select([*_TILE_KEYS, "part"]).take(packet_indices)
        is_candidate = np.zeros(len(keys), bool)
        for rows, columns, _ in _find_candidate_pairs(members, matcher):
            is_candidate[rows] = is_candidate[columns] = True
        return pa.table(
            build_batch({**arrays.batch_to_columns(members), "key": keys}).filter(
                is_candidate
            )
        )

    partition_count = max(
        min(tile_count, get_shuffle_partitions(distinct_vectors)),
        math.ceil(tile_count / _TILES_PER_TASK),
        1,
    )
    return (
        packets.where(F.col("partners") > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {
                "first_part": F.least("part", "partner"),
                "second_part": F.greatest("part", "partner"),
            }
        )
        .repartition(partition_count, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(join_tile, _CANDIDATE_SCHEMA)
    )


def _find_candidate_pairs(
    members: pa.RecordBatch, matcher: RangeMatcher
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each in-range pair of a tile once. ``members`` must be sorted by ``part``.

    Pairs are yielded as row indices, column indices and a small boolean mask with no all-false row or column.
    """
    first_part, second_part = (members[name][0].as_py() for name in _TILE_KEYS[1:])
    first_part_size = int(
        np.searchsorted(members["part"].to_numpy(), first_part, "right")
    )
    for row_start in range(0, first_part_size, _SLAB_ROWS):
        for col_start in range(
            row_start if first_part == second_part else first_part_size,
            len(members),
            _SLAB_COLUMNS,
        ):
            is_close = matcher.close(
                np.s_[row_start : min(row_start + _SLAB_ROWS, first_part_size)],
                np.s_[col_start : col_start + _SLAB_COLUMNS],
            )
            is_close = np.triu(is_close, 1) if col_start == row_start else is_close
            if len(rows := np.flatnonzero(is_close.any(axis=1))):
                columns = np.flatnonzero(is_close[rows].any(axis=0))
                yield row_start + rows, col_start + columns, is_close[rows][:, columns]


def _verify_candidates(
    candidates: DataFrame,
    distinct_vectors: DataFrame,
    subspaces: Subspaces,
    min_cosine: float,
) -> DataFrame:
    """Verify cosine similarity and return, per tile and vector, its linked row count and local component root."""
    build_batch = arrays.make_batch_builder(_EDGE_SCHEMA)

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = arrays.table_to_batch(tile.sort_by("part"))
        codes = _unpack_matrix(tile["code"], np.int8, subspaces.count * subspaces.width)
        block_indices = range(tile["cell"][0].as_py() % subspaces.count + 1)
        *earlier_matchers, current_matcher = (
            RangeMatcher(subspaces.block(codes, block_idx), subspaces.budget)
            for block_idx in block_indices
        )
        (vectors, norms), copies = (
            rescale_vectors(to_padded_matrix(tile["embedding"])),
            tile["copies"].to_numpy(),
        )
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for rows, columns, adjacency in _find_candidate_pairs(tile, current_matcher):
            for matcher in earlier_matchers:
                adjacency &= ~matcher.close(rows, columns)
            if adjacency.any():
                adjacency &= (
                    vectors[rows]
                    @ vectors[columns].T
                    / np.outer(norms[rows], norms[columns])
                    >= min_cosine
                )
                link_counts[rows] += adjacency @ copies[columns]
                link_counts[columns] += copies[rows] @ adjacency
                roots = _merge_components(roots, rows, columns, adjacency)
        keys = tile["key"].to_numpy()
        return pa.table(
            build_batch(
                {"key": keys, "links": link_counts, "linked_to": keys[roots]}
            ).filter(link_counts > 0)
        )

    # The hint keeps Spark from broadcasting a table that grows with the input.
    candidate_vectors = candidates.join(
        distinct_vectors.select("key", "embedding", "code", "copies").hint("merge"),
        "key",
    )
    return candidate_vectors.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, _EDGE_SCHEMA
    )


def _merge_components(
    roots: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge linked components and return the updated ``roots``. Only a few edges of a dense matrix are traversed."""
    while (cross_edges := adjacency & (roots[rows, None] != roots[columns])).any():
        active_rows = np.flatnonzero(cross_edges.any(axis=1))
        active_columns = np.flatnonzero(cross_edges.any(axis=0))
        left = rows[
            np.concatenate([active_rows, cross_edges[:, active_columns].argmax(axis=0)])
        ]
        right = columns[
            np.concatenate([cross_edges[active_rows].argmax(axis=1), active_columns])
        ]
        root_map, (children, parents) = np.arange(len(roots)), compute_spanning_edges(
            roots[left], roots[right]
        )
        root_map[children] = parents
        roots = root_map[roots]
    return roots
