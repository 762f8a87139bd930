"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparisons.

A tile holds distinct fingerprints with the same population count (popcount). Hamming distances between two
tiles are computed for all pairs with NumPy's XOR and bit count. Tiles whose popcounts differ by more than
the radius cannot contain a matching pair and are skipped.

Pruning by popcount alone would leave a third of all pairs. Tiles are therefore built within hash buckets
(cells), whose number grows with the corpus. When split into ``radius + 1`` blocks, matching fingerprints
agree on at least one whole block. Each block is hashed to one cell, so no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.llm.batches import map_texts
from flaretag.llm.components import connected_components, compute_spanning_edges
from flaretag.llm.corpus import (
    salted_join,
    document_key,
    select_texts,
    join_findings,
    exclude_documents,
)
from flaretag.session import checkpoint

_BITS = 64
_SHINGLES_PER_VOTE = (1 << 16) - 1


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Fingerprints match if their Hamming distance is at most ``radius``.

    ``cell_size`` is the target number of fingerprints per cell. Cells with more than twice that many have
    their tiles split. It only affects performance, never the result.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    cell_size: int = 4096

    def __post_init__(self):
        if self.shingle_words < 1 or self.cell_size < 1 or not 0 <= self.radius < _BITS:
            raise ValueError(f"invalid settings: {self}")


def compute_fingerprint(text: bytes, settings: SimHashSettings) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                words[offset:]
                for offset in range(min(settings.shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def fingerprint_documents(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``(doc, fingerprint)`` for every row."""

    def fingerprint_batch(texts: pa.Array) -> arrays.Columns:
        return {
            "fingerprint": [
                compute_fingerprint(text, settings)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        }

    return map_texts(
        select_texts(docs).select(document_key(), "text"),
        fingerprint_batch,
        "fingerprint bigint",
    )


def build_fingerprint_edges(
    distinct_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct fingerprints, with the same connectivity as all matching pairs."""
    tiles_df = _build_tiles(distinct_df, settings)
    probe_tiles_df = (
        tiles_df.withColumn(
            "gap", F.explode(F.sequence(F.lit(0), F.lit(settings.radius)))
        )
        .withColumn("first_part", F.when(F.col("gap") == 0, F.col("part")).otherwise(0))
        .select(
            "cell",
            (F.col("population") + F.col("gap")).alias("population"),
            F.explode(F.sequence("first_part", F.col("parts") - 1)).alias("part"),
            F.col("members").alias("others"),
        )
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = zip(
                *(
                    (tile.values.to_numpy() for tile in batch[name])
                    for name in ("members", "others")
                )
            )
            edges = [
                _compare_tiles(left, right, settings.radius)
                for left, right in tile_pairs
            ]
            if edges:
                yield pa.record_batch(
                    list(compute_spanning_edges(*map(np.concatenate, zip(*edges)))),
                    ["node", "other"],
                )

    tile_pairs_df = tiles_df.join(
        probe_tiles_df, ["cell", "population", "part"]
    ).select("members", "others")
    return tile_pairs_df.mapInArrow(compare_tile_pairs, "node bigint, other bigint")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Fingerprints are
    deduplicated before comparison.
    """
    fingerprints_df = checkpoint(fingerprint_documents(docs, settings))
    members_df = _assign_components(fingerprints_df, settings)
    representatives_df = salted_join(
        members_df.select("fingerprint", "root"),
        _select_representatives(members_df),
        "root",
    )
    components_df = representatives_df.select(
        "fingerprint", F.col("doc.doc_id").alias("component_id")
    )
    return salted_join(fingerprints_df, components_df, "fingerprint").select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all columns. If it is duplicated, keep one copy."""
    fingerprints_df = checkpoint(fingerprint_documents(docs, settings))
    representatives_df = _select_representatives(
        _assign_components(fingerprints_df, settings)
    ).select("doc", F.lit(True).alias("leads"))
    doc_counts_df = (
        fingerprints_df.groupBy("doc").count().join(representatives_df, "doc", "left")
    )
    duplicates_df = checkpoint(doc_counts_df.where("leads IS NULL OR count > 1"))
    unique_df = exclude_documents(docs, duplicates_df)
    duplicated_representatives_df = duplicates_df.where("leads").select("doc", "leads")
    if duplicated_representatives_df.isEmpty():
        return unique_df
    return unique_df.union(
        join_findings(docs, duplicated_representatives_df)
        .where("leads")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def _build_tiles(distinct_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``(cell, population, part, parts, members)``, with each tile of a cell split into ``parts`` parts."""
    num_blocks = settings.radius + 1
    num_cells = max(math.ceil(distinct_df.count() / settings.cell_size), 1)
    masks = np.array(
        [
            sum(1 << bit for bit in range(block, _BITS, num_blocks))
            for block in range(num_blocks)
        ],
        np.uint64,
    )
    cell_ids = (
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(num_cells))
        * num_blocks
        + block
        for block, mask in enumerate(masks.view(np.int64).tolist())
    )
    bucketed_df = distinct_df.select(
        "fingerprint", F.explode(F.array(*cell_ids)).alias("cell")
    )
    part_counts_df = bucketed_df.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * settings.cell_size)).alias("parts")
    )
    tile_keys = F.bit_count("fingerprint").alias("population"), F.pmod(
        F.xxhash64("fingerprint"), "parts"
    ).alias("part")
    members = F.collect_list("fingerprint").alias("members")
    return checkpoint(
        salted_join(bucketed_df, part_counts_df, "cell")
        .groupBy("cell", *tile_keys, "parts")
        .agg(members)
    )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    return compute_spanning_edges(left[rows], right[columns])


def _assign_components(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and the ``root`` of its connected component."""
    first_doc = F.min(
        F.struct(F.col("doc.doc_id").isNull().alias("lacks_id"), "doc")
    ).alias("first")
    distinct_df = checkpoint(fingerprints_df.groupBy("fingerprint").agg(first_doc))
    roots_df = connected_components(
        build_fingerprint_edges(distinct_df, settings)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _select_representatives(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy("root").agg(F.min("first")["doc"].alias("doc"))
