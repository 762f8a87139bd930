"""Byte-pair encoding (BPE) merges for pre-tokens, using a min-heap over a linked list of bytes.

Each pre-token starts as a doubly linked list of its bytes. A heap holds the rank of every adjacent pair that
forms a vocabulary token. The lowest-ranked pair (leftmost on ties) is merged and the two resulting pairs are
pushed onto the heap, until no mergeable pairs remain.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from flaretag.llm.batches import to_byte_buffer
from flaretag.llm.perfect_hash import PerfectHash

# Pre-tokens shorter than these widths are bucketed by length and merged in vectorized batches.
_WIDTHS = (8, 16, 32, 64)
_MERGE_BATCH_SIZE = 4096

_REMOVED_ID = -1
_NO_PAIR = np.iinfo(np.int32).max


class BpeMerger:
    """Applies BPE merges using a vocabulary in which each token's index is both its id and its rank."""

    def __init__(self, tokens: Sequence[bytes]):
        self._ranks = ranks = {token: rank for rank, token in enumerate(tokens)}
        self._byte_ids = np.array(
            [ranks.get(bytes([byte]), _REMOVED_ID) for byte in range(256)], np.int32
        )
        if _REMOVED_ID in self._byte_ids:
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged_ids = np.array(
            [(_REMOVED_ID, _REMOVED_ID, _REMOVED_ID), *merges]
        ).T
        self._pair_hash = PerfectHash(_encode_pairs(left, right))
        slot_order = np.argsort(self._pair_hash.slots(_encode_pairs(left, right)))
        self._pair_in_slot = _encode_pairs(left, right)[slot_order]
        self._rank_in_slot = merged_ids[slot_order].astype(np.int32)

    def merge(self, pretokens: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pre-tokens and the token count of each."""
        data, offsets = to_byte_buffer(pretokens)
        # Each token's id is stored at the position of its first byte.
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        buckets = np.digitize(lengths, _WIDTHS)
        for bucket, width in enumerate(_WIDTHS):
            pretoken_indices = np.flatnonzero(buckets == bucket)
            for batch in np.split(
                pretoken_indices,
                range(_MERGE_BATCH_SIZE, len(pretoken_indices), _MERGE_BATCH_SIZE),
            ):
                is_byte = np.arange(width) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(width))[is_byte]
                rows = np.full(is_byte.shape, _REMOVED_ID, np.int32)
                rows[is_byte] = ids[positions]
                ids[positions] = self._merge_rows(rows)[is_byte]
        for pretoken_idx in np.flatnonzero(buckets == len(_WIDTHS)):
            ids[offsets[pretoken_idx] : offsets[pretoken_idx + 1]] = self._merge_one(
                pretokens[pretoken_idx].as_py()
            )
        token_starts = np.flatnonzero(ids != _REMOVED_ID)
        return ids[token_starts], np.diff(np.searchsorted(token_starts, offsets))

    def _merge_one(self, pretoken: bytes) -> list[int]:
        """Merge a single long pre-token. Heap entries made stale by an earlier merge are skipped when popped."""
        length, get_rank = len(pretoken), self._ranks.get
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(length - 1)
            if (rank := get_rank(pretoken[pos : pos + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if not middle or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pretoken[prev_pos[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < length
                and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        return [
            get_rank(pretoken[start:end]) if end else _REMOVED_ID
            for start, end in zip(range(length), next_pos)
        ]

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge a batch of short pre-tokens, one per row. Each row must end in at least one ``_REMOVED_ID``.

        Each row is a circular linked list with a tournament tree, stored level by level, that has one leaf per
        token and in which each node is the minimum of its two children. An updated pair therefore overwrites
        its old entry, and the last level holds the root of every row.
        """
        width = rows.shape[1]
        ids = rows.ravel()
        positions = np.arange(rows.size)
        next_pos, prev_pos = (
            np.roll(positions.reshape(rows.shape), shift, axis=1).ravel()
            for shift in (-1, 1)
        )

        def compute_heap_entries(pos: np.ndarray) -> np.ndarray:
            pair_keys = _encode_pairs(ids[pos], ids[next_pos[pos]])
            slots = self._pair_hash.slots(pair_keys)
            is_mergeable = (self._pair_in_slot[slots] == pair_keys) & (pair_keys >= 0)
            return np.where(
                is_mergeable,
                self._rank_in_slot[slots] * width + (pos & (width - 1)),
                _NO_PAIR,
            )

        heap = [np.full(rows.size, _NO_PAIR, np.int32)]
        pair_starts = np.flatnonzero(ids[1:] != _REMOVED_ID)
        heap[0][pair_starts] = compute_heap_entries(pair_starts)
        while len(heap[-1]) > len(rows):
            heap.append(np.minimum(heap[-1][::2], heap[-1][1::2]))

        while len(active_rows := np.flatnonzero(heap[-1] != _NO_PAIR)):
            merged_ids, column = np.divmod(heap[-1][active_rows], width)
            left = active_rows * width + column
            right = next_pos[left]
            ids[left], ids[right] = merged_ids, _REMOVED_ID
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left])
            heap[0][changed], heap[0][right] = compute_heap_entries(changed), _NO_PAIR
            nodes = np.concatenate([changed, right])
            for children, parents in zip(heap, heap[1:]):
                nodes >>= 1
                parents[nodes] = np.minimum(children[::2][nodes], children[1::2][nodes])
        return ids.reshape(rows.shape)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into one int64 key, which is negative if either id is ``_REMOVED_ID``."""
    return left.astype(np.int64) << 32 | right
