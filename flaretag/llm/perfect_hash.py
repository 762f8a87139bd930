"""Minimal perfect hashing of 64-bit keys using the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from __future__ import annotations

import numpy as np

from flaretag.functions import arrays


class PerfectHash:
    """Maps ``n`` distinct keys to slots 0 to ``n - 1`` without collisions. Unknown keys map to arbitrary slots.

    Keys are hashed into ``n`` buckets. A multi-key bucket stores the first displacement that maps all its
    keys to free slots. A single-key bucket stores a remaining slot directly, encoded as a negative number.
    """

    def __init__(self, keys: np.ndarray):
        self._size = len(keys)
        if not 0 < len(keys) == len(np.unique(keys)):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._displacements = np.zeros(self._size, np.int32)
        is_free = np.ones(self._size, bool)
        buckets = self._draw(keys, 0)
        bucket_sizes = np.bincount(buckets)[buckets]
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._displace(keys[bucket_sizes == bucket_size], is_free)
        self._displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key."""
        displacements = self._displacements[self._draw(keys, 0)]
        return np.where(
            displacements < 0, ~displacements, self._draw(keys, displacements)
        )

    def _displace(self, keys: np.ndarray, is_free: np.ndarray) -> None:
        """Assign buckets to free slots. Try each displacement on all pending buckets and retry those that collide."""
        displacement = 1
        while len(keys):
            buckets = self._draw(keys, 0)
            slots = self._draw(keys, displacement)
            has_collision = ~is_free[slots] | (np.bincount(slots)[slots] > 1)
            can_assign = ~np.isin(buckets, buckets[has_collision])
            self._displacements[buckets[can_assign]] = displacement
            is_free[slots[can_assign]] = False
            keys = keys[~can_assign]
            displacement = displacement + 1

    def _draw(self, keys: np.ndarray, displacements: np.ndarray | int) -> np.ndarray:
        return (
            (arrays.random_bits(keys, displacements) >> np.uint64(32)).view(np.int64)
            * self._size
        ) >> 32
