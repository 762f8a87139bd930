"""Multikey quicksort (Bentley and Sedgewick, 1997) over the rows of a byte matrix."""

from __future__ import annotations

import numpy as np

from flaretag.functions import arrays


def multikey_quicksort(*blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort byte rows, and a mask marking where each distinct value starts in sorted order.

    ``blocks`` are concatenated horizontally and compared eight bytes at a time. Each range of rows is
    partitioned three ways around a random pivot, and only rows equal to the pivot advance to the next word.
    All active ranges are partitioned together, so each recursion level takes a few vectorized operations.
    """
    words = _to_uint64_words(blocks)
    num_rows, num_words = words.shape
    order = np.arange(num_rows)
    is_group_start = np.zeros(num_rows, bool)
    rows, keys = np.arange(num_rows), words[:, 0].copy()
    starts, sizes, depths = np.array([[0], [num_rows], [0]])
    rng = np.random.default_rng(0)
    while len(rows):
        offsets = np.cumsum(sizes) - sizes
        pivots = np.repeat(
            keys[offsets + (rng.random(len(sizes)) * sizes).astype(np.int64)], sizes
        )
        partitions = [
            np.flatnonzero(mask)
            for mask in (keys < pivots, keys > pivots, keys == pivots)
        ]
        num_less, num_greater = (
            np.diff(np.searchsorted(indices, offsets), append=len(indices))
            for indices in partitions[:2]
        )
        num_equal = sizes - num_less - num_greater

        permutation = np.concatenate(partitions)
        rows, keys = rows[permutation], keys[permutation]
        equal_slice = slice(len(rows) - len(partitions[2]), None)
        keys[equal_slice] = words[
            rows[equal_slice],
            np.repeat(np.minimum(depths + 1, num_words - 1), num_equal),
        ]
        starts = np.concatenate(
            [starts, starts + num_less + num_equal, starts + num_less]
        )
        sizes = np.concatenate([num_less, num_greater, num_equal])
        depths = np.concatenate([depths, depths, depths + 1])

        is_active = (sizes > 1) & (depths < num_words)
        if len(finished := np.flatnonzero(~is_active & (sizes > 0))):
            is_active_row = np.repeat(is_active, sizes)
            order[
                np.repeat(starts[finished], sizes[finished])
                + arrays.places(sizes[finished])
            ] = rows[~is_active_row]
            is_group_start[starts[finished]] = True
            rows, keys = rows[is_active_row], keys[is_active_row]
        active = np.flatnonzero(is_active)
        starts = starts[active]
        sizes = sizes[active]
        depths = depths[active]
    return order, is_group_start


class PrefixIndex:
    """Groups byte rows by prefix using a single sort and a longest common prefix (LCP) array."""

    def __init__(self, rows: np.ndarray):
        order, _ = multikey_quicksort(rows)
        mismatches = rows[order] != rows[np.roll(order, 1)]
        self._shared = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
        )
        self._places = np.argsort(order)

    def classes(self, length: int) -> np.ndarray:
        """Return a group id for each row based on its first ``length`` bytes. Ids never exceed the row count."""
        return np.cumsum(self._shared < length)[self._places]


def _to_uint64_words(blocks: tuple[np.ndarray, ...]) -> np.ndarray:
    """Pack bytes into unsigned 64-bit words that preserve lexicographic order."""
    padding = np.zeros(
        (len(blocks[0]), -sum(block.shape[1] for block in blocks) % 8), np.uint8
    )
    return (
        np.ascontiguousarray(np.hstack([*blocks, padding]))
        .view("<u8")
        .byteswap(inplace=True)
    )
