"""Select suffixes that cover every window of a text, and serialize them for the shuffle.

Each window of ``window`` bytes has an anchor (minimizer): the position whose next ``lead`` bytes have the lowest
hash (Schleimer et al., "Winnowing", 2003). Identical windows have the same anchor offset, and adjacent windows
usually share an anchor. Only suffixes that start at anchors therefore need sorting, provided each includes
the passage covered by its windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from flaretag.functions import arrays
from flaretag.llm.batches import from_byte_buffer, to_byte_buffer

_WINDOWS_PER_SLICE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Source metadata for a suffix: its passage begins at byte offset ``start`` in the text, and occupies
# columns ``first`` to ``stop`` (exclusive) of its row.
_ORIGIN_DTYPE = np.dtype(
    [
        ("doc_id", ">i8"),
        ("start", ">i4"),
        ("checksum", ">u4"),
        ("first", ">i2"),
        ("stop", ">i2"),
    ]
)


class Suffixes(NamedTuple):
    """A batch of suffixes. Rows of ``passages`` are zero-padded, with the anchor in column ``WindowLayout.reach``."""

    passages: np.ndarray
    origins: np.ndarray

    def take(self, indices: np.ndarray) -> Suffixes:
        """Return the suffixes at the given indices."""
        return Suffixes(self.passages.take(indices, axis=0), self.origins.take(indices))

    def origin_bytes(self, *fields: str) -> np.ndarray:
        """Return the given origin fields as a byte matrix with one row per suffix."""
        return np.hstack(
            [
                np.ascontiguousarray(self.origins[name])[:, None].view(np.uint8)
                for name in fields
            ]
        )

    @staticmethod
    def join(batches: Iterable[Suffixes]) -> Suffixes:
        """Concatenate one or more batches of suffixes."""
        passages, origins = zip(*batches)
        return Suffixes(
            np.concatenate(passages), np.concatenate(origins, dtype=_ORIGIN_DTYPE)
        )


@dataclass(frozen=True)
class WindowLayout:
    """Suffix layout derived from the window size in bytes."""

    window: int

    def __post_init__(self):
        if not 8 <= self.window <= 1000:
            raise ValueError("a window must have 8 to 1000 bytes")

    @property
    def lead(self) -> int:
        """The minimum common prefix length, in bytes, of two suffixes that share a window."""
        return max(8, 2 * self.window // 5)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.window - self.lead

    @property
    def bytes_per_suffix(self) -> float:
        """The mean distance between anchors in typical text."""
        return (self.reach + 2) / 2

    def suffixes(self, docs: pa.RecordBatch) -> Iterator[Suffixes]:
        """Yield the suffixes of ``(doc_id, text)`` rows in bounded batches. Each window is in exactly one suffix."""
        data, doc_offsets = to_byte_buffer(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        checksums = np.array(
            [
                zlib.crc32(data[start:end])
                for start, end in zip(doc_offsets, doc_offsets[1:])
            ]
        )
        for offset in range(0, len(data) - self.window + 1, _WINDOWS_PER_SLICE):
            chunk = data[offset : offset + _WINDOWS_PER_SLICE + self.window - 1]
            anchors, run_starts, run_ends = self._anchor_runs(chunk)
            doc_indices = np.searchsorted(doc_offsets, offset + anchors, "right") - 1
            run_starts = np.maximum(run_starts, doc_offsets[doc_indices] - offset)
            run_ends = np.minimum(
                run_ends, doc_offsets[doc_indices + 1] - offset - self.window
            )
            anchors, run_starts, run_ends, doc_indices = np.array(
                [anchors, run_starts, run_ends, doc_indices]
            )[:, run_starts <= run_ends]

            origins = np.empty(len(anchors), _ORIGIN_DTYPE)
            origins["doc_id"], origins["checksum"] = (
                doc_ids[doc_indices],
                checksums[doc_indices],
            )
            origins["start"] = offset + run_starts - doc_offsets[doc_indices]
            origins["first"] = run_starts - anchors + self.reach
            origins["stop"] = run_ends - anchors + self.reach + self.window
            contexts = sliding_window_view(
                np.pad(chunk, self.reach), self.reach + self.window
            )[anchors]
            yield Suffixes(contexts * self._is_inside(origins), origins)

    def suffixes_at(
        self, docs: pa.RecordBatch, positions: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield the suffixes whose passages start at ``positions`` in the concatenated texts, with zero checksums.

        Reads only an excerpt around each position: one byte before it, to include the preceding window, and up
        to the maximum passage length from it.
        """
        data, doc_offsets = to_byte_buffer(docs["text"])
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        starts = np.maximum(positions - 1, doc_offsets[doc_indices])
        sizes = (
            np.minimum(
                positions + self.reach + self.window, doc_offsets[doc_indices + 1]
            )
            - starts
        )
        # Fit each batch of excerpts in a single slice so that no passage is split at a slice boundary.
        batch_size = _WINDOWS_PER_SLICE // (self.reach + self.window + 1)
        texts = from_byte_buffer(
            data[starts.repeat(sizes) + arrays.places(sizes)],
            np.append(0, np.cumsum(sizes)),
        )
        for excerpts in arrays.slice_batches(
            [pa.record_batch({"doc_id": np.arange(len(positions)), "text": texts})],
            batch_size,
        ):
            for candidates in self.suffixes(excerpts):
                matched = candidates.take(
                    np.flatnonzero(
                        candidates.origins["start"]
                        == (positions - starts)[candidates.origins["doc_id"]]
                    )
                )
                excerpt_ids = matched.origins["doc_id"].astype(np.int64)
                matched.origins["doc_id"] = docs["doc_id"].to_numpy()[
                    doc_indices[excerpt_ids]
                ]
                matched.origins["start"], matched.origins["checksum"] = (
                    positions[excerpt_ids] - doc_offsets[doc_indices[excerpt_ids]],
                    0,
                )
                yield matched

    def pack(self, suffixes: Suffixes) -> tuple[bytes, bytes]:
        """Serialize suffixes to two compressed buffers: unpadded passages and bytewise delta-encoded origins."""
        byte_planes = suffixes.origins.view(np.uint8).reshape(
            -1, _ORIGIN_DTYPE.itemsize
        )
        deltas = np.diff(byte_planes, axis=0, prepend=np.uint8(0)).T
        passages = suffixes.passages[self._is_inside(suffixes.origins)]
        return zstandard.compress(passages.tobytes()), zstandard.compress(
            deltas.tobytes()
        )

    def unpack(self, packed_passages: bytes, packed_origins: bytes) -> Suffixes:
        """Deserialize the buffers produced by ``pack``."""
        deltas = np.frombuffer(zstandard.decompress(packed_origins), np.uint8).reshape(
            _ORIGIN_DTYPE.itemsize, -1
        )
        origins = np.frombuffer(
            np.cumsum(deltas, axis=1, dtype=np.uint8).T.tobytes(), _ORIGIN_DTYPE
        )
        passages = np.zeros((len(origins), self.reach + self.window), np.uint8)
        passages[self._is_inside(origins)] = np.frombuffer(
            zstandard.decompress(packed_passages), np.uint8
        )
        return Suffixes(passages, origins)

    def _anchor_runs(
        self, chunk: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's position and the offsets of the first and last consecutive windows that share it."""
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
        num_positions = len(chunk) - self.lead + 1
        hashes = np.zeros(num_positions, np.uint64)
        for offset in [*range(0, self.lead - 8, 8), self.lead - 8]:
            hashes += words[offset : offset + num_positions]
            hashes *= _HASH_MULTIPLIER
        # Pack the position into the low bits so a window's minimum also gives its argmin; the leftmost wins ties.
        min_hashes = (hashes & ~_POSITION_MASK) | np.arange(
            num_positions, dtype=np.uint64
        )
        width = 1
        while stride := min(width, self.reach + 1 - width):
            min_hashes = np.minimum(min_hashes[:-stride], min_hashes[stride:])
            width = width + stride
        run_ends = np.append(
            np.flatnonzero(min_hashes[:-1] != min_hashes[1:]), len(min_hashes) - 1
        )
        return (
            (min_hashes[run_ends] & _POSITION_MASK).astype(np.int64),
            np.append(0, run_ends[:-1] + 1),
            run_ends,
        )

    def _is_inside(self, origins: np.ndarray) -> np.ndarray:
        width = self.reach + self.window
        prefix_masks = np.tri(width + 1, width, -1, bool)
        return prefix_masks.take(origins["stop"], axis=0) ^ prefix_masks.take(
            origins["first"], axis=0
        )
