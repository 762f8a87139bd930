"""Vectorized pre-tokenization for the 50k byte-level BPE vocabularies."""

from __future__ import annotations

import sys
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken

from flaretag.llm.batches import from_byte_buffer, to_byte_buffer

# The reference regex that ``PreTokenizer`` implements.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_SURROGATES = range(0xD800, 0xE000)


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class using the ``tiktoken`` regex engine.

    Regex engines use different Unicode versions and disagree on thousands of recently added letters. With
    a single-byte vocabulary, ``tiktoken`` applies no merges and returns exactly the bytes a pattern matched.
    """
    all_chars = "".join(
        map(
            chr,
            chain(
                range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
            ),
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(matcher.encode_ordinary(all_chars)).decode()
        classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return classes


class PreTokenizer:
    """Matches ``SPLIT_PATTERN`` using character class lookups, without allocating a Python object per match."""

    def __init__(self):
        self._classes = _build_character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of all pre-tokens and each text's offsets into that array."""
        data, text_offsets = to_byte_buffer(texts)
        padded = np.pad(data, (0, 4))
        classes = self._classify(padded)
        is_text_boundary = np.zeros(len(padded), bool)
        is_text_boundary[text_offsets] = True
        is_token_boundary = is_text_boundary.copy()
        is_token_boundary[1 : len(data)] |= (
            classes[1 : len(data)] != classes[: len(data)][:-1]
        )

        # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
        whitespace_offsets = np.flatnonzero(
            (classes[:-1] == _BLANK) & is_token_boundary[1:] & ~is_text_boundary[1:]
        )
        is_token_boundary[whitespace_offsets + 1] = padded[whitespace_offsets] != ord(
            " "
        )
        while (
            is_continuation := (padded[whitespace_offsets] >> 6 == 0b10)
            & ~is_text_boundary[whitespace_offsets]
        ).any():
            whitespace_offsets -= is_continuation
        is_token_boundary[whitespace_offsets] = True

        apostrophes = np.flatnonzero((padded == ord("'")) & is_token_boundary)
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[
                    (padded[matches + offset] == contraction[offset])
                    & ~is_text_boundary[matches + offset]
                ]
            (
                is_token_boundary[matches + 1],
                is_token_boundary[matches + len(contraction)],
            ) = (False, True)
        token_offsets = np.flatnonzero(is_token_boundary)
        return from_byte_buffer(data, token_offsets), np.searchsorted(
            token_offsets, text_offsets
        )

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each UTF-8 byte belongs to."""
        ascii_table = self._classes[:128].tobytes().ljust(256, bytes([_OTHER]))
        classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = np.digitize(data[lead_offsets], [0xE0, 0xF0]) + 2
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = data[starts].astype(np.int64) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            classes[starts + np.arange(width)[:, None]] = self._classes.take(
                code_points, mode="clip"
            )
        return classes
