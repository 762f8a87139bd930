"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split into pre-tokens, and each distinct pre-token in a batch goes through a two-tier lookup. A minimal
perfect hash resolves exact vocabulary matches. The rest fall back to heap-based merging of their bytes
(see ``merging``). No shuffle is needed, and no state is kept between batches.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions import arrays
from flaretag.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    map_texts,
    split_text_batches,
)
from flaretag.llm.corpus import select_texts
from flaretag.llm.merging import BpeMerger
from flaretag.llm.perfect_hash import PerfectHash
from flaretag.llm.pre_tokens import PreTokenizer

_DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
_CHUNK_BYTES = 6 << 20


class BpeVocabulary:
    """A BPE vocabulary in which each token's index is both its id and its merge rank."""

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = pa.array(tokens, pa.binary())
        self._hash = PerfectHash(_hash_pieces(self._tokens))
        self._id_in_slot = np.argsort(
            self._hash.slots(_hash_pieces(self._tokens))
        ).astype(np.int32)
        self._pre_tokenizer = PreTokenizer()
        self._merger = BpeMerger(tokens)

    @classmethod
    def load(cls, path: str | None = None) -> BpeVocabulary:
        """Load a rank file with one base64 token and its rank per line. The file only needs to exist locally.

        Defaults to ``byte_bpe_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory.
        """
        source = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_RANKS_FILE)
        )
        lines = (line.split() for line in source.read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if set(tokens) != set(range(len(tokens))):
            raise ValueError(f"the ranks in {source} must count from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def __len__(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Special token strings are treated as ordinary text."""
        pre_tokens, offsets = self._pre_tokenizer.split(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode ``(doc_id, text)`` batches into ``(doc_id, ids)`` batches of bounded size."""
        for chunk in split_text_batches(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": self.encode(chunk["text"])}
            )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. Null lists are treated as empty; unknown ids raise ``ValueError``."""
        flat = ids.flatten()
        if (
            flat.null_count
            or len(flat)
            and not 0 <= pc.min(flat).as_py() <= pc.max(flat).as_py() < len(self)
        ):
            raise ValueError(f"token ids must lie between 0 and {len(self) - 1}")
        data, offsets = to_byte_buffer(self._tokens.take(flat))
        return from_byte_buffer(
            data, offsets[np.concatenate([[0], np.cumsum(arrays.list_lengths(ids))])]
        )

    def _look_up(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return each pre-token's ids, using the perfect hash for single tokens and BPE merging otherwise."""
        candidate_ids = self._id_in_slot[self._hash.slots(_hash_pieces(pre_tokens))]
        is_miss = pc.not_equal(self._tokens.take(candidate_ids), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        lengths = np.ones(len(pre_tokens), np.int64)
        merged_ids, lengths[is_miss] = self._merger.merge(pre_tokens.filter(is_miss))
        ids = np.repeat(candidate_ids, lengths)
        ids[np.repeat(is_miss, lengths)] = merged_ids
        return arrays.build_list_array(ids, lengths)


def encode_documents(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row. Null or empty text produces an empty array."""
    return select_texts(docs).mapInArrow(
        vocabulary.encode_batches, "doc_id bigint, ids array<int>"
    )


def decode_ids(ids: Column, vocabulary: BpeVocabulary) -> Column:
    """Decode an array of token ids to bytes, which may end mid-character. Null decodes to empty bytes."""

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = arrays.pieces([pa.record_batch({"ids": id_lists})], "ids")
        return pa.chunked_array(
            [vocabulary.decode(chunk["ids"]) for chunk in chunks], pa.binary()
        ).combine_chunks()

    return decode(ids)


def encode_and_decode(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Encode and decode each row in the same task, returning ``(doc_id, packed_ids, decoded)``.

    Ids are packed as little-endian unsigned 32-bit integers. Both columns are empty for null or empty text.
    """

    def round_trip(texts: pa.Array) -> arrays.Columns:
        ids = vocabulary.encode(texts)
        packed = from_byte_buffer(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
        )
        return {"packed_ids": packed, "decoded": vocabulary.decode(ids)}

    return map_texts(
        select_texts(docs),
        round_trip,
        "packed_ids binary, decoded binary",
        _CHUNK_BYTES,
    )


def _hash_pieces(pieces: pa.BinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, pieces.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(pieces),
    )
