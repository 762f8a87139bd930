import base64
import hashlib
import os
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flaretag.llm import queries
from flaretag.llm.byte_pairs import BpeVocabulary, decode_ids, encode_documents
from flaretag.llm.perfect_hash import PerfectHash
from flaretag.llm.pre_tokens import SPLIT_PATTERN
from tests.llm.support import documents, make_edge_case_rows, read_stored_rows
from tests.support import assert_same_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "'ll",
]
FRAGMENTS += [
    "a",
    "the",
    "é",
    "7",
    "!",
    "😀",
    "s",
    "r",
    "e",
    "l",
    "'ve",
    "中",
    "²",
    "unbelievably" * 3,
]


@pytest.fixture(scope="module")
def vocabulary():
    return BpeVocabulary.load()


@pytest.fixture(scope="module")
def library_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("count", [1, 2, 3, 7, 50, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.arange(count) ** 2
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert set(perfect_hash.slots(-keys - 1)) <= set(range(count))


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library_ids, texts):
    ids = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_unicode_planes_0_to_3(vocabulary, library_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    texts = [f"{character}'s\n\n{character}" for character in characters]
    ids = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, actual_ids in zip(texts, ids)
        if actual_ids != library_ids(text)
    ] == []


def test_rejects_unknown_ids_and_incomplete_vocabularies(vocabulary):
    for ids in ([len(vocabulary)], [-1], [None]):
        with pytest.raises(ValueError):
            vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    with pytest.raises(ValueError):
        BpeVocabulary([b"a", b"b"])
    assert vocabulary.decode(pa.array([None], pa.list_(pa.int32()))).to_pylist() == [
        b""
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library_ids):
    rows = [(1, "<|endoftext|> isn't special"), *make_edge_case_rows()]
    encoded_df = encode_documents(documents(spark, rows), vocabulary)
    expected = [
        (doc_id, library_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", decode_ids(F.col("ids"), vocabulary)), expected
    )
    assert encode_documents(documents(spark, []), vocabulary).count() == 0


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir, library_ids):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir):
        ids = np.array(library_ids(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert_same_rows(queries.byte_pair_round_trip(spark, sample_dir), expected)
