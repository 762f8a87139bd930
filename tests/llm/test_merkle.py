import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flaretag.llm.merkle import fingerprint_documents, locate_edits, split_passages
from tests.llm.support import assert_native_plan, documents, make_edge_case_rows
from tests.support import assert_same_rows


def split_paragraph(paragraph):
    text, start = paragraph + "\n", 0
    while start < len(text):
        search_range = range(start + 32, min(start + 256, len(text)))
        delimiters = (". ", "! ", "? ", "。", "！", "？", "\n")
        sentence_ends = (
            pos + len(delimiter)
            for pos in search_range
            for delimiter in delimiters
            if text.startswith(delimiter, pos)
        )
        space_pairs = (
            (pos, text.find(" ", pos + 1, pos + 5))
            for pos in search_range
            if text[pos] == " "
        )
        short_word_ends = (
            next_space + 1 for pos, next_space in space_pairs if next_space > pos + 1
        )
        end = next(sentence_ends, None) or next(short_word_ends, start + 256)
        yield text[start:end]
        start = end


def extract_passages(text):
    return [
        passage
        for paragraph in (text or "").split("\n")
        for passage in split_paragraph(paragraph)
    ]


def reference_merkle_root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        node = hash_node(
            "paragraph",
            "".join(
                hash_node("passage", passage) for passage in split_paragraph(paragraph)
            ),
        )
        sections[-1] += node
        if node[0] in "0123" or paragraph in ("", "\r"):
            sections.append("")
    return hash_node(
        "document", "".join(hash_node("section", nodes) for nodes in sections if nodes)
    )


def reference_similarity(old_text, new_text):
    old_counts, new_counts = (
        Counter(extract_passages(text)) for text in (old_text, new_text)
    )
    intersection, union = (
        sum(map(len, counts.elements()))
        for counts in (old_counts & new_counts, old_counts | new_counts)
    )
    return intersection / union


def collect_edits(spark, pairs):
    old_df, new_df = (
        fingerprint_documents(documents(spark, list(enumerate(texts))))
        for texts in zip(*pairs)
    )
    return locate_edits(old_df, new_df).orderBy("doc_id").collect()


def test_root_hashes_match_reference_merkle_tree(spark):
    rows = (
        list(enumerate(["a", "a\n", "\na", "a\r\n\r\nb", "a\n\nb", "b\n\na"]))
        + make_edge_case_rows()
    )
    roots_df = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", "tree.root"
    )
    assert_same_rows(
        roots_df, [(doc_id, reference_merkle_root(text)) for doc_id, text in rows]
    )
    assert len({reference_merkle_root(text) for _, text in rows}) == len(
        {text or "" for _, text in rows}
    )
    assert_native_plan(roots_df)


def test_tree_diff_locates_edits_in_long_document(spark):
    lines = [f"line {i}" for i in range(20_000)]
    edited = [*lines[:10], "inserted", *lines[10:500], "changed", *lines[501:-1]]
    pairs = [
        ("\n".join(lines), "\n".join(new_lines))
        for new_lines in (edited, lines, lines[::-1])
    ] + [(None, "")]
    edits = [
        (row.is_equal, row.removed, row.added) for row in collect_edits(spark, pairs)
    ]
    assert edits == [
        (False, [500, 19_999], [10, 501]),
        (True, [], []),
        (False, [], []),
        (True, [], []),
    ]


def test_split_passages_matches_reference_and_is_lossless(spark):
    rng = random.Random(2)
    fragments = ["a", " ", "word ", "😀", "\r", "\u2028", "x" * 90, ". ", "。", "?"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 10)], k=rng.randint(0, 300)))
        for _ in range(200)
    ]
    results = (
        documents(spark, list(enumerate(texts)))
        .orderBy("doc_id")
        .select(split_passages(F.col("text")))
        .collect()
    )
    assert [row[0] for row in results] == [extract_passages(text) for text in texts]
    assert ["".join(row[0]) for row in results] == [text + "\n" for text in texts]


def test_locates_insertion_within_long_line(spark):
    rng = random.Random(3)
    sentences = "".join(
        f"This is sentence number {i} of a very long line. " for i in range(5000)
    )
    unpunctuated = " ".join(
        "".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(20_000)
    )
    pairs = [
        (f"title\n{line}", f"title\n{line[:9000]}NEW{line[9000:]}")
        for line in (sentences, unpunctuated)
    ]
    for (_, new_text), row in zip(pairs, collect_edits(spark, pairs), strict=True):
        passages = list(split_paragraph(new_text.split("\n")[1]))
        assert row.removed == row.added == [1] and {
            leaf.paragraph for leaf in row.added_passages
        } == {1}
        assert "NEW" in "".join(passages[leaf.number] for leaf in row.added_passages)
        assert len(row.added_passages) <= 5 and 0.99 < row.likeness < 1


def test_similarity_matches_weighted_jaccard_of_passages(spark):
    rng, lines = random.Random(4), ["", "a", "bb", "ccc", "😀", "long line", "x", "y"]
    lines += [
        "A first sentence that two lines share. " + suffix
        for suffix in ("One end.", "Another end.")
    ]
    pairs = [
        tuple("\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(2))
        for _ in range(200)
    ]
    for (old_text, new_text), row in zip(
        pairs, collect_edits(spark, pairs), strict=True
    ):
        assert row.likeness == pytest.approx(reference_similarity(old_text, new_text))
        assert Counter(old_text.split("\n")[i] for i in row.removed) == Counter(
            old_text.split("\n")
        ) - Counter(new_text.split("\n"))


def test_empty_input_returns_no_rows(spark):
    trees_df = fingerprint_documents(documents(spark, []))
    assert locate_edits(trees_df, trees_df).count() == 0
