"""Merkle tree document fingerprints, implemented with built-in Spark functions.

The tree has four levels: document, section, paragraph (the text between line feeds) and passage (roughly one
sentence). A section ends after a blank paragraph or one whose hash is below a threshold. Section and passage
boundaries are both content-defined, so they realign after an insertion. Equal root hashes imply equal texts.
When the roots differ, only unmatched subtrees are traversed to find the edited passages.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaretag.functions.columns import evaluate_once
from flaretag.llm.corpus import select_texts

# On average, one in four hex paragraph hashes sorts below this value.
_SECTION_BOUNDARY_THRESHOLD = "4"

# A passage ends at the first sentence boundary after 32 characters. If there is none within the length limit,
# fall back to the end of the next short word, then to a hard split at 256 characters.
_PASSAGE = r"(?s).{32,255}?(?:[.!?] |[。！？\n])|.{32,255}? [^ ]{1,3} |.{1,256}"


def split_passages(paragraph: Column) -> Column:
    """Split a paragraph into leaf passages that concatenate to the paragraph plus a trailing line feed."""
    return F.regexp_extract_all(F.concat(paragraph, F.lit("\n")), F.lit(_PASSAGE), 0)


def build_merkle_tree(text: Column) -> Column:
    """Build a Merkle tree as a ``(root, chars, sections)`` struct with hex-encoded SHA-256 hashes.

    A section is ``(hash, paragraphs)``, a paragraph is ``(hash, number, passages)`` and a passage is
    ``(hash, paragraph, number, chars)``. Numbering is zero-based, and passage numbers restart in each paragraph.
    ``chars`` includes a line feed after every paragraph, including the last. Null or empty text is treated as a
    single empty paragraph.
    """
    non_null_text = F.coalesce(text, F.lit(""))

    def build_paragraph(content: Column, paragraph_index: Column) -> Column:
        def build_leaf(passage: Column, passage_index: Column) -> Column:
            position = paragraph_index.alias("paragraph"), passage_index.alias("number")
            return F.struct(
                _hash("passage", passage).alias("hash"),
                *position,
                F.length(passage).alias("chars"),
            )

        def build_parent(leaves: Column) -> Column:
            paragraph_hash = _hash_nodes("paragraph", leaves)
            return F.struct(
                paragraph_hash.alias("hash"),
                paragraph_index.alias("number"),
                leaves.alias("passages"),
            )

        return evaluate_once(
            F.transform(split_passages(content), build_leaf), build_parent
        )

    def is_section_end(node: Column, _: Column) -> Column:
        blank_hashes = (
            _hash("paragraph", _hash("passage", F.lit(newline)))
            for newline in ("\n", "\r\n")
        )
        return (node["hash"] < _SECTION_BOUNDARY_THRESHOLD) | node["hash"].isin(
            *blank_hashes
        )

    def build_section(paragraphs: Column) -> Column:
        return F.struct(
            _hash_nodes("section", paragraphs).alias("hash"),
            paragraphs.alias("paragraphs"),
        )

    def build_root(sections: Column) -> Column:
        root = _hash_nodes("document", sections)
        return F.struct(
            root.alias("root"),
            (F.length(non_null_text) + 1).alias("chars"),
            sections.alias("sections"),
        )

    return evaluate_once(
        F.transform(
            _split_into_runs(
                F.transform(F.split(non_null_text, "\n"), build_paragraph),
                is_section_end,
            ),
            build_section,
        ),
        build_root,
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two Merkle tree columns into ``(is_equal, removed, added, removed_passages, added_passages, likeness)``.

    ``removed`` lists the indices of paragraphs in ``old`` that are missing from ``new``, and ``removed_passages``
    lists their passages that are also missing. ``added`` and ``added_passages`` are the reverse. For duplicate nodes
    in differing subtrees, the later occurrences are reported as unmatched. ``likeness`` is the Jaccard similarity of
    the passages, weighted by character count. Moved content counts as shared, so only ``is_equal`` detects every
    reordering.
    """

    def diff_children(parents: Column, child_field: str) -> Column:
        return _diff_nodes(
            F.transform(parents, lambda side: F.flatten(side[child_field]))
        )

    def build_result(paragraphs: Column, passages: Column) -> Column:
        removed_chars, added_chars = (
            F.aggregate(passages[side]["chars"], F.lit(0).cast("long"), operator.add)
            for side in (0, 1)
        )
        return F.struct(
            (old["root"] == new["root"]).alias("is_equal"),
            paragraphs[0]["number"].alias("removed"),
            paragraphs[1]["number"].alias("added"),
            passages[0].alias("removed_passages"),
            passages[1].alias("added_passages"),
            ((old["chars"] - removed_chars) / (old["chars"] + added_chars)).alias(
                "likeness"
            ),
        )

    def compare_passages(paragraphs: Column) -> Column:
        return evaluate_once(
            diff_children(paragraphs, "passages"),
            lambda passages: build_result(paragraphs, passages),
        )

    paragraph_diff = diff_children(
        _diff_nodes(F.array(old["sections"], new["sections"])), "paragraphs"
    )
    return evaluate_once(
        F.when(old["root"] != new["root"], paragraph_diff).otherwise(
            F.array(F.array(), F.array())
        ),
        compare_passages,
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, tree)`` for each row without a shuffle. Null and empty texts produce the same tree."""
    return select_texts(docs).select(
        "doc_id", build_merkle_tree(F.col("text")).alias("tree")
    )


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two ``fingerprint_documents`` outputs, returning ``doc_id`` and the ``compare_trees`` fields.

    The original texts are not required. Both inputs are deduplicated and inner-joined on ``doc_id``, which drops
    null and unmatched ids.
    """
    old_trees, new_trees = (
        df.select("doc_id", F.col("tree").alias(name)).distinct()
        for df, name in ((old_df, "old"), (new_df, "new"))
    )
    edits = compare_trees(F.col("old"), F.col("new")).alias("edits")
    return (
        old_trees.join(new_trees, "doc_id")
        .select("doc_id", edits)
        .select("doc_id", "edits.*")
    )


def _hash(level: str, content: Column) -> Column:
    """Hash content with a level prefix for domain separation, so a paragraph cannot collide with a section."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _hash_nodes(level: str, children: Column) -> Column:
    return _hash(level, F.array_join(children["hash"], ""))


def _split_into_runs(
    nodes: Column, is_run_end: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into subarrays after each node where ``is_run_end(node, next_node)`` is true."""

    def split_array(items: Column) -> Column:
        def get_end_offset(node: Column, index: Column) -> Column:
            return F.when(
                (index == F.size(items) - 1)
                | is_run_end(node, F.get(items, index + 1)),
                index + 1,
            )

        def slice_run(ends: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return F.slice(items, start + 1, ends[index] - start)

        end_offsets = F.filter(
            F.transform(items, get_end_offset), lambda end: end.isNotNull()
        )
        return evaluate_once(
            end_offsets,
            lambda ends: F.transform(ends, lambda _, index: slice_run(ends, index)),
        )

    return evaluate_once(nodes, split_array)


def _diff_nodes(node_arrays: Column) -> Column:
    """Return the unmatched nodes in each of a pair of node arrays, using a multiset difference by hash.

    Sorting groups equal hashes together, which avoids a per-node search on long texts.
    """

    def build_entries(sides: Column, side: int) -> Column:
        side_col = F.lit(side).alias("side")
        return F.transform(
            sides[side],
            lambda node, index: F.struct(
                node["hash"].alias("hash"), side_col, index.alias("at")
            ),
        )

    def get_unmatched_entries(run: Column) -> Column:
        left_count = F.size(F.filter(run, lambda entry: entry["side"] == 0))
        right_count = F.size(run) - left_count
        return F.slice(
            run,
            F.when(left_count > right_count, right_count).otherwise(2 * left_count) + 1,
            F.abs(left_count - right_count),
        )

    def get_nodes(sides: Column, unmatched: Column, side: int) -> Column:
        indices = F.sort_array(
            F.filter(unmatched, lambda entry: entry["side"] == side)["at"]
        )
        return F.transform(indices, lambda index: sides[side][index])

    def remove_matches(sides: Column) -> Column:
        sorted_entries = F.sort_array(
            F.concat(build_entries(sides, 0), build_entries(sides, 1))
        )
        runs = _split_into_runs(
            sorted_entries,
            lambda entry, next_entry: entry["hash"] != next_entry["hash"],
        )
        return evaluate_once(
            F.flatten(F.transform(runs, get_unmatched_entries)),
            lambda unmatched: F.array(
                get_nodes(sides, unmatched, 0), get_nodes(sides, unmatched, 1)
            ),
        )

    return evaluate_once(node_arrays, remove_matches)
