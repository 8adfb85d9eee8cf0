"""Column expressions for Merkle tree fingerprints of documents.

The leaves are the text's newline-separated paragraphs. Consecutive paragraphs form sections, and
the root hashes the sections. Equal roots mean equal texts. When roots differ, only the sections
that differ need to be searched for edited paragraphs.

Sections use content-defined chunking: a section ends at an empty paragraph or at one whose hash is
below a threshold. Boundaries do not depend on position, so an insertion changes only its section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillstar.llm.frames import let

# A paragraph ends its section if its hash's first hex digit is below this (probability 1/8).
_SECTION_BOUNDARY_THRESHOLD = "2"
_HASH_DIGITS = 64


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace a ``fingerprint`` column containing the ``merkle_tree`` of ``text``.

    Rows are processed independently, so duplicates are kept and other columns have no effect.
    """
    return docs.withColumn("fingerprint", merkle_tree(col("text")))


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a full text of any length, treating null as an empty string.

    Returns a struct of ``root`` and ``sections``. Each section has a ``hash`` and ``paragraphs``.
    Each paragraph has a ``hash``, a zero-based ``number`` and its length in ``chars``. Hashes are
    hex-encoded SHA-256.
    """
    leaves = transform(
        split(coalesce(text, lit("")), "\n"),
        lambda paragraph, index: struct(
            _hash("paragraph", paragraph).alias("hash"),
            index.alias("number"),
            length(paragraph).alias("chars"),
        ),
    )
    return let(
        let(leaves, _build_sections),
        lambda sections: struct(
            _parent_hash("root", sections).alias("root"), sections.alias("sections")
        ),
    )


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """Return the paragraphs in ``tree`` but not in ``other``, searching only changed sections."""
    changed_sections = _diff_nodes(tree["sections"], other["sections"])
    return _diff_nodes(
        flatten(changed_sections["paragraphs"]), _flatten_paragraphs(other)
    )


def likeness(tree: Column, other: Column) -> Column:
    """Return the weighted Dice similarity of the two texts' paragraphs, from 0 to 1.

    Each distinct paragraph counts once, weighted by its length plus one for the newline. Texts
    that differ only in paragraph order score 1, even though their roots differ.
    """

    def encode_weighted_leaves(fingerprint: Column) -> Column:
        leaves = transform(
            _flatten_paragraphs(fingerprint),
            lambda p: concat(p["hash"], p["chars"] + 1),
        )
        return array_distinct(leaves)

    def sum_weights(leaves: Column) -> Column:
        def add_weight(acc: Column, leaf: Column) -> Column:
            return acc + substr(leaf, lit(_HASH_DIGITS + 1)).cast("long")

        return aggregate(leaves, lit(0).cast("long"), add_weight)

    def compute_dice(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        return (
            2
            * sum_weights(array_intersect(left, right))
            / (sum_weights(left) + sum_weights(right))
        )

    similarity = let(
        array(encode_weighted_leaves(tree), encode_weighted_leaves(other)), compute_dice
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def _hash(level: str, content: Column) -> Column:
    """Hash with a level prefix for domain separation, so text cannot mimic an internal node."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _parent_hash(level: str, children: Column) -> Column:
    return _hash(level, array_join(children["hash"], ""))


def _flatten_paragraphs(tree: Column) -> Column:
    return flatten(tree["sections"]["paragraphs"])


def _build_sections(leaves: Column) -> Column:
    def is_section_end(leaf: Column) -> Column:
        is_last = leaf["number"] == size(leaves) - 1
        return (
            is_last
            | (leaf["chars"] == 0)
            | (leaf["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def split_sections(section_ends: Column) -> Column:
        def slice_section(end: Column, index: Column) -> Column:
            previous_end = coalesce(get(section_ends, index - 1), lit(-1))
            return F.slice(leaves, previous_end + 2, end - previous_end)

        return transform(section_ends, slice_section)

    return transform(
        let(F.filter(leaves, is_section_end)["number"], split_sections),
        lambda section: struct(
            _parent_hash("section", section).alias("hash"), section.alias("paragraphs")
        ),
    )


def _diff_nodes(nodes: Column, others: Column) -> Column:
    """Return the nodes whose hash is not in ``others``, preserving their order.

    Sorting both arrays together by hash, with ``others`` first on ties, is O(n log n), whereas an
    array lookup per node would be O(n^2).
    """

    def tag_nodes(side: Column, is_left: bool) -> Column:
        return transform(
            side,
            lambda node, index: struct(
                node["hash"].alias("hash"), (index if is_left else lit(-1)).alias("at")
            ),
        )

    def find_unmatched_indices(merged: Column) -> Column:
        def mark_run_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["hash"].eqNullSafe(get(merged, index - 1)["hash"]), index
            )

        def split_runs(starts: Column) -> Column:
            def slice_run(start: Column, index: Column) -> Column:
                end = coalesce(get(starts, index + 1), size(merged))
                return F.slice(merged, start + 1, end - start)["at"]

            return transform(starts, slice_run)

        hash_groups = let(array_compact(transform(merged, mark_run_start)), split_runs)
        return sort_array(
            flatten(F.filter(hash_groups, lambda indices: indices[0] >= 0))
        )

    def select_unmatched(left: Column) -> Column:
        merged = sort_array(concat(tag_nodes(others, False), tag_nodes(left, True)))
        return transform(
            let(merged, find_unmatched_indices), lambda index: get(left, index)
        )

    return let(nodes, select_unmatched)
