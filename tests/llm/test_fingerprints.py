"""Test Merkle fingerprints against a pure-Python reference. All texts are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import array_except, col, lit, size

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from tillstar.llm.fingerprints import (
    edited_paragraphs,
    likeness,
    merkle_tree,
    with_fingerprints,
)


def plain_root(text):
    def hash_node(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := hash_node("paragraph", paragraph))
        if not paragraph or leaf < "2":
            sections.append("")
    return hash_node(
        "root", "".join(hash_node("section", leaves) for leaves in sections if leaves)
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    long_text = "\n".join(map(str, range(30_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "ab",
        long_text,
        f"{long_text}.",
    ]
    docs = corpus.with_conflicting_columns(documents(spark, enumerate(texts)))
    actual_df = with_fingerprints(docs.withColumn("fingerprint", lit("stale")))
    roots = list(map(plain_root, texts))
    assert_same_rows(
        collect_tuples(actual_df, "doc_id", "fingerprint.root"), enumerate(roots)
    )
    assert len(set(roots)) == len({text or "" for text in texts})
    assert "Python" not in get_physical_plan(actual_df)
    assert collect_tuples(with_fingerprints(documents(spark, []))) == []


def test_tree_diff_locates_edits_and_scores_similarity(spark):
    rng = random.Random(0)
    old = [prose(rng, 8) for _ in range(200)]
    new = [*old[:50], "inserted", *old[50:120], "changed", *old[121:], "inserted"]
    cases = [
        ("\n".join(new), "\n".join(old)),
        ("abc\nd", "abc\nefg"),
        ("a", "b"),
        (None, ""),
    ]
    pairs = spark.createDataFrame(cases, "ours string, theirs string")
    left, right = col("ours"), col("theirs")
    trees = pairs.select(
        merkle_tree(left).alias("ours"), merkle_tree(right).alias("theirs")
    )
    actual = trees.select(
        edited_paragraphs(left, right)["number"].alias("edits"),
        likeness(left, right).alias("likeness"),
        size(array_except("ours.sections.hash", "theirs.sections.hash")).alias(
            "sections"
        ),
    ).collect()
    assert [row.edits for row in actual] == [[50, 121, 201], [1], [0], []]
    assert [row.likeness for row in actual] == pytest.approx(
        [0.996, 8 / 14, 0, 1], abs=0.001
    )
    assert actual[0].sections <= 5
