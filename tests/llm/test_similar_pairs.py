"""Test the shingle similarity join against all-pairs comparison. All texts are synthetic."""

import random
from itertools import combinations

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_similar,
    documents,
    apply_random_edits,
    prose,
    build_shingles,
)
from tests.support import assert_same_rows, collect_tuples
from tillstar.llm.ngram_join import count_links, find_similar_pairs


def test_finds_all_pairs_under_skew_and_counts_exact_duplicates_without_expansion(
    spark, like_a_cluster
):
    rng = random.Random(5)
    common_text = prose(rng, 120)
    rare_text = prose(rng, 90)
    boundary_text = prose(rng, 12)
    texts = [apply_random_edits(rng, common_text, rng.randint(1, 4)) for _ in range(70)]
    texts += (
        [common_text] * 6
        + [rare_text, apply_random_edits(rng, rare_text, 1), rare_text.upper()]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [boundary_text, boundary_text.rsplit(" ", 2)[0]]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    docs = corpus.with_conflicting_columns(
        documents(spark, [*rows, *rows[:9], (None, common_text)])
    )
    pairs = find_similar_pairs(
        docs, width=3, similarity=0.8, class_bounds=(4, 40), slice_sets=16
    )

    shingles = {doc_id: build_shingles(text, 3) for doc_id, text in rows}
    canonical_ids = {
        doc_id: min(d for d in shingles if d == doc_id or s and shingles[d] == s)
        for doc_id, s in shingles.items()
    }
    expected = [
        (doc_id, canonical_ids[doc_id], 1.0)
        for doc_id in shingles
        if canonical_ids[doc_id] != doc_id
    ]
    expected += [
        (
            high_id,
            low_id,
            len(shingles[high_id] & shingles[low_id])
            / len(shingles[high_id] | shingles[low_id]),
        )
        for low_id, high_id in combinations(sorted(set(canonical_ids.values())), 2)
        if are_similar(shingles[low_id], shingles[high_id], 0.8)
    ]
    assert len(expected) > 500 and 0.8 in {similarity for *_, similarity in expected}
    assert_same_rows(collect_tuples(pairs), expected)

    def count_similar_docs(doc_id):
        return sum(
            other_id != doc_id
            and are_similar(shingles[doc_id], shingles[other_id], 0.8)
            for other_id in shingles
        )

    expected_counts = [
        (doc_id, canonical_ids[doc_id], count_similar_docs(doc_id))
        for doc_id in shingles
    ]
    assert_same_rows(collect_tuples(count_links(docs, pairs)), expected_counts)


def test_empty_input_returns_no_pairs(spark):
    docs = documents(spark, [])
    pairs = find_similar_pairs(docs)
    assert collect_tuples(pairs) == collect_tuples(count_links(docs, pairs)) == []
