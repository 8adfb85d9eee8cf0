"""Test near-duplicate grouping against all-pairs comparison. All texts are synthetic."""

import random
from itertools import combinations

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import assert_same_rows, collect_tuples
from tillstar.llm import jobs, ngram_join, similarity_join
from tillstar.llm.ngram_join import drop_near_duplicates, find_near_duplicate_groups


def brute_force_groups(rows, width, similarity):
    shingles = {doc_id: corpus.build_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if groups[a] is not groups[b] and not shingles[a].isdisjoint(shingles[b]):
            if corpus.are_similar(shingles[a], shingles[b], similarity):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id, _ in rows]


def test_job_matches_brute_force_on_realistic_corpus(spark):
    data_dir = corpus.small_corpus()
    expected = brute_force_groups(
        corpus.read_rows(data_dir, "documents", "doc_id", "text"), 4, 0.85
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(
        collect_tuples(jobs.near_duplicate_documents(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("width", "similarity", "slice_sets"), [(4, 0.85, 4), (1, 0.8, 256)]
)
def test_matches_brute_force_on_large_groups_transitive_chains_and_edge_cases(
    spark, like_a_cluster, monkeypatch, width, similarity, slice_sets
):
    monkeypatch.setattr(similarity_join, "_TILE_SIDE", 60)
    monkeypatch.setattr(ngram_join, "LINKS_PER_TASK", 100 * slice_sets)
    rng = random.Random(width)
    original = prose(rng, 900)
    boilerplate = prose(rng, 60)
    chain = [prose(rng, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    max_edits = 30 if width > 1 else 160
    variants = [
        apply_random_edits(rng, original, rng.randint(max_edits // 3, max_edits))
        for _ in range(150)
    ]
    boilerplate_texts = [
        f"{boilerplate} {prose(rng, rng.randint(0, 20))}" for _ in range(60)
    ]
    texts = [
        *variants,
        *boilerplate_texts,
        *chain,
        *[chain[0].upper()] * 40,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    expected = brute_force_groups(rows, width, similarity)
    assert 20 < len({component_id for *_, component_id in expected}) < len(rows) / 2
    actual_df = find_near_duplicate_groups(
        documents(spark, rows), width, similarity, (8, 64), slice_sets, 16
    )
    assert_same_rows(collect_tuples(actual_df), expected)


def test_large_near_duplicate_group_is_connected_without_verifying_all_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = similarity_join.SimilarityJoin._verified

    def count_and_verify(join, pairs, distinct_texts):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, distinct_texts)

    monkeypatch.setattr(similarity_join.SimilarityJoin, "_verified", count_and_verify)
    rng = random.Random(0)
    original = prose(rng, 200)
    rows = [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(1500)]
    assert set(
        collect_tuples(
            find_near_duplicate_groups(documents(spark, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 5 * len(rows)


def test_drop_near_duplicates_keeps_one_id_per_group_and_all_columns(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c x"),
        (4, None),
        (5, None),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, [*rows, (None, "a b c d")]))
    deduplicated_df = drop_near_duplicates(docs, width=1, similarity=0.8)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df),
        [row for row in collect_tuples(docs) if row[0] != 2],
    )
