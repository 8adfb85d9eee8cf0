"""Test line deduplication against a brute-force reference. All texts are synthetic."""

import random

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import assert_same_rows, collect_tuples
from tillstar.llm import jobs, similarity_join
from tillstar.llm.line_dedup import dedup_lines, drop_repeated_lines


def brute_force_dedup(rows, similarity):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        unique_lines, lines = [], (text or "").split("\n")
        for line in lines:
            words = frozenset(corpus.tokenize(line))
            candidates = (
                s
                for s in seen
                if similarity * len(s) - 1 < len(words) < len(s) / similarity + 1
            )
            if not any(
                corpus.are_similar(words, other, similarity) for other in candidates
            ):
                unique_lines.append(line)
            seen.add(words)
        result.append(
            (doc_id, text and "\n".join(unique_lines), len(lines) - len(unique_lines))
        )
    return result


def test_job_matches_brute_force_on_realistic_corpus(spark):
    data_dir = corpus.small_corpus()
    expected = brute_force_dedup(
        corpus.read_rows(data_dir, "documents", "doc_id", "text"), 0.8
    )
    assert sum(num_removed for *_, num_removed in expected) > 100
    assert_same_rows(collect_tuples(jobs.deduplicated_lines(spark, data_dir)), expected)


@pytest.mark.parametrize(("similarity", "slice_sets"), [(0.8, 8), (0.6, 2048)])
def test_matches_brute_force_on_skewed_lines_and_edge_cases(
    spark, like_a_cluster, monkeypatch, similarity, slice_sets
):
    monkeypatch.setattr(similarity_join, "_TILE_SIDE", 50)
    rng = random.Random(slice_sets)
    footer = prose(rng, 25)
    long_line = prose(rng, 1500)
    line_generators = [
        lambda: prose(rng, rng.randint(0, 12), vocabulary=25),
        lambda: apply_random_edits(rng, footer, rng.randint(0, 12)),
        lambda: (
            apply_random_edits(rng, long_line, rng.randint(150, 300))
            if rng.random() < 0.3
            else ""
        ),
    ]
    texts = [
        "\n".join(rng.choice(line_generators)() for _ in range(rng.randint(1, 9)))
        for _ in range(150)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual_df = dedup_lines(
        documents(spark, rows), similarity=similarity, slice_sets=slice_sets
    )
    assert_same_rows(
        collect_tuples(actual_df, "doc_id", "text", "lines_removed"),
        brute_force_dedup(rows, similarity),
    )


def test_preserves_blank_lines_and_schema_and_drops_only_emptied_documents(spark):
    rows = [
        (1, "a b c d e\n\nown", None, None, 99),
        (2, "x\n\nA b\tc d\r\nend", None, None, 99),
        (2, "x\n\nA b\tc d\r\nend", None, None, 99),
        (3, "e d c b a\n\nown", None, None, 99),
        (4, "", None, None, None),
        (5, None, None, None, 99),
        (None, "own", None, None, 99),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text", "n_chars", "lines"),
        [
            (1, "a b c d e\n\nown", 99, "own lines"),
            *[(2, "x\n\nend", 6, "own lines")] * 2,
            (4, "", None, "own lines"),
            (5, None, 99, "own lines"),
            (None, "own", 99, "own lines"),
        ],
    )
