"""Tests for source targets, min-cost flow across overlapping sources, and document sampling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql.functions import split

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, tokenize
from tests.support import assert_same_rows, collect_tuples
from tillstar.llm import jobs
from tillstar.llm.mixing import (
    allocate_capped_shares,
    apply_mix,
    plan_mix,
    solve_min_cost_flow,
)


def test_share_above_source_capacity_is_redistributed():
    shares = allocate_capped_shares(
        Fraction(100), {"a": 5, "b": 2, None: 1}, {"a": 10, "b": 45, "c": 9, None: 99}
    )
    assert shares == {"a": 10, "b": 45, "c": 0, None: 45}


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    patterns = [("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c"), ("a", "b", "c")]
    supply = {pattern: rng.randint(1, 2) for pattern in rng.sample(patterns, 3)}
    quotas = {source: rng.randint(0, 4) for source in "abc"}

    def compute_objective(usage):
        cost = sum(
            (word // supply[p] + 1) ** 2 for p in supply for word in range(usage[p])
        )
        return sum(usage[pattern] for pattern in supply), -cost

    options = [
        combinations_with_replacement(
            [None, *(p for p in supply if source in p)], quota
        )
        for source, quota in quotas.items()
    ]
    usages = (Counter(sum(choice, ())) for choice in product(*options))
    optimum = max(
        compute_objective(usage)
        for usage in usages
        if all(usage[p] <= 2 * supply[p] for p in supply)
    )

    usage, allocated = Counter(), Counter()
    for (pattern, source), num_words in solve_min_cost_flow(supply, quotas, 2).items():
        assert source in pattern
        usage[pattern] += num_words
        allocated[source] += num_words
    assert allocated <= Counter(quotas) and compute_objective(usage) == optimum


def test_mix_meets_source_targets_and_is_deterministic(spark, like_a_cluster, tmp_path):
    rng = random.Random(0)
    sources = ["a"] * 5 + ["Z"] * 40 + ["é"] * 200 + ["b"] * 60 + [None] * 30
    texts = EDGE_CASE_TEXTS + [prose(rng, rng.randint(0, 40)) for _ in sources]
    rows = [
        (doc_id, text, None, source)
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    data_dir = corpus.write_corpus(tmp_path, documents=rows)
    actual = jobs.source_mix(spark, data_dir).collect()
    assert {row.doc_id: row.size for row in actual} == {
        r[0]: len(tokenize(r[1])) for r in rows
    }
    assert all(0 <= row.taken <= 3 * row.size for row in actual)

    targets = {row.source: row.target for row in actual}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in actual))
    assert (
        targets["é"]
        == pytest.approx(5 * targets["b"])
        == pytest.approx(2.5 * targets[None])
    )
    assert targets["a"] == 3 * sum(row.size for row in actual if row.source == "a")
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        assert (
            sum(row.size > 0 and row.taken % row.size > 0 for row in source_rows) <= 1
        )
    assert_same_rows(
        collect_tuples(jobs.source_mix(spark, data_dir)), map(tuple, actual)
    )


def test_multi_source_documents_are_assigned_to_minimize_repetition(spark):
    docs = documents(
        spark, [(1, "a b", None, "web"), (2, "c d", None, "web,code"), (3, "e f")]
    )
    mix = plan_mix(
        docs, {"web": 1, "code": 1}, split("source", ","), share=Fraction(2, 3)
    )
    assert mix.routes == {(("web",), "web"): 2, (("code", "web"), "code"): 2}
    assert_same_rows(
        collect_tuples(mix.documents, "doc_id", "taken"), [(1, 2), (2, 2), (3, 0)]
    )


def test_mix_upsamples_documents_and_truncates_only_at_quota_boundary(spark):
    rows = [
        (1, " a\tb  c d ", None, "x", 77),
        (2, "", None, "x", 0),
        (3, "e f g h i j", None, "y", 11),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    mixed_df = apply_mix(docs, plan_mix(docs, {"x": 1}))
    assert_same_rows(
        collect_tuples(mixed_df, "copy", "text", "n_chars", "size"),
        [
            (n, *row, "own size")
            for n, row in enumerate([(rows[0][1], 77)] * 2 + [(" a\tb", 4)], 1)
        ],
    )


def test_plan_counts_duplicate_rows_and_null_ids_as_separate_documents(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "c")])
    mix = plan_mix(docs, {None: 1}, share=2)
    assert_same_rows(
        collect_tuples(mix.documents, "doc_id", "taken"), [(1, 4), (1, 4), (None, 2)]
    )
    assert_same_rows(
        collect_tuples(apply_mix(docs, mix), "doc_id", "copy"), [(1, 1), (1, 2)] * 2
    )


def test_rejects_too_many_source_combinations(spark):
    with pytest.raises(ValueError, match="combinations"):
        plan_mix(
            documents(spark, [(n, "a", None, str(n)) for n in range(3)]),
            {},
            max_patterns=2,
        )
