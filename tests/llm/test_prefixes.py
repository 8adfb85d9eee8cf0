"""Test that signatures and filters produce no false negatives, regardless of token order."""

from functools import partial
from itertools import permutations

import numpy as np
import pytest

from tests.llm.corpus import are_similar
from tillstar.llm import prefixes
from tillstar.llm.arrays import mix64
from tillstar.llm.token_sets import TokenRarity, TokenSets

SIGNATURE_GENERATORS = {
    "singles": prefixes.single_tokens,
    "pairs": partial(prefixes.token_combinations, [1]),
    "mixed": partial(prefixes.token_combinations, [2, 8]),
    "up to four": partial(prefixes.token_combinations, [1, 2, 4]),
}


def build_token_sets(sets, rarity):
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    tokens = mix64(
        np.array([token + 1 for members in sets for token in members], np.uint64)
    )
    return TokenSets.of(
        np.arange(len(sets)), np.zeros(len(sets), int), set_indices, tokens, rarity
    )


def find_candidate_pairs(sets, signature_fn, similarity, rarity):
    threshold = prefixes.JaccardThreshold.of(similarity)
    token_sets = build_token_sets(sets, rarity)
    entries = prefixes.build_entries(
        token_sets, signature_fn(token_sets, token_sets.docs, threshold)
    )
    entries = prefixes.sort_by_tile_and_size(entries | {"tile": entries["signature"]})
    all_indices = np.arange(len(entries["tile"]))
    doc_ids = entries["doc_id"]
    return {
        pair
        for left, right, _ in prefixes.generate_candidate_pairs(
            entries, all_indices, all_indices, threshold
        )
        for pair in zip(doc_ids[left].tolist(), doc_ids[right].tolist())
    }


@pytest.mark.parametrize("signer", SIGNATURE_GENERATORS)
@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 0.85, 1.0])
def test_candidates_include_all_similar_pairs_in_both_directions(signer, similarity):
    rng = np.random.default_rng(1)
    sets = []
    for size in [*range(12), 15, 16, 17, 20, 31, 33, 40, 64, 70, 130, 300]:
        base = rng.choice(2 * size + 5, size, replace=False)
        for _ in range(8):
            subset = base[rng.random(size) > rng.choice([0, 0.05, 0.2])]
            sets.append(
                frozenset([*subset, *rng.integers(0, 2 * size + 5, rng.integers(0, 3))])
            )
    rarity = TokenRarity(rng.integers(0, 9, 4096).astype(np.uint8))

    pairs = list(permutations(range(len(sets)), 2))
    similar_pairs = {
        (a, b) for a, b in pairs if are_similar(sets[a], sets[b], similarity)
    }
    candidates = find_candidate_pairs(
        sets, SIGNATURE_GENERATORS[signer], similarity, rarity
    )
    assert (
        len(similar_pairs) > 50
        and similar_pairs <= candidates
        and len(candidates) < len(pairs) / 3
    )


def test_frequent_tokens_produce_only_multi_token_signatures():
    sets = build_token_sets([range(200)], TokenRarity(np.full(4096, 20, np.uint8)))
    signatures = SIGNATURE_GENERATORS["mixed"](
        sets, sets.docs, prefixes.JaccardThreshold.of(0.8)
    )
    assert not np.isin(signatures.values, sets.tokens).any()
    assert 41 <= len(signatures.values) < 1000


def test_token_rarity_subtracts_noise_floor():
    counts = np.random.default_rng(0).poisson(10_000, 4096).astype(np.float32)
    counts[7] += 5_000
    levels = TokenRarity.from_counts(counts).cells
    assert np.flatnonzero(levels).tolist() == [7]
    assert 4_000 < TokenRarity.frequency(levels[7]) < 8_000


@pytest.mark.parametrize("similarity", [0, -0.5, 1.01])
def test_rejects_out_of_range_similarity(similarity):
    with pytest.raises(ValueError):
        prefixes.JaccardThreshold.of(similarity)
