"""Tests for vectorised word and shingle hashing against a regex reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import build_shingles, tokenize
from tillstar.llm.words import PUNCTUATION, WHITESPACE, TokenizedTexts, slice_batches

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\x00",
    ",",
    " ",
    "\n",
    "\x1c",
    "abcdefgh",
    "x" * 31,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=8,
)


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    token_patterns = {
        WHITESPACE: r"[^\x20\x09-\x0D]+",
        PUNCTUATION: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for separators, pattern in token_patterns.items():
        words = TokenizedTexts.of(
            pa.array(["cut off", *texts], pa.string())[1:], separators
        )
        expected = [tokenize(text, pattern) for text in texts]
        assert words.counts.tolist() == list(map(len, expected))
        assert_one_to_one(sum(expected, []), words.hashes())


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    text_indices, hashes = TokenizedTexts.of(
        pa.array(texts, pa.string()), WHITESPACE
    ).shingles(shingle_size)
    actual = [set(hashes[text_indices == i].tolist()) for i in range(len(texts))]
    expected = [build_shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_slice_batches_does_not_split_texts():
    texts = ["ab", None, "c" * 50, "", "de", "fgh"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_batches([pa.record_batch({"text": texts})], 4)
    ]
    assert chunks == [["ab", None], ["c" * 50], ["", "de"], ["fgh"]]


def test_word_hashes_are_position_independent_in_long_text():
    phrase = f"a medium-length {'long' * 12} "
    phrase_hashes, repeated_hashes = (
        TokenizedTexts.of(pa.array([phrase * n]), WHITESPACE).hashes()
        for n in (1, 200_000)
    )
    assert repeated_hashes.tolist() == phrase_hashes.tolist() * 200_000
