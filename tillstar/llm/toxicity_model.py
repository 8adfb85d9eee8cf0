"""The toxicity classifier: word and character n-gram features, sliding windows and training.

Each text is split into overlapping windows, and its score is the maximum of the window scores.
Training uses the same max pooling: the loss is computed on the highest-scoring window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm import gru
from tillstar.llm.arrays import expand_ranges, is_run_start, slice_by_weight, mix64
from tillstar.llm.words import (
    PUNCTUATION,
    TokenizedTexts,
    sliding_uint64_view,
    mask_prefix_bytes,
)

WINDOW_WORDS = 192
STRIDE_WORDS = 160
# Lengths in bytes of the character n-grams taken from each word, including its boundary spaces.
CHARACTER_ORDERS = (4, 5, 6, 7, 8)

_EMBEDDING, _HIDDEN = 6, 8
_WINDOWS_PER_BATCH = 256
_WORDS_PER_BATCH = 1 << 17
_EXAMPLES_PER_STEP = 32
_LEARNING_RATE, _EMBEDDING_RATE = 0.05, 0.01
# Label noise: the expected fraction of toxic labels that the text does not explain.
_UNEXPLAINED = 0.1
# Maximum number of label-correlated features that get an embedding, per feature type.
_MAX_INFORMATIVE_FEATURES = 20_000
# Also embed one frequent word per this many examples, so that the network can learn context.
_EXAMPLES_PER_COMMON_WORD = 50


@dataclass(frozen=True)
class _TokenizedTexts:
    """Texts dictionary-encoded as word IDs, with the hash and one position of each unique word."""

    words: TokenizedTexts
    numbers: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        words = TokenizedTexts.of(pc.utf8_lower(texts), PUNCTUATION)
        encoded = pc.dictionary_encode(words.hashes())
        word_ids = encoded.indices.to_numpy()
        positions = np.empty(len(encoded.dictionary), np.int64)
        positions[word_ids] = np.arange(len(word_ids))
        return cls(words, word_ids, encoded.dictionary.to_numpy(), positions)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word IDs, features) for whole words, then for each character n-gram order."""
        yield np.arange(len(self.hashes)), self.hashes
        blocks = sliding_uint64_view(self.words.data)
        starts = self.words.starts[self.places] - 1
        lengths = self.words.lengths[self.places] + 2
        for order in CHARACTER_ORDERS:
            word_ids, positions = expand_ranges(
                starts, np.maximum(lengths - order + 1, 0)
            )
            yield word_ids, mask_prefix_bytes(blocks[positions], order)

    def independent_uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return text IDs and their unique word IDs, deduplicated by context to ignore copies."""
        batches = list(slice_by_weight(self.words.counts, _WORDS_PER_BATCH)) or [
            slice(0)
        ]
        positions, context_hashes = map(
            np.concatenate, zip(*map(self._first_uses, batches))
        )
        positions = positions[np.argsort(context_hashes, kind="stable")]
        context_hashes.sort()
        positions = positions[is_run_start(context_hashes)]
        return (
            np.searchsorted(self.words.offsets[1:], positions, "right"),
            self.numbers[positions],
        )

    def _first_uses(self, batch: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's first position per text, and a hash of it and its neighbours."""
        text_ids, positions = expand_ranges(
            self.words.offsets[batch], self.words.counts[batch]
        )
        text_word_keys = text_ids * len(self.hashes) + self.numbers[positions]
        first_positions = positions[np.unique(text_word_keys, return_index=True)[1]]
        context_hashes = np.zeros(len(first_positions), np.uint64)
        for shift in (-1, 0, 1):
            neighbour_ids = self.numbers.take(first_positions + shift, mode="clip")
            context_hashes = mix64(context_hashes) + self.hashes[neighbour_ids]
        return first_positions, context_hashes

    def windows(
        self, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return windows that fully cover each text: (index into ``text_ids``, start, length)."""
        counts = self.words.counts[text_ids]
        max_shifts = np.maximum(counts - WINDOW_WORDS, 0)
        text_indices, window_indices = expand_ranges(
            0, (counts > 0) + -(-max_shifts // STRIDE_WORDS)
        )
        shifts = np.minimum(window_indices * STRIDE_WORDS, max_shifts[text_indices])
        starts = self.words.offsets[text_ids][text_indices] + shifts
        return text_indices, starts, np.minimum(counts, WINDOW_WORDS)[text_indices]

    def grid(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return word IDs with shape (time, window). Entries past a window's length are ignored."""
        return self.numbers.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A GRU classifier with its vocabularies and embedding table.

    ``vocabularies`` list the features that have a row in ``embeddings``, for words and for each
    n-gram order, from least to most informative. Out-of-vocabulary features share row 0.
    """

    vocabularies: list[np.ndarray]
    embeddings: np.ndarray
    weights: gru.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window score, from 0 to 1. A text without words scores 0."""
        tokenized = _TokenizedTexts.of(texts)
        text_indices, starts, lengths = tokenized.windows(np.arange(len(texts)))
        vectors = self.vectors(self.rows(tokenized))
        scores = np.zeros(len(texts))
        by_length = np.argsort(lengths)
        for batch_start in range(0, len(by_length), _WINDOWS_PER_BATCH):
            batch = by_length[batch_start : batch_start + _WINDOWS_PER_BATCH]
            inputs = vectors.take(tokenized.grid(starts[batch], lengths[batch]), axis=0)
            logits, _ = gru.forward(self.weights, inputs, lengths[batch])
            np.maximum.at(
                scores, text_indices[batch], gru.sigmoid(logits.astype(np.float64))
            )
        return scores

    def rows(self, tokenized: _TokenizedTexts) -> np.ndarray:
        """Return embedding rows for each unique word and its most informative n-gram per order."""
        embedding_ids = np.zeros(
            (len(self.vocabularies), len(tokenized.hashes)), np.int32
        )
        row_offset = 1
        for feature_type, (word_ids, features) in enumerate(tokenized.features()):
            vocabulary = pa.array(self.vocabularies[feature_type])
            indices = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
            known = np.flatnonzero(indices >= 0)
            np.maximum.at(
                embedding_ids[feature_type],
                word_ids[known],
                indices[known] + row_offset,
            )
            row_offset += len(vocabulary)
        return embedding_ids

    def vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        """Build network inputs by concatenating word embeddings with mean n-gram embeddings."""
        embedded = self.embeddings.take(embedding_ids, axis=0)
        return np.concatenate((embedded[0], embedded[1:].mean(axis=0)), axis=-1)


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ToxicityModel:
    """Fit a model on ``steps`` batches sampled equally from toxic and non-toxic texts.

    Training is skipped unless both classes have a text with words. In that case, every text with
    words scores near 1 if all examples are toxic, and near 0 otherwise.
    """
    rng = np.random.default_rng(seed)
    tokenized = _TokenizedTexts.of(texts)
    vocabularies, log_odds = zip(*_select_features(tokenized, labels))
    # Initialise each embedding as a shared vector scaled by the feature's log odds.
    embeddings = np.outer(np.concatenate([[0], *log_odds]), np.full(_EMBEDDING, 0.25))
    weights = gru.init_weights(2 * _EMBEDDING, _HIDDEN, rng)
    model = ToxicityModel(list(vocabularies), embeddings.astype(np.float32), weights)

    ids_by_class = [
        np.flatnonzero((labels == label) & (tokenized.words.counts > 0))
        for label in (0, 1)
    ]
    if not all(map(len, ids_by_class)):
        weights["output_bias"][:] = 20 if len(ids_by_class[1]) else -20
        return model

    embedding_ids = model.rows(tokenized)
    gru_optimizer = gru.Adam(weights)
    embedding_optimizer = gru.Adam({"embeddings": model.embeddings})
    for step in range(steps):
        batch = np.concatenate(
            [rng.choice(ids, _EXAMPLES_PER_STEP // 2) for ids in ids_by_class]
        )
        gradients, d_embeddings = _compute_gradients(
            model, tokenized, embedding_ids, batch, labels[batch]
        )
        lr_scale = min(1, 2 * (1 - step / steps))
        gru_optimizer.step(gradients, lr_scale * _LEARNING_RATE)
        embedding_optimizer.step(
            {"embeddings": d_embeddings}, lr_scale * _EMBEDDING_RATE
        )
    return model


def _select_features(
    tokenized: _TokenizedTexts, labels: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the features to embed and their log odds of toxicity, for each feature type.

    A feature is selected if a likelihood-ratio test, corrected for multiple comparisons, finds it
    more frequent in toxic texts. Embedding every feature would overfit the training data.
    """
    text_ids, used_word_ids = tokenized.independent_uses()
    word_counts = np.bincount(used_word_ids, minlength=len(tokenized.hashes))
    toxic_word_counts = np.bincount(
        used_word_ids[labels[text_ids] == 1], minlength=len(tokenized.hashes)
    )
    prior = (toxic_word_counts.sum() + 1) / (word_counts.sum() + 2)
    del text_ids, used_word_ids

    def build_vocabulary(
        feature_type: int, word_ids: np.ndarray, raw_features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features, n_total, n_toxic = _sum_counts_by_feature(
            word_ids, raw_features, word_counts, toxic_word_counts
        )
        toxic_rate = (n_toxic + prior / 2) / (n_total + 1 / 2)
        log_odds = np.log(toxic_rate / (1 - toxic_rate) * (1 - prior) / prior)
        llr = n_toxic * np.log(toxic_rate / prior) + (n_total - n_toxic) * np.log(
            (1 - toxic_rate) / (1 - prior)
        )
        informative = np.flatnonzero(
            (log_odds > 1) & (llr > np.log(1 + len(features)) - 2)
        )
        selected = informative[
            np.argsort(-llr[informative])[:_MAX_INFORMATIVE_FEATURES]
        ]
        feature_weights = np.zeros(len(features))
        feature_weights[selected] = log_odds[selected]
        if feature_type == 0:
            common = np.argsort(-n_total)[: len(labels) // _EXAMPLES_PER_COMMON_WORD]
            selected = np.union1d(selected, common)
        selected = selected[np.argsort(feature_weights[selected], kind="stable")]
        return features[selected], feature_weights[selected]

    return [
        build_vocabulary(feature_type, *arrays)
        for feature_type, arrays in enumerate(tokenized.features())
    ]


def _sum_counts_by_feature(
    word_ids: np.ndarray, features: np.ndarray, *word_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``features`` and each ``word_counts`` array summed by feature."""
    word_ids, features = word_ids[np.argsort(features)], np.sort(features)
    starts = np.flatnonzero(is_run_start(features))
    return features[starts], *(
        np.add.reduceat(counts[word_ids], starts) for counts in word_counts
    )


def _compute_gradients(
    model: ToxicityModel,
    tokenized: _TokenizedTexts,
    embedding_ids: np.ndarray,
    text_ids: np.ndarray,
    labels: np.ndarray,
) -> tuple[gru.Weights, np.ndarray]:
    """Compute gradients of the mean cross-entropy loss on each text's highest-scoring window."""
    text_indices, starts, lengths = tokenized.windows(text_ids)
    input_ids = embedding_ids.take(tokenized.grid(starts, lengths), axis=1)
    inputs = model.vectors(input_ids)
    logits, _ = gru.forward(model.weights, inputs, lengths)
    order = np.lexsort((-logits, text_indices))
    top_windows = order[is_run_start(text_indices[order])]

    logits, backward = gru.forward(
        model.weights, inputs[:, top_windows], lengths[top_windows], learning=True
    )
    score = gru.sigmoid(logits)
    p_explained = (
        (1 - _UNEXPLAINED) * score / (_UNEXPLAINED + (1 - _UNEXPLAINED) * score)
    )
    d_logits = np.where(labels == 1, p_explained * (score - 1), score)
    gradients, d_inputs = backward(d_logits / len(labels))
    d_word, d_ngrams = np.split(d_inputs.reshape(-1, 2 * _EMBEDDING).T, 2)
    d_embeddings = np.zeros_like(model.embeddings)
    for feature_type, used_ids in enumerate(
        input_ids[:, :, top_windows].reshape(len(input_ids), -1)
    ):
        for column, d_values in enumerate(
            d_ngrams / len(CHARACTER_ORDERS) if feature_type else d_word
        ):
            d_embeddings[:, column] += np.bincount(
                used_ids, d_values, len(d_embeddings)
            )
    return gradients, d_embeddings
