"""Tokenize Arrow batches of text into word hashes without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstar.llm.arrays import expand_ranges, counts_to_offsets, slice_by_weight, mix64

# Process text in chunks of about this size so that the arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 20

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MULTIPLIER = 0x9E3779B97F4A7C15
# Longer words are too rare to justify a vectorised pass for every eight bytes.
_LONG_WORD_BYTES = 32
_HASH_BATCH_SIZE = 1 << 18


def build_separator_table(pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z, then maps ``pattern`` matches to spaces."""
    return re.sub(pattern, b" ", bytes(range(256)).lower())


WHITESPACE = build_separator_table(rb"[\x09-\x0D]")
PUNCTUATION = build_separator_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def slice_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes of ``text``, never splitting a text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in slice_by_weight(lengths, chunk_bytes):
            yield batch[rows]


def concat_text_bytes(
    texts: pa.Array, after: bytes = b"\n"
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``after``, and return the bytes and offsets.

    Nulls are treated as empty strings.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", after
    )
    offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset of ``data`` as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def mask_prefix_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep only the first ``num_bytes`` bytes of each value from ``sliding_uint64_view``."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokenized texts or lines; segment ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator_table: bytes) -> TokenizedTexts:
        """Tokenize each text using a table from ``build_separator_table``."""
        return cls.between(*concat_text_bytes(texts), separator_table)

    @classmethod
    def between(
        cls, data: bytes, bounds: np.ndarray, separator_table: bytes
    ) -> TokenizedTexts:
        """Tokenize the segments of ``data`` given by ``bounds``. Each must end in a separator."""
        data = b" " + data.translate(separator_table)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = edges[0::2] + 1
        return cls(
            data, starts, edges[1::2] - edges[0::2], np.searchsorted(starts, bounds + 1)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each segment."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        blocks = sliding_uint64_view(self.data)
        hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), _HASH_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
            hashes[batch] = self._hashes(
                blocks, self.starts[batch], self.lengths[batch]
            )
        return hashes

    def _hashes(
        self, blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        hashes = (
            mask_prefix_bytes(blocks[starts], lengths)
            + lengths.astype(np.uint64) * _MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            block = mask_prefix_bytes(
                blocks[starts[pending] + offset], lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending]) ^ block
            pending = pending[lengths[pending] > offset + 8]
        spans = zip(
            starts[pending].tolist(), (starts[pending] + lengths[pending]).tolist()
        )
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans
        ]
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and hash of every shingle of ``width`` words.

        A non-empty segment with fewer words produces a single shingle.
        """
        word_hashes, counts = self.hashes(), self.counts
        if width == 1:
            return np.repeat(np.arange(len(counts)), counts), word_hashes
        shingle_hashes = word_hashes.copy()
        for shift in range(1, width):
            short_segment_starts = self.offsets[:-1][(counts > 0) & (counts <= shift)]
            saved_hashes = shingle_hashes[short_segment_starts]
            shingle_hashes ^= shingle_hashes >> 29
            shingle_hashes *= _MULTIPLIER
            shingle_hashes[:-shift] += word_hashes[shift:]
            shingle_hashes[short_segment_starts] = saved_hashes
        shingle_counts = np.maximum(counts - width + 1, counts > 0)
        segment_indices, shingle_starts = expand_ranges(
            self.offsets[:-1], shingle_counts
        )
        return segment_indices, mix64(shingle_hashes[shingle_starts])
