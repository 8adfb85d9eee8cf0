"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored together, one bit per language in every cell, so a single probe returns
all languages that contain an n-gram. The predicted language is the one with the most hits, after
correcting for its filter's false positive rate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bit_or, col, get, lit

from tillstar.llm.arrays import mix64
from tillstar.llm.frames import map_batches, select_texts
from tillstar.llm.words import (
    slice_batches,
    sliding_uint64_view,
    mask_prefix_bytes,
    build_separator_table,
    concat_text_bytes,
)
from tillstar.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
# N-gram lengths in bytes of lowercase UTF-8. Short n-grams help classify one- or two-word texts.
NGRAM_ORDERS = (2, 4)
# The filters use one bit per language per cell and are broadcast: up to 128 MB at the default size.
MAX_LANGUAGES = 256

_NUM_HASHES = 2
_NON_LETTER_SEPARATORS = build_separator_table(rb"[\x00-\x60\x7B-\x7F]")
# Bytes of text processed per chunk, and distinct n-gram counts a task buffers before flushing.
_STRIDE = 1 << 18
_MAX_BUFFERED_COUNTS = 1 << 21
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. ``languages[i]`` uses bit ``i % 8`` of ``planes[i // 8]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        mask_counts = np.zeros((len(self.planes), len(texts) * 256), np.int64)
        for text_indices, ngrams in _extract_ngrams(texts):
            cells = _bloom_positions(ngrams, self.planes.shape[1])
            for plane_counts, plane in zip(mask_counts, self.planes):
                masks = np.bitwise_and.reduce([plane[cell] for cell in cells])
                plane_counts += np.bincount(
                    text_indices * 256 + masks, minlength=len(plane_counts)
                )
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256)
        hits = np.hstack(mask_counts @ _BYTE_TO_BITS)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(mask_counts[0].sum(axis=1, keepdims=True), 1)
        false_positive_rates = self.false_positive_rates
        return (hit_rates - false_positive_rates) / np.maximum(
            1 - false_positive_rates, 1e-9
        )


def fit_language_filters(
    docs: DataFrame, cell_bits: int = 22, min_freq_ratio: float = 0.25
) -> LanguageFilters:
    """Fit the filters on the full ``text`` of all documents with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_freq_ratio`` times its maximum across languages, so quoted foreign passages do not pollute
    the filters. Each filter has ``2 ** cell_bits`` bits. Languages whose texts contain no letters
    are skipped.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    with scratch_scope():
        counts = map_batches(
            labelled, _count_ngrams, "lang string, gram long, count long"
        )
        counts = materialize(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = (
            counts.groupBy("lang")
            .agg(F.sum("count"))
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"The lang column has over {MAX_LANGUAGES} values")
        totals = dict(sorted(totals))
        planes = _build_bit_planes(counts, totals, 1 << cell_bits, min_freq_ratio)

    bits_set = [
        np.count_nonzero(planes[i // 8] & (1 << i % 8)) for i in range(len(totals))
    ]
    return LanguageFilters(
        tuple(totals), planes, (np.array(bits_set) / (1 << cell_bits)) ** _NUM_HASHES
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its full text.

    The score is the fraction of the text's n-grams that belong to the predicted language. Ties go
    to the language that sorts first. Null texts and texts without letters get ``und`` with a score
    of 0, as do all texts if ``filters`` has no languages. Duplicate rows and null ids are preserved.
    """
    filters_bc = docs.sparkSession.sparkContext.broadcast(filters)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*filters_bc.value.languages, UNDETERMINED])
        for batch in slice_batches(batches, _STRIDE):
            best_index = np.full(len(batch), len(labels) - 1)
            score = np.zeros(len(batch))
            if filters_bc.value.languages:
                lang_scores = filters_bc.value.shares(batch["text"])
                has_letters = pc.match_substring_regex(batch["text"], r"\pL").fill_null(
                    False
                )
                has_letters = has_letters.to_numpy(zero_copy_only=False)
                best_index = np.where(
                    has_letters, lang_scores.argmax(axis=1), best_index
                )
                score = np.where(has_letters, lang_scores.max(axis=1).clip(0, 1), score)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(best_index),
                    "score": score,
                }
            )

    return map_batches(
        select_texts(docs),
        predict_batches,
        "doc_id long, lang_pred string, score double",
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (text indices, encoded n-grams) for the n-grams that overlap a word.

    N-grams start at each letter and at the space before a word. They contain no zero bytes, so
    the encoded values of different orders cannot collide.
    """
    data, offsets = concat_text_bytes(
        pc.utf8_lower(texts), after=b" " * max(NGRAM_ORDERS)
    )
    data = b" " + data.translate(_NON_LETTER_SEPARATORS)
    windows = sliding_uint64_view(data)
    byte_values = np.frombuffer(data, np.uint8)
    for start in range(0, offsets[-1], _STRIDE):
        stop = min(start + _STRIDE, offsets[-1])
        is_letter = byte_values[start : stop + 1] != ord(" ")
        is_start = is_letter[:-1] | is_letter[1:]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )[is_start]
        values = windows[start:stop][is_start]
        for order in NGRAM_ORDERS:
            yield text_indices, mask_prefix_bytes(values, order)


def _bloom_positions(ngrams: np.ndarray, size: int) -> list[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return [
        (hashes >> (64 // _NUM_HASHES * probe)) & (size - 1)
        for probe in range(_NUM_HASHES)
    ]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)

    def count_buffered() -> int:
        return sum(len(ngrams) for chunks in buffers.values() for ngrams, _ in chunks)

    def merge_counts() -> None:
        for chunks in buffers.values():
            ngrams, counts = map(np.concatenate, zip(*chunks))
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            chunks[:] = [(ngrams, np.bincount(inverse, counts).astype(np.int64))]

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, [(ngrams, counts)] = buffers.popitem()
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch(
                {"lang": langs, "gram": ngrams.view(np.int64), "count": counts}
            )

    for batch in slice_batches(batches):
        for lang in pc.unique(batch["lang"]).to_pylist():
            for _, ngrams in _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                buffers[lang].append(np.unique(ngrams, return_counts=True))
        if count_buffered() > _MAX_BUFFERED_COUNTS:
            merge_counts()
            if count_buffered() > _MAX_BUFFERED_COUNTS // 2:
                yield from flush()
    merge_counts()
    yield from flush()


def _build_bit_planes(
    counts: DataFrame, totals: dict[str, int], size: int, min_freq_ratio: float
) -> np.ndarray:
    planes = np.zeros((-(-len(totals) // 8), size), np.uint8)
    if not totals:
        return planes
    lang_index = (array_position(lit(list(totals)), col("lang")) - 1).cast("int")
    freq = col("count") / get(
        lit([float(total) for total in totals.values()]), lang_index
    )
    selected_ngrams = (
        counts.select("gram", lang_index.alias("number"), freq.alias("rate"))
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= min_freq_ratio * col("highest"))
    )
    # Pack eight cells per row to keep the collected table compact and bounded, even for full filters.
    packed_words = (
        selected_ngrams.select("gram", "number")
        .transform(
            map_batches, partial(_compute_membership_bits, size), "word long, bits long"
        )
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    planes.reshape(-1).view("<i8")[packed_words["word"].to_numpy()] = packed_words[
        "bits"
    ].to_numpy()
    return planes


def _compute_membership_bits(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plane, bit = np.divmod(batch["number"].to_numpy().astype(np.int64), 8)
        for cell in _bloom_positions(batch["gram"].to_numpy().view(np.uint64), size):
            word, byte = np.divmod(plane * size + cell, 8)
            yield pa.record_batch({"word": word, "bits": 1 << (8 * byte + bit)})
