"""Detect benchmark contamination using suffix arrays over the training documents.

Each task splits its documents into shards and builds a suffix array per shard. Binary-searching it
for every suffix of every benchmark item finds all maximal exact matches, with their positions in
both the document and the item. Only the matches are shuffled, never the document text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillstar.llm.arrays import (
    expand_ranges,
    counts_to_offsets,
    is_run_start,
    slice_by_weight,
    run_starts,
)
from tillstar.llm.frames import map_batches, select_texts, exclude_documents
from tillstar.llm.words import PUNCTUATION, TokenizedTexts, slice_batches
from tillstar.operators.reshape import union_all
from tillstar.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 4 << 20
# Benchmark text is broadcast in blocks of about this size. Each block costs one corpus scan.
BLOCK_BYTES = 16 << 20

_MATCHES_TYPE = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
_OCCURRENCES_PER_BATCH = 1 << 20
# Terminates a training suffix at the end of a document or at an out-of-vocabulary word.
_STOP_SYMBOL = 0
# Terminates a benchmark item. It matches no training symbol, including _STOP_SYMBOL.
_ITEM_END = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each full document's overlap with the ``benchmark`` items (``item_id``, ``text``).

    A match is a maximal run of at least ``window`` words of an item, or an entire shorter item.
    Returns per ``doc_id``: ``n_words``; ``matches``, with zero-based word positions;
    ``longest_match``; ``item_ids`` as sorted strings; ``n_hit``, the number of words covered by a
    match; and ``contaminated``, true if ``n_hit`` is positive and at least ``percent`` percent of
    ``n_words``.

    Null and empty texts have no words and match nothing. A null ``item_id`` becomes an empty
    string. Rows with the same ``doc_id``, including null, are treated as duplicates of one
    document and produce one row.
    """
    texts_df = select_texts(docs)
    schema = f"doc_id long, n_words long, matches {_MATCHES_TYPE}"
    block_results = [
        map_batches(texts_df, partial(_search_shards, block, window), schema)
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    ]
    matches = sort_array(array_distinct(flatten(collect_set("matches"))))
    doc_matches = union_all(block_results).groupBy("doc_id")
    doc_matches = doc_matches.agg(
        F.max("n_words").alias("n_words"), matches.alias("matches")
    )
    return doc_matches.withColumns(
        {
            "longest_match": coalesce(array_max("matches.length"), lit(0)),
            "item_ids": sort_array(array_distinct("matches.item_id")),
            "n_hit": _count_covered_words(col("matches")),
        }
    ).withColumn(
        "contaminated",
        (col("n_hit") > 0) & (100 * col("n_hit") >= percent * col("n_words")),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Remove the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_df = find_contamination(docs, benchmark, **options).filter(
        "contaminated"
    )
    return exclude_documents(docs, materialize(contaminated_df.select("doc_id")))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        new_words = end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), (acc["words"] + new_words).alias("words"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("end"), zero.alias("words")), merge_match
    )["words"]


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts as a flat array of word ids, with a sentinel at the start and after each text."""

    symbols: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, word_ids: np.ndarray, words: TokenizedTexts, sentinel: int
    ) -> _EncodedTexts:
        starts = words.offsets[:-1] + np.arange(1, len(words.offsets))
        return cls(np.insert(word_ids, words.offsets, sentinel), starts, words.counts)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        return text_indices, positions - self.starts[text_indices]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items with a ``vocabulary`` of word hashes. Word ids start at 1."""

    ids: pa.Array
    vocabulary: pa.Array
    sequence: _EncodedTexts

    @classmethod
    def of(cls, table: pa.Table) -> _BenchmarkBlock:
        words = TokenizedTexts.of(table["text"].combine_chunks(), PUNCTUATION)
        vocabulary, vocab_indices = np.unique(words.hashes(), return_inverse=True)
        sequence = _EncodedTexts.of(
            vocab_indices.astype(np.int32) + 1, words, _ITEM_END
        )
        return cls(table["item_id"].combine_chunks(), pa.array(vocabulary), sequence)

    def encode(self, texts: pa.Array) -> _EncodedTexts:
        """Encode training texts using this block's vocabulary."""
        words = TokenizedTexts.of(texts, PUNCTUATION)
        word_ids = (
            pc.index_in(words.hashes(), self.vocabulary)
            .fill_null(_STOP_SYMBOL - 1)
            .to_numpy()
            + 1
        )
        return _EncodedTexts.of(word_ids, words, _STOP_SYMBOL)


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark.select(item_id, col("text").cast("string")).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length("text") + octet_length("item_id"))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block in range(num_blocks):
        block_df = items_df.dropna().filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock.of(block_df.toArrow())
        )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of non-zero ``symbols``, sorted by their suffix up to the next zero.

    Uses prefix doubling, re-sorting only the groups that are still tied. The last symbol must be
    zero. Zeros are ranked by position, so no comparison continues past one.
    """
    suffixes = np.flatnonzero(symbols)
    ranks = np.arange(len(symbols))
    tied = np.arange(len(suffixes))
    keys, depth = symbols[suffixes], 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        is_start = is_run_start(keys[order])
        ranks[sorted_suffixes] = len(symbols) + tied[run_starts(is_start)]
        still_tied = ~(is_start & np.append(is_start[1:], True))
        tied = tied[still_tied]
        sorted_suffixes = sorted_suffixes[still_tied]
        keys = (
            ranks[sorted_suffixes] * (2 * len(symbols)) + ranks[sorted_suffixes + depth]
        )
        depth *= 2
    return suffixes


def _bisect(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Find the first index in each range of ``suffixes`` whose symbol is at least its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below_target = symbols[suffixes[middle]] < targets[active]
        low[active] = np.where(below_target, middle + 1, low[active])
        high[active] = np.where(below_target, high[active], middle)
        active = active[low[active] < high[active]]
    return low


def _find_maximal_matches(
    shard: np.ndarray, items: _EncodedTexts, window: int
) -> np.ndarray:
    """Return a 3 x N array with the shard position, item position and length of each match.

    Each item suffix narrows its range of the suffix array one word at a time. Training suffixes
    that leave the range after ``depth`` words have a match length of exactly ``depth``.
    """
    suffixes = build_suffix_array(shard)
    item_indices, queries = expand_ranges(
        items.starts, np.maximum(items.counts - window + 1, items.counts > 0)
    )
    min_lengths = np.minimum(items.counts, window)[item_indices]
    low = np.zeros_like(queries)
    high = np.full_like(queries, len(suffixes))
    matches, depth = [np.empty((3, 0), np.int64)], 0
    while len(queries):
        word_ids = items.symbols[queries + depth]
        next_low = _bisect(shard[depth:], suffixes, low, high, word_ids)
        next_high = _bisect(shard[depth:], suffixes, next_low, high, word_ids + 1)

        eligible = np.flatnonzero(min_lengths <= depth)
        starts = np.concatenate((low[eligible], next_high[eligible]))
        counts = np.concatenate((next_low[eligible], high[eligible])) - starts
        range_queries = np.tile(queries[eligible], 2)
        for chunk in slice_by_weight(counts, _OCCURRENCES_PER_BATCH):
            range_indices, suffix_indices = expand_ranges(starts[chunk], counts[chunk])
            shard_pos = suffixes[suffix_indices]
            item_pos = range_queries[chunk][range_indices]
            is_left_maximal = shard[shard_pos - 1] != items.symbols[item_pos - 1]
            matches.append(
                np.stack((shard_pos, item_pos, np.full_like(shard_pos, depth)))[
                    :, is_left_maximal
                ]
            )

        active = next_low < next_high
        queries = queries[active]
        min_lengths = min_lengths[active]
        low = next_low[active]
        high = next_high[active]
        depth += 1
    return np.hstack(matches)


def _search_shards(
    block: Broadcast, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = block.value
    for batch in slice_batches(batches, SHARD_BYTES):
        shard = items.encode(batch["text"])
        raw_matches = _find_maximal_matches(shard.symbols, items.sequence, window)
        shard_pos, item_pos, lengths = raw_matches[:, np.argsort(raw_matches[0])]
        doc_indices, starts = shard.locate(shard_pos)
        item_indices, item_starts = items.sequence.locate(item_pos)
        matches = pa.StructArray.from_arrays(
            [starts, lengths, items.ids.take(item_indices), item_starts],
            ["start", "length", "item_id", "item_start"],
        )
        doc_offsets = counts_to_offsets(
            np.bincount(doc_indices, minlength=len(batch))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": shard.counts,
                "matches": pa.ListArray.from_arrays(doc_offsets, matches),
            }
        )
