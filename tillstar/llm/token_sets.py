"""Hashed token sets for documents or lines, and corpus-wide token frequency statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillstar.llm.arrays import counts_to_offsets, is_run_start, mix64
from tillstar.llm.frames import map_batches, map_to_tables
from tillstar.llm.words import slice_batches
from tillstar.sources.scratch import materialize

# Tokens are counted in a sketch of 2 ** RARITY_BITS cells. More cells distinguish rarer tokens in
# a larger corpus, at four bytes per cell in each counting task. This never affects results.
RARITY_BITS = 22

_CELLS_PER_ROW = 1 << 12
_SET_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "unit", "size", "key", "check"), pa.int64()),
        "again": pa.bool_(),
    }
)
_COUNT_SCHEMA = pa.schema({"first_cell": pa.int64(), "counts": pa.binary()})


@dataclass(frozen=True)
class TokenRarity:
    """Log-scale token frequency levels: 0 is the rarest, and frequency doubles every two levels."""

    cells: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> TokenRarity:
        """Compute levels from cell counts, subtracting the noise from rare-token collisions."""
        noise_floor = np.median(counts)
        excess = np.maximum(counts - (noise_floor + 4 * np.sqrt(noise_floor) + 1), 0)
        return cls(np.ceil(2 * np.log2(1 + excess, dtype=np.float32)).astype(np.uint8))

    def levels(self, tokens: np.ndarray) -> np.ndarray:
        """Return the frequency level of each token."""
        return self.cells[_cell_index(tokens, len(self.cells))]

    @staticmethod
    def frequency(levels: np.ndarray) -> np.ndarray:
        """Estimate the number of sets that contain a token at each level."""
        return (2 ** (np.arange(128) / 2))[levels]


@dataclass(frozen=True)
class TokenSets:
    """Token sets stored contiguously in ``tokens``, each sorted rarest token first.

    Set ``i`` represents unit ``units[i]`` of document ``docs[i]`` and has ``sizes[i]`` tokens.
    """

    docs: np.ndarray
    units: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(
        cls,
        docs: np.ndarray,
        units: np.ndarray,
        set_ids: np.ndarray,
        hashes: np.ndarray,
        rarity: TokenRarity | None,
    ) -> TokenSets:
        """Group ``hashes`` into sets by ``set_ids``. Without ``rarity``, all tokens get level 0."""
        by_hash = np.argsort(hashes)
        sorted_hashes = hashes[by_hash]
        is_new = is_run_start(sorted_hashes)
        vocabulary = sorted_hashes[is_new]
        codes = np.arange(len(vocabulary))
        if rarity is not None:
            codes |= rarity.levels(vocabulary).astype(np.int64) << 30
        # Pack each token's set index, level and vocabulary index into a single sort key.
        keys = set_ids[by_hash] << 37 | codes[np.cumsum(is_new) - 1]
        keys.sort()
        keys = keys[is_run_start(keys)]
        sizes = np.diff(np.searchsorted(keys, np.arange(len(docs) + 1) << 37))
        levels = (keys >> 30).astype(np.uint8) & 127
        return cls(docs, units, sizes, vocabulary[keys & (1 << 30) - 1], levels)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each set, followed by the end offset of the last set."""
        return counts_to_offsets(self.sizes)

    @cached_property
    def keys(self) -> np.ndarray:
        """A 64-bit digest of each set, independent of token order."""
        return self.sums(self.tokens)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each set, wrapping on overflow."""
        sums = np.zeros(len(self.sizes), np.uint64)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums.view(np.int64)


# Tokenizes a batch of doc_id and text into sets. Each document has at least one, numbered from 0.
Splitter = Callable[[pa.RecordBatch, TokenRarity | None], TokenSets]


@dataclass(frozen=True)
class CorpusStats:
    """Statistics collected in a single pass over the corpus.

    ``sets`` holds each set's ``doc_id``, ``unit`` and ``size``, a 128-bit digest in ``key`` and
    ``check``, and an ``again`` flag for duplicates of an earlier set in the same document. Sets
    are compared as earlier or later by ``doc_id``, then ``unit``.
    """

    sets: DataFrame
    rarity: TokenRarity
    total_tokens: int

    @classmethod
    def take(
        cls, texts: DataFrame, split: Splitter, rarity_bits: int = RARITY_BITS
    ) -> CorpusStats:
        """Tokenize all texts and compute the corpus statistics."""
        cells = max(1 << rarity_bits, _CELLS_PER_ROW)
        sets, counts = map_to_tables(
            texts,
            partial(_compute_partition_stats, split, cells),
            _SET_SCHEMA,
            _COUNT_SCHEMA,
        )
        merged_counts = map_batches(
            counts.repartition("first_cell"), _sum_counts, _COUNT_SCHEMA
        )
        totals = np.zeros(cells, np.float32)
        for first_cell, row in _decode_counts(merged_counts.toArrow()):
            totals[first_cell : first_cell + _CELLS_PER_ROW] = row
        return cls(sets, TokenRarity.from_counts(totals), int(totals.sum()))

    def later_copies(self) -> DataFrame:
        """Return non-empty sets that duplicate an earlier set, each with its ``first`` document."""
        non_empty = self.sets.filter(col("size") > 0)
        duplicate_keys = materialize(
            non_empty.groupBy("key", "check")
            .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        # Both sides are materialized, so adaptive query execution can split skewed keys.
        occurrences = non_empty.join(duplicate_keys, ["key", "check"])
        is_duplicate = col("again") | (col("doc_id") > col("first"))
        return materialize(
            occurrences.filter(is_duplicate).select("doc_id", "unit", "first")
        )


def _cell_index(tokens: np.ndarray, cells: int) -> np.ndarray:
    return (tokens >> (65 - cells.bit_length())).view(np.int64)


def _compute_partition_stats(
    split: Splitter, cells: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(cells, np.uint32)
    for batch in slice_batches(batches):
        sets = split(batch, None)
        np.add.at(counts, _cell_index(sets.tokens, cells), np.uint32(1))
        dedup_keys = (
            mix64(np.cumsum(sets.units == 0, dtype=np.uint64)).view(np.int64)
            ^ sets.keys
        )
        is_duplicate = np.ones(len(dedup_keys), bool)
        is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
        digests = sets.keys, sets.sums(mix64(sets.tokens))
        yield pa.record_batch(
            [sets.docs, sets.units, sets.sizes, *digests, is_duplicate],
            schema=_SET_SCHEMA,
        )
    rows = zip(range(0, cells, _CELLS_PER_ROW), counts.reshape(-1, _CELLS_PER_ROW))
    yield _encode_counts({first_cell: row for first_cell, row in rows if row.any()})


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for first_cell, row in _decode_counts(batch):
            totals[first_cell] = totals.get(first_cell, 0) + row.astype(np.uint64)
    yield _encode_counts(totals)


def _encode_counts(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize each row of counts using the smallest dtype that fits its values."""
    encoded = [
        row.astype(np.min_scalar_type(row.max())).tobytes() for row in rows.values()
    ]
    return pa.record_batch([list(rows), encoded], schema=_COUNT_SCHEMA)


def _decode_counts(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for first_cell, counts in zip(batch["first_cell"], batch["counts"]):
        data = counts.as_py()
        yield first_cell.as_py(), np.frombuffer(data, f"u{len(data) // _CELLS_PER_ROW}")
