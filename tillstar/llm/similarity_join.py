"""Exact Jaccard self-join for detecting near-duplicate documents and lines.

Sets are joined on their prefix signatures, candidate pairs that pass the filters are verified on
the full sets, and identical sets are deduplicated. Texts are shuffled only for verification.

The number of pairs in a near-duplicate cluster is quadratic in its size, but few callers need them
all: connecting the cluster, or finding one earlier match per member, takes about one match per
member. For these strategies each set tries its top-ranked candidates first. Only unresolved sets
continue, with a growing candidate limit, until every pair that could affect the result is checked.

Joins on a signature or a frequently matched set read materialized tables on both sides, so that
adaptive query execution can split skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.arrays import is_run_start, pack_binary, run_starts, mix64
from tillstar.llm.frames import let, map_batches, map_to_tables
from tillstar.llm.prefixes import (
    Entries,
    Signatures,
    JaccardThreshold,
    sort_by_tile_and_size,
    build_entries,
    generate_candidate_pairs,
)
from tillstar.llm.token_sets import CorpusStats, TokenRarity, Splitter, TokenSets
from tillstar.llm.words import slice_batches
from tillstar.operators.joins import can_broadcast
from tillstar.session import shuffle_partitions
from tillstar.sources.scratch import materialize

# Number of entries that one task pairs in memory, at about 200 bytes each.
ENTRIES_PER_TASK = 500_000
# A signature is hot if it gives any set more candidates than this. A set first tries this many
# across its hot signatures, then _CANDIDATE_GROWTH_FACTOR times more per tile in each later round.
_INITIAL_CANDIDATE_LIMIT = 3
_CANDIDATE_GROWTH_FACTOR = 16
# Approximate number of probes, and of members, in each tile of a hot signature.
_TILE_SIDE = 4096
_MAX_CACHED_SETS = 500_000

_PACKED_TYPES = {
    **dict.fromkeys(("signature", "key", "doc_id", "rest_0", "rest_1"), np.int64),
    **dict.fromkeys(("unit", "size", "skipped", "slices"), np.int32),
}
_PACKED_SCHEMA = pa.schema(
    {"bucket": pa.int32(), **dict.fromkeys(_PACKED_TYPES, pa.binary())}
)
_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(
        ("signature", "doc_id", "unit", "size", "skipped", "rest_0", "rest_1"),
        pa.int64(),
    )
)
_SET = ["doc_id", "unit"]
_OTHER = ["other_doc", "other_unit"]
_PAIR_SCHEMA = pa.schema(dict.fromkeys((*_SET, *_OTHER), pa.int64()))
_CANDIDATE_SCHEMA = _PAIR_SCHEMA.append(pa.field("mismatches", pa.int64()))
_LINK_SCHEMA = _PAIR_SCHEMA.append(pa.field("similarity", pa.float64()))
_UNFINISHED_SCHEMA = pa.schema({"signature": pa.int64()})


class MatchStrategy(Protocol):
    """Consumes verified matches and determines which remaining pairs can be pruned."""

    earlier_partners_only: bool

    def learn(self, links: DataFrame) -> None:
        """Record verified pairs: ``doc_id``, ``unit``, ``other_doc`` and ``other_unit``."""

    def grouped(self, entries: DataFrame) -> DataFrame:
        """Add a numeric ``group`` column that encodes the resolution state of each entry's set."""

    def resting_group(self) -> Column:
        """Aggregate a signature's ``group`` and ``count`` to pick the group that skips probing."""


@dataclass(frozen=True)
class SimilarityJoin:
    """Jaccard self-join with configurable tokenization and signature generation.

    ``parts`` splits a text column into an array of the units that ``split`` converts to sets. A
    signature that may occur in more than ``slice_sets`` sets is initially salted into slices of
    that size, which are paired in separate tasks.
    """

    split: Splitter
    parts: Callable[[Column], Column]
    sign: Callable[[TokenSets, np.ndarray, JaccardThreshold], Signatures]
    threshold: JaccardThreshold
    slice_sets: int

    def pursue(
        self, strategy: MatchStrategy, texts: DataFrame, stats: CorpusStats
    ) -> None:
        """Pass ``strategy`` every match it needs among the first occurrences of all sets."""
        pairs, hot_entries = self._first_pairs(texts, stats)
        unit_texts = self._wordings(texts, pairs, hot_entries)
        strategy.learn(self._verified(pairs, unit_texts))

        candidate_limit = _CANDIDATE_GROWTH_FACTOR
        while True:
            tiles = self._tiles_to_search(
                materialize(strategy.grouped(hot_entries)), strategy.resting_group()
            )
            if tiles is None:
                return
            search = partial(
                self._pair_tiles, strategy.earlier_partners_only, candidate_limit
            )
            pairs, pending = map_to_tables(
                tiles, search, _PAIR_SCHEMA, _UNFINISHED_SCHEMA
            )
            strategy.learn(self._verified(materialize(pairs.distinct()), unit_texts))
            if pending.isEmpty():
                return
            hot_entries = hot_entries.join(
                materialize(pending.distinct()), "signature", "left_semi"
            )
            candidate_limit *= _CANDIDATE_GROWTH_FACTOR

    def all_links(self, texts: DataFrame, stats: CorpusStats) -> DataFrame:
        """Return all later-to-earlier matches between first occurrences, with ``similarity``."""
        pairs, hot_entries = self._first_pairs(texts, stats)
        unit_texts = self._wordings(texts, pairs, hot_entries)
        null_group = lit(None).cast("struct<count: long, group: int>")
        tiles = self._tiles_to_search(
            hot_entries.withColumn("group", lit(0)), null_group
        )
        if tiles is not None:
            hot_pairs = map_batches(tiles, self._pair_tiles_fully, _PAIR_SCHEMA)
            pairs = materialize(pairs.union(hot_pairs).distinct())
        return self._verified(pairs, unit_texts)

    def _first_pairs(
        self, texts: DataFrame, stats: CorpusStats
    ) -> tuple[DataFrame, DataFrame]:
        """Return the initial candidate pairs and the entries of hot signatures."""
        spark = texts.sparkSession
        max_missing = stats.total_tokens - self.threshold.smallest_partner(
            stats.total_tokens
        )
        expected_entries = max_missing + stats.sets.count()
        num_buckets = max(
            shuffle_partitions(spark), expected_entries // ENTRIES_PER_TASK
        )
        bucket_entries = partial(
            self._deal_entries, spark.sparkContext.broadcast(stats.rarity), num_buckets
        )
        bucketed = map_batches(texts, bucket_entries, _PACKED_SCHEMA).repartitionById(
            num_buckets, "bucket"
        )
        regular_pairs, hot_pairs, hot_entries = map_to_tables(
            bucketed, self._pair_bucket, _PAIR_SCHEMA, _CANDIDATE_SCHEMA, _ENTRY_SCHEMA
        )
        rank_window = Window.partitionBy(*_SET).orderBy(
            asc_nulls_last("mismatches"), *_OTHER
        )
        pairs = (
            hot_pairs.unionByName(regular_pairs, allowMissingColumns=True)
            .repartition(*_SET)
            .groupBy(*_SET, *_OTHER)
            .agg(
                F.min("mismatches").alias("mismatches"),
                bool_or(isnull("mismatches")).alias("is_listed"),
            )
            .withColumn("choice", row_number().over(rank_window))
            .filter(col("is_listed") | (col("choice") <= _INITIAL_CANDIDATE_LIMIT))
        )
        return materialize(pairs.select(*_SET, *_OTHER)), hot_entries

    def _tiles_to_search(
        self, entries: DataFrame, passive_group_agg: Column
    ) -> DataFrame | None:
        """Tile the entries of signatures that still have probes, or return None if none do.

        A signature's probes (sets that still need matches) and members are each split into blocks,
        and every combination of a probe block and a member block forms one tile.
        """
        size = col("size")
        group = col("group")
        passive_group = col("resting")
        num_probes = col("members") - coalesce(passive_group["count"], lit(0))
        grid = materialize(
            entries.groupBy("signature", "group")
            .agg(count("*").alias("count"), F.min(size).alias("least"))
            .groupBy("signature")
            .agg(
                F.sum("count").alias("members"),
                F.min("least").alias("least"),
                passive_group_agg.alias("resting"),
            )
            .filter((col("members") > 1) & (num_probes > 0))
            .withColumn("rows", ceil(num_probes / _TILE_SIDE))
            .withColumn("columns", ceil(col("members") / _TILE_SIDE))
        )
        if grid.isEmpty():
            return None

        def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
            tile_id = xxhash64("signature", row, column)
            return struct(tile_id.alias("tile"), lit(is_probe).alias("is_asker"))

        def block_indices(count_col: str) -> Column:
            return sequence(lit(0).cast("long"), col(count_col) - 1)

        row, column = (pmod(xxhash64(*_SET), axis) for axis in ("rows", "columns"))
        as_member = transform(
            block_indices("rows"), lambda row: assign_tile(row, column, False)
        )
        as_probe = transform(
            block_indices("columns"), lambda column: assign_tile(row, column, True)
        )
        as_both = concat(as_member, as_probe)
        assignments = when(group == passive_group["group"], as_member).otherwise(
            as_both
        )
        return (
            entries.join(grid, "signature")
            .filter(self.threshold.is_met(size - col("skipped"), size + col("least")))
            .select(*_ENTRY_SCHEMA.names, group, inline(assignments))
            .repartition("tile")
            .sortWithinPartitions("tile")
        )

    def _wordings(
        self, texts: DataFrame, pairs: DataFrame, hot_entries: DataFrame
    ) -> DataFrame:
        """Return the ``text`` of each set that may need verifying; text is smaller than tokens."""
        sets = (
            pairs.select(_SET)
            .union(pairs.select(_OTHER))
            .union(hot_entries.select(_SET))
            .distinct()
        )
        units_by_doc = sets.groupBy("doc_id").agg(collect_list("unit").alias("units"))

        def select_units(parts: Column) -> Column:
            return transform(
                "units",
                lambda unit: struct(unit.alias("unit"), get(parts, unit).alias("text")),
            )

        unit_texts = texts.join(units_by_doc.hint("shuffle_hash"), "doc_id").select(
            "doc_id", inline(let(self.parts(col("text")), select_units))
        )
        return materialize(unit_texts)

    def _verified(self, pairs: DataFrame, unit_texts: DataFrame) -> DataFrame:
        pairs_with_text = pairs
        for join_keys, text_col in ((_SET, "text"), (_OTHER, "other_text")):
            side_texts = unit_texts.toDF(*join_keys, text_col)
            required_keys = pairs.select(join_keys)
            if can_broadcast(required_keys):
                side_texts = side_texts.join(
                    broadcast(required_keys), join_keys, "left_semi"
                )
            pairs_with_text = pairs_with_text.join(side_texts, join_keys)
        return materialize(map_batches(pairs_with_text, self._keep_links, _LINK_SCHEMA))

    def _deal_entries(
        self, rarity: Broadcast, num_buckets: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_doc_by_key: dict[int, int] = {}
        buffer: list[Entries] = []
        for batch in slice_batches(batches):
            sets = self.split(batch, rarity.value)
            signatures = self.sign(
                sets, _deduplicate_task_sets(sets, first_doc_by_key), self.threshold
            )
            slices = np.ceil(TokenRarity.frequency(signatures.levels) / self.slice_sets)
            extra_cols = {
                "key": sets.keys[signatures.owners],
                "slices": slices.clip(1, 2**31 - 1),
            }
            entries = build_entries(sets, signatures) | extra_cols
            buffer.append(
                {
                    name: entries[name].astype(dtype)
                    for name, dtype in _PACKED_TYPES.items()
                }
            )
            if sum(len(entries["key"]) for entries in buffer) >= ENTRIES_PER_TASK // 2:
                yield _pack_by_bucket(buffer, num_buckets)
                buffer = []
        if buffer:
            yield _pack_by_bucket(buffer, num_buckets)

    def _pair_bucket(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entries = _unpack_entries(pa.Table.from_batches(batches, _PACKED_SCHEMA))
        entries = sort_by_tile_and_size(
            entries | {"tile": _compute_tile_ids(entries)},
            _deduplicate_entries(entries),
        )
        tile = entries["tile"]
        is_sliced = entries["slices"] > 1
        is_tile_start = is_run_start(tile)
        non_singletons = np.flatnonzero(~(is_tile_start & np.roll(is_tile_start, -1)))
        ranked = self._best_pairs(
            entries, non_singletons, non_singletons, True, _INITIAL_CANDIDATE_LIMIT
        )

        is_hot = is_sliced | np.isin(tile, tile[ranked.cut_short])
        yield _build_pair_batch(entries, ranked.pairs[:2, ~is_hot[ranked.pairs[0]]])
        yield _build_pair_batch(
            entries, ranked.pairs[:, is_hot[ranked.pairs[0]] & (ranked.rank == 0)]
        )
        hot_rows = np.flatnonzero(is_sliced | (is_hot & ranked.is_paired))
        yield pa.record_batch(
            [entries[name][hot_rows] for name in _ENTRY_SCHEMA.names],
            schema=_ENTRY_SCHEMA,
        )

    def _pair_tiles(
        self,
        earlier_only: bool,
        candidate_limit: int,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries, *sides in map(_prepare_tile_entries, _rebatch_by_tile(batches)):
            ranked = self._best_pairs(entries, *sides, earlier_only, candidate_limit)
            yield _build_pair_batch(entries, ranked.pairs[:2])
            pending = np.unique(entries["signature"][ranked.cut_short])
            yield pa.record_batch([pending], schema=_UNFINISHED_SCHEMA)

    def _pair_tiles_fully(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for entries, *sides in map(_prepare_tile_entries, _rebatch_by_tile(batches)):
            for left, right, _ in generate_candidate_pairs(
                entries, *sides, self.threshold
            ):
                is_eligible = _is_earlier(entries, right, left)
                yield _build_pair_batch(
                    entries, np.stack((left, right))[:, is_eligible]
                )

    def _best_pairs(
        self,
        entries: Entries,
        probes: np.ndarray,
        members: np.ndarray,
        earlier_only: bool,
        limit: int,
    ) -> _RankedCandidates:
        """Return the ``limit`` candidates with the fewest mismatches for each probe.

        Candidates are earlier sets if ``earlier_only`` is true, otherwise sets in other groups.
        """
        chunks = [np.empty((4, 0), np.int64)]
        is_paired = np.zeros(len(entries["doc_id"]), bool)
        for left, right, mismatches in generate_candidate_pairs(
            entries, probes, members, self.threshold
        ):
            if earlier_only:
                is_eligible = _is_earlier(entries, right, left)
            else:
                is_eligible = entries["group"][right] != entries["group"][left]
            pairs = np.stack((left, right, mismatches))[:, is_eligible]
            is_paired[pairs[:2]] = True
            pairs = pairs[:, np.argsort(pairs[0] << 32 | pairs[2])]
            rank = np.arange(pairs.shape[1]) - run_starts(is_run_start(pairs[0]))
            chunks.append(np.vstack((pairs, rank))[:, rank <= limit])
        ranked = np.hstack(chunks)
        pairs, rank = ranked[:3], ranked[3]
        return _RankedCandidates(
            pairs[:, rank < limit],
            rank[rank < limit],
            pairs[0, rank == limit],
            is_paired,
        )

    def _keep_links(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def tokenize(batch: pa.RecordBatch, text_col: str) -> list[np.ndarray]:
            sets = self.split(
                batch.select(["doc_id", text_col]).rename_columns({text_col: "text"}),
                None,
            )
            return np.split(sets.tokens, sets.offsets[1:-1])

        def measure_overlap(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
            return len(np.intersect1d(left, right, assume_unique=True)), len(
                left
            ) + len(right)

        for batch in slice_batches(batches):
            pair_stats = map(
                measure_overlap, tokenize(batch, "text"), tokenize(batch, "other_text")
            )
            overlap, combined_size = np.fromiter(pair_stats, (np.int64, 2)).T
            similarity = pa.array(overlap / np.maximum(combined_size - overlap, 1))
            scored_pairs = batch.select(_PAIR_SCHEMA.names).append_column(
                "similarity", similarity
            )
            yield scored_pairs.filter(self.threshold.is_met(overlap, combined_size))


class _RankedCandidates(NamedTuple):
    """Candidate pairs as probe, candidate and mismatch-count rows, ranked within each probe.

    ``cut_short`` lists probes that exceeded the limit; ``is_paired`` flags entries in any pair.
    """

    pairs: np.ndarray
    rank: np.ndarray
    cut_short: np.ndarray
    is_paired: np.ndarray


def _prepare_tile_entries(tiles: pa.Table) -> tuple[Entries, np.ndarray, np.ndarray]:
    """Return the entries of complete tiles sorted for pairing, plus probe and member indices."""
    entries = sort_by_tile_and_size(
        {name: tiles[name].to_numpy() for name in tiles.column_names}
    )
    return (
        entries,
        np.flatnonzero(entries["is_asker"]),
        np.flatnonzero(~entries["is_asker"]),
    )


def _is_earlier(entries: Entries, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    doc, unit = entries["doc_id"], entries["unit"]
    return np.where(
        doc[left] == doc[right], unit[left] < unit[right], doc[left] < doc[right]
    )


def _build_pair_batch(entries: Entries, pairs: np.ndarray) -> pa.RecordBatch:
    id_cols = [entries[name][side] for side in pairs[:2] for name in _SET]
    return pa.record_batch(
        [*id_cols, *pairs[2:]],
        schema=_CANDIDATE_SCHEMA if len(pairs) > 2 else _PAIR_SCHEMA,
    )


def _deduplicate_task_sets(
    sets: TokenSets, first_doc_by_key: dict[int, int]
) -> np.ndarray:
    """Return indices of sets this task has not yet emitted from the same or an earlier document."""
    if len(first_doc_by_key) > _MAX_CACHED_SETS:
        first_doc_by_key.clear()
    set_ids = []
    for set_id, (key, doc) in enumerate(zip(sets.keys.tolist(), sets.docs.tolist())):
        if doc < first_doc_by_key.get(key, doc + 1):
            first_doc_by_key[key] = doc
            set_ids.append(set_id)
    return np.array(set_ids, np.int64)


def _deduplicate_entries(entries: Entries) -> np.ndarray:
    """Return indices of the earliest document's entry for each set and signature across tasks."""
    dedup_keys = (
        mix64(entries["signature"].view(np.uint64)).view(np.int64) ^ entries["key"]
    )
    order = np.argsort(dedup_keys)
    is_start = is_run_start(dedup_keys[order])
    docs = entries["doc_id"][order]
    return order[
        docs
        == np.minimum.reduceat(docs, np.flatnonzero(is_start))[np.cumsum(is_start) - 1]
    ]


def _compute_tile_ids(entries: Entries) -> np.ndarray:
    """Compute an ID for each slice of each signature. Identical sets map to the same slice."""
    signature = entries["signature"].view(np.uint64)
    key = entries["key"].view(np.uint64)
    return mix64(
        signature + mix64(signature ^ key) % entries["slices"].astype(np.uint64)
    )


def _pack_by_bucket(chunks: list[Entries], num_buckets: int) -> pa.RecordBatch:
    """Pack entries into one row per bucket so that the shuffle handles fewer, larger rows."""
    entries = {
        name: np.concatenate([chunk[name] for chunk in chunks])
        for name in _PACKED_TYPES
    }
    bucket = (_compute_tile_ids(entries) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(is_run_start(bucket[order]))
    columns = [
        pack_binary(column[order], np.append(starts, len(order)))
        for column in entries.values()
    ]
    return pa.record_batch(
        [bucket[order[starts]].astype(np.int32), *columns], schema=_PACKED_SCHEMA
    )


def _unpack_entries(rows: pa.Table) -> Entries:
    return {
        name: np.frombuffer(b"".join(rows[name].to_pylist()), dtype).astype(
            np.int64, copy=False
        )
        for name, dtype in _PACKED_TYPES.items()
    }


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by tile so that no tile spans multiple output tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
