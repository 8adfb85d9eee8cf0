"""Near-duplicate detection by an exact Jaccard join of word shingles on token-combination prefixes.

Rare shingles are selective enough to be signatures on their own. Frequent shingles, typical of
boilerplate and heavily duplicated text, are combined into pairs and triples over a longer prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct

from tillstar.llm.frames import (
    run_staged_job,
    map_batches,
    select_texts,
    exclude_documents,
)
from tillstar.llm.prefixes import JaccardThreshold, token_combinations
from tillstar.llm.similarity_join import SimilarityJoin
from tillstar.llm.token_sets import RARITY_BITS, CorpusStats, TokenRarity, TokenSets
from tillstar.llm.words import WHITESPACE, TokenizedTexts
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize

# Minimum document frequencies at which shingles use pair and triple signatures, respectively.
CLASS_BOUNDS = (64, 16_384)
# Number of edges each task contracts in memory, at about 100 bytes per edge.
LINKS_PER_TASK = 1_000_000

_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    class_bounds: Sequence[float] = CLASS_BOUNDS,
    slice_sets: int = 256,
    rarity_bits: int = RARITY_BITS,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its group's smallest id.

    Each document is a set of ``width``-word shingles, split on whitespace with A-Z lowercased; a
    shorter text is a single shingle. Two documents match if the Jaccard similarity of their sets
    is at least ``similarity``, and groups are the connected components of these matches. Shingles
    are compared by 64-bit hashes. The last three arguments only affect performance.

    A null or blank text has no shingles and matches nothing. Rows that share a ``doc_id`` are
    treated as copies and are all returned. Rows with a null id cannot be matched and are dropped.
    """
    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    join = _build_shingle_join(width, similarity, class_bounds, slice_sets)

    def run_stages() -> DataFrame:
        stats = CorpusStats.take(texts, join.split, rarity_bits)
        components = _ConnectedComponentsStrategy(docs.sparkSession)
        join.pursue(components, texts, stats)
        components.learn(stats.later_copies().withColumnRenamed("first", "other_doc"))
        members = components.grouped(stats.sets.select("doc_id", "size"))
        return members.toDF("doc_id", "n_shingles", "component_id")

    return run_staged_job(docs.sparkSession, run_stages)


def drop_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    groups = find_near_duplicate_groups(docs, **options)
    return exclude_documents(docs, groups.filter(col("doc_id") != col("component_id")))


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    class_bounds: Sequence[float] = CLASS_BOUNDS,
    slice_sets: int = 256,
    rarity_bits: int = RARITY_BITS,
) -> DataFrame:
    """Return matching pairs as ``doc_id``, ``other_doc`` (the smaller id) and ``similarity``.

    Matches are defined as in ``find_near_duplicate_groups``. Among documents with identical shingle
    sets, the smallest id is the representative, and each of the others has one row pairing it with
    that representative at a similarity of 1. The remaining rows are all the matches between
    representatives, so the output grows quadratically with the number of distinct near duplicates
    of a text. For deduplication, the groups are sufficient and much cheaper to compute.

    Null or blank texts and rows with a null id are never paired. Rows that share a ``doc_id`` count
    as one document. The similarity threshold is inclusive.
    """
    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    join = _build_shingle_join(width, similarity, class_bounds, slice_sets)

    def run_stages() -> DataFrame:
        stats = CorpusStats.take(texts, join.split, rarity_bits)
        pairs = join.all_links(texts, stats).select("doc_id", "other_doc", "similarity")
        return pairs.union(
            stats.later_copies().select("doc_id", "first", lit(1.0))
        ).distinct()

    return run_staged_job(docs.sparkSession, run_stages)


def count_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``representative`` and similar-document count, ``n_links``.

    ``pairs`` is the output of ``find_similar_pairs`` for ``docs``. Exact duplicates are counted
    without enumerating their pairs. A null or blank text is its own representative and has no
    matches; rows with a null id are dropped.
    """
    is_exact_match = col("similarity") == 1
    members = materialize(
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(pairs.filter(is_exact_match), "doc_id", "left")
        .select("doc_id", coalesce("other_doc", "doc_id").alias("representative"))
    )
    group_sizes = materialize(members.groupBy("representative").count())
    edges = pairs.filter(~is_exact_match).select(
        "doc_id", col("other_doc").alias("representative")
    )
    symmetric_edges = edges.union(edges.select("representative", "doc_id"))
    match_counts = (
        group_sizes.withColumn("count", col("count") - 1)
        .union(
            lookup_join(symmetric_edges, group_sizes, "representative").select(
                "doc_id", "count"
            )
        )
        .groupBy("representative")
        .agg(F.sum("count").alias("n_links"))
    )
    members_with_counts = lookup_join(
        members, materialize(match_counts), "representative"
    )
    return members_with_counts.select("doc_id", "representative", "n_links")


def _build_shingle_join(
    width: int, similarity: float, class_bounds: Sequence[float], slice_sets: int
) -> SimilarityJoin:
    shingle_fn = partial(_build_shingle_sets, width)
    signature_fn = partial(token_combinations, class_bounds)
    return SimilarityJoin(
        shingle_fn, array, signature_fn, JaccardThreshold.of(similarity), slice_sets
    )


def _build_shingle_sets(
    width: int, batch: pa.RecordBatch, rarity: TokenRarity | None
) -> TokenSets:
    doc_ids = batch["doc_id"].to_numpy()
    shingles = TokenizedTexts.of(batch["text"], WHITESPACE).shingles(width)
    return TokenSets.of(doc_ids, np.zeros_like(doc_ids), *shingles, rarity)


class _ConnectedComponentsStrategy:
    """Join strategy that tracks connected components, so pairs within one can be skipped."""

    earlier_partners_only = False

    def __init__(self, spark: SparkSession) -> None:
        self._roots = spark.range(0).select(
            col("id").alias("node"), col("id").alias("root")
        )

    def learn(self, pairs: DataFrame) -> None:
        """Contract each bounded partition of edges to star graphs, then merge across partitions."""
        edges = self._roots.union(pairs.select("doc_id", "other_doc"))
        num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
        partitioned = (
            edges.repartition(num_partitions, "node", "root")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        star_edges = map_batches(partitioned, _contract_edges, _EDGE_SCHEMA)
        if num_partitions > 1:
            self._roots = connected_components(star_edges, *_EDGE_SCHEMA.names)
        else:
            self._roots = materialize(star_edges)

    def grouped(self, entries: DataFrame) -> DataFrame:
        joined = entries.join(self._roots, col("doc_id") == col("node"), "left")
        return joined.select(
            *entries.columns, coalesce("root", "doc_id").alias("group")
        )

    def resting_group(self) -> Column:
        """Select the largest component, which can skip probing.

        Every cross-component pair has at least one side outside it, so no match is missed.
        """
        return F.max(struct("count", "group"))


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node in its connected component within a partition."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, edges = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edges]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        edges = roots[edges]
    has_parent = roots != np.arange(len(nodes))
    yield pa.record_batch(
        [nodes[has_parent], nodes[roots[has_parent]]], schema=_EDGE_SCHEMA
    )
