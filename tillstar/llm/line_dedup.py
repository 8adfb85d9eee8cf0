"""Corpus-wide removal of exact and near-duplicate lines.

Each line is represented as a set of words ordered by rarity. An exact similarity join with prefix,
positional and length filters finds every line that matches an earlier one.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillstar.llm.arrays import expand_ranges
from tillstar.llm.frames import (
    nest_rows,
    hint_shuffle_hash,
    nested_column,
    run_staged_job,
    let,
    build_text_updates,
    select_texts,
    unnest_rows,
)
from tillstar.llm.prefixes import JaccardThreshold, single_tokens
from tillstar.llm.similarity_join import SimilarityJoin
from tillstar.llm.token_sets import RARITY_BITS, CorpusStats, TokenRarity, TokenSets
from tillstar.llm.words import WHITESPACE, TokenizedTexts, concat_text_bytes
from tillstar.operators.reshape import computed_once

_UNMATCHED, _MATCHED = 0, 1


def find_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    slice_sets: int = 2048,
    rarity_bits: int = RARITY_BITS,
) -> DataFrame:
    """Return each ``doc_id`` with duplicate lines and their sorted, 0-based indices as ``lines``.

    Text is split into lines on line feeds and into words on whitespace, with A-Z lowercased. A line
    is a duplicate if its word set has a Jaccard similarity of at least ``similarity`` with any
    earlier line, ordered by ``doc_id`` and then position. The earlier line may be in the same
    document and may itself be a duplicate. Words are compared by 64-bit hashes. ``slice_sets`` and
    ``rarity_bits`` only affect performance.

    Blank lines are never duplicates, and a null text has no lines. Rows that share a ``doc_id``
    are treated as copies of one document. Rows with a null id are ignored.
    """
    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    join = SimilarityJoin(
        _build_line_sets,
        _split_lines,
        single_tokens,
        JaccardThreshold.of(similarity),
        slice_sets,
    )

    def run_stages() -> DataFrame:
        stats = CorpusStats.take(texts, _build_line_sets, rarity_bits)
        strategy = _EarlierMatchStrategy(stats.sets.select("doc_id", "unit").limit(0))
        join.pursue(strategy, texts, stats)
        duplicates = stats.later_copies().drop("first").union(strategy.matched)
        return duplicates.groupBy("doc_id").agg(
            sort_array(collect_set("unit")).alias("lines")
        )

    return run_staged_job(docs.sparkSession, run_stages)


def dedup_lines(docs: DataFrame, **options: float) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` and add their count as ``lines_removed``.

    All rows, other lines and other columns are preserved, except that ``n_chars`` is updated when
    the text changes and an existing ``lines_removed`` is overwritten. A null text stays null; a
    text with all its lines removed becomes an empty string.
    """
    num_removed = coalesce(array_size("lines"), lit(0)).cast("long")
    return unnest_rows(
        _with_deduplicated_text(docs, options),
        {**_updated_text_columns(docs), "lines_removed": num_removed},
    )


def drop_repeated_lines(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but keep the schema and drop documents that become blank."""
    has_words = col("text").rlike(r"[^\x20\x09-\x0D]")
    deduplicated = _with_deduplicated_text(docs, options).filter(
        col("lines").isNull() | has_words
    )
    return unnest_rows(deduplicated, _updated_text_columns(docs))


def _with_deduplicated_text(docs: DataFrame, options: Mapping[str, float]) -> DataFrame:
    def remove_duplicates(lines: Column) -> Column:
        all_indices = sequence(lit(0), size(lines) - 1)
        keep_indices = array_except(all_indices, col("lines").cast("array<int>"))
        return array_join(transform(keep_indices, lambda index: lines[index]), "\n")

    joined = nest_rows(docs, "doc_id").join(
        hint_shuffle_hash(find_repeated_lines(docs, **options)), "doc_id", "left"
    )
    text = when(col("lines").isNull(), nested_column("text"))
    return computed_once(
        joined,
        "text",
        text.otherwise(let(_split_lines(nested_column("text")), remove_duplicates)),
    )


def _updated_text_columns(docs: DataFrame) -> dict[str, Column]:
    return build_text_updates(docs, col("text"), col("lines").isNotNull())


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _build_line_sets(batch: pa.RecordBatch, rarity: TokenRarity | None) -> TokenSets:
    data, text_offsets = concat_text_bytes(batch["text"])
    line_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    )
    row_indices, line_indices = expand_ranges(
        0, np.diff(np.searchsorted(line_offsets, text_offsets))
    )
    words = TokenizedTexts.between(data, line_offsets, WHITESPACE).shingles(1)
    return TokenSets.of(
        batch["doc_id"].to_numpy()[row_indices], line_indices, *words, rarity
    )


class _EarlierMatchStrategy:
    """Join strategy that needs one earlier match per line, so further matches can be skipped."""

    earlier_partners_only = True

    def __init__(self, matched: DataFrame) -> None:
        self.matched = matched

    def learn(self, pairs: DataFrame) -> None:
        self.matched = self.matched.union(pairs.select("doc_id", "unit"))

    def grouped(self, entries: DataFrame) -> DataFrame:
        matched = self.matched.distinct().withColumn("group", lit(_MATCHED))
        return entries.join(matched, ["doc_id", "unit"], "left").fillna(
            {"group": _UNMATCHED}
        )

    def resting_group(self) -> Column:
        return F.max(when(col("group") == _MATCHED, struct("count", "group")))
