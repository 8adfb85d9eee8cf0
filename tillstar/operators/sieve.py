"""Prefiltering with a Bloom filter, to avoid shuffling rows that cannot match a join key."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillstar.operators.joins import can_broadcast, lookup_join
from tillstar.operators.reshape import any_of, alias_columns, union_all
from tillstar.sources.scratch import materialize

# Filter size in 64-bit words, which bounds the broadcast. Each key sets three bits in one word.
SIEVE_WORDS = 2**20


def split_by_bloom_filter(
    rows: DataFrame, tables: Mapping[str, DataFrame], *conditions: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates and unmatched rows without shuffling them.

    ``tables`` maps key columns to tables. A row is a candidate if it meets any of the
    ``conditions`` or its key appears in any table, using null-safe equality. Keys are tested with
    a Bloom filter, so the candidates may include a few false positives.
    """
    key_bits = union_all(
        table.select(col(key).try_cast(rows.schema[key].dataType)).select(
            alias_columns(_bloom_word_and_bits(key))
        )
        for key, table in tables.items()
    )
    bloom_filter = broadcast(
        materialize(key_bits.groupBy("word").agg(bit_or("bits").alias("bits")))
    )
    probed, match_conditions = rows, list(conditions)
    for key in tables:
        probe = _bloom_word_and_bits(key)
        word_col = f"_{key}_word"
        bits_col = f"_{key}_bits"
        probed = probed.join(
            bloom_filter.toDF(word_col, bits_col),
            probe["word"] == col(word_col),
            "left",
        )
        match_conditions.append(
            col(bits_col).bitwiseAND(probe["bits"]) == probe["bits"]
        )
    is_candidate = coalesce(any_of(match_conditions), lit(False))
    candidates = probed.filter(is_candidate)
    unmatched = probed.filter(~is_candidate)
    return candidates.select(rows.columns), unmatched.select(rows.columns)


def bloom_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Run ``lookup_join``, shuffling only candidates. Suits materialized rows with few matches."""
    if can_broadcast(table):
        return lookup_join(rows, table, key, how)
    candidates, unmatched = split_by_bloom_filter(rows, {key: table})
    joined = lookup_join(candidates, table, key, how)
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def _bloom_word_and_bits(key: str) -> dict[str, Column]:
    """Return the Bloom filter word index (``word``) and bitmask (``bits``) for a row's key."""
    key_hash = xxhash64(lit(key), key)
    bit_positions = [shiftrightunsigned(key_hash, shift) % 64 for shift in (40, 46, 52)]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return {"word": pmod(key_hash, lit(SIEVE_WORDS)), "bits": mask}
