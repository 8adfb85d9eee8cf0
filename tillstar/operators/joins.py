"""Many-to-one joins with skew handling.

Dimensions grow with the business, so nothing here broadcasts one without checking its size.
Above the broadcast threshold the rows are shuffled, and skewed keys, such as the walk-in
customer, are either pre-aggregated or salted across many partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tillstar.operators.reshape import explode_rows, alias_columns
from tillstar.session import shuffle_partitions

# Fraction of rows sampled to detect skewed keys. Affects partition balance only, never the result.
SKEW_PROBE_FRACTION = 0.01
# A skewed key is split into salt buckets this many times smaller than an average partition.
SLICES_PER_TASK = 4
# Number of leading columns hashed into the salt. Hashing all of them would prevent column pruning.
SALT_COLUMNS = 2
# Rows per lookup table that one task of a tiled join holds in memory.
TILE_ROWS = 500_000


def can_broadcast(table: DataFrame) -> bool:
    """Whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= threshold


def deduplicate_by_key(
    table: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, so that a join cannot fan out.

    Each attribute takes its minimum non-null value, so the result is independent of row order.
    """
    return table.groupBy(key).agg(*[F.min(name).alias(name) for name in attributes])


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hint: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with unique keys: left, inner, left_semi or left_anti.

    ``hint`` names the join strategy for a table that is too large to broadcast.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    return _salted_join(
        rows, table, key, how, _find_skewed_keys(rows, {key: table}).get(key), hint
    )


def lookup_join_all(
    rows: DataFrame, tables: Mapping[str, DataFrame], *, tiled: bool = False
) -> DataFrame:
    """Left join ``rows`` to each of ``tables``, a mapping from join key to lookup table.

    Skew is detected for all joins in one pass over the input ``rows``, so no join runs twice.

    ``tiled`` suits materialized rows and narrow lookup tables, and counts both first. It avoids
    sorting the rows, and joins all large tables in one shuffle if that moves less data than one
    shuffle per table.
    """
    skewed_keys = _find_skewed_keys(rows, tables)
    large_tables = {
        key: table
        for key, table in tables.items()
        if tiled and _can_tile(rows, table, key)
    }
    if large_tables:
        sizes = {key: table.count() for key, table in large_tables.items()}
        for bucket_counts in _plan_tilings(
            sizes, rows.count(), shuffle_partitions(rows.sparkSession)
        ):
            rows = _tiled_join(rows, large_tables, bucket_counts, skewed_keys)
    for key, table in tables.items():
        if key not in large_tables:
            rows = _salted_join(rows, table, key, "left", skewed_keys.get(key))
    return rows


def with_attributes(
    rows: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Add dimension attributes to every row without dropping or duplicating rows."""
    return lookup_join(rows, deduplicate_by_key(dimension, key, attributes), key)


def sum_by_attributes(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[str],
    sums: Mapping[str, Column],
    by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum the measures in ``sums``, grouped by dimension ``attributes`` and expressions ``by``.

    Unmatched rows are grouped under null attributes. When the dimension is too large to
    broadcast, rows are pre-aggregated by key to avoid a skewed join.
    """
    by = by or {}
    table = deduplicate_by_key(dimension, key, attributes)
    measures = rows.select(key, *alias_columns(by), *alias_columns(sums))
    per_key = measures.groupBy(key, *by).agg(
        *[F.sum(name).alias(name) for name in sums]
    )
    if can_broadcast(table):
        joined = measures.join(broadcast(table), key, "left")
    else:
        joined = per_key.join(table, key, "left")
    totals = {name: F.sum(name).cast(per_key.schema[name].dataType) for name in sums}
    return joined.groupBy(*attributes, *by).agg(*alias_columns(totals))


def _find_skewed_keys(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, pa.Table]:
    """Return the hashes of skewed keys and their salt bucket counts for each shuffle join.

    A key is skewed if it exceeds one bucket, so there are fewer skewed keys than buckets at any
    table size. They are collected once to guarantee that both sides of the join see the same keys.
    """
    keys = [key for key, table in tables.items() if not can_broadcast(table)]
    if not keys or can_broadcast(rows):
        return {}
    sample = rows.select(keys).sample(SKEW_PROBE_FRACTION, seed=0)
    hashes = sample.select(
        explode_rows({"key": key, "_hash": xxhash64(key)} for key in keys)
    )
    key_counts = hashes.groupBy("key", "_hash").count()
    total_buckets = SLICES_PER_TASK * shuffle_partitions(rows.sparkSession)
    buckets_needed = ceil(
        col("count")
        * total_buckets
        * len(keys)
        / key_counts.agg(F.sum("count")).scalar()
    )
    skewed = (
        key_counts.withColumn("_slices", buckets_needed)
        .filter(col("_slices") > 1)
        .toArrow()
    )
    return {
        key: skewed.filter(pc.field("key") == key).select(["_hash", "_slices"])
        for key in keys
    }


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    skewed_keys: pa.Table | None,
    hint: str | None = None,
) -> DataFrame:
    if can_broadcast(table):
        return rows.join(broadcast(table), key, how)
    if not skewed_keys:
        return rows.join(table.hint(hint) if hint else table, key, how)

    skewed_keys_df = broadcast(rows.sparkSession.createDataFrame(skewed_keys))
    num_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(skewed_keys_df, xxhash64(key) == col("_hash"), "left")
        return joined.withColumn("_salt", salt).drop("_hash", "_slices")

    salt = pmod(_row_hash(rows, key), num_buckets)
    replicated = add_salt(table, explode(sequence(lit(0), num_buckets - 1)))
    replicated = replicated.hint(hint) if hint else replicated
    return add_salt(rows, salt).join(replicated, [key, "_salt"], how).drop("_salt")


def _row_hash(rows: DataFrame, key: str) -> Column:
    """Return a per-row hash for salting skewed keys."""
    # Both hash inputs are stable across task retries. The partition ID spreads identical rows, and
    # the other columns spread a key that is concentrated in one partition.
    other_cols = [
        f.name
        for f in rows.schema
        if f.name != key and isinstance(f.dataType, AtomicType)
    ]
    return xxhash64(spark_partition_id(), *other_cols[:SALT_COLUMNS])


def _can_tile(rows: DataFrame, table: DataFrame, key: str) -> bool:
    """Check that the join needs a shuffle and the key types match, so equal keys hash equally."""
    return rows.schema[key].dataType == table.schema[
        key
    ].dataType and not can_broadcast(table)


def _plan_tilings(
    sizes: Mapping[str, int], row_count: int, tasks: int
) -> list[dict[str, int]]:
    """Plan the shuffles, returning one mapping from join key to hash bucket count for each."""
    bucket_counts = {
        key: max(1, math.ceil(size / TILE_ROWS)) for key, size in sizes.items()
    }
    while (num_tiles := math.prod(bucket_counts.values())) < tasks:
        bucket_counts[
            max(bucket_counts, key=lambda key: sizes[key] / bucket_counts[key])
        ] += 1
    extra_copies = sum(
        size * (num_tiles // bucket_counts[key] - 1) for key, size in sizes.items()
    )
    if extra_copies <= row_count * (len(sizes) - 1):
        return [bucket_counts]
    return [
        {key: max(num_buckets, tasks)} for key, num_buckets in bucket_counts.items()
    ]


def _tiled_join(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    bucket_counts: Mapping[str, int],
    skewed_keys: Mapping[str, pa.Table],
) -> DataFrame:
    """Left join on all keys of ``bucket_counts`` with one shuffle of ``rows`` (a hypercube join).

    Each join key is hashed to a bucket, and a row's combination of buckets determines its tile.
    Lookup rows are replicated to every tile of their bucket. For a skewed key, input rows are
    spread across all buckets and the lookup row is replicated to all of them.
    """
    num_tiles = math.prod(bucket_counts.values())
    tile_id, stride, replicated_tables = lit(0), 1, {}
    for key, num_buckets in bucket_counts.items():
        skewed_hashes = (
            skewed_keys[key]["_hash"].to_pylist() if key in skewed_keys else []
        )
        is_skewed = xxhash64(key).isin(skewed_hashes)
        bucket = pmod(F.hash(lit(key), key), lit(num_buckets))
        salted_bucket = pmod(F.hash(lit(key), _row_hash(rows, key)), lit(num_buckets))
        tile_id += when(is_skewed, salted_bucket).otherwise(bucket) * stride

        buckets = when(is_skewed, sequence(lit(0), lit(num_buckets - 1))).otherwise(
            array(bucket)
        )
        base_tile_ids = [
            index for index in range(num_tiles) if index // stride % num_buckets == 0
        ]
        replicated_tables[key] = (
            tables[key]
            .withColumn("_strip", explode(buckets))
            .withColumn("_tile", explode(lit(base_tile_ids)))
            .withColumn("_tile", col("_tile") + col("_strip") * stride)
            .drop("_strip")
            .repartitionById(num_tiles, "_tile")
        )
        stride *= num_buckets

    joined = rows.withColumn("_tile", tile_id).repartitionById(num_tiles, "_tile")
    for key, replicated in replicated_tables.items():
        joined = joined.join(replicated.hint("shuffle_hash"), ["_tile", key], "left")
    return joined.drop("_tile")
