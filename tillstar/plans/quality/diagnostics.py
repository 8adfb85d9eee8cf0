"""Find the rows that fail key checks, measure their impact on totals, and quarantine them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnull, lit

from tillstar.functions.money import coalesce_zero, sum_or_zero
from tillstar.operators.joins import can_broadcast, lookup_join, lookup_join_all
from tillstar.operators.reshape import any_of, true_condition_names, union_all
from tillstar.operators.sieve import split_by_bloom_filter
from tillstar.plans.quality.checks import (
    key_usage,
    relationship_label,
    find_duplicate_keys,
)
from tillstar.schema import DIM_DATE, FACT_SALES, RELATIONSHIPS, Relationship, Star
from tillstar.sources.scratch import materialize
from tillstar.sources.stored import cluster_by_range, store
from tillstar.sources.tables import table_path

ORPHAN_FLAGS = {rel: f"no_{rel.role}" for rel in RELATIONSHIPS}


def flag_orphans(fact: DataFrame, star: Star) -> DataFrame:
    """Add ``no_customer``, ``no_product``, ``no_location`` and ``no_date`` flags to fact rows.

    A dimension too large to broadcast is first compared with the distinct fact keys. The orphan
    keys are usually few enough to broadcast, which avoids shuffling the fact rows.
    """
    lookups, flag_columns = {}, {}
    for rel, flag in ORPHAN_FLAGS.items():
        key = rel.fact_column
        keys = star.parent(rel).select(key).distinct()
        use_orphan_keys = not can_broadcast(keys)
        if use_orphan_keys:
            keys = materialize(fact.select(key).distinct().exceptAll(keys))
        lookups[key] = keys.withColumn(flag, lit(use_orphan_keys))
        flag_columns[flag] = coalesce(flag, isnull(key) | lit(not use_orphan_keys))
    return lookup_join_all(fact, lookups).withColumns(flag_columns)


def find_orphan_lines(star: Star) -> DataFrame:
    """Return the fact rows with at least one orphan key, with the flags from ``flag_orphans``."""
    return flag_orphans(star.fact_sales, star).filter(
        any_of(map(col, ORPHAN_FLAGS.values()))
    )


def measure_join_impact(star: Star) -> DataFrame:
    """Measure the rows and revenue that an inner join to each dimension drops or duplicates."""
    line_count = col("lines")
    revenue = col("sales_amount")
    match_count = col("matches")
    is_dropped = (match_count == 0).cast("int")
    extra_matches = greatest(match_count - 1, lit(0))
    impact = (
        key_usage(star, "sales_amount")
        .groupBy(relationship_label(lambda rel: rel.dimension.name).alias("dimension"))
        .agg(
            sum_or_zero(revenue).alias("fact_revenue"),
            F.sum(line_count * is_dropped).alias("dropped_lines"),
            sum_or_zero(revenue * is_dropped).alias("dropped_revenue"),
            F.sum(line_count * extra_matches).alias("extra_lines"),
            sum_or_zero(revenue * extra_matches).alias("extra_revenue"),
            sum_or_zero(revenue * match_count).alias("joined_revenue"),
        )
    )
    return impact.withColumn(
        "reconciled", col("dropped_lines") + col("extra_lines") == 0
    )


def find_key_conflicts(star: Star) -> DataFrame:
    """Return each duplicate dimension key with its conflicting columns and fact row count."""
    relationships = [rel for rel in RELATIONSHIPS if rel.dimension is not DIM_DATE]
    return union_all(_find_dimension_conflicts(star, rel) for rel in relationships)


def quarantine_invalid_lines(
    star: Star, folder: str, *, store_clean: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split the deduplicated fact rows into clean and quarantine tables under ``folder``.

    Returns both tables as written. Quarantined rows include their number of ``copies`` and all
    failure ``reasons``. Exact duplicates are not a failure: the clean table keeps one copy. If
    ``store_clean`` is false, the caller is responsible for writing the clean table.

    Only potentially duplicate or invalid rows are shuffled. The rest stay in their input
    partitions, so if the fact table is stored by day, the clean rows remain clustered by day.
    """
    fact, key = star.fact_sales, FACT_SALES.key
    columns = fact.columns
    amount_violations = {
        "null_amount": col("sales_amount").isNull(),
        "null_profit": col("profit_amount").isNull(),
        "negative_amount": col("sales_amount") < 0,
    }
    invalid_keys = {
        rel.fact_column: _find_orphan_keys(star, rel) for rel in RELATIONSHIPS
    }
    invalid_keys[key] = find_duplicate_keys(fact, key)
    candidates, known_valid = split_by_bloom_filter(
        fact, invalid_keys, *amount_violations.values()
    )

    deduped = materialize(candidates.groupBy(columns).agg(count("*").alias("copies")))
    conflicting_keys = materialize(find_duplicate_keys(deduped, key))
    reasons = true_condition_names(
        {
            "conflicting_key": col("occurrences").isNotNull(),
            **{f"orphan_{rel.role}": col(flag) for rel, flag in ORPHAN_FLAGS.items()},
            **amount_violations,
        }
    )
    flagged = lookup_join(
        flag_orphans(deduped, star), conflicting_keys, key
    ).withColumn("reasons", reasons)
    invalid_rows = flagged.filter(col("reasons") != "").select(
        *columns, "copies", "reasons"
    )
    quarantine = store(invalid_rows, f"{folder}/quarantine")

    # Distinct rows that share a key are all quarantined, so an anti join on the key is sufficient.
    validated = lookup_join(
        deduped, quarantine.select(key).distinct(), key, "left_anti"
    ).select(columns)
    clean = known_valid.unionByName(
        cluster_by_range(validated, FACT_SALES.partition_by, *FACT_SALES.cluster_by)
    )
    return (
        store(clean, table_path(folder, FACT_SALES)) if store_clean else clean
    ), quarantine


def _find_orphan_keys(star: Star, rel: Relationship) -> DataFrame:
    """Return the foreign keys with no match in the dimension. A null key is always an orphan."""
    key = rel.fact_column
    return (
        star.fact_sales.select(key)
        .distinct()
        .exceptAll(star.parent(rel).select(key).dropna())
    )


def _find_dimension_conflicts(star: Star, rel: Relationship) -> DataFrame:
    table, key = rel.dimension, rel.fact_column

    def has_conflict(column: str) -> Column:
        partly_null = count(column).between(1, count("*") - 1)
        return partly_null | (F.min(column) != F.max(column))

    distinct_rows = star[table].groupBy(table.columns).agg(count("*").alias("copies"))
    duplicates = (
        distinct_rows.groupBy(key)
        .agg(
            F.sum("copies").alias("occurrences"),
            count("*").alias("distinct_rows"),
            true_condition_names({c: has_conflict(c) for c in table.attributes}).alias(
                "differing_columns"
            ),
        )
        .filter(col("occurrences") > 1)
    )
    return duplicates.join(star.fact_sales.groupBy(key).count(), key, "left").select(
        lit(table.name).alias("dimension"),
        col(key).alias("key_value"),
        "occurrences",
        "distinct_rows",
        "differing_columns",
        coalesce_zero("count").alias("fact_lines"),
    )
