"""Merge change feeds into stored tables.

Every merge is idempotent and can be rerun after an interruption. Each table logs its applied
updates, so a feed may be batched in any way and order, and replaying a batch changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.money import TOTAL_TYPE, coalesce_zero, sum_or_zero
from tillstar.operators.joins import deduplicate_by_key, sum_by_attributes
from tillstar.operators.reshape import union_all
from tillstar.operators.sieve import bloom_lookup_join
from tillstar.plans.maintenance.feeds import filter_valid_updates, get_latest_updates
from tillstar.plans.maintenance.ledger import UpdateLog
from tillstar.schema import CUSTOMER_UPDATES, DIM_CUSTOMERS, FACT_SALES, LINE_UPDATES
from tillstar.sources.scratch import materialize
from tillstar.sources.stored import StoredTable


def merge_lines(fact_table: StoredTable, updates_df: DataFrame) -> None:
    """Apply line updates, rewriting only the old and new daily partitions of changed lines.

    The latest update for a key replaces all rows with that key, or removes them if it is a delete.
    """
    fact_table.recover()
    with UpdateLog(fact_table, LINE_UPDATES, FACT_SALES.key).applying(
        filter_valid_updates(updates_df)
    ) as changes_df:
        if not changes_df.isEmpty():
            target_df = fact_table.read()
            affected_dates = _affected_partitions(
                target_df, changes_df, col("order_date")
            )
            fact_table.rewrite(
                _apply_updates(
                    target_df.filter(col("order_date").isin(affected_dates)), changes_df
                ),
                affected_dates,
            )


def merge_customers(customers_table: StoredTable, updates_df: DataFrame) -> DataFrame:
    """Upsert customers, keeping one current row each; return the rows with their ``action``."""
    customers_table.recover()
    key = DIM_CUSTOMERS.key
    attributes = DIM_CUSTOMERS.attributes
    target_df = deduplicate_by_key(customers_table.read(), key, attributes)
    old_values = col("old")
    current_values = col("current")
    action = (
        when(old_values.isNull(), "inserted")
        .when(current_values.eqNullSafe(old_values), "unchanged")
        .otherwise("updated")
    )
    with UpdateLog(customers_table, CUSTOMER_UPDATES, key).applying(
        updates_df
    ) as changes_df:
        merged_df = materialize(
            target_df.select(key, struct(*attributes).alias("old"))
            .join(changes_df.select(key, struct(*attributes).alias("new")), key, "full")
            .withColumn("current", coalesce("new", old_values))
            .select(key, "current.*", action.alias("action"))
        )
        customers_table.rewrite(merged_df)
    return merged_df


def category_rollup(fact_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by month and category."""
    return sum_by_attributes(
        fact_df,
        products_df,
        "product_key",
        ["category"],
        sums={"lines": lit(1), "revenue": col("sales_amount")},
        by={"sales_month": truncate_to_month("order_date")},
    )


def refresh_rollup(
    rollup_table: StoredTable,
    fact_df: DataFrame,
    updates_df: DataFrame,
    products_df: DataFrame,
) -> None:
    """Refresh a stored ``category_rollup`` of ``fact_df`` with the current and earlier batches.

    Affected months are recomputed rather than adjusted by deltas. Call this before merging the
    same updates into the fact table, since ``fact_df`` supplies each line's original month.
    """
    rollup_table.recover()
    update_log = UpdateLog(rollup_table, LINE_UPDATES, FACT_SALES.key)
    with update_log.applying(filter_valid_updates(updates_df)) as changes_df:
        logged_df = update_log.noted()
        month = truncate_to_month("order_date")
        affected_months = _affected_partitions(
            fact_df.unionByName(_lines_to_upsert(logged_df)), changes_df, month
        )
        latest_df = materialize(get_latest_updates(logged_df, FACT_SALES.key))
        lines_df = _apply_updates(
            fact_df.filter(month.isin(affected_months)), latest_df
        ).filter(month.isin(affected_months))
        rollup_table.rewrite(category_rollup(lines_df, products_df), affected_months)


def compare_rollups(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return two versions of a ``category_rollup`` side by side, with the change in revenue."""
    versions = [
        rollup_df.withColumnsRenamed(
            {"lines": f"lines_{suffix}", "revenue": f"revenue_{suffix}"}
        )
        for suffix, rollup_df in {"before": before_df, "after": after_df}.items()
    ]
    change = col("revenue_after") - col("revenue_before")
    return (
        union_all(versions)
        .groupBy("sales_month", "category")
        .agg(
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("lines_before", "lines_after")
            ],
            *[
                sum_or_zero(name).alias(name)
                for name in ("revenue_before", "revenue_after")
            ],
        )
        .withColumn("revenue_change", change.cast(TOTAL_TYPE))
    )


def _lines_to_upsert(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~col("is_deleted")).select(FACT_SALES.columns)


def _apply_updates(fact_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    unchanged_df = bloom_lookup_join(
        fact_df, changes_df.select(FACT_SALES.key), FACT_SALES.key, "left_anti"
    )
    return unchanged_df.unionByName(_lines_to_upsert(changes_df))


def _affected_partitions(
    fact_df: DataFrame, changes_df: DataFrame, partition_expr: Column
) -> list[date]:
    """Collect the partitions to rewrite: at most one per calendar day, regardless of data volume.

    A delete carries only its key, so finding its partition requires scanning the fact key column.
    """
    matched_df = bloom_lookup_join(
        fact_df, changes_df.select(FACT_SALES.key), FACT_SALES.key, "left_semi"
    )
    partitions_df = (
        matched_df.select(partition_expr)
        .union(_lines_to_upsert(changes_df).select(partition_expr))
        .distinct()
    )
    return sorted(row[0] for row in partitions_df.collect())
