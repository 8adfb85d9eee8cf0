"""Maintenance jobs. Each updates its target table in ``output_dir``, seeding it if missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.customers.tiers import value_segmentation
from tillstar.plans.maintenance import merges, refresh
from tillstar.schema import (
    CUSTOMER_UPDATES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LINE_UPDATES,
)
from tillstar.sources.files import require_separate_dirs
from tillstar.sources.scratch import resolve_output_dir
from tillstar.sources.stored import StoredTable
from tillstar.sources.tables import read_fact, read_table
from tillstar.sources.warehouse import Warehouse


def merge_line_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Merge order line inserts, updates and deletes into the fact table; return all its rows."""
    warehouse = Warehouse.at(spark, output_dir, namespace)
    fact_table = StoredTable.of(spark, warehouse.location, FACT_SALES)
    fact_table.seed(lambda: read_fact(spark, data_dir))

    updates_df = read_table(spark, data_dir, LINE_UPDATES)
    refresh.quarantine_rejected_updates(updates_df, warehouse)
    merges.merge_lines(fact_table, updates_df)
    warehouse.register(FACT_SALES, fact_table.path)
    return fact_table.read()


def upsert_dim_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Upsert updates into the customer dimension; return each customer with its merge action."""
    warehouse = Warehouse.at(spark, output_dir, namespace)
    customers_table = StoredTable.of(spark, warehouse.location, DIM_CUSTOMERS)
    customers_table.seed(lambda: read_table(spark, data_dir, DIM_CUSTOMERS))

    merged_df = merges.merge_customers(
        customers_table, read_table(spark, data_dir, CUSTOMER_UPDATES)
    )
    warehouse.register(DIM_CUSTOMERS, customers_table.path)
    return merged_df


def refresh_monthly_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored month-by-category rollup; return a before-and-after comparison."""
    fact_df = read_fact(spark, data_dir)
    products_df = read_table(spark, data_dir, DIM_PRODUCTS)
    baseline_df = merges.category_rollup(fact_df, products_df)
    target_dir = resolve_output_dir(spark, output_dir)
    baseline_table = StoredTable(
        spark, f"{target_dir}/monthly_rollup_before_updates", baseline_df.schema
    )
    baseline_table.seed(lambda: baseline_df)
    rollup_table = StoredTable(
        spark, f"{target_dir}/monthly_rollup", baseline_df.schema, "sales_month"
    )
    rollup_table.seed(baseline_table.read)
    merges.refresh_rollup(
        rollup_table, fact_df, read_table(spark, data_dir, LINE_UPDATES), products_df
    )
    return merges.compare_rollups(baseline_table.read(), rollup_table.read())


def updates_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Apply both feeds, quarantine invalid lines, validate and report; return customer segments."""
    require_separate_dirs(spark, data_dir, output_dir)
    clean_star = refresh.refresh_warehouse(
        Warehouse.at(spark, output_dir, namespace), data_dir
    )
    return value_segmentation(
        clean_star.fact_sales, clean_star.dim_customers, with_key=True
    )
