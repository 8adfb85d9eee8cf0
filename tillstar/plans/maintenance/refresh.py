"""Incremental refresh: merge a delivery of updates and republish the reports."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tillstar.operators.joins import deduplicate_by_key
from tillstar.plans.loading.runs import publish_reports, store_validation_results
from tillstar.plans.maintenance import merges
from tillstar.plans.maintenance.feeds import rejected_updates
from tillstar.plans.quality.diagnostics import quarantine_invalid_lines
from tillstar.plans.quality.gate import require_checks_passed
from tillstar.schema import (
    CUSTOMER_UPDATES,
    DIM_CUSTOMERS,
    DIM_LOCATIONS,
    DIM_PRODUCTS,
    FACT_SALES,
    LINE_UPDATES,
    STAR_TABLES,
    Star,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import create_scratch_dir, scratch_scope
from tillstar.sources.stored import StoredTable
from tillstar.sources.tables import read_table_or_empty, read_star, read_table
from tillstar.sources.warehouse import Warehouse


def refresh_warehouse(warehouse: Warehouse, delivery_dir: str) -> Star:
    """Merge any line and customer updates, republish the reports, and return the clean star.

    The merged tables, including invalid rows, are stored under ``merged`` in the warehouse. The
    first run seeds them from ``delivery_dir``, and later runs update them incrementally. The clean
    star is rebuilt from them on every run, so a quarantined line is restored once it is valid.

    Raises ``ValidationFailed`` without updating the reports if the clean star fails validation.
    """
    spark = warehouse.spark
    merged_dir = f"{warehouse.location}/merged"
    tables = {
        table: StoredTable.of(spark, merged_dir, table.as_stored())
        for table in STAR_TABLES
    }
    seed_tasks = [
        partial(tables[t].seed, partial(read_table, spark, delivery_dir, t))
        for t in tables
    ]
    run_concurrently(spark, seed_tasks)

    line_updates = read_table_or_empty(spark, delivery_dir, LINE_UPDATES)
    customer_updates = read_table_or_empty(spark, delivery_dir, CUSTOMER_UPDATES)
    quarantine_rejected_updates(line_updates, warehouse)
    with scratch_scope():
        merges.merge_customers(tables[DIM_CUSTOMERS], customer_updates)
        merges.merge_lines(tables[FACT_SALES], line_updates)
        merged = read_star(spark, merged_dir)
        deduplicated_dims = {
            table.name: deduplicate_by_key(merged[table], table.key, table.attributes)
            for table in (DIM_PRODUCTS, DIM_LOCATIONS)
        }
        valid_lines, invalid_lines = quarantine_invalid_lines(
            merged, create_scratch_dir(spark), store_clean=False
        )
        warehouse.publish(
            "quarantined_lines",
            "Merged lines kept out of the clean star",
            invalid_lines,
        )
        clean_star = replace(merged, fact_sales=valid_lines, **deduplicated_dims)
        stored_star = warehouse.write_star(clean_star, fact_arranged=True)
        require_checks_passed(store_validation_results(stored_star, warehouse))
        publish_reports(stored_star, warehouse)
    return stored_star


def quarantine_rejected_updates(line_updates: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine line updates that are missing a required value."""
    rejected = rejected_updates(line_updates).distinct()
    warehouse.publish(
        "rejected_updates", "Line updates that the last merge refused", rejected
    )
