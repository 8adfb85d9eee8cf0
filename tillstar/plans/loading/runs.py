"""End-to-end pipelines: load the star schema, validate it, and publish reports if it passes.

Every step is idempotent: it overwrites its own output and depends only on the input, so a run
interrupted at any point can simply be restarted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, make_date
from pyspark.sql.types import StructType

from tillstar.functions.money import TOTAL_TYPE, round_amount, total
from tillstar.operators.reshape import union_all
from tillstar.plans.loading.csv_load import load_star
from tillstar.plans.modeling import flat_export
from tillstar.plans.modeling.star_builder import FISCAL_START_MONTH, build_star
from tillstar.plans.publishing.reports import REPORTS
from tillstar.plans.quality.gate import (
    Expectations,
    failed_checks,
    require_checks_passed,
    validate,
)
from tillstar.schema import FACT_SALES, STAR_TABLES, Star
from tillstar.session import run_concurrently
from tillstar.sources import files
from tillstar.sources.csv_records import Schemas
from tillstar.sources.tables import empty_dataframe
from tillstar.sources.warehouse import Warehouse

STAGES = ["load", "validate", "report"]

_SUMMARY_SCHEMA = (
    "report string, period date, item string, report_rows bigint, revenue decimal(28,2)"
)


def run_from_csv(
    lines: DataFrame,
    schemas: Schemas,
    warehouse: Warehouse,
    expectations: Expectations | None = None,
) -> DataFrame:
    """Create the tables, load the CSV files, validate and report; return the stored run log.

    If validation fails, the log has no 'report' rows and existing reports are left unchanged.
    """
    warehouse.create_tables()
    star, _ = load_star(lines, schemas, warehouse)
    validation_df = store_validation_results(star, warehouse, expectations)
    published_reports = (
        {} if failed_checks(validation_df) else publish_reports(star, warehouse)
    )

    load_entries = [
        _log_entry(
            "load",
            table.name,
            star[table],
            "sales_amount" if table is FACT_SALES else None,
        )
        for table in STAR_TABLES
    ]
    validation_log_df = validation_df.select(
        lit("validate"), "check_name", "violation_count"
    )
    report_entries = [
        _log_entry("report", name, report_df, REPORTS[name].revenue_column)
        for name, report_df in published_reports.items()
    ]
    log_df = union_all(
        [
            *load_entries,
            validation_log_df.toDF("stage", "item", "item_count"),
            *report_entries,
        ]
    )
    stored_df = warehouse.publish(
        "run_log", "What the last run loaded, found and published", log_df
    )
    return stored_df.orderBy(array_position(lit(STAGES), col("stage")), "item")


def run_from_flat_export(
    lines: DataFrame, warehouse: Warehouse, expectations: Expectations | None = None
) -> dict[str, DataFrame]:
    """Build and validate a star schema from the valid conformed lines; publish and return reports.

    Raises ``ValidationFailed`` without publishing reports if the star schema still fails a check.
    """
    star = store_flat_export(
        lines, flat_export.validation_reject_conditions(), warehouse
    )
    require_checks_passed(store_validation_results(star, warehouse, expectations))
    return publish_reports(star, warehouse)


def store_flat_export(
    lines: DataFrame,
    reject_conditions: Mapping[str, Column],
    warehouse: Warehouse,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> Star:
    """Quarantine conformed lines matching any reject condition; write the rest as a star schema."""
    rejected_df = flat_export.get_rejected_lines(lines, reject_conditions)
    warehouse.publish(
        "quarantined_export", "Export lines kept out of the star", rejected_df
    )
    return warehouse.write_star(
        build_star(
            flat_export.filter_valid_lines(lines, reject_conditions), fiscal_start_month
        )
    )


def publish_reports(star: Star, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the three standard reports in the warehouse; return the stored reports."""

    def publish_report(name: str) -> DataFrame:
        return warehouse.publish(
            name, REPORTS[name].description, REPORTS[name].build(star)
        )

    report_dfs = run_concurrently(
        warehouse.spark, [partial(publish_report, name) for name in REPORTS]
    )
    return dict(zip(REPORTS, report_dfs))


def store_validation_results(
    star: Star, warehouse: Warehouse, expectations: Expectations | None = None
) -> DataFrame:
    """Validate the star schema, write the results to the warehouse and return them as stored."""
    return warehouse.publish(
        "validation", "Checks of the last load", validate(star, expectations)
    )


def published_summary(warehouse: Warehouse) -> DataFrame:
    """Return row counts and revenue of the stored reports per period and item.

    The result is empty unless validation completed and passed.
    """
    spark = warehouse.spark

    def read_published(name: str) -> DataFrame:
        return spark.read.parquet(f"{warehouse.location}/{name}.parquet")

    was_validated = files.is_write_complete(
        spark, f"{warehouse.location}/validation.parquet"
    )
    if not was_validated or failed_checks(read_published("validation")):
        return empty_dataframe(spark, StructType.fromDDL(_SUMMARY_SCHEMA))
    year_start = make_date("sales_year", lit(1), lit(1))
    groupings = {
        "monthly_revenue_growth": (col("sales_month"), "growth_performance_tier"),
        "category_yoy_performance": (year_start, "category"),
        "customer_value_segmentation": (lit(None).cast("date"), "customer_value_tier"),
    }
    return union_all(
        read_published(name)
        .groupBy(
            lit(name).alias("report"), period.alias("period"), col(item).alias("item")
        )
        .agg(
            count("*").alias("report_rows"),
            round_amount(F.sum(REPORTS[name].revenue_column)).alias("revenue"),
        )
        for name, (period, item) in groupings.items()
    )


def _log_entry(
    stage: str, item: str, rows: DataFrame, revenue: str | None
) -> DataFrame:
    return rows.agg(
        lit(stage).alias("stage"),
        lit(item).alias("item"),
        count("*").alias("item_count"),
        (total(revenue) if revenue else lit(None).cast(TOTAL_TYPE)).alias("revenue"),
    )
