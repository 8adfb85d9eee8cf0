"""Dimensional modelling jobs that read a flat order export (Parquet or CSV) from a directory.

For exports from other source systems, ``column_map`` is the path to a JSON file that maps source
column names to star schema names, and ``date_format`` is the date pattern, such as dd/MM/yyyy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.operators.reshape import union_all
from tillstar.plans.loading.runs import store_flat_export
from tillstar.plans.modeling import flat_export, star_builder
from tillstar.plans.modeling.flat_export import (
    read_export,
    load_reject_conditions,
    filter_valid_lines,
)
from tillstar.plans.modeling.star_builder import FISCAL_START_MONTH
from tillstar.plans.publishing.extracts import denormalise_star
from tillstar.sources.warehouse import Warehouse


def _read_loadable_lines(
    spark: SparkSession, data_dir: str, *read_options: str | None
) -> DataFrame:
    return filter_valid_lines(
        read_export(spark, data_dir, *read_options), load_reject_conditions()
    )


def build_dim_date(
    spark: SparkSession,
    data_dir: str,
    fiscal_start_month: int = FISCAL_START_MONTH,
    column_map: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Build the date dimension, covering every year that the export's orders span."""
    lines = _read_loadable_lines(spark, data_dir, column_map, date_format)
    return star_builder.build_calendar(lines, fiscal_start_month)


def build_dim_customers(
    spark: SparkSession,
    data_dir: str,
    column_map: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Build the customer dimension: one row per customer with a stable key and first order date."""
    return star_builder.customers(
        _read_loadable_lines(spark, data_dir, column_map, date_format)
    )


def build_dim_products(
    spark: SparkSession,
    data_dir: str,
    column_map: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Build the product dimension: one row per SKU with a stable key, unit cost and list price."""
    return star_builder.products(
        _read_loadable_lines(spark, data_dir, column_map, date_format)
    )


def build_dim_locations(
    spark: SparkSession,
    data_dir: str,
    column_map: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Build the location dimension: one row per ship-to location with a stable key."""
    return star_builder.locations(
        _read_loadable_lines(spark, data_dir, column_map, date_format)
    )


def build_fact_sales(
    spark: SparkSession,
    data_dir: str,
    column_map: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Build the sales fact table, with foreign keys to dimensions built from the same export."""
    return star_builder.build_fact(
        _read_loadable_lines(spark, data_dir, column_map, date_format)
    )


def surrogate_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer and product IDs to surrogate keys, to trace rows back to the source system."""
    lines = _read_loadable_lines(spark, data_dir)
    return union_all(
        lines.select(f"{entity}_id")
        .distinct()
        .select(lit(entity), f"{entity}_id", star_builder.key_for(f"{entity}_key"))
        .toDF("entity", "source_id", "surrogate_key")
        for entity in ("customer", "product")
    )


def conformed_join_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's conformed join keys: IDs as strings and timestamps as UTC dates."""
    lines = read_export(spark, data_dir)
    return lines.select(
        "row_id", "customer_id", "product_id", "order_date", "ship_date"
    )


def flat_to_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    column_map: str | None = None,
    fiscal_start_month: int = FISCAL_START_MONTH,
    date_format: str | None = None,
) -> DataFrame:
    """Store the export as a star schema and return it denormalised to show that no data is lost."""
    lines = read_export(spark, data_dir, column_map, date_format)
    warehouse = Warehouse.at(spark, output_dir, namespace)
    star = store_flat_export(
        lines, load_reject_conditions(), warehouse, fiscal_start_month
    )
    return denormalise_star(star).select(
        "order_line_key",
        "order_date",
        "day_name",
        "customer_id",
        "customer_name",
        "segment",
        "product_id",
        "category",
        "state",
        "city",
        "postal_code",
        "sales_amount",
        "profit_amount",
    )


def import_shop_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    column_map: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Load CSV files into a star schema, quarantine unparseable records and return loaded lines."""
    column_mapping = flat_export.read_column_map(spark, column_map)
    lines, rejected = flat_export.read_csv_with_rejects(
        spark, data_dir, column_mapping, date_format
    )
    warehouse = Warehouse.at(spark, output_dir, namespace)
    warehouse.publish(
        "unreadable_records", "CSV records that could not be typed", rejected
    )
    return denormalise_star(
        store_flat_export(lines, load_reject_conditions(), warehouse)
    ).select(
        "order_line_key",
        "order_date",
        "ship_date",
        "customer_id",
        "customer_name",
        "first_order_date",
        "product_id",
        "product_name",
        "city",
        "postal_code",
        "quantity",
        "sales_amount",
        "discount_pct",
        "profit_amount",
    )
