"""Warehouse and load jobs.

``output_dir`` is the warehouse location and ``namespace`` is its name in the catalog. CSV input
is read from the ``csv_lines`` landing table in the input directory, falling back to the files in
that directory. ``schema_dir`` holds their schema files; the standard schemas are the default.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.money import total
from tillstar.plans.loading import csv_load, runs
from tillstar.plans.loading.required import missing_required, enforce_required_columns
from tillstar.plans.modeling.flat_export import read_export
from tillstar.plans.quality.checks import row_counts
from tillstar.schema import (
    CSV_LINES,
    DIM_PRODUCTS,
    FACT_SALES,
    LINE_UPDATES,
    STAR_TABLES,
    Star,
    TableSpec,
)
from tillstar.sources import files
from tillstar.sources.csv_files import (
    land_csv_folder,
    relative_file_name,
    list_skipped_files,
    list_unmatched_files,
)
from tillstar.sources.csv_records import Schemas
from tillstar.sources.scratch import resolve_output_dir
from tillstar.sources.stored import StoredTable, store
from tillstar.sources.tables import (
    read_as_written,
    read_fact,
    read_star,
    read_table,
    table_path,
)
from tillstar.sources.warehouse import Warehouse


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the namespace and five empty tables with the input schemas; list their columns."""
    files.require_separate_dirs(spark, data_dir, output_dir)
    warehouse = Warehouse.at(spark, output_dir, namespace)
    source_tables = {
        table.name: read_as_written(spark, data_dir, table) for table in STAR_TABLES
    }
    warehouse.create_tables(like=Star(**source_tables))
    return warehouse.describe()


def store_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Overwrite the five warehouse tables with the input tables; return the stored row counts."""
    files.require_separate_dirs(spark, data_dir, output_dir)
    star = read_star(spark, data_dir)
    for table in STAR_TABLES:
        enforce_required_columns(star[table], table)
    return row_counts(Warehouse.at(spark, output_dir, namespace).write_star(star))


def attach_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Register the input tables in a catalog namespace without copying; return their row counts."""
    return row_counts(_attach_warehouse(spark, data_dir, output_dir, namespace).star())


def scan_by_name(
    spark: SparkSession, data_dir: str, table_name: str = FACT_SALES.name
) -> DataFrame:
    """Read an input table by its qualified catalog name, as a SQL user would."""
    return _attach_warehouse(spark, data_dir).table(table_name)


def read_fact_csv(
    spark: SparkSession, data_dir: str, schema_dir: str | None = None
) -> DataFrame:
    """Read the valid order lines from the CSV files, cast to the exact schema types."""
    return read_table_csv(spark, data_dir, FACT_SALES.name, schema_dir)


def read_table_csv(
    spark: SparkSession,
    data_dir: str,
    table_name: str = DIM_PRODUCTS.name,
    schema_dir: str | None = None,
) -> DataFrame:
    """Read one table's valid records from the CSV files, cast to the exact schema types."""
    schema = _resolve_schemas(spark, schema_dir)[table_name]
    return csv_load.parse_valid_records(
        _read_delivered_lines(spark, data_dir), table_name, schema
    )


def csv_reject_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid CSV records; return their source locations and rejection reasons."""
    rejected_df = csv_load.bad_records(
        _read_delivered_lines(spark, data_dir), _resolve_schemas(spark, schema_dir)
    )
    return store(
        rejected_df, f"{resolve_output_dir(spark, output_dir)}/rejected_records"
    ).drop("line_text")


def load_star_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    schema_dir: str | None = None,
) -> DataFrame:
    """Load the star schema from CSV, rejecting files that fail validation; return the load log."""
    warehouse = Warehouse.at(spark, output_dir, namespace)
    schemas = _resolve_schemas(
        spark, schema_dir or csv_load.publish_standard_schemas(warehouse)
    )
    _, log_df = csv_load.load_star(
        _ingest_delivery(data_dir, warehouse), schemas, warehouse
    )
    return log_df


def csv_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    schema_dir: str | None = None,
) -> DataFrame:
    """Create and load the tables, publish reports only if validation passes; return the run log."""
    warehouse = Warehouse.at(spark, output_dir, namespace)
    schemas = _resolve_schemas(
        spark, schema_dir or csv_load.publish_standard_schemas(warehouse)
    )
    return runs.run_from_csv(_ingest_delivery(data_dir, warehouse), schemas, warehouse)


def flat_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    column_map: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Build and publish the three reports from the flat export; return the category report."""
    lines_df = read_export(spark, data_dir, column_map, date_format)
    reports = runs.run_from_flat_export(
        lines_df, Warehouse.at(spark, output_dir, namespace)
    )
    return reports["category_yoy_performance"].orderBy("category", "sales_year")


def updates_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line updates that would be rejected for a null in each required fact column."""
    upserts_df = read_table(spark, data_dir, LINE_UPDATES).filter(~col("is_deleted"))
    return missing_required(upserts_df, FACT_SALES)


def write_fact_partitioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily fact partitions, clustered by customer and product; return daily totals."""
    stored_df = _store_fact(
        read_fact(spark, data_dir), FACT_SALES, data_dir, output_dir
    )
    customer_count = count_distinct("customer_key").alias("customer_count")
    return _aggregate_totals(stored_df, "order_date", customer_count)


def write_fact_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly fact partitions to avoid small files at low volumes; return monthly totals."""
    fact_df = read_fact(spark, data_dir).withColumn(
        "sales_month", truncate_to_month("order_date")
    )
    table_spec = replace(FACT_SALES, schema=fact_df.schema, partition_by="sales_month")
    return _aggregate_totals(
        _store_fact(fact_df, table_spec, data_dir, output_dir), "sales_month"
    )


def write_fact_by_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table unpartitioned and clustered by customer; return totals per customer."""
    fact_df = read_fact(spark, data_dir)
    table_spec = replace(FACT_SALES, partition_by=None)
    return _aggregate_totals(
        _store_fact(fact_df, table_spec, data_dir, output_dir), "customer_key"
    )


def _ingest_delivery(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Return the incoming CSV lines and publish the list of ignored files to the warehouse."""
    spark = warehouse.spark
    lines_df = _read_delivered_lines(spark, data_dir)
    ignored_df = list_unmatched_files(lines_df)
    if not files.exists(spark, table_path(data_dir, CSV_LINES)):
        skipped_df = list_skipped_files(spark.read, data_dir)
        ignored_df = ignored_df.union(
            skipped_df.withColumn("file_name", relative_file_name(spark, data_dir))
        )
    warehouse.publish(
        "ignored_files", "Files that the last CSV load passed over, and why", ignored_df
    )
    return lines_df


def _read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    if files.exists(spark, table_path(data_dir, CSV_LINES)):
        return read_table(spark, data_dir, CSV_LINES)
    lines_df = land_csv_folder(spark, data_dir)
    if lines_df.filter(col("table_name") != "").isEmpty():
        # This is most likely the wrong directory, and loading it would empty the warehouse.
        raise ValueError(
            f"No CSV file in {data_dir} is named after a table of the star"
        )
    return lines_df


def _resolve_schemas(spark: SparkSession, schema_dir: str | None) -> Schemas:
    return (
        csv_load.read_schemas(spark, schema_dir)
        if schema_dir
        else csv_load.STANDARD_SCHEMAS
    )


def _attach_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> Warehouse:
    warehouse = Warehouse.at(spark, output_dir, namespace)
    for table in STAR_TABLES:
        warehouse.attach(table, table_path(data_dir, table))
    return warehouse


def _store_fact(
    fact_df: DataFrame, table_spec: TableSpec, data_dir: str, output_dir: str | None
) -> DataFrame:
    spark = fact_df.sparkSession
    files.require_separate_dirs(spark, data_dir, output_dir)
    table = StoredTable.of(spark, resolve_output_dir(spark, output_dir), table_spec)
    table.overwrite(enforce_required_columns(fact_df, FACT_SALES))
    return table.read()


def _aggregate_totals(
    fact_df: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    return fact_df.groupBy(group_col).agg(
        count("*").alias("line_count"),
        *extra_aggs,
        total("sales_amount").alias("revenue"),
        total("profit_amount").alias("profit"),
    )
