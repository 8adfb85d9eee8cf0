"""Streaming jobs. Each processes the data added since its last checkpoint in ``output_dir``.

With a trigger ``interval`` such as "1 minute", a job keeps running after it has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillstar.functions.money import total
from tillstar.plans.loading.runs import published_summary
from tillstar.schema import DIM_PRODUCTS, FACT_SALES, LINE_UPDATES
from tillstar.sources.scratch import resolve_output_dir
from tillstar.sources.tables import read_star, read_table, stream_table
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import csv_inbox, sales, updates
from tillstar.streaming.live import LiveTable, StreamTarget


def stream_monthly_growth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the monthly growth report, restating earlier months for late-arriving lines."""
    target = StreamTarget(resolve_output_dir(spark, output_dir), interval)
    return sales.keep_monthly_growth(
        stream_table(spark, data_dir, FACT_SALES), target
    ).finish()


def stream_hourly_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain revenue and profit totals by hour and category."""
    target = StreamTarget(resolve_output_dir(spark, output_dir), interval)
    lines_df = stream_table(spark, data_dir, FACT_SALES)
    products_df = read_table(spark, data_dir, DIM_PRODUCTS)
    return sales.stream_hourly_revenue(lines_df, products_df, target).finish()


def stream_customer_lifetime(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each customer's lifetime order count, revenue and purchase dates."""
    target = StreamTarget(resolve_output_dir(spark, output_dir), interval)
    return sales.keep_customer_lifetime(
        stream_table(spark, data_dir, FACT_SALES), target
    ).finish()


def stream_line_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest version of each order line changed by the update feed."""
    target = StreamTarget(resolve_output_dir(spark, output_dir), interval)
    live_table = updates.stream_latest_lines(
        stream_table(spark, data_dir, LINE_UPDATES), target
    )
    return live_table.finish().select(
        "order_line_key",
        "update_id",
        "sent_at",
        "is_deleted",
        "versions",
        "order_date",
        "customer_key",
        "product_key",
        "location_key",
        "sales_amount",
        "profit_amount",
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts of duplicates, nulls, orphans and refunds in the update feed."""
    target = StreamTarget(resolve_output_dir(spark, output_dir), interval)
    updates_df = stream_table(spark, data_dir, LINE_UPDATES)
    return updates.stream_quality_counts(
        updates_df, read_star(spark, data_dir), target
    ).finish()


def load_csv_inbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest order line CSV files as they arrive in ``data_dir`` and return daily totals."""
    target = StreamTarget(resolve_output_dir(spark, output_dir), interval)
    loaded_df = csv_inbox.start_fact_ingestion(spark, data_dir, target).finish()
    return loaded_df.groupBy("order_date").agg(
        count_distinct("file_name").alias("file_count"),
        count("*").alias("line_count"),
        total("sales_amount").alias("revenue"),
        total("profit_amount").alias("profit"),
    )


def stream_csv_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest CSV files arriving in ``data_dir`` into the star schema and refresh its reports."""
    warehouse = Warehouse.at(spark, output_dir, namespace)
    queries = csv_inbox.start_report_pipeline(warehouse, data_dir, interval)
    return LiveTable(queries, lambda: published_summary(warehouse)).finish()
