"""Reports updated incrementally from a stream of order lines. Each line is read once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillstar.functions.dates import utc_hour
from tillstar.functions.money import safe_divide
from tillstar.operators.joins import sum_by_attributes
from tillstar.operators.reshape import union_all
from tillstar.plans.customers.lifetime import lifetime_measures
from tillstar.plans.revenue.growth import growth_report, monthly_revenue
from tillstar.sources.tables import empty_dataframe
from tillstar.streaming.live import (
    LiveTable,
    StreamTarget,
    deduplicate_stream,
    start_incremental_aggregation,
    start_upsert_stream,
)
from tillstar.streaming.upsert_table import UpsertTable


def keep_monthly_growth(lines_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain the monthly growth report.

    A late-arriving line also affects the averages, growth and labels of subsequent months, so the
    report is recomputed from the stream's monthly totals after each batch.
    """
    spark = lines_df.sparkSession
    name = "monthly_growth"
    monthly_df = monthly_revenue(lines_df)
    schema = growth_report(empty_dataframe(spark, monthly_df.schema)).schema
    report_table = UpsertTable(
        spark, f"{target.folder}/{name}", schema, ["sales_month"]
    )
    writer = monthly_df.writeStream.outputMode("complete").foreachBatch(
        lambda totals_df, batch_id: report_table.upsert(
            growth_report(totals_df), batch_id
        )
    )
    return LiveTable([target.start(spark, name, writer)], report_table.read)


def stream_hourly_revenue(
    lines_df: DataFrame, products_df: DataFrame, target: StreamTarget
) -> LiveTable:
    """Maintain line count, revenue and profit by order hour (UTC) and category."""

    def aggregate_hourly(batch_df: DataFrame) -> DataFrame:
        measures = {
            "line_count": lit(1),
            "revenue": col("sales_amount"),
            "profit": col("profit_amount"),
        }
        group_keys = {"hour_start": utc_hour("order_timestamp")}
        hourly_df = sum_by_attributes(
            batch_df, products_df, "product_key", ["category"], measures, group_keys
        )
        return hourly_df.select("hour_start", "category", *measures)

    projected_df = lines_df.select(
        "order_timestamp", "product_key", "sales_amount", "profit_amount"
    )
    return start_incremental_aggregation(
        projected_df,
        aggregate_hourly,
        ["hour_start", "category"],
        "hourly_revenue",
        target,
    )


def keep_customer_lifetime(lines_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain each customer's lifetime order count, revenue, profit and purchase dates.

    Distinct orders are counted exactly without a per-customer set of order IDs, which would not fit
    in one state entry for the walk-in customer. Instead, each order has its own state entry, and
    its first occurrence emits a marker row that is unioned with the order lines.
    """
    order_key = ["customer_key", "order_id"]
    new_orders_df = deduplicate_stream(
        lines_df.filter(col("order_id").isNotNull()).select(order_key), order_key
    )
    lifetime_df = (
        union_all([lines_df, new_orders_df.withColumnRenamed("order_id", "new_order")])
        .groupBy("customer_key")
        .agg(count("new_order").alias("total_orders"), *lifetime_measures())
        .select(
            "customer_key",
            "total_orders",
            "lifetime_revenue",
            "lifetime_profit",
            safe_divide("lifetime_revenue", "total_orders").alias("avg_order_value"),
            "first_purchase_date",
            "last_purchase_date",
        )
    )
    return start_upsert_stream(
        lifetime_df, ["customer_key"], "customer_lifetime", target
    )
