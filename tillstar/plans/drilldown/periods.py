"""Daily, monthly, quarterly and yearly views. Window functions run on one row per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, lead, trunc

from tillstar.functions.dates import days_between, truncate_to_month, extract_year
from tillstar.functions.money import (
    TOTAL_TYPE,
    safe_divide,
    round_amount,
    total,
    valid_discount,
)
from tillstar.sources.tables import read_fact


def lines_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per order date to help detect missing or duplicate loads."""
    return (
        read_fact(spark, data_dir)
        .groupBy("order_date")
        .agg(count("*").alias("line_count"))
    )


def daily_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and its change from the previous day with sales."""
    previous_revenue = lag("revenue").over(Window.orderBy("order_date"))
    change = (col("revenue") - previous_revenue).cast(TOTAL_TYPE)
    return _daily_revenue(spark, data_dir).withColumn("revenue_change", change)


def smoothed_daily_revenue(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Return daily revenue and its moving average over the last ``days`` days with sales."""
    window = Window.orderBy("order_date").rowsBetween(1 - days, Window.currentRow)
    moving_avg = safe_divide(
        F.sum("revenue").over(window), count("revenue").over(window)
    )
    return _daily_revenue(spark, data_dir).withColumn("moving_average", moving_avg)


def gaps_between_selling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order date, the next one, and the number of days without orders in between."""
    return (
        read_fact(spark, data_dir)
        .select("order_date")
        .distinct()
        .withColumn(
            "next_order_date", lead("order_date").over(Window.orderBy("order_date"))
        )
        .withColumn("idle_days", days_between("order_date", "next_order_date") - 1)
    )


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct customers who ordered in each month."""
    return _group_sales_by_month(spark, data_dir).agg(
        count_distinct("customer_key").alias("customer_count")
    )


def monthly_problem_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refunds, loss-making lines and lines with a null sales amount per month."""
    return _group_sales_by_month(spark, data_dir).agg(
        count_if(col("sales_amount") < 0).alias("refund_lines"),
        count_if(col("profit_amount") < 0).alias("loss_lines"),
        count_if(col("sales_amount").isNull()).alias("lines_without_amount"),
    )


def monthly_cost_of_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of goods and the maximum valid discount percentage per month."""
    return _group_sales_by_month(spark, data_dir).agg(
        total(col("sales_amount") - col("profit_amount")).alias("cost_of_goods"),
        round_amount(F.max(valid_discount("discount_pct")) * 100).alias(
            "deepest_discount_pct"
        ),
    )


def monthly_rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly invoiced revenue (rounded to cents per line) with reported revenue."""
    reported = round_amount(F.sum("sales_amount"))
    invoiced = round_amount(F.sum(round_amount("sales_amount")))
    return _group_sales_by_month(spark, data_dir).agg(
        reported.alias("reported_revenue"),
        invoiced.alias("invoiced_revenue"),
        round_amount(invoiced - reported).alias("drift"),
    )


def monthly_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by order month and ship month to show sales that ship after month end."""
    by_month = read_fact(spark, data_dir).groupBy(
        truncate_to_month("order_date").alias("sales_month"),
        truncate_to_month("ship_date").alias("ship_month"),
    )
    return by_month.agg(total("sales_amount").alias("revenue"))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per calendar quarter."""
    by_quarter = read_fact(spark, data_dir).groupBy(
        trunc("order_date", "quarter").alias("quarter")
    )
    return by_quarter.agg(
        total("sales_amount").alias("revenue"), total("profit_amount").alias("profit")
    )


def yearly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per calendar year, net of returns."""
    by_year = read_fact(spark, data_dir).groupBy(
        extract_year("order_date").alias("sales_year")
    )
    return by_year.agg(F.sum("quantity").alias("units"))


def _daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    by_day = read_fact(spark, data_dir).groupBy("order_date")
    return by_day.agg(total("sales_amount").alias("revenue"))


def _group_sales_by_month(spark: SparkSession, data_dir: str) -> GroupedData:
    return read_fact(spark, data_dir).groupBy(
        truncate_to_month("order_date").alias("sales_month")
    )
