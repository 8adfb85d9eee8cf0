"""Drill-down views by ship-to location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from tillstar.functions.dates import truncate_to_month, extract_year
from tillstar.functions.labels import growth_tier, monthly_trend
from tillstar.functions.money import TOTAL_TYPE, total
from tillstar.sources.tables import read_fact


def ship_modes_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per location and ship mode; null modes form their own group."""
    grouped = read_fact(spark, data_dir).groupBy("location_key", "ship_mode")
    return grouped.agg(
        count("*").alias("line_count"), total("sales_amount").alias("revenue")
    )


def location_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's yearly revenue and the revenue of its previous year with sales."""
    return _revenue_history(
        read_fact(spark, data_dir), "sales_year", extract_year("order_date")
    )


def location_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth report's month-over-month trend flag per location and month."""
    trend_flag = monthly_trend(col("revenue"), col("previous_revenue"))
    return _monthly_revenue_history(spark, data_dir).withColumn(
        "mom_trend_flag", trend_flag
    )


def location_growth_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count locations per month and growth tier to show how widespread growth is."""
    tier = growth_tier(col("revenue"), col("previous_revenue")).alias(
        "growth_performance_tier"
    )
    grouped = _monthly_revenue_history(spark, data_dir).groupBy("sales_month", tier)
    return grouped.agg(count("*").alias("locations"))


def location_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its running total for each location."""
    running_total = F.sum("revenue").over(
        Window.partitionBy("location_key").orderBy("sales_month")
    )
    monthly_df = _monthly_revenue_history(spark, data_dir).drop("previous_revenue")
    return monthly_df.withColumn("revenue_to_date", running_total.cast(TOTAL_TYPE))


def _monthly_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _revenue_history(
        read_fact(spark, data_dir), "sales_month", truncate_to_month("order_date")
    )


def _revenue_history(
    fact_df: DataFrame, period_name: str, period_expr: Column
) -> DataFrame:
    previous_revenue = lag("revenue").over(
        Window.partitionBy("location_key").orderBy(period_name)
    )
    return (
        fact_df.groupBy("location_key", period_expr.alias(period_name))
        .agg(total("sales_amount").alias("revenue"))
        .withColumn("previous_revenue", previous_revenue)
    )
