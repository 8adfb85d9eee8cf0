"""Monthly and yearly revenue and growth metrics.

Periods without order lines produce no row, so "previous" means the most recent earlier period
with sales. Window functions run after aggregation, over one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, lead

from tillstar.functions.dates import truncate_to_month, extract_year
from tillstar.functions.labels import GROWTH_TIERS, Bands, growth_tier, monthly_trend
from tillstar.functions.money import growth_percent, safe_divide, round_amount, total


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Aggregate unrounded revenue by month for the growth report. Supports streaming input."""
    return fact.groupBy(truncate_to_month("order_date").alias("sales_month")).agg(
        total("sales_amount").alias("total_revenue")
    )


def growth_report(
    monthly_df: DataFrame, rolling_months: int = 3, tiers: Bands = GROWTH_TIERS
) -> DataFrame:
    """Add a rolling average, month-over-month growth and growth labels to ``monthly_revenue``."""
    month_window = Window.orderBy("sales_month")
    rolling_window = month_window.rowsBetween(1 - rolling_months, Window.currentRow)
    revenue = col("revenue")
    prev_revenue = col("previous")
    windowed_df = monthly_df.select(
        "sales_month",
        col("total_revenue").alias("revenue"),
        lag("total_revenue").over(month_window).alias("previous"),
        F.sum("total_revenue").over(rolling_window).alias("recent_revenue"),
        count("total_revenue").over(rolling_window).alias("recent_months"),
    )
    rolling_average = safe_divide("recent_revenue", "recent_months")
    return windowed_df.select(
        "sales_month",
        round_amount(revenue).alias("total_revenue"),
        rolling_average.alias(f"rolling_{rolling_months}mo_avg_revenue"),
        growth_percent(revenue, prev_revenue).alias("mom_growth_pct"),
        monthly_trend(revenue, prev_revenue).alias("mom_trend_flag"),
        growth_tier(revenue, prev_revenue, tiers).alias("growth_performance_tier"),
    ).orderBy("sales_month")


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Return unrounded monthly revenue, profit and order count, plus adjacent months' revenue."""
    month_window = Window.orderBy("sales_month")
    monthly_df = fact.groupBy(truncate_to_month("order_date").alias("sales_month")).agg(
        total("sales_amount").alias("total_revenue"),
        total("profit_amount").alias("total_profit"),
        count_distinct("order_id").alias("order_count"),
    )
    return monthly_df.select(
        "*",
        lag("total_revenue").over(month_window).alias("prev_month_revenue"),
        lead("total_revenue").over(month_window).alias("next_month_revenue"),
    )


def yearly_growth(fact: DataFrame) -> DataFrame:
    """Return total revenue and year-over-year growth per calendar year."""
    yearly_df = fact.groupBy(extract_year("order_date").alias("sales_year")).agg(
        total("sales_amount").alias("revenue")
    )
    return yearly_df.withColumn(
        "previous", lag("revenue").over(Window.orderBy("sales_year"))
    ).select(
        "sales_year",
        round_amount("revenue").alias("total_revenue"),
        growth_percent("revenue", "previous").alias("yoy_growth_pct"),
    )
