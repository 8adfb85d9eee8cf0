"""Revenue jobs that read their input tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.revenue import calendar_series, forecast, growth, regions
from tillstar.schema import DIM_LOCATIONS, DIM_PRODUCTS
from tillstar.sources.tables import read_fact, read_star, read_table


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue with a rolling average, month-over-month growth and growth tier."""
    return growth.growth_report(growth.monthly_revenue(read_fact(spark, data_dir)))


def monthly_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unrounded monthly revenue, profit and order count, plus adjacent months' revenue."""
    return growth.monthly_summary(read_fact(spark, data_dir))


def total_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total yearly revenue and year-over-year growth."""
    return growth.yearly_growth(read_fact(spark, data_dir))


def growth_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each category's monthly growth is accelerating or decelerating."""
    return calendar_series.category_acceleration(read_star(spark, data_dir))


def daily_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per region, with trailing, monthly and fiscal-year totals."""
    return calendar_series.regional_daily_series(read_star(spark, data_dir))


def regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, revenue, profit and revenue share by market, country, region and state."""
    locations = read_table(spark, data_dir, DIM_LOCATIONS)
    return regions.revenue_by_area(read_fact(spark, data_dir), locations)


def forecast_category_revenue(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2024, 1, 1),
    train_end: date = date(2025, 9, 30),
    horizon: int = 3,
) -> DataFrame:
    """Forecast revenue per category from trend and seasonality, and compare it with actuals."""
    fact = read_fact(spark, data_dir)
    products = read_table(spark, data_dir, DIM_PRODUCTS)
    return forecast.seasonal_forecast(fact, products, train_start, train_end, horizon)
