"""Margin analysis jobs that read from a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.margins import baskets, categories, discounts, erosion
from tillstar.schema import DIM_CUSTOMERS, DIM_PRODUCTS
from tillstar.sources.tables import read_fact, read_table


def _read_sales_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_fact(spark, data_dir), read_table(spark, data_dir, DIM_PRODUCTS)


def category_yoy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, margin, yearly growth, cumulative revenue and health flags per category."""
    return categories.yearly_performance(*_read_sales_and_products(spark, data_dir))


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross margin overall, by category and by sub-category."""
    return categories.margin_by_level(*_read_sales_and_products(spark, data_dir))


def weakest_margin_category(
    spark: SparkSession, data_dir: str, year: int = 2025, k: int = 1
) -> DataFrame:
    """Return the lowest-margin categories with their health flags and growth in the given year."""
    return categories.lowest_margin_categories(
        *_read_sales_and_products(spark, data_dir), year, k
    )


def margin_eroding_products(
    spark: SparkSession, data_dir: str, year: int = 2025, k: int = 10
) -> DataFrame:
    """Return each category's top products by profit lost to year-over-year margin erosion."""
    return erosion.rank_products_by_margin_erosion(
        *_read_sales_and_products(spark, data_dir), year, k
    )


def margin_mix_bridge(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Decompose a year's change in blended margin into mix and rate effects per category."""
    return erosion.mix_and_rate_bridge(*_read_sales_and_products(spark, data_dir), year)


def discount_margin_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin and loss-making line counts per category and discount band."""
    return discounts.margin_by_discount_band(*_read_sales_and_products(spark, data_dir))


def discount_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount per sub-category and compute the break-even discount."""
    return discounts.fit_margin_to_discount(*_read_sales_and_products(spark, data_dir))


def discount_cap_effect(
    spark: SparkSession, data_dir: str, caps: Sequence[float] = (0.1, 0.2, 0.3)
) -> DataFrame:
    """Estimate the change in each category's volume and profit if discounts were capped."""
    customers = read_table(spark, data_dir, DIM_CUSTOMERS)
    return discounts.simulate_discount_caps(
        *_read_sales_and_products(spark, data_dir), customers, caps
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_support: int = 10, max_size: int = 4
) -> DataFrame:
    """Return sets of products that are frequently ordered together, with their support and lift."""
    return baskets.products_ordered_together(
        read_fact(spark, data_dir), min_support, max_size
    )
