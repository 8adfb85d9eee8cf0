"""Drill-down views by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lag, lit, nullif

from tillstar.functions.dates import days_between, extract_year
from tillstar.functions.labels import margin_health, yearly_trend
from tillstar.functions.money import safe_divide, total
from tillstar.operators.joins import deduplicate_by_key
from tillstar.operators.ordering import Ordering
from tillstar.schema import DIM_PRODUCTS
from tillstar.sources.tables import read_fact, read_table


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact revenue and profit for each product key in the fact table."""
    return (
        read_fact(spark, data_dir)
        .groupBy("product_key")
        .agg(
            total("sales_amount").alias("revenue"),
            total("profit_amount").alias("profit"),
        )
    )


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with sales, sorted by revenue in descending order."""
    return product_totals(spark, data_dir).orderBy(
        desc_nulls_last("revenue"), "product_key"
    )


def product_selling_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first and last sale dates to identify launches and dead stock."""
    first_sold = F.min("order_date")
    last_sold = F.max("order_date")
    by_product = read_fact(spark, data_dir).groupBy("product_key")
    return by_product.agg(
        first_sold.alias("first_sold"),
        last_sold.alias("last_sold"),
        days_between(first_sold, last_sold).alias("days_on_sale"),
    )


def product_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average selling price per unit, or null if its net quantity is zero."""
    net_units = nullif(F.sum("quantity"), lit(0))
    sales_df = read_fact(spark, data_dir).dropna(subset=["quantity", "sales_amount"])
    return sales_df.groupBy("product_key").agg(
        net_units.alias("net_units"),
        safe_divide(total("sales_amount"), net_units).alias("average_price"),
    )


def product_margin_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category report's margin health flag from each product's all-time totals."""
    margin_flag = margin_health(col("profit"), col("revenue"))
    return product_totals(spark, data_dir).withColumn("margin_health_flag", margin_flag)


def product_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category report's year-over-year trend flag per product and year."""
    previous_revenue = lag("revenue").over(
        Window.partitionBy("product_key").orderBy("sales_year")
    )
    return (
        read_fact(spark, data_dir)
        .groupBy("product_key", extract_year("order_date").alias("sales_year"))
        .agg(total("sales_amount").alias("revenue"))
        .withColumn("previous_revenue", previous_revenue)
        .withColumn(
            "yoy_trend_flag", yearly_trend(col("revenue"), col("previous_revenue"))
        )
    )


def product_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to revenue quartiles, where quartile 1 has the highest revenue."""
    totals_df = product_totals(spark, data_dir)
    revenue_ordering = Ordering.of(totals_df, desc_nulls_last("revenue"), "product_key")
    return revenue_ordering.with_tile("revenue_quartile", 4).rows()


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each category; ties share a rank."""
    products_df = read_table(spark, data_dir, DIM_PRODUCTS)
    categories_df = deduplicate_by_key(products_df, "product_key", ["category"])
    totals_df = (
        product_totals(spark, data_dir)
        .drop("profit")
        .join(categories_df, "product_key", "left")
    )
    revenue_ordering = Ordering.of(totals_df, desc_nulls_last("revenue"), "product_key")
    return revenue_ordering.with_rank(
        "rank_in_category", "revenue", within=["category"]
    ).rows()


def product_markups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with each row's unit markup at list price."""
    markup = col("standard_price") - col("unit_cost")
    return read_table(spark, data_dir, DIM_PRODUCTS).withColumn("unit_markup", markup)


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list sorted by category, sub-category and name, with nulls first."""
    sort_cols = ["category", "sub_category", "product_name", "product_key"]
    return (
        read_table(spark, data_dir, DIM_PRODUCTS)
        .select(*sort_cols, "standard_price")
        .orderBy(sort_cols)
    )
