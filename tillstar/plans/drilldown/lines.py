"""Views of order lines and orders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillstar.functions.dates import days_between
from tillstar.functions.money import percent, safe_divide, total, valid_discount
from tillstar.operators.joins import lookup_join, with_attributes
from tillstar.schema import DIM_CUSTOMERS, DIM_PRODUCTS
from tillstar.sources.tables import read_fact, read_table

DEEP_DISCOUNT = Decimal("0.30")


def line_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's revenue and cost of goods, derived as revenue minus profit."""
    return read_fact(spark, data_dir).select(
        "order_line_key",
        col("sales_amount").alias("revenue"),
        (col("sales_amount") - col("profit_amount")).alias("cost_of_goods"),
    )


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's margin and unit price, null where there is no revenue or quantity."""
    return read_fact(spark, data_dir).select(
        "order_line_key",
        percent("profit_amount", "sales_amount").alias("gross_margin_pct"),
        safe_divide("sales_amount", "quantity").alias("unit_price"),
    )


def line_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warning flags per line, null where missing or invalid values prevent evaluation."""
    is_deep_discount = valid_discount("discount_pct") >= DEEP_DISCOUNT
    return read_fact(spark, data_dir).select(
        "order_line_key",
        (col("sales_amount") == 0).alias("given_away"),
        (col("order_date") > col("ship_date")).alias("shipped_before_ordered"),
        (is_deep_discount & (col("profit_amount") < 0)).alias("discounted_into_loss"),
    )


def line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and revenue by outcome: refund, giveaway, loss, covered or unknown."""
    revenue = col("sales_amount")
    profit = col("profit_amount")
    outcome = (
        when(revenue < 0, "refund")
        .when(revenue == 0, "giveaway")
        .when(profit < 0, "loss")
        .when(profit >= 0, "covered")
        .otherwise("unknown")
    )
    by_outcome = read_fact(spark, data_dir).groupBy(outcome.alias("outcome"))
    return by_outcome.agg(
        count("*").alias("line_count"), total(revenue).alias("revenue")
    )


def lines_without_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a null sales amount, which are excluded from revenue totals."""
    return read_fact(spark, data_dir).filter(col("sales_amount").isNull())


def lines_with_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its product name and category, null for unmatched product keys."""
    products = read_table(spark, data_dir, DIM_PRODUCTS)
    product_cols = ("product_name", "category")
    lines = with_attributes(
        read_fact(spark, data_dir), products, "product_key", *product_cols
    )
    return lines.select("order_line_key", "product_key", *product_cols, "sales_amount")


def lines_of_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with no match in the customer dimension, which customer reports exclude."""
    customer_keys = (
        read_table(spark, data_dir, DIM_CUSTOMERS).select("customer_key").distinct()
    )
    unmatched_lines = lookup_join(
        read_fact(spark, data_dir), customer_keys, "customer_key", "left_anti"
    )
    return unmatched_lines.select(
        "customer_key", "order_line_key", "order_date", "sales_amount"
    )


def multi_line_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with more than one line, where order value differs from line value."""
    return _read_order_totals(spark, data_dir).filter(col("line_count") > 1)


def order_size_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with order count, mean and maximum lines per order, and mean order value."""
    return _read_order_totals(spark, data_dir).agg(
        count("*").alias("order_count"),
        safe_divide(F.sum("line_count"), count("*")).alias("avg_lines"),
        F.max("line_count").alias("most_lines"),
        safe_divide(total("revenue"), count("revenue")).alias("avg_order_value"),
    )


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by ship mode and days from order to shipment."""
    days_to_ship = days_between("order_date", "ship_date").alias("days_to_ship")
    grouped = read_fact(spark, data_dir).groupBy("ship_mode", days_to_ship)
    return grouped.agg(count("*").alias("line_count"))


def _read_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = (
        read_fact(spark, data_dir)
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
    )
    return orders.agg(
        count("*").alias("line_count"), total("sales_amount").alias("revenue")
    )
