"""Consistency audits of values recorded in both the fact table and a dimension."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillstar.functions.dates import days_between
from tillstar.functions.money import total
from tillstar.operators.joins import lookup_join, deduplicate_by_key, with_attributes
from tillstar.schema import Star

PROFIT_TOLERANCE = Decimal("0.01")


def reconcile_product_profit(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Reconcile each product's booked profit with revenue minus the dimension's cost of goods.

    A product with many mismatches usually has a stale unit cost. Rows with a null in any of the
    inputs are counted but not compared.
    """
    expected_profit = col("sales_amount") - col("quantity") * col("unit_cost")
    profit_diff = col("gap")
    return (
        with_attributes(fact, products, "product_key", "unit_cost")
        .withColumn("gap", col("profit_amount") - expected_profit)
        .groupBy("product_key", "unit_cost")
        .agg(
            count("*").alias("line_count"),
            count(profit_diff).alias("compared_lines"),
            count_if(F.abs(profit_diff) > PROFIT_TOLERANCE).alias("mismatched_lines"),
            total(when(profit_diff.isNotNull(), col("profit_amount"))).alias(
                "booked_profit"
            ),
            total(col("profit_amount") - profit_diff).alias("expected_profit"),
            total(profit_diff).alias("difference"),
        )
    )


def find_first_order_date_mismatches(star: Star) -> DataFrame:
    """Find customers whose recorded first order date, used for cohorts, contradicts the fact table.

    The finding is 'missing' (null despite a purchase), 'too_late' (after a known purchase) or
    'unconfirmed' (within the date dimension, but with no purchase on that day).
    """
    recorded_date = col("recorded_date")
    first_purchase = col("first_purchase_date")
    customers = deduplicate_by_key(
        star.dim_customers, "customer_key", ["first_order_date"]
    )
    calendar_dates = star.dim_date.select(
        col("date_key").alias("recorded_date"), lit(True).alias("covered")
    ).distinct()
    purchases = star.fact_sales.groupBy("customer_key").agg(
        F.min("order_date").alias("first_purchase_date")
    )
    finding = (
        when(recorded_date.isNull() & first_purchase.isNotNull(), "missing")
        .when(first_purchase < recorded_date, "too_late")
        .when(col("covered") & ~first_purchase.eqNullSafe(recorded_date), "unconfirmed")
    )
    return (
        lookup_join(
            customers.toDF("customer_key", "recorded_date"),
            calendar_dates,
            "recorded_date",
        )
        .join(purchases, "customer_key", "left")
        .select(
            "customer_key",
            recorded_date,
            first_purchase,
            finding.alias("finding"),
            days_between(recorded_date, first_purchase).alias("days_off"),
        )
        .filter(col("finding").isNotNull())
    )
