"""Customer lifetime metrics and order history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    year,
)

from tillstar.functions.dates import days_between
from tillstar.functions.money import TOTAL_TYPE, coalesce_zero, total, sum_or_zero
from tillstar.operators.joins import deduplicate_by_key, with_attributes
from tillstar.operators.ordering import Ordering

# The inverse of the rank error of approximate quantiles.
QUANTILE_ACCURACY = 2000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def lifetime_measures() -> list[Column]:
    """Return the aggregates of a customer's order lines that can be updated incrementally."""
    return [
        total("sales_amount").alias("lifetime_revenue"),
        total("profit_amount").alias("lifetime_profit"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
    ]


def buyer_totals(fact: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, profit and purchase dates per customer key.

    Lines are shuffled by customer and order, which avoids skew even for the largest customer.
    """
    order_count = count_distinct("order_id").alias("total_orders")
    return fact.groupBy("customer_key").agg(order_count, *lifetime_measures())


def buyer_revenue(fact: DataFrame) -> DataFrame:
    """Sum revenue per customer key in the fact table, returning 0 if all its amounts are null."""
    return fact.groupBy("customer_key").agg(
        sum_or_zero("sales_amount").alias("revenue")
    )


def latest_order_date(fact: DataFrame) -> Column:
    """Return the fact table's latest order date, which reports use instead of the current date."""
    return fact.agg(F.max("order_date")).scalar()


def buyer_rfm_metrics(fact: DataFrame) -> DataFrame:
    """Return recency, order count and revenue for each customer key in the fact table."""
    return buyer_totals(fact).select(
        "customer_key",
        days_between("last_purchase_date", latest_order_date(fact)).alias(
            "recency_days"
        ),
        "total_orders",
        coalesce_zero("lifetime_revenue").alias("revenue"),
    )


def lifetime_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime metrics per customer in the dimension, including those with no orders."""
    unique_customers = deduplicate_by_key(
        customers, "customer_key", ["customer_name", "segment"]
    )
    return unique_customers.join(
        buyer_totals(fact), "customer_key", "left"
    ).withColumns(
        {
            "total_orders": coalesce_zero("total_orders"),
            "customer_tenure_days": days_between(
                "first_purchase_date", "last_purchase_date"
            ),
        }
    )


def segment_lifetime_value(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute lifetime value per segment as order value * purchase frequency * lifespan.

    Frequency is measured up to the end of the data, and lifespan only up to the last purchase.
    Using the same period for both would reduce the product to revenue per customer.
    """
    unique_customers = deduplicate_by_key(
        customers, "customer_key", ["segment", "first_order_date"]
    )
    start_date = least("first_order_date", "first_purchase_date")
    order_count = F.sum("total_orders")
    segments = (
        unique_customers.join(buyer_totals(fact), "customer_key")
        .withColumn("days_known", days_between(start_date, latest_order_date(fact)) + 1)
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            order_count.alias("orders"),
            try_divide(F.sum("lifetime_revenue").cast("double"), order_count).alias(
                "avg_order_value"
            ),
            (order_count / F.sum("days_known")).alias("orders_per_day"),
            avg(days_between(start_date, "last_purchase_date") + 1).alias(
                "lifespan_days"
            ),
        )
    )
    lifetime_value = (
        col("avg_order_value") * col("orders_per_day") * col("lifespan_days")
    )
    return segments.withColumn("lifetime_value", lifetime_value)


def customer_orders(fact: DataFrame) -> DataFrame:
    """Return the earliest date and total value (null if unknown) per customer and order id."""
    return (
        fact.filter(col("order_id").isNotNull())
        .groupBy("customer_key", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            total("sales_amount").alias("order_value"),
        )
    )


def order_history(fact: DataFrame) -> DataFrame:
    """Return each customer's order sequence, with days between orders and cumulative revenue."""
    history = Ordering.of(
        customer_orders(fact), "customer_key", "order_date", "order_id"
    )
    history = history.with_running(
        sums={"order_number": lit(1), "revenue_to_date": col("order_value")},
        previous={"previous_date": col("order_date")},
        within=["customer_key"],
    )
    return history.rows().select(
        "customer_key",
        "order_id",
        "order_date",
        "order_number",
        coalesce_zero("order_value").alias("order_revenue"),
        days_between("previous_date", "order_date").alias("days_since_previous"),
        col("revenue_to_date").cast(TOTAL_TYPE),
    )


def order_value_quantiles(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per segment and year."""
    orders = customer_orders(fact).filter(col("order_value").isNotNull())
    estimates = percentile_approx(
        "order_value", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    groups = (
        with_attributes(orders, customers, "customer_key", "segment")
        .groupBy("segment", year("order_date").cast("long").alias("sales_year"))
        .agg(
            count("*").alias("order_count"),
            F.min("order_value").alias("least"),
            F.max("order_value").alias("greatest"),
            estimates.alias("estimates"),
        )
    )
    # Clamp to the group's exact range: the sketch stores doubles, which may round just outside it.
    quantiles = [
        least(greatest(col("estimates")[index], "least"), "greatest").alias(name)
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    ]
    return groups.select("segment", "sales_year", "order_count", *quantiles)
