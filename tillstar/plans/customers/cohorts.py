"""Acquisition cohorts: size, acquisition cost, retention and payback.

A customer is a distinct key of the customer dimension, acquired on its earliest recorded first
order date. Customers without one belong to no cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillstar.functions.dates import explode_periods, month_index, truncate_to_month
from tillstar.functions.money import (
    coalesce_zero,
    percent,
    safe_divide,
    total,
    sum_or_zero,
)
from tillstar.operators.joins import deduplicate_by_key


def new_customers_by_period(customers: DataFrame) -> DataFrame:
    """Count new customers per month, quarter and year, with a running total for each grain."""
    periods = (
        _cohort_sizes(customers)
        .select("new_customers", explode_periods("cohort", "start"))
        .groupBy("grain", col("start").alias("cohort"))
        .agg(F.sum("new_customers").alias("new_customers"))
    )
    running_total = F.sum("new_customers").over(
        Window.partitionBy("grain").orderBy("cohort")
    )
    return periods.withColumn("customers_to_date", running_total)


def acquisition_cost(customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute customer acquisition cost (CAC) for each month with spend or new customers."""
    months = _monthly_spend(spend).join(_cohort_sizes(customers), "cohort", "full")
    return months.select(
        "cohort",
        "spend",
        coalesce_zero("new_customers").alias("new_customers"),
        safe_divide("spend", "new_customers").alias("cac"),
    )


def cohort_retention_by_month(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by cohort and months since acquisition."""
    activity = _monthly_cohort_activity(fact, customers).join(
        _cohort_sizes(customers), "cohort"
    )
    return activity.select(
        "cohort",
        "months_since",
        col("new_customers").alias("cohort_size"),
        "active_customers",
        percent("active_customers", "new_customers").alias("retention_pct"),
        "revenue",
    )


def payback_by_cohort(
    fact: DataFrame, customers: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute each cohort's profit-to-spend ratio and first month-end at which it breaks even."""
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    activity = _monthly_cohort_activity(fact, customers).withColumn(
        "earned", F.sum("profit").over(cohort_window)
    )
    cost = when(col("spend") > 0, col("spend"))
    lifetime_profit = sum_or_zero("profit")
    return (
        _cohort_sizes(customers)
        .join(_monthly_spend(spend), "cohort", "left")
        .join(activity, "cohort", "left")
        .groupBy("cohort", "new_customers", "spend")
        .agg(
            lifetime_profit.alias("lifetime_profit"),
            safe_divide(lifetime_profit, cost).alias("profit_to_spend"),
            F.min(when(col("earned") >= cost, col("months_since"))).alias(
                "payback_months"
            ),
        )
    )


def _cohort_members(customers: DataFrame) -> DataFrame:
    with_first_order = customers.filter(col("first_order_date").isNotNull())
    acquired = deduplicate_by_key(
        with_first_order, "customer_key", ["first_order_date"]
    )
    return acquired.select(
        "customer_key", truncate_to_month("first_order_date").alias("cohort")
    )


def _cohort_sizes(customers: DataFrame) -> DataFrame:
    return (
        _cohort_members(customers)
        .groupBy("cohort")
        .agg(count("*").alias("new_customers"))
    )


def _monthly_spend(spend: DataFrame) -> DataFrame:
    valid_spend = spend.filter(col("spend_date").isNotNull()).distinct()
    by_month = valid_spend.groupBy(truncate_to_month("spend_date").alias("cohort"))
    return by_month.agg(total("amount").alias("spend"))


def _monthly_cohort_activity(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly active customers, revenue and profit per cohort, from its first month."""
    customer_months = fact.groupBy(
        "customer_key", month_index("order_date").alias("month")
    ).agg(
        total("sales_amount").alias("revenue"), total("profit_amount").alias("profit")
    )
    return (
        customer_months.join(_cohort_members(customers), "customer_key")
        .withColumn("months_since", col("month") - month_index("cohort"))
        .filter(col("months_since") >= 0)
        .groupBy("cohort", "months_since")
        .agg(
            count("*").alias("active_customers"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
        )
    )
