"""Customer jobs that read their input tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.customers import (
    clusters,
    cohorts,
    duplicates,
    identity,
    lifetime,
    predictions,
    tiers,
)
from tillstar.schema import (
    CUSTOMER_SIGNUPS,
    CUSTOMER_UPDATES,
    DIM_CUSTOMERS,
    MARKETING_SPEND,
)
from tillstar.sources.tables import read_fact, read_table


def _read_sales_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_fact(spark, data_dir), read_table(spark, data_dir, DIM_CUSTOMERS)


def customer_value_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by lifetime revenue within their segment and assign one of four value tiers."""
    return tiers.value_segmentation(*_read_sales_and_customers(spark, data_dir))


def quartile_revenue_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quartile's revenue and how many of its customers equal one top-quartile one."""
    return tiers.quartile_contribution(*_read_sales_and_customers(spark, data_dir))


def approx_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign value tiers from approximate revenue thresholds, for a fast refresh without a sort."""
    return tiers.approximate_tiers(read_fact(spark, data_dir))


def customer_tier_migration(
    spark: SparkSession, data_dir: str, from_year: int = 2024, to_year: int = 2025
) -> DataFrame:
    """Summarize customer transitions between value quartiles, with revenue before and after."""
    return tiers.tier_migration(read_fact(spark, data_dir), from_year, to_year)


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue concentration curve over all buyers."""
    return tiers.revenue_concentration(read_fact(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return tiers.score_rfm(read_fact(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime orders, revenue, profit and purchase dates per customer in the dimension."""
    return lifetime.lifetime_summary(*_read_sales_and_customers(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value per segment from order value, purchase frequency and lifespan."""
    return lifetime.segment_lifetime_value(*_read_sales_and_customers(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order sequence, with days between orders and cumulative revenue."""
    return lifetime.order_history(read_fact(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per segment and year."""
    return lifetime.order_value_quantiles(*_read_sales_and_customers(spark, data_dir))


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers by month, quarter and year of their first order."""
    return cohorts.new_customers_by_period(read_table(spark, data_dir, DIM_CUSTOMERS))


def customer_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly marketing spend per acquired customer."""
    customers = read_table(spark, data_dir, DIM_CUSTOMERS)
    return cohorts.acquisition_cost(
        customers, read_table(spark, data_dir, MARKETING_SPEND)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly cohort's active customers and revenue in subsequent months."""
    return cohorts.cohort_retention_by_month(
        *_read_sales_and_customers(spark, data_dir)
    )


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's lifetime profit, acquisition cost and payback month."""
    spend = read_table(spark, data_dir, MARKETING_SPEND)
    return cohorts.payback_by_cohort(*_read_sales_and_customers(spark, data_dir), spend)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer keys by shared or merged source ids, with each group's total revenue."""
    fact, customers = _read_sales_and_customers(spark, data_dir)
    return identity.resolve_identities(
        customers, read_table(spark, data_dir, CUSTOMER_UPDATES), fact
    )


def match_duplicate_customers(
    spark: SparkSession, data_dir: str, signups_dir: str | None = None
) -> DataFrame:
    """Find suspected duplicates with different ids and similar names, and select the key to keep.

    If ``signups_dir`` is set, its ``customer_signups`` table is included in the matching.
    """
    fact, customers = _read_sales_and_customers(spark, data_dir)
    updates = read_table(spark, data_dir, CUSTOMER_UPDATES)
    signups = read_table(spark, signups_dir, CUSTOMER_SIGNUPS) if signups_dir else None
    return duplicates.find_suspected_duplicates(customers, updates, fact, signups)


def predict_customer_lapse(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 6, 30),
    horizon_months: int = 6,
) -> DataFrame:
    """Predict each buyer's probability of churn (no orders) in the months after the cutoff."""
    return predictions.lapse_outlook(read_fact(spark, data_dir), cutoff, horizon_months)


def predict_customer_value(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 6, 30),
    horizon_months: int = 6,
) -> DataFrame:
    """Predict each buyer's revenue in the months after the cutoff."""
    return predictions.value_outlook(read_fact(spark, data_dir), cutoff, horizon_months)


def cluster_customers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster buyers by recency, frequency and revenue."""
    return clusters.cluster_by_rfm(read_fact(spark, data_dir), k)
