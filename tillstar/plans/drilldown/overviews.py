"""Summary views of the business and its customer base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillstar.functions.labels import value_tier
from tillstar.functions.money import percent, total
from tillstar.operators.reshape import union_all
from tillstar.plans.customers.lifetime import buyer_totals
from tillstar.plans.customers.tiers import buyer_quartiles
from tillstar.schema import DIM_CUSTOMERS, DIM_LOCATIONS, DIM_PRODUCTS, MARKETING_SPEND
from tillstar.sources.tables import read_fact, read_table


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of control totals for the fact table, even if it is empty."""
    return read_fact(spark, data_dir).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        total("sales_amount").alias("revenue"),
        total("profit_amount").alias("profit"),
    )


def contribution_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily gross profit and marketing spend as signed ledger entries by account."""
    fact = read_fact(spark, data_dir)
    spend = _read_marketing_spend(spark, data_dir)
    entries = {
        "gross profit": fact.groupBy("order_date").agg(total("profit_amount")),
        "marketing": spend.groupBy("spend_date").agg(total(-col("amount"))),
    }
    return union_all(
        daily_totals.toDF("entry_date", "amount").withColumn("account", lit(account))
        for account, daily_totals in entries.items()
    )


def marketing_share_of_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with total revenue, marketing spend and spend as a percentage of revenue."""
    spend = _read_marketing_spend(spark, data_dir).agg(total("amount")).scalar()
    totals = sales_overview(spark, data_dir).select("revenue", spend.alias("spend"))
    return totals.withColumn("spend_pct", percent("spend", "revenue"))


def revenue_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyer count, revenue and revenue share by number of orders placed."""
    buyers = buyer_totals(read_fact(spark, data_dir))
    groups = buyers.groupBy("total_orders").agg(
        count("*").alias("customers"), total("lifetime_revenue").alias("revenue")
    )
    # An unpartitioned window is safe: n orders yield at most sqrt(2n) distinct order counts.
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return groups.withColumn("revenue_share_pct", percent("revenue", total_revenue))


def segment_revenue_as_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per segment as a plain inner join would report them.

    Lines with no matching customer are dropped, and duplicate customer keys cause join fan-out.
    """
    buyers = read_fact(spark, data_dir).groupBy("customer_key")
    buyers = buyers.agg(
        count("*").alias("lines"), total("sales_amount").alias("revenue")
    )
    dim_row_counts = (
        read_table(spark, data_dir, DIM_CUSTOMERS)
        .groupBy("customer_key", "segment")
        .count()
    )
    return (
        buyers.join(dim_row_counts, "customer_key")
        .groupBy("segment")
        .agg(
            F.sum(col("lines") * col("count")).alias("line_count"),
            total(col("revenue") * col("count")).alias("revenue"),
        )
    )


def value_tiers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers by segment and value tier."""
    customers = read_table(spark, data_dir, DIM_CUSTOMERS)
    buyers = buyer_quartiles(read_fact(spark, data_dir), customers)
    tier = value_tier(col("revenue_quartile")).alias("customer_value_tier")
    return buyers.groupBy("segment", tier).agg(count("*").alias("customers"))


def customers_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers sorted by ascending first order date, nulls first."""
    sort_cols = ["first_order_date", "customer_key"]
    return (
        read_table(spark, data_dir, DIM_CUSTOMERS)
        .select(*sort_cols, "customer_name")
        .orderBy(sort_cols)
    )


def key_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the customer, product and location dimensions into a key-to-label lookup table."""
    dimensions = [
        (DIM_CUSTOMERS, "customer_name"),
        (DIM_PRODUCTS, "product_name"),
        (DIM_LOCATIONS, "city"),
    ]
    return union_all(
        read_table(spark, data_dir, table)
        .select(lit(table.name), table.key, label_col)
        .toDF("dimension", "key_value", "label")
        for table, label_col in dimensions
    )


def _read_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MARKETING_SPEND).distinct()
