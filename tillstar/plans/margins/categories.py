"""Revenue and margin per product category. Margins are always computed as a ratio of sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from tillstar.functions.dates import extract_year
from tillstar.functions.labels import (
    MARGIN_HEALTH,
    YEARLY_TRENDS,
    Bands,
    margin_health,
    yearly_trend,
)
from tillstar.functions.money import (
    high_precision_ratio,
    growth_percent,
    percent,
    round_amount,
    total,
)
from tillstar.operators.joins import sum_by_attributes
from tillstar.operators.reshape import union_all

REVENUE, PROFIT = "sales_amount", "profit_amount"


def yearly_performance(
    fact: DataFrame,
    products: DataFrame,
    margin_bands: Bands = MARGIN_HEALTH,
    growth_bands: Bands = YEARLY_TRENDS,
) -> DataFrame:
    """Return revenue, margin, growth, cumulative revenue and health flags per category and year.

    This report has inner join semantics: lines with unknown products are dropped and duplicate
    product rows multiply the totals, so run validation first. Growth is relative to the
    category's most recent prior year with sales.
    """
    product_sales = fact.groupBy(
        "product_key", extract_year("order_date").alias("sales_year")
    ).agg(total(REVENUE).alias("revenue"), total(PROFIT).alias("profit"))
    product_counts = products.groupBy("product_key", "category").agg(
        count("*").alias("copies")
    )
    revenue = col("revenue")
    profit = col("profit")
    previous_revenue = col("previous")
    window = Window.partitionBy("category").orderBy("sales_year")
    yearly_totals = (
        product_sales.join(product_counts, "product_key")
        .groupBy("category", "sales_year")
        .agg(
            total(revenue * col("copies")).alias("revenue"),
            total(profit * col("copies")).alias("profit"),
        )
        .withColumns(
            {
                "previous": lag(revenue).over(window),
                "so_far": F.sum(revenue).over(window),
            }
        )
    )
    return yearly_totals.select(
        "category",
        "sales_year",
        round_amount(revenue).alias("category_revenue"),
        percent(profit, revenue).alias("gross_margin_pct"),
        growth_percent(revenue, previous_revenue).alias("yoy_growth_pct"),
        round_amount("so_far").alias("cumulative_revenue_to_date"),
        margin_health(profit, revenue, margin_bands).alias("margin_health_flag"),
        yearly_trend(revenue, previous_revenue, growth_bands).alias("yoy_trend_flag"),
    ).orderBy("category", "sales_year")


def margin_by_level(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return gross margin overall, by category and by sub-category. Each level covers all lines."""
    sub_category_totals = sum_by_attributes(
        fact,
        products,
        "product_key",
        ["category", "sub_category"],
        sums={"revenue": col(REVENUE), "profit": col(PROFIT)},
    )
    # Aggregate each level separately: a rollup returns no total row for an empty fact table.
    levels = {
        "sub_category": ["category", "sub_category"],
        "category": ["category"],
        "total": [],
    }
    margins = union_all(
        sub_category_totals.groupBy(*group_cols)
        .agg(total("revenue").alias("revenue"), total("profit").alias("profit"))
        .select(lit(level).alias("level"), "*")
        for level, group_cols in levels.items()
    )
    return margins.withColumn("gross_margin_pct", percent("profit", "revenue"))


def lowest_margin_categories(
    fact: DataFrame, products: DataFrame, year: int, k: int = 1
) -> DataFrame:
    """Return the ``k`` categories with the lowest all-time margin and their growth in ``year``."""
    category_totals = sum_by_attributes(
        fact,
        products,
        "product_key",
        ["category"],
        sums={
            "sales": col(REVENUE),
            "profit": col(PROFIT),
            "before": amount_in_year(REVENUE, year - 1),
            "after": amount_in_year(REVENUE, year),
        },
    ).withColumn("margin", high_precision_ratio("profit", "sales"))
    return (
        category_totals.dropna(subset=["category", "margin"])
        .orderBy("margin", "category")
        .limit(k)
        .select(
            "category",
            round_amount("sales").alias("revenue"),
            percent("profit", "sales").alias("gross_margin_pct"),
            margin_health(col("profit"), col("sales")).alias("margin_health_flag"),
            growth_percent("after", "before").alias("yoy_growth_pct"),
        )
    )


def amount_in_year(amount_col: str, year: int) -> Column:
    """Return ``amount_col`` for lines ordered in ``year``, and null otherwise."""
    return when(F.year("order_date") == year, col(amount_col))
