"""Year-over-year margin change, broken down by product and by category mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, try_divide, try_mod

from tillstar.functions.dates import within_years
from tillstar.functions.money import (
    high_precision_product,
    high_precision_ratio,
    to_percentage_points,
    to_smallest_units,
    coalesce_zero,
    percent,
    safe_divide,
    round_amount,
    total,
)
from tillstar.operators.joins import deduplicate_by_key, sum_by_attributes
from tillstar.plans.margins.categories import PROFIT, REVENUE, amount_in_year


def rank_products_by_margin_erosion(
    fact: DataFrame, products: DataFrame, year: int, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per category by profit lost to margin erosion in ``year``.

    Lost profit is the year's revenue multiplied by the prior year's margin, minus the year's
    actual profit.
    """
    aggregations = [
        total(amount).alias(name)
        for name, amount in _year_over_year_measures(year).items()
    ]
    prior_revenue = to_smallest_units("revenue_before")
    scaled_expected_profit = to_smallest_units("profit_before") * col("revenue_after")
    numerator = scaled_expected_profit - col("profit_after") * prior_revenue
    # Scale only the remainder for rounding; the full numerator has no decimal precision to spare.
    remainder = try_mod(numerator, prior_revenue)
    profit_lost = round_amount(
        try_divide(numerator - remainder, prior_revenue)
        + safe_divide(remainder, prior_revenue)
    )
    losses = (
        fact.filter(within_years("order_date", year - 1, year))
        .groupBy("product_key")
        .agg(*aggregations)
        .filter((col("revenue_before") > 0) & (col("revenue_after") > 0))
        .withColumn("profit_lost", profit_lost)
        .filter(col("profit_lost") > 0)
        .join(
            deduplicate_by_key(products, "product_key", ["category"]),
            "product_key",
            "left",
        )
    )
    # Spark applies the top-k limit per task before the shuffle, so large categories cause no skew.
    rank_window = Window.partitionBy("category").orderBy(
        desc("profit_lost"), "product_key"
    )
    return (
        losses.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select(
            "category",
            col("position").cast("long"),
            "product_key",
            round_amount("revenue_after").alias("revenue_after"),
            percent("profit_before", "revenue_before").alias("margin_before_pct"),
            percent("profit_after", "revenue_after").alias("margin_after_pct"),
            "profit_lost",
        )
    )


def mix_and_rate_bridge(fact: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Decompose the blended margin change in ``year`` into percentage points per category.

    ``mix_points`` is the effect of the category's change in revenue share at its prior-year margin,
    and ``rate_points`` is the effect of its own margin change. Together they sum to the total.
    """
    measures = _year_over_year_measures(year)
    lines = fact.filter(within_years("order_date", year - 1, year))
    global_window = Window.partitionBy()
    category_totals = (
        sum_by_attributes(lines, products, "product_key", ["category"], measures)
        .withColumns({name: coalesce_zero(name) for name in measures})
        .withColumn("whole_before", F.sum("revenue_before").over(global_window))
        .withColumn("whole_after", F.sum("revenue_after").over(global_window))
    )

    def compute_share_change(measure: str) -> Column:
        current_share = high_precision_ratio(f"{measure}_after", "whole_after")
        return current_share - high_precision_ratio(f"{measure}_before", "whole_before")

    prior_margin = coalesce_zero(
        high_precision_ratio("profit_before", "revenue_before")
    )
    mix_effect = high_precision_product(compute_share_change("revenue"), prior_margin)
    return category_totals.select(
        "category",
        *measures,
        to_percentage_points(mix_effect, 4).alias("mix_points"),
        to_percentage_points(compute_share_change("profit") - mix_effect, 4).alias(
            "rate_points"
        ),
    )


def _year_over_year_measures(year: int) -> dict[str, Column]:
    return {
        "revenue_before": amount_in_year(REVENUE, year - 1),
        "revenue_after": amount_in_year(REVENUE, year),
        "profit_before": amount_in_year(PROFIT, year - 1),
        "profit_after": amount_in_year(PROFIT, year),
    }
