"""Impact of discounts on margin and volume, for pricing reviews.

A discount is a fraction from 0 to 1. Other values are data entry errors, such as 15 for 15%.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    regr_slope,
    when,
)

from tillstar.functions.money import coalesce_zero, percent, round_amount, total
from tillstar.operators.joins import sum_by_attributes, with_attributes

# Discount bands as (label, inclusive upper bound).
DISCOUNT_BANDS = (
    ("none", Decimal("0")),
    ("low", Decimal("0.15")),
    ("medium", Decimal("0.30")),
    ("high", Decimal("1")),
)
# A break-even discount is only reported when the fitted slope is below this threshold.
NEGATIVE_SLOPE_THRESHOLD = -0.000001


def margin_by_discount_band(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return line and loss counts, margin and revenue share per category and discount band."""
    band_totals = sum_by_attributes(
        fact,
        products,
        "product_key",
        ["category"],
        sums={
            "line_count": lit(1),
            "loss_lines": when(col("profit_amount") < 0, 1).otherwise(0),
            "revenue": col("sales_amount"),
            "profit": col("profit_amount"),
        },
        by={"discount_band": _discount_band(col("discount_pct"))},
    )
    category_revenue = F.sum("revenue").over(Window.partitionBy("category"))
    return band_totals.select(
        "*",
        percent("profit", "revenue").alias("gross_margin_pct"),
        percent("revenue", category_revenue).alias("revenue_share_pct"),
    )


def fit_margin_to_discount(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Regress margin on discount (OLS) per sub-category and compute the break-even discount."""
    discount = col("discount_pct")
    margin = col("margin")
    lines = fact.filter(
        (col("sales_amount") > 0)
        & col("profit_amount").isNotNull()
        & discount.between(0, 1)
    ).select(
        "product_key",
        discount.cast("double"),
        # Divide as decimals before casting, so that equal margins produce identical doubles.
        (col("profit_amount") / col("sales_amount")).cast("double").alias("margin"),
    )
    regression_stats = (
        with_attributes(lines, products, "product_key", "category", "sub_category")
        .groupBy("category", "sub_category")
        .agg(
            count("*").alias("line_count"),
            avg(discount).alias("mean_discount"),
            avg(margin).alias("mean_margin"),
            when(F.min(discount) == F.max(discount), None)
            .when(F.min(margin) == F.max(margin), 0.0)
            .otherwise(regr_slope(margin, discount))
            .alias("slope"),
        )
    )
    slope = col("slope")
    intercept = col("mean_margin") - slope * col("mean_discount")
    return regression_stats.select(
        "category",
        "sub_category",
        "line_count",
        intercept.alias("intercept"),
        slope,
        when(slope < NEGATIVE_SLOPE_THRESHOLD, -intercept / slope).alias(
            "break_even_discount"
        ),
    )


def simulate_discount_caps(
    fact: DataFrame, products: DataFrame, customers: DataFrame, caps: Sequence[float]
) -> DataFrame:
    """Return actual units, revenue and profit per category, and their expected change per cap.

    ``volume_response`` is the increase in log units per line for a unit of discount. It is fitted
    within each product and customer segment, so that bulk buyers who also negotiate larger
    discounts do not confound the estimate, and is floored at zero when applied. A capped line's
    volume is reduced accordingly, with its list price and unit cost held constant.

    Sales data cannot show which orders would have been lost entirely. ``profit_change`` assumes
    that none are, and ``profit_change_if_lines_lost`` assumes that every capped line is lost.
    Refunds, free items and lines with null measures are excluded.
    """
    discount_totals = _sales_per_discount(fact, products, customers)
    discount = col("discount")
    cap = col("discount_cap")
    window = Window.partitionBy("category")
    sum_of_squares = F.sum("variation").over(window)
    response = when(
        sum_of_squares > 1e-9, F.sum("covariation").over(window) / sum_of_squares
    )
    scenarios = discount_totals.withColumn("volume_response", response).withColumn(
        "discount_cap", explode(lit(sorted({float(cap) for cap in caps})))
    )

    is_capped = discount > cap
    volume_factor = exp(
        greatest(coalesce_zero("volume_response"), lit(0.0)) * (cap - discount)
    )
    price_factor = (1 - cap) / (1 - discount)
    revenue_change = col("revenue") * (volume_factor * price_factor - 1)
    cost_change = (col("revenue") - col("profit")) * (volume_factor - 1)

    def sum_if_capped(value: Column) -> Column:
        return coalesce_zero(F.sum(when(is_capped, value)))

    return scenarios.groupBy("category", "discount_cap").agg(
        F.sum("lines").alias("line_count"),
        sum_if_capped(col("lines")).alias("capped_lines"),
        F.round(F.max("volume_response"), 6).alias("volume_response"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
        round_amount(sum_if_capped(col("units") * (volume_factor - 1))).alias(
            "units_change"
        ),
        round_amount(sum_if_capped(revenue_change)).alias("revenue_change"),
        round_amount(sum_if_capped(revenue_change - cost_change)).alias(
            "profit_change"
        ),
        round_amount(sum_if_capped(-col("profit"))).alias(
            "profit_change_if_lines_lost"
        ),
    )


def _sales_per_discount(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return totals and partial within-group regression sums per category and discount."""
    discount = col("discount")
    lines = fact.withColumn("discount", col("discount_pct").cast("double")).filter(
        (col("quantity") > 0)
        & (col("sales_amount") > 0)
        & col("profit_amount").isNotNull()
        & (discount >= 0)
        & (discount < 1)
    )
    grouped_sales = (
        with_attributes(lines, customers, "customer_key", "segment")
        .groupBy("product_key", "segment", "discount")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(log("quantity")).alias("log_units"),
            total("sales_amount").alias("revenue"),
            total("profit_amount").alias("profit"),
        )
    )
    # Discounts have four decimal places, so a window partition never exceeds 10,000 rows.
    window = Window.partitionBy("product_key", "segment")
    mean_discount = F.sum(discount * col("lines")).over(window) / F.sum("lines").over(
        window
    )
    return sum_by_attributes(
        grouped_sales.withColumn("deviation", discount - mean_discount),
        products,
        "product_key",
        ["category"],
        sums={
            **{name: col(name) for name in ("lines", "units", "revenue", "profit")},
            "variation": col("deviation") ** 2 * col("lines"),
            "covariation": col("deviation") * col("log_units"),
        },
        by={"discount": discount},
    )


def _discount_band(discount: Column) -> Column:
    band = when(discount < 0, "unknown")
    for label, upper_bound in DISCOUNT_BANDS:
        band = band.when(discount <= upper_bound, label)
    return band.otherwise("unknown")
