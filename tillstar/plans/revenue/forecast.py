"""Seasonal revenue forecast per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    greatest,
    lit,
    try_divide,
    when,
)

from tillstar.functions.dates import month_index, truncate_to_month
from tillstar.functions.money import sum_or_zero
from tillstar.operators.joins import sum_by_attributes
from tillstar.operators.reshape import explode_rows

MONTHS_PER_YEAR = 12
BASELINE_MONTHS = 3


def seasonal_forecast(
    fact: DataFrame,
    products: DataFrame,
    train_start: date,
    train_end: date,
    horizon: int = 3,
) -> DataFrame:
    """Forecast monthly revenue after a training period, alongside a naive baseline and actuals.

    Total revenue is forecast as the same month last year, scaled by recent year-over-year growth,
    then allocated to categories by their share of the last twelve months. Seasonality and trend
    are pooled because estimates for a small category are mostly noise. With less than a year of
    training data, the forecast falls back to the baseline: the mean of the last three months.
    """
    if (
        train_start.day != 1
        or (train_end + timedelta(days=1)).day != 1
        or train_end < train_start
    ):
        raise ValueError("The training period must consist of whole calendar months")
    if not 1 <= horizon <= MONTHS_PER_YEAR:
        raise ValueError(f"The horizon must be 1 to {MONTHS_PER_YEAR} months")
    steps = range(1, horizon + 1)
    features = _revenue_by_span(fact, products, train_start, train_end, steps)

    def sum_pooled(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy()).cast("double")

    baseline = col("recent").cast("double") / BASELINE_MONTHS
    share = try_divide(col("last_year").cast("double"), sum_pooled("last_year"))
    trend = when(
        sum_pooled("trend_from") > 0, sum_pooled("trend_to") / sum_pooled("trend_from")
    ).otherwise(1)

    def forecast_step(step: int) -> Column:
        seasonal_total = sum_pooled(f"season_{step}")
        prediction = coalesce(
            when(seasonal_total > 0, seasonal_total * trend * share), baseline
        )
        return greatest(prediction, lit(0.0))

    monthly_rows = explode_rows(
        {
            "sales_month": add_months(truncate_to_month(lit(train_end)), step),
            "actual_revenue": col(f"actual_{step}"),
            "baseline_revenue": baseline,
            "forecast_revenue": col(f"forecast_{step}"),
        }
        for step in steps
    )
    forecasts = features.withColumns(
        {f"forecast_{step}": forecast_step(step) for step in steps}
    )
    return forecasts.select("category", monthly_rows)


def _revenue_by_span(
    fact: DataFrame,
    products: DataFrame,
    train_start: date,
    train_end: date,
    steps: range,
) -> DataFrame:
    """Sum revenue over each month range the forecast uses, per category with training sales."""
    # Months are offsets from the end of training: 0 is its last month, 1 the first forecast month.
    monthly_sales = sum_by_attributes(
        fact.filter(col("order_date") >= train_start),
        products,
        "product_key",
        ["category"],
        sums={"revenue": col("sales_amount")},
        by={"month": month_index("order_date") - month_index(lit(train_end))},
    )
    train_months = (
        (train_end.year - train_start.year) * MONTHS_PER_YEAR
        + train_end.month
        - train_start.month
        + 1
    )
    yoy_months = min(train_months - MONTHS_PER_YEAR, MONTHS_PER_YEAR)

    def sum_revenue(start: int, end: int) -> Column:
        return sum_or_zero(when(col("month").between(start, end), col("revenue")))

    return (
        monthly_sales.groupBy("category")
        .agg(
            F.min("month").alias("first_month"),
            sum_revenue(1 - BASELINE_MONTHS, 0).alias("recent"),
            sum_revenue(1 - MONTHS_PER_YEAR, 0).alias("last_year"),
            sum_revenue(1 - yoy_months, 0).alias("trend_to"),
            sum_revenue(1 - yoy_months - MONTHS_PER_YEAR, -MONTHS_PER_YEAR).alias(
                "trend_from"
            ),
            *[
                sum_revenue(step - MONTHS_PER_YEAR, step - MONTHS_PER_YEAR).alias(
                    f"season_{step}"
                )
                for step in steps
            ],
            *[sum_revenue(step, step).alias(f"actual_{step}") for step in steps],
        )
        .filter(col("first_month") <= 0)
    )
