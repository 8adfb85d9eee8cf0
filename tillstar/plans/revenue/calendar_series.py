"""Revenue time series over the date dimension, with periods without sales filled with 0.

Fact rows dated outside the date dimension are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    inline,
    lit,
    signum,
    struct,
    unix_date,
    when,
)

from tillstar.functions.dates import month_index, truncate_to_month
from tillstar.functions.money import (
    TOTAL_TYPE,
    high_precision_ratio,
    growth_percent,
    to_percentage_points,
    to_smallest_units,
    coalesce_zero,
    round_amount,
    sum_or_zero,
)
from tillstar.operators.joins import sum_by_attributes
from tillstar.operators.reshape import union_all
from tillstar.schema import Star
from tillstar.sources.scratch import materialize

TRAILING_DAYS = 28


def category_acceleration(star: Star) -> DataFrame:
    """Compute MoM growth, YoY growth and growth acceleration per category and month."""
    sales = sum_by_attributes(
        _lines_in_calendar(star),
        star.dim_products,
        "product_key",
        ["category"],
        sums={"revenue": col("sales_amount")},
        by={"sales_month": truncate_to_month("order_date")},
    )
    all_months = star.dim_date.select(
        truncate_to_month("date_key").alias("sales_month")
    )
    monthly_sales = (
        _fill_missing_periods(sales, "category", all_months)
        .groupBy("category", "sales_month")
        .agg(sum_or_zero("revenue").alias("current"))
    )

    window = Window.partitionBy("category").orderBy("index")

    def lag_revenue(months: int) -> Column:
        return F.max("current").over(window.rangeBetween(-months, -months))

    with_lags = monthly_sales.withColumn(
        "index", month_index("sales_month")
    ).withColumns(
        {
            "last": lag_revenue(1),
            "before_last": lag_revenue(2),
            "year_ago": lag_revenue(12),
        }
    )
    current = col("current")
    lag_1 = col("last")
    lag_2 = col("before_last")
    acceleration = high_precision_ratio(current, lag_1) - high_precision_ratio(
        lag_1, lag_2
    )
    return with_lags.select(
        "category",
        "sales_month",
        round_amount(current).alias("revenue"),
        growth_percent(current, lag_1).alias("mom_growth_pct"),
        growth_percent(current, "year_ago").alias("yoy_growth_pct"),
        to_percentage_points(acceleration, 2).alias("acceleration_points"),
        when(acceleration.isNotNull(), _growth_trend(lag_2, lag_1, current)).alias(
            "pace"
        ),
    )


def regional_daily_series(star: Star) -> DataFrame:
    """Compute daily revenue per region with trailing, month-to-date and fiscal YTD totals."""
    sales = sum_by_attributes(
        _lines_in_calendar(star),
        star.dim_locations,
        "location_key",
        ["region"],
        sums={"line_count": lit(1), "revenue": col("sales_amount")},
        by={"date_key": col("order_date")},
    )
    daily_sales = (
        _fill_missing_periods(
            sales, "region", star.dim_date.select("date_key", "fiscal_year")
        )
        .groupBy("region", "date_key")
        .agg(
            F.max("fiscal_year").alias("fiscal_year"),
            coalesce_zero(F.sum("line_count")).alias("line_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )

    def sum_revenue_from(frame_start: int, *period_columns: Column | str) -> Column:
        window = Window.partitionBy("region", *period_columns).orderBy(
            unix_date("date_key")
        )
        return (
            F.sum("revenue").over(window.rangeBetween(frame_start, 0)).cast(TOTAL_TYPE)
        )

    return daily_sales.select(
        "region",
        "date_key",
        "line_count",
        "revenue",
        sum_revenue_from(1 - TRAILING_DAYS).alias("trailing_28d_revenue"),
        sum_revenue_from(
            Window.unboundedPreceding, truncate_to_month("date_key")
        ).alias("month_to_date"),
        sum_revenue_from(Window.unboundedPreceding, "fiscal_year").alias(
            "fiscal_year_to_date"
        ),
    )


def _lines_in_calendar(star: Star) -> DataFrame:
    # Safe to broadcast at any data volume: a century has only 36,525 distinct dates.
    dates = broadcast(
        star.dim_date.select(col("date_key").alias("order_date")).distinct()
    )
    return star.fact_sales.join(dates, "order_date", "left_semi")


def _fill_missing_periods(
    sales: DataFrame, series_key: str, periods: DataFrame
) -> DataFrame:
    """Append a row with null measures to ``sales`` for every series and calendar period."""
    sales = materialize(sales)
    calendar = periods.agg(collect_set(struct(*periods.columns))).scalar()
    return union_all(
        [
            sales,
            sales.select(series_key).distinct().select(series_key, inline(calendar)),
        ]
    )


def _growth_trend(first: Column, second: Column, third: Column) -> Column:
    """Label the trend by comparing third / second to second / first, cross-multiplied to be exact."""
    first, second, third = (
        to_smallest_units(amount) for amount in (first, second, third)
    )
    direction = signum(third * first - second * second) * signum(first) * signum(second)
    return (
        when(direction > 0, "Accelerating")
        .when(direction < 0, "Decelerating")
        .otherwise("Constant")
    )
