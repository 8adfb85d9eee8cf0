"""Build each of the five star schema tables independently from valid, conformed order lines.

Lines that share a ``row_id`` are duplicates and are counted once. Conflicting customer or product
attributes are resolved by taking the latest line's values, including nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    date_format,
    dayofmonth,
    explode,
    lit,
    make_date,
    max_by,
    month,
    quarter,
    sequence,
    struct,
    weekday,
    when,
    year,
)

from tillstar.functions.dates import days_between, extract_year
from tillstar.functions.keys import surrogate_key
from tillstar.functions.money import safe_divide
from tillstar.schema import DIM_CUSTOMERS, FACT_SALES, GEOGRAPHY_COLUMNS, Star

FISCAL_START_MONTH = 4
NATURAL_KEYS = {
    "customer_key": ("customer_id",),
    "product_key": ("product_id",),
    "location_key": GEOGRAPHY_COLUMNS,
}

_SATURDAY = 5


def build_star(lines: DataFrame, fiscal_start_month: int = FISCAL_START_MONTH) -> Star:
    """Build all five tables. Every fact row matches exactly one row in each dimension."""
    return Star(
        dim_date=build_calendar(lines, fiscal_start_month),
        dim_locations=locations(lines),
        dim_products=products(lines),
        dim_customers=customers(lines),
        fact_sales=build_fact(lines),
    )


def build_calendar(
    lines: DataFrame, fiscal_start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Return one row per day of the years the orders span, labelling fiscal years by end year."""
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError(f"A fiscal year cannot start in month {fiscal_start_month}")
    date_range = lines.agg(
        make_date(year(F.min("order_date")), lit(1), lit(1)).alias("first"),
        make_date(year(F.max("order_date")), lit(12), lit(31)).alias("last"),
    )
    date_key = col("date_key")
    fiscal_month_offset = (13 - fiscal_start_month) % 12
    return date_range.select(
        explode(sequence("first", "last")).alias("date_key")
    ).select(
        date_key,
        date_format(date_key, "EEE").alias("day_of_week"),
        date_format(date_key, "EEEE").alias("day_name"),
        dayofmonth(date_key).cast("long").alias("day_of_month"),
        month(date_key).cast("long").alias("month_number"),
        date_format(date_key, "MMMM").alias("month_name"),
        quarter(date_key).cast("long").alias("quarter_number"),
        extract_year(date_key).alias("year_number"),
        (weekday(date_key) >= _SATURDAY).alias("is_weekend"),
        extract_year(add_months(date_key, fiscal_month_offset)).alias("fiscal_year"),
    )


def locations(lines: DataFrame) -> DataFrame:
    """Return one row per distinct ship-to location."""
    return (
        lines.select(*GEOGRAPHY_COLUMNS)
        .distinct()
        .select(key_for("location_key"), *GEOGRAPHY_COLUMNS)
    )


def customers(lines: DataFrame) -> DataFrame:
    """Return one row per customer, with tenure as of the export's last order date, not today."""
    last_order_date = lines.agg(F.max("order_date")).scalar()
    return (
        lines.groupBy("customer_id")
        .agg(
            _latest_values("customer_name", "segment"),
            F.min("order_date").alias("first_order_date"),
        )
        .select("*", "latest.*", key_for("customer_key"))
        .withColumn(
            "customer_since_days", days_between("first_order_date", last_order_date)
        )
        .select(DIM_CUSTOMERS.columns)
    )


def products(lines: DataFrame) -> DataFrame:
    """Return one row per SKU, with unit cost and undiscounted price derived from its sales."""
    attribute_cols = ["product_name", "category", "sub_category"]
    units = col("quantity")
    revenue = col("sales_amount")
    cost = revenue - col("profit_amount")
    discount_adjusted_units = units * (1 - col("discount_pct"))
    measure_cols = ["quantity", "sales_amount", "discount_pct", "profit_amount"]
    return (
        lines.select(
            "row_id", "order_timestamp", "product_id", *attribute_cols, *measure_cols
        )
        .distinct()
        .groupBy("product_id")
        .agg(
            _latest_values(*attribute_cols),
            _ratio_of_sums(cost, units).alias("unit_cost"),
            _ratio_of_sums(revenue, discount_adjusted_units).alias("standard_price"),
        )
        .select(
            key_for("product_key"),
            "product_id",
            "latest.*",
            "unit_cost",
            "standard_price",
        )
    )


def build_fact(lines: DataFrame) -> DataFrame:
    """Return one row per order line, with customer, product and location surrogate keys."""
    line_key = concat_ws(
        "-", coalesce("order_id", lit("")), col("row_id").cast("string")
    )
    keyed_lines = lines.select(
        "*", line_key.alias(FACT_SALES.key), *map(key_for, NATURAL_KEYS)
    )
    return keyed_lines.select(FACT_SALES.columns).distinct()


def key_for(name: str) -> Column:
    """Compute the surrogate key column ``name`` from its natural key."""
    return surrogate_key(*NATURAL_KEYS[name]).alias(name)


def _latest_values(*columns: str) -> Column:
    return max_by(struct(*columns), struct("order_timestamp", "row_id")).alias("latest")


def _ratio_of_sums(dividend: Column, divisor: Column) -> Column:
    """Return the ratio of sums to four decimal places, over rows where both values are non-null."""
    return safe_divide(
        F.sum(when(divisor.isNotNull(), dividend)),
        F.sum(when(dividend.isNotNull(), divisor)),
        places=4,
    )
