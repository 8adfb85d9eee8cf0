"""The three standard reports and the dashboard filter that can be applied to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.operators.joins import lookup_join
from tillstar.plans.customers.tiers import value_segmentation
from tillstar.plans.margins.categories import yearly_performance
from tillstar.plans.revenue.growth import growth_report, monthly_revenue
from tillstar.schema import Star


@dataclass(frozen=True)
class Report:
    """A report definition. ``revenue_column`` is the column that reconciles to fact revenue."""

    description: str
    revenue_column: str
    build: Callable[[Star], DataFrame]


REPORTS = {
    "monthly_revenue_growth": Report(
        "Revenue per month with its growth and performance tier",
        "total_revenue",
        lambda star: growth_report(monthly_revenue(star.fact_sales)),
    ),
    "customer_value_segmentation": Report(
        "Buyers with their lifetime revenue, rank and value tier",
        "lifetime_revenue",
        lambda star: value_segmentation(star.fact_sales, star.dim_customers),
    ),
    "category_yoy_performance": Report(
        "Revenue, margin and growth per category and year",
        "category_revenue",
        lambda star: yearly_performance(star.fact_sales, star.dim_products),
    ),
}


def filter_star(
    star: Star,
    categories: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> Star:
    """Return ``star`` with its fact table filtered by category and inclusive date range.

    Reports on the result cannot see earlier rows, so their first period has no prior period.
    """
    fact = star.fact_sales
    if start:
        fact = fact.filter(col("order_date") >= start)
    if end:
        fact = fact.filter(col("order_date") <= end)
    if categories is not None:
        products = star.dim_products.filter(col("category").isin(list(categories)))
        fact = lookup_join(
            fact, products.select("product_key").distinct(), "product_key", "left_semi"
        )
    return replace(star, fact_sales=fact.select(star.fact_sales.columns))
