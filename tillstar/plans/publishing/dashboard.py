"""Pre-aggregated metrics that dashboards can query without scanning the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from tillstar.functions.dates import explode_periods, truncate_to_month
from tillstar.functions.money import growth_percent, percent, round_amount, total
from tillstar.operators.cube import GROUPING_ID_COLUMN, cube_distinct_count
from tillstar.operators.joins import (
    lookup_join_all,
    deduplicate_by_key,
    with_attributes,
)
from tillstar.operators.reshape import union_all
from tillstar.plans.customers.tiers import quartile_contribution
from tillstar.plans.margins.categories import amount_in_year, lowest_margin_categories
from tillstar.schema import Star
from tillstar.sources.scratch import materialize

FILTER_COLUMNS = ("sales_month", "category", "region", "segment")
DISTINCT_COUNTS = {"order_count": "order_id", "customer_count": "customer_key"}
# HyperLogLog sketches with 2^14 buckets use at most 16 KB each, with about 0.8% relative error.
SKETCH_BITS = 14


def compute_headline_kpis(star: Star, year: int) -> DataFrame:
    """Return the headline KPIs as a single row.

    Includes revenue, order count, margin, growth in ``year``, the top customer quartile and the
    lowest-margin category.
    """
    fact = star.fact_sales
    top_quartile = quartile_contribution(fact, star.dim_customers).filter(
        col("revenue_quartile") == 1
    )
    lowest_margin_category = lowest_margin_categories(
        fact, star.dim_products, year, k=1
    )
    totals = fact.agg(
        total("sales_amount").alias("sales"),
        total("profit_amount").alias("profit"),
        total(amount_in_year("sales_amount", year - 1)).alias("before"),
        total(amount_in_year("sales_amount", year)).alias("after"),
        count_distinct("order_id").alias("order_count"),
    ).withColumns(
        {
            "top": top_quartile.select(
                struct("customers", "revenue_share_pct")
            ).scalar(),
            "weakest": lowest_margin_category.select(
                struct("category", "gross_margin_pct")
            ).scalar(),
        }
    )
    return totals.select(
        round_amount("sales").alias("revenue"),
        "order_count",
        percent("profit", "sales").alias("gross_margin_pct"),
        growth_percent("after", "before").alias("yoy_growth_pct"),
        col("top.customers").alias("top_quartile_customers"),
        col("top.revenue_share_pct").alias("top_quartile_share_pct"),
        col("weakest.category").alias("weakest_category"),
        col("weakest.gross_margin_pct").alias("weakest_margin_pct"),
    )


def build_filter_cube(star: Star) -> DataFrame:
    """Return exact line, order and customer counts, revenue and profit per filter combination.

    ``rolled_up`` is a bitmask of the rolled-up columns, from 8 for the month to 1 for the segment.
    It distinguishes a subtotal row from a group whose attribute is null.
    """
    lookups = {
        "location_key": deduplicate_by_key(
            star.dim_locations, "location_key", ["region"]
        ),
        "product_key": deduplicate_by_key(
            star.dim_products, "product_key", ["category"]
        ),
        "customer_key": deduplicate_by_key(
            star.dim_customers, "customer_key", ["segment"]
        ),
    }
    amount_cols = ["sales_amount", "profit_amount"]
    month = truncate_to_month("order_date").alias("sales_month")
    fact_with_month = star.fact_sales.select("order_id", *amount_cols, month, *lookups)
    required_cols = [*FILTER_COLUMNS, *DISTINCT_COUNTS.values(), *amount_cols]
    lines = materialize(
        lookup_join_all(fact_with_month, lookups, tiled=True).select(required_cols)
    )

    base_totals = lines.groupBy(*FILTER_COLUMNS).agg(
        count("*").alias("line_count"),
        total("sales_amount").alias("revenue"),
        total("profit_amount").alias("profit"),
    )
    cube_totals = base_totals.cube(*FILTER_COLUMNS).agg(
        grouping_id().cast("long").alias(GROUPING_ID_COLUMN),
        F.sum("line_count").alias("line_count"),
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
        *[lit(0).cast("long").alias(name) for name in DISTINCT_COUNTS],
    )
    distinct_counts = [
        cube_distinct_count(lines, FILTER_COLUMNS, column, name)
        for name, column in DISTINCT_COUNTS.items()
    ]
    measure_cols = ["line_count", *DISTINCT_COUNTS, "revenue", "profit"]
    cells = union_all([cube_totals, *distinct_counts]).groupBy(
        GROUPING_ID_COLUMN, *FILTER_COLUMNS
    )
    return cells.agg(*[F.max(name).alias(name) for name in measure_cols])


def monthly_sketches(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return line counts and mergeable customer and order HLL sketches per month and category."""

    def build_sketch(column: str) -> Column:
        # Hash first, because sketches ignore empty strings, which are valid keys here.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, SKETCH_BITS)

    return (
        with_attributes(fact, products, "product_key", "category")
        .groupBy(truncate_to_month("order_date").alias("sales_month"), "category")
        .agg(
            count("*").alias("line_count"),
            build_sketch("customer_key").alias("customers"),
            build_sketch("order_id").alias("orders"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per category at month, quarter and year grain.

    Distinct counts are not additive across months, so this merges ``monthly_sketches`` instead.
    """
    return (
        sketches.select("*", explode_periods("sales_month", "period_start"))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
    )
