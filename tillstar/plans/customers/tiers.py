"""Customer revenue rankings, value tiers and RFM scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillstar.functions.dates import days_between, within_years
from tillstar.functions.labels import VALUE_TIERS, value_tier
from tillstar.functions.money import (
    TOTAL_TYPE,
    percent,
    safe_divide,
    round_amount,
    total,
    sum_or_zero,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import Ordering
from tillstar.operators.reshape import explode_rows
from tillstar.plans.customers.lifetime import (
    QUANTILE_ACCURACY,
    buyer_rfm_metrics,
    buyer_revenue,
    buyer_totals,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize

QUARTILES = 4

# These columns define the grain of the segmentation and break ties in revenue.
_IDENTITY_COLUMNS = ("customer_key", "customer_name", "segment")


def assign_revenue_ntiles(
    totals: DataFrame, customers: DataFrame, num_tiles: int = QUARTILES
) -> Ordering:
    """Split buyers in the dimension into ``num_tiles`` equal buckets by descending ``revenue``.

    ``totals`` has the ``lifetime_revenue`` of each customer key; its other columns are preserved.
    """
    dim_row_counts = customers.groupBy(*_IDENTITY_COLUMNS).agg(
        count("*").alias("copies")
    )
    buyers = (
        lookup_join(dim_row_counts, totals, "customer_key", "inner")
        .withColumn(
            "revenue", (col("lifetime_revenue") * col("copies")).cast(TOTAL_TYPE)
        )
        .drop("lifetime_revenue", "copies")
    )
    by_revenue = Ordering.of(buyers, desc_nulls_last("revenue"), *_IDENTITY_COLUMNS)
    return by_revenue.with_tile("revenue_quartile", num_tiles)


def buyer_quartiles(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each buyer's revenue and quartile, a cheaper subset of ``value_segmentation``."""
    totals = buyer_totals(fact).select("customer_key", "lifetime_revenue")
    return assign_revenue_ntiles(totals, customers).rows()


def value_segmentation(
    fact: DataFrame,
    customers: DataFrame,
    tiers: Sequence[str] = VALUE_TIERS,
    with_key: bool = False,
) -> DataFrame:
    """Return each buyer's lifetime metrics, segment rank and value tier, by descending revenue.

    This report has plain inner join semantics: it drops lines with no matching customer and counts
    a line once per matching dimension row, so run the validation gate first.
    """
    totals = buyer_totals(fact).drop("lifetime_profit")
    tiled = assign_revenue_ntiles(totals, customers, len(tiers))
    ranked = tiled.with_rank("rank", "revenue", within=["segment"])
    return ranked.sorted_rows().select(
        *(["customer_key"] if with_key else []),
        "customer_name",
        "segment",
        "total_orders",
        round_amount("revenue").alias("lifetime_revenue"),
        safe_divide("revenue", "total_orders").alias("avg_order_value"),
        days_between("first_purchase_date", "last_purchase_date").alias(
            "customer_tenure_days"
        ),
        col("rank").alias("revenue_rank_in_segment"),
        "revenue_quartile",
        value_tier(col("revenue_quartile"), tiers).alias("customer_value_tier"),
    )


def quartile_contribution(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize revenue per ``value_segmentation`` quartile, compared with the top quartile."""
    revenue = col("exact_revenue")
    customer_count = col("customers")
    quartile_window = Window.orderBy("revenue_quartile")
    quartiles = (
        buyer_quartiles(fact, customers)
        .groupBy("revenue_quartile")
        .agg(count("*").alias("customers"), total("revenue").alias("exact_revenue"))
        .withColumns(
            {
                "whole": F.sum(revenue).over(Window.partitionBy()),
                "top_revenue": first(revenue).over(quartile_window),
                "top_size": first(customer_count).over(quartile_window),
            }
        )
    )
    per_top_customer = safe_divide(
        col("top_revenue") * customer_count, revenue * col("top_size")
    )
    return quartiles.select(
        "revenue_quartile",
        customer_count,
        round_amount(revenue).alias("revenue"),
        percent(revenue, "whole").alias("revenue_share_pct"),
        safe_divide(revenue, customer_count).alias("revenue_per_customer"),
        per_top_customer.alias("customers_per_top_customer"),
    )


def approximate_tiers(fact: DataFrame) -> DataFrame:
    """Assign value tiers from three approximate revenue thresholds, without sorting customers."""
    buyers = materialize(buyer_revenue(fact))
    percentiles = [i / QUARTILES for i in range(1, QUARTILES)]
    thresholds = buyers.agg(
        percentile_approx("revenue", percentiles, QUANTILE_ACCURACY)
    ).first()[0]
    quartile = _rank_from_thresholds(
        [col("revenue") <= threshold for threshold in thresholds or []]
    )
    return buyers.select(
        "*",
        quartile.alias("revenue_quartile"),
        value_tier(quartile).alias("customer_value_tier"),
    )


def tier_migration(fact: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Return customers and revenue per quartile transition; 0 means no purchases that year."""

    def assign_quartiles(year: int, quartile_col: str, revenue_col: str) -> DataFrame:
        buyers = buyer_revenue(fact.filter(within_years("order_date", year, year)))
        by_revenue = Ordering.of(buyers, desc("revenue"), "customer_key")
        tiled = by_revenue.with_tile(quartile_col, QUARTILES).rows()
        return tiled.withColumnRenamed("revenue", revenue_col)

    from_quartiles, to_quartiles = run_concurrently(
        fact.sparkSession,
        [
            lambda: assign_quartiles(from_year, "from_quartile", "before"),
            lambda: assign_quartiles(to_year, "to_quartile", "after"),
        ],
    )
    return (
        from_quartiles.join(to_quartiles, "customer_key", "full")
        .fillna(0, ["from_quartile", "to_quartile"])
        .groupBy("from_quartile", "to_quartile")
        .agg(
            count("*").alias("customers"),
            sum_or_zero("before").alias("revenue_before"),
            sum_or_zero("after").alias("revenue_after"),
        )
    )


def revenue_concentration(fact: DataFrame) -> DataFrame:
    """Rank buyers by revenue and compute the cumulative shares of revenue and buyers."""
    curve = Ordering.of(
        buyer_revenue(fact), desc("revenue"), "customer_key"
    ).with_running(sums={"position": lit(1), "so_far": col("revenue")})
    grand_totals = struct(count("*").alias("buyers"), total("revenue").alias("revenue"))
    return (
        curve.rows()
        .withColumn("overall", curve.overall(grand_totals))
        .select(
            "customer_key",
            "position",
            "revenue",
            col("so_far").cast(TOTAL_TYPE).alias("cumulative_revenue"),
            percent("so_far", "overall.revenue").alias("cumulative_share_pct"),
            percent("position", "overall.buyers").alias("customer_share_pct"),
        )
    )


def score_rfm(fact: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and revenue from 1 (best quartile) to 4.

    A score increases by one for each full quarter of buyers that is strictly better, so ties get
    the same score. Scoring therefore only needs three thresholds, which are computed exactly from
    the distinct values; the buyers themselves are never sorted.
    """
    buyers = materialize(buyer_rfm_metrics(fact))
    sort_keys = {
        "r_score": col("recency_days").cast(TOTAL_TYPE),
        "f_score": -col("total_orders").cast(TOTAL_TYPE),
        "m_score": -col("revenue"),
    }
    unpivoted = buyers.select(
        explode_rows({"score": name, "value": v} for name, v in sort_keys.items())
    )
    running_counts = Ordering.of(
        unpivoted.groupBy("score", "value").count(), "score", "value"
    ).with_running(sums={"at_least_as_good": col("count")}, within=["score"])
    buyer_count = buyers.count()
    quartile_bounds = [
        F.min(
            when(col("at_least_as_good") * QUARTILES >= i * buyer_count, col("value"))
        )
        for i in range(1, QUARTILES)
    ]
    thresholds = dict(
        running_counts.rows().groupBy("score").agg(array(*quartile_bounds)).collect()
    )
    scores = {
        name: _rank_from_thresholds(
            [value > threshold for threshold in thresholds.get(name, [])]
        )
        for name, value in sort_keys.items()
    }
    return buyers.withColumns(scores)


def _rank_from_thresholds(conditions: list[Column]) -> Column:
    """Return 1 plus the number of threshold conditions that are true."""
    return sum(
        (condition.cast("long") for condition in conditions), lit(1).cast("long")
    )
