"""Revenue by geographic area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillstar.functions.money import percent, total
from tillstar.operators.joins import with_attributes
from tillstar.operators.reshape import explode_rows
from tillstar.operators.sizing import (
    SLICE_COLUMN,
    repartition_by_slice,
    estimate_task_count,
)

GEOGRAPHY_LEVELS = ("market", "country", "region", "state")


def revenue_by_area(
    fact: DataFrame, locations: DataFrame, levels: Sequence[str] = GEOGRAPHY_LEVELS
) -> DataFrame:
    """Return order count, revenue, profit and revenue share per area at each geographic level.

    Levels are aggregated independently because a state can span two regions. Order lines with an
    unknown location are grouped under a null area, so every level sums to the fact table total.
    """
    exploded_levels = explode_rows(
        {"level": level, "area": col(level)} for level in levels
    )
    sum_exprs = [total(name).alias(name) for name in ("revenue", "profit")]
    order_lines = fact.withColumnsRenamed(
        {"sales_amount": "revenue", "profit_amount": "profit"}
    )

    # Partitioning by order_id avoids further shuffles for the distinct counts at every level.
    # Pre-aggregating to a few rows per order and location keeps large orders from causing skew.
    num_tasks = estimate_task_count(fact)
    keys = ("order_id", "location_key")
    sliced_df = repartition_by_slice(
        order_lines.select(*keys, "revenue", "profit"), num_tasks, *keys
    )
    order_location_totals = (
        sliced_df.groupBy(*keys, SLICE_COLUMN).agg(*sum_exprs).drop(SLICE_COLUMN)
    )
    area_totals = (
        with_attributes(order_location_totals, locations, "location_key", *levels)
        .repartition(num_tasks, "order_id")
        .select("order_id", "revenue", "profit", exploded_levels)
        .groupBy("order_id", "level", "area")
        .agg(*sum_exprs)
        .groupBy("level", "area")
        .agg(count("order_id").alias("order_count"), *sum_exprs)
    )
    level_revenue = F.sum("revenue").over(Window.partitionBy("level"))
    return area_totals.withColumn(
        "revenue_share_pct", percent("revenue", level_revenue)
    )
