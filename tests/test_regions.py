"""Test regional revenue aggregation on a fact table with multiple partitions."""

import re

from tests.support import create_df, get_physical_plan, texts
from tillstar.plans.revenue.regions import revenue_by_area
from tillstar.schema import DIM_LOCATIONS


def compute_revenue_by_market(spark, line_count, order_id_expr):
    fact_df = spark.range(line_count, numPartitions=5).selectExpr(
        f"string({order_id_expr}) AS order_id",
        "string(id % 2) AS location_key",
        "1.0 AS sales_amount",
        "0.5 AS profit_amount",
    )
    locations = [{"location_key": key, "market": "North"} for key in "01"]
    return revenue_by_area(
        fact_df, create_df(spark, DIM_LOCATIONS, locations), ["market"]
    )


def test_shuffle_partitions_scale_with_row_count(spark):
    plan = get_physical_plan(compute_revenue_by_market(spark, 5_000_000, "id"))
    assert re.findall(r"Exchange hashpartitioning\(order_id.*, (\d+)\)", plan) == [
        "20",
        "20",
    ]


def test_order_spanning_partitions_and_locations_is_counted_once(spark):
    actual_df = compute_revenue_by_market(spark, 100, "nullif(id % 3, 0)")
    assert texts(actual_df) == [("market", "North", 2, "100.0000", "50.0000", "100.00")]
