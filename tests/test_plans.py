"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.support import get_physical_plan, settings
from tillstar.catalog import all_jobs


@pytest.fixture
def plan_of(spark, shop_dir, like_a_cluster):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda job_name: get_physical_plan(all_jobs()[job_name](spark, shop_dir))


def find_fact_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_sales" in line
    ]


def test_growth_report_scans_fact_once_with_column_pruning(plan_of):
    (scan,) = find_fact_scans(plan_of("monthly_revenue_growth"))
    assert scan.endswith("struct<order_date:date,sales_amount:decimal(18,4)>")


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("sliced_monthly_growth", "GreaterThanOrEqual(order_date,2024-03-15)"),
        ("margin_mix_bridge", "LessThanOrEqual(order_date,2025-12-31)"),
        ("check_nulls_and_negatives", "IsNull(profit_amount)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    (scan,) = find_fact_scans(plan_of(job))
    assert pushed in scan


def test_orphan_key_checks_use_one_scan_and_no_join(plan_of):
    plan = plan_of("check_orphan_keys")
    assert len(find_fact_scans(plan)) == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "job", ["weakest_margin_category", "category_yoy_performance", "cohort_retention"]
)
def test_fact_is_pre_aggregated_before_shuffle_join_with_large_dimension(plan_of, job):
    plan = plan_of(job)
    first_stage = plan[: plan.index(find_fact_scans(plan)[0])].rpartition("Exchange")[2]
    assert "partial_sum" in first_stage and "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "customer_value_segmentation",
        "customer_revenue_pareto",
        "customer_order_history",
    ],
)
def test_customer_and_order_windows_are_partitioned_by_range(plan_of, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(job)
    )
    row_level_windows = [window for window in windows if "_step" in window]
    assert row_level_windows and all(
        window.startswith("_range") for window in row_level_windows
    )
    assert all("_range" in window for window in windows if window)


def test_segmentation_is_sorted_only_once(plan_of):
    assert "rangepartitioning" not in plan_of("customer_value_segmentation")


@pytest.mark.parametrize(
    ("job", "scans"), [("validation_gate", 3), ("regional_revenue", 1)]
)
def test_multiple_metrics_share_fact_scans(plan_of, job, scans):
    assert len(find_fact_scans(plan_of(job))) == scans


def test_top_products_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("margin_eroding_products"))
