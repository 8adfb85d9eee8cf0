"""Test the three reports and the quality checks on nine order lines with hand-computed results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.support import create_df, line, create_star, texts, collect_tuples
from tillstar.plans.customers.tiers import value_segmentation
from tillstar.plans.publishing.reports import REPORTS, filter_star
from tillstar.plans.quality import checks
from tillstar.plans.quality.gate import (
    Expectations,
    ValidationFailed,
    require_checks_passed,
    validate,
)
from tillstar.plans.revenue.growth import growth_report, monthly_revenue
from tillstar.schema import FACT_SALES

COLUMNS = "order_line_key order_id order_date customer_key product_key sales_amount profit_amount"
LINES = [
    {**dict(zip(COLUMNS.split(), values.split())), "location_key": "G1"}
    for values in [
        "L1 O1 2024-01-10 C1 P1 600 150",
        "L2 O1 2024-01-10 C1 P2 400 40",
        "L3 O2 2024-02-29 C2 P3 1100 0",
        "L4 O3 2024-03-05 C4 P1 990 247.5",
        "L5 O4 2024-05-20 C5 P2 990 99",
        "L6 O5 2025-01-15 C2 P3 0 0",
        "L7 O6 2025-02-01 C1 P1 1828.5 -10",
        "L8 O7 2025-02-02 C3 P2 1100 330",
        "L9 O8 2025-02-03 C4 P2 290 87",
    ]
]
CUSTOMERS = [
    {
        "customer_key": f"C{n}",
        "customer_name": name,
        "segment": "Trade" if n == 4 else "Retail",
    }
    for n, name in enumerate(["Ada", "Ben", "Cy", "Dee", "Eli", "Flo"], start=1)
]
PRODUCTS = [
    {"product_key": f"P{n}", "category": category}
    for n, category in enumerate(["Tools", "Paper", "Chairs"], start=1)
]
TABLES = {
    "fact_sales": LINES,
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "dim_locations": [{"location_key": "G1"}],
    "dim_date": [{"date_key": day} for day in {row["order_date"] for row in LINES}],
}
BASELINE = "Tier 5: Baseline (No Prior Data)"


@pytest.fixture(scope="module")
def clean(spark):
    return create_star(spark, **TABLES)


@pytest.fixture(scope="module")
def dirty(spark):
    valid_fields = {
        "customer_key": "C1",
        "product_key": "P1",
        "location_key": "G1",
        "profit_amount": 1,
    }
    invalid_rows = [
        line("2024-01-11", 10, **valid_fields | {"customer_key": "C9"}),
        line(
            "2024-01-10",
            None,
            **valid_fields | {"product_key": None, "profit_amount": None},
        ),
        line("2024-01-10", -5, **valid_fields | {"location_key": "G9"}),
        line(None, 10, **valid_fields | {"customer_key": None}),
    ]
    invalid_rows = [
        {**row, "order_line_key": f"X{n}"} for n, row in enumerate(invalid_rows)
    ]
    return create_star(
        spark,
        **TABLES
        | {
            "fact_sales": [*LINES, LINES[0], *invalid_rows],
            "dim_customers": [*CUSTOMERS, CUSTOMERS[0], {"customer_key": None}],
        },
    )


def test_monthly_report(clean):
    assert texts(REPORTS["monthly_revenue_growth"].build(clean)) == [
        ("2024-01-01", "1000.00", "1000.00", None, "First Month On Record", BASELINE),
        ("2024-02-01", "1100.00", "1050.00", "10.00", "Growth", "Tier 1: High Growth"),
        (
            "2024-03-01",
            "990.00",
            "1030.00",
            "-10.00",
            "Decline",
            "Tier 3: Mild Decline",
        ),
        ("2024-05-01", "990.00", "1026.67", "0.00", "Flat", "Tier 2: Stable Growth"),
        ("2025-01-01", "0.00", "660.00", "-100.00", "Decline", "Tier 4: At Risk"),
        ("2025-02-01", "3218.50", "1402.83", None, "Growth", BASELINE),
    ]


def test_null_revenue_month_is_flat_and_next_month_has_no_prior_revenue(spark):
    lines = [line("2024-01-01", 10), line("2024-02-01", None), line("2024-03-01", 20)]
    report_df = growth_report(monthly_revenue(create_df(spark, FACT_SALES, lines)))
    assert texts(report_df)[1:] == [
        ("2024-02-01", None, "10.00", None, "Flat", BASELINE),
        ("2024-03-01", "20.00", "15.00", None, "First Month On Record", BASELINE),
    ]


def test_customer_report(clean, like_a_cluster):
    assert texts(REPORTS["customer_value_segmentation"].build(clean)) == [
        ("Ada", "Retail", 2, "2828.50", "1414.25", 388, 1, 1, "VIP / Champion"),
        ("Dee", "Trade", 2, "1280.00", "640.00", 335, 1, 1, "VIP / Champion"),
        ("Ben", "Retail", 2, "1100.00", "550.00", 321, 2, 2, "Loyal Customer"),
        ("Cy", "Retail", 1, "1100.00", "1100.00", 0, 2, 3, "Developing Customer"),
        ("Eli", "Retail", 1, "990.00", "990.00", 0, 4, 4, "At-Risk / Low Engagement"),
    ]


def test_category_report(clean, like_a_cluster):
    no_prior_year = "No Prior Year Data"
    assert texts(REPORTS["category_yoy_performance"].build(clean)) == [
        (
            "Chairs",
            2024,
            "1100.00",
            "0.00",
            None,
            "1100.00",
            "Thin Margin",
            no_prior_year,
        ),
        (
            "Chairs",
            2025,
            "0.00",
            None,
            "-100.00",
            "1100.00",
            "Loss-Making",
            "Declining",
        ),
        (
            "Paper",
            2024,
            "1390.00",
            "10.00",
            None,
            "1390.00",
            "Watch List",
            no_prior_year,
        ),
        (
            "Paper",
            2025,
            "1390.00",
            "30.00",
            "0.00",
            "2780.00",
            "Healthy Margin",
            "Steady",
        ),
        (
            "Tools",
            2024,
            "1590.00",
            "25.00",
            None,
            "1590.00",
            "Healthy Margin",
            no_prior_year,
        ),
        (
            "Tools",
            2025,
            "1828.50",
            "-0.55",
            "15.00",
            "3418.50",
            "Loss-Making",
            "Accelerating",
        ),
    ]


def test_rolling_window_thresholds_and_tiers_are_configurable(clean):
    growth_tiers = [("Doubled", Decimal(1)), ("Usual", None)]
    growth_df = growth_report(
        monthly_revenue(clean.fact_sales), rolling_months=2, tiers=growth_tiers
    )
    march_row = texts(growth_df, "rolling_2mo_avg_revenue", "growth_performance_tier")[
        2
    ]
    assert march_row == ("1045.00", "Usual")
    segmentation_df = value_segmentation(
        clean.fact_sales, clean.dim_customers, tiers=["Gold", "Other"]
    )
    assert (
        collect_tuples(segmentation_df, "customer_value_tier")
        == [("Gold",)] * 3 + [("Other",)] * 2
    )


def test_customer_report_on_filtered_star_includes_both_date_bounds(clean):
    filtered_star = filter_star(clean, ["Paper"], date(2024, 5, 20), date(2025, 2, 2))
    report_df = REPORTS["customer_value_segmentation"].build(filtered_star)
    assert texts(
        report_df, "customer_name", "lifetime_revenue", "revenue_quartile"
    ) == [
        ("Cy", "1100.00", 1),
        ("Eli", "990.00", 2),
    ]


def test_clean_star_passes_validation(clean):
    validation_df = validate(
        clean, Expectations(months_covered=6, exact_rows={"fact_sales": 9})
    )
    assert (
        collect_tuples(validation_df, "violation_count", "passed", "gate_passed")
        == [(0, True, True)] * 14
    )


def test_validation_reports_all_violations_and_treats_null_keys_as_orphans(dirty):
    with pytest.raises(ValidationFailed) as exc_info:
        require_checks_passed(validate(dirty, Expectations(24, {"fact_sales": 9})))
    assert exc_info.value.violations == {
        "orphan_customer_key": 2,
        "orphan_product_key": 1,
        "orphan_location_key": 1,
        "order_date_outside_dim_date": 2,
        "null_order_dates": 1,
        "null_sales_amount": 1,
        "null_profit_amount": 1,
        "null_customer_key": 1,
        "null_product_key": 1,
        "negative_sales_amount": 1,
        "duplicate_keys": 2,
        "row_counts": 1,
        "date_coverage": 1,
    }


def test_reconciliation_detects_rollup_with_missing_lines(clean):
    stale_rollup_df = monthly_revenue(clean.fact_sales.filter("order_line_key != 'L9'"))
    assert texts(checks.revenue_reconciliation(clean.fact_sales, stale_rollup_df)) == [
        ("7298.50", "7008.50", "290.00")
    ]


def test_many_to_many_join_key_multiplies_revenue_without_row_explosion(spark):
    def replicate_rows(df):
        return df.withColumn("copy", explode(sequence(lit(1), lit(200_000)))).drop(
            "copy"
        )

    star = create_star(spark, fact_sales=LINES[:1], dim_customers=CUSTOMERS[:1])
    report_df = value_segmentation(
        replicate_rows(star.fact_sales), replicate_rows(star.dim_customers)
    )
    assert collect_tuples(report_df, "total_orders", "lifetime_revenue") == [
        (1, 600 * 200_000**2)
    ]


def test_duplicate_product_row_doubles_category_revenue(clean, spark):
    duplicated_products_df = create_star(
        spark, dim_products=[*PRODUCTS, PRODUCTS[2]]
    ).dim_products
    report_df = REPORTS["category_yoy_performance"].build(
        replace(clean, dim_products=duplicated_products_df)
    )
    assert texts(report_df, "category", "category_revenue")[0] == ("Chairs", "2200.00")
