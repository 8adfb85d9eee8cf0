"""Tests for drill-down jobs on six synthetic order lines, with hand-computed expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.support import line, texts, collect_tuples, write_tables
from tillstar.catalog import all_jobs
from tillstar.plans.drilldown.periods import monthly_rounding_drift

COLUMNS = """
    order_line_key order_id order_date ship_date ship_mode
    customer_key product_key location_key quantity sales_amount profit_amount
""".split()
# L2 is sold at a loss, L4 refunds L2, L5 has a null amount and unmatched dimension keys,
# and L6 is a zero-revenue giveaway.
LINES = [
    ("L1", "O1", "2024-01-30", "2024-02-02", "Air", "a", "p", "g", 2, 100, 30),
    ("L2", "O1", "2024-01-30", "2024-01-31", "Air", "a", "q", "g", 1, 50, -5),
    ("L3", "O2", "2024-02-03", None, None, "b", "p", "g", 3, 180, 60),
    ("L4", "O3", "2025-04-01", "2025-04-04", "Air", "a", "q", "h", -1, -50, 5),
    ("L5", "O4", "2025-04-01", "2025-04-01", "Road", "x", "r", "h", 4, None, None),
    ("L6", "O5", "2025-04-02", "2025-04-03", "Air", "b", "p", "g", 1, 0, -20),
]
JANUARY = "2024-01-01"
FEBRUARY = "2024-02-01"
APRIL = "2025-04-01"

# Maps "job [column ...]" to the expected rows. All columns are compared if none are listed.
EXPECTED = {
    "line_costs revenue cost_of_goods": [
        (100, 70),
        (50, 55),
        (180, 120),
        (-50, -55),
        (None, None),
        (0, 20),
    ],
    "line_margins": [
        ("L1", 30, 50),
        ("L2", -10, 50),
        ("L3", 33.33, 60),
        ("L4", -10, 50),
        ("L5", None, None),
        ("L6", None, 0),
    ],
    "line_outcomes": [
        ("covered", 2, 280),
        ("loss", 1, 50),
        ("refund", 1, -50),
        ("unknown", 1, None),
        ("giveaway", 1, 0),
    ],
    "lines_without_amount order_line_key": [("L5",)],
    "lines_with_product_names product_name": [
        *[("Lamp",)] * 3,
        *[("Bulb",)] * 2,
        (None,),
    ],
    "lines_of_unknown_customers": [("x", "L5", "2025-04-01", None)],
    "multi_line_orders": [("O1", 2, 150)],
    "order_size_overview": [(5, 1.2, 2, 70)],
    "shipping_delays": [("Air", 3, 2), ("Air", 1, 2), (None, None, 1), ("Road", 0, 1)],
    "sales_overview": [(6, 10, 280, 70)],
    "contribution_ledger": [
        ("2024-01-30", 25, "gross profit"),
        ("2024-01-30", -28, "marketing"),
        ("2024-02-03", 60, "gross profit"),
        ("2025-04-01", 5, "gross profit"),
        ("2025-04-02", -20, "gross profit"),
    ],
    "marketing_share_of_revenue": [(280, 28, 10)],
    "revenue_by_order_count total_orders customers": [(1, 1), (2, 2)],
    "segment_revenue_as_joined": [("Home", 3, 100), ("Trade", 4, 360)],
    "key_directory key_value": [("a",), ("b",), ("b",), ("p",), ("q",), ("g",)],
    "lines_per_day": [
        ("2024-01-30", 2),
        ("2024-02-03", 1),
        ("2025-04-01", 2),
        ("2025-04-02", 1),
    ],
    "daily_revenue_change revenue revenue_change": [
        (150, None),
        (180, 30),
        (-50, -230),
        (0, 50),
    ],
    "smoothed_daily_revenue moving_average": [(150,), (165,), (93.33,), (43.33,)],
    "gaps_between_selling_days idle_days": [(3,), (422,), (0,), (None,)],
    "monthly_active_customers": [(JANUARY, 1), (FEBRUARY, 1), (APRIL, 3)],
    "monthly_problem_lines": [
        (JANUARY, 0, 1, 0),
        (FEBRUARY, 0, 0, 0),
        (APRIL, 1, 1, 1),
    ],
    "monthly_shipments": [
        (JANUARY, JANUARY, 50),
        (JANUARY, FEBRUARY, 100),
        (FEBRUARY, None, 180),
        (APRIL, APRIL, -50),
    ],
    "quarterly_revenue": [(JANUARY, 330, 85), (APRIL, -50, -15)],
    "yearly_units": [(2024, 6), (2025, 4)],
    "ship_modes_by_location": [
        ("g", "Air", 3, 150),
        ("g", None, 1, 180),
        ("h", "Air", 1, -50),
        ("h", "Road", 1, None),
    ],
    "location_yearly_revenue": [
        ("g", 2024, 330, None),
        ("g", 2025, 0, 330),
        ("h", 2025, -50, None),
    ],
    "location_monthly_trends location_key sales_month mom_trend_flag": [
        ("g", JANUARY, "First Month On Record"),
        ("g", FEBRUARY, "Growth"),
        ("g", APRIL, "Decline"),
        ("h", APRIL, "First Month On Record"),
    ],
    "location_growth_tiers": [
        (JANUARY, "Tier 5: Baseline (No Prior Data)", 1),
        (FEBRUARY, "Tier 1: High Growth", 1),
        (APRIL, "Tier 4: At Risk", 1),
        (APRIL, "Tier 5: Baseline (No Prior Data)", 1),
    ],
    "location_revenue_to_date": [
        ("g", JANUARY, 150, 150),
        ("g", FEBRUARY, 180, 330),
        ("g", APRIL, 0, 330),
        ("h", APRIL, -50, -50),
    ],
    "product_totals": [("p", 280, 70), ("q", 0, 0), ("r", None, None)],
    "product_selling_periods product_key days_on_sale": [
        ("p", 428),
        ("q", 427),
        ("r", 0),
    ],
    "product_average_prices": [("p", 6, 46.67), ("q", None, None)],
    "product_margin_health product_key margin_health_flag": [
        ("p", "Healthy Margin"),
        ("q", "Loss-Making"),
        ("r", "Loss-Making"),
    ],
    "product_yearly_trends": [
        ("p", 2024, 280, None, "No Prior Year Data"),
        ("p", 2025, 0, 280, "Declining"),
        ("q", 2024, 50, None, "No Prior Year Data"),
        ("q", 2025, -50, 50, "Declining"),
        ("r", 2025, None, None, "No Prior Year Data"),
    ],
    "product_quartiles product_key revenue_quartile": [("p", 1), ("q", 2), ("r", 3)],
    "product_rank_in_category product_key rank_in_category": [
        ("p", 1),
        ("q", 2),
        ("r", 1),
    ],
    "product_markups product_key unit_markup": [("p", 20), ("q", None)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    lamp = {
        "product_key": "p",
        "product_name": "Lamp",
        "unit_cost": 30,
        "standard_price": 50,
    }
    bulb = {"product_key": "q", "product_name": "Bulb"}
    return write_tables(
        tmp_path_factory.mktemp("drilldowns"),
        fact_sales=[dict(zip(COLUMNS, values, strict=True)) for values in LINES],
        dim_customers=[
            {"customer_key": "a", "segment": "Home"},
            *[{"customer_key": "b", "segment": "Trade"}] * 2,
        ],
        dim_products=[{**product, "category": "Lighting"} for product in (lamp, bulb)],
        dim_locations=[{"location_key": "g"}],
        marketing_spend=[{"spend_id": 1, "spend_date": "2024-01-30", "amount": 28}] * 2,
    )


def plain(value):
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.split()[0])
def test_drilldown_returns_expected_rows(spark, data_dir, case):
    job_name, *columns = case.split()
    actual = collect_tuples(all_jobs()[job_name](spark, data_dir), *columns)
    assert Counter(tuple(map(plain, row)) for row in actual) == Counter(EXPECTED[case])


def test_reports_drift_between_per_line_and_total_rounding(spark, tmp_path):
    input_dir = write_tables(tmp_path, fact_sales=[line("2024-01-09", "1.005")] * 4)
    assert texts(monthly_rounding_drift(spark, input_dir)) == [
        (JANUARY, "4.02", "4.04", "0.02")
    ]
