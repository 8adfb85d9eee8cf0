"""Hand-calculated test cases for results otherwise checked only against their equivalent SQL."""

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    line,
    create_star,
    texts,
    collect_tuples,
    write_tables,
)
from tillstar.catalog import all_jobs
from tillstar.plans.customers.cohorts import (
    payback_by_cohort,
    cohort_retention_by_month,
)
from tillstar.plans.customers.tiers import score_rfm
from tillstar.plans.margins.erosion import (
    rank_products_by_margin_erosion,
    mix_and_rate_bridge,
)
from tillstar.plans.revenue.calendar_series import category_acceleration
from tillstar.schema import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, MARKETING_SPEND


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    products = [
        ("a", "Y", "1", "n"),
        ("b", "X", "2", "m"),
        ("c", None, "3", "m"),
        ("d", "X", None, "z"),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        fact_sales=[
            line("2024-01-05", -5, product_key="a", discount_pct=15, profit_amount=-1),
            line("2024-01-06", None, product_key="b"),
            line(
                "2024-01-07", 9, product_key="c", discount_pct="0.35", profit_amount=-2
            ),
            line("2024-02-01", 20, product_key="d", discount_pct=70, profit_amount=5),
        ],
        dim_customers=[
            {"customer_key": key, "first_order_date": day}
            for key, day in [
                ("a", "2024-03-01"),
                ("b", None),
                ("c", "2021-01-01"),
                ("d", "2022-01-01"),
            ]
        ],
        dim_products=[
            dict(
                zip(
                    ["product_key", "category", "sub_category", "product_name"], product
                )
            )
            for product in [*products, ("e", "X", "2", "l")]
        ],
    )
    return lambda job: all_jobs()[job](spark, data_dir)


@pytest.mark.parametrize(
    ("job", "key", "order"),
    [
        ("customers_by_seniority", "customer_key", "bcda"),
        ("best_selling_products", "product_key", "dcab"),
        ("product_catalogue", "product_key", "cdeba"),
    ],
)
def test_sorted_views_have_expected_row_and_null_ordering(run, job, key, order):
    assert "".join(value for (value,) in collect_tuples(run(job), key)) == order


def test_out_of_range_discounts_are_not_treated_as_fractions(run):
    expected = [("2024-01-01", "7.0000", "35.00"), ("2024-02-01", "15.0000", None)]
    assert_same_rows(texts(run("monthly_cost_of_goods")), expected)
    assert collect_tuples(run("line_warnings"), "discounted_into_loss") == [
        (None,),
        (None,),
        (True,),
        (False,),
    ]


@pytest.mark.parametrize(
    ("job", "types"),
    [
        ("monthly_revenue_growth", "date cents cents cents string string"),
        (
            "category_yoy_performance",
            "string bigint cents cents cents cents string string",
        ),
        (
            "customer_value_segmentation",
            "string string bigint cents cents bigint bigint bigint string",
        ),
        ("validation_gate", "string bigint boolean boolean"),
        ("regional_revenue", "string string bigint exact exact cents"),
    ],
)
def test_published_results_have_expected_column_types(run, job, types):
    expected = (
        types.replace("cents", "decimal(28,2)")
        .replace("exact", "decimal(28,4)")
        .split()
    )
    assert [dtype for _, dtype in run(job).dtypes] == expected


def test_computes_cohort_retention_and_payback_period(spark):
    customers = [
        {"customer_key": key, "first_order_date": "2024-01-20"} for key in "abc"
    ]
    lines = [
        ("2024-01-20", "a", 4),
        ("2024-01-25", "b", 4),
        ("2024-03-01", "a", 1),
        ("2024-03-02", "a", 6),
    ]
    fact = create_df(
        spark,
        FACT_SALES,
        [line(d, 10, customer_key=c, profit_amount=p) for d, c, p in lines],
    )
    customers = create_df(spark, DIM_CUSTOMERS, customers)
    assert_same_rows(
        texts(
            cohort_retention_by_month(fact, customers),
            "months_since",
            "retention_pct",
            "revenue",
        ),
        [(0, "66.67", "20.0000"), (2, "33.33", "20.0000")],
    )
    spend = create_df(
        spark,
        MARKETING_SPEND,
        [{"spend_id": 1, "spend_date": "2024-01-02", "amount": 12}] * 2,
    )
    assert texts(
        payback_by_cohort(fact, customers, spend), "profit_to_spend", "payback_months"
    ) == [("1.25", 2)]


def test_rfm_scores_are_rank_based_quartiles(spark):
    lines = [
        line(f"2024-01-0{day}", amount, customer_key=key, order_id=f"{key}{day}")
        for key, day, amount in [
            ("a", 4, 5),
            ("b", 3, 20),
            ("c", 2, 20),
            ("d", 1, 90),
            ("a", 1, 5),
        ]
    ]
    scores = score_rfm(create_df(spark, FACT_SALES, lines))
    assert_same_rows(
        collect_tuples(scores, "customer_key", "r_score", "f_score", "m_score"),
        [("a", 1, 1, 4), ("b", 2, 2, 2), ("c", 3, 2, 2), ("d", 4, 2, 1)],
    )


def test_margin_bridge_splits_change_into_mix_and_rate(spark):
    sales = [
        (2024, "a", 100, 40),
        (2024, "b", 100, 10),
        (2025, "a", 100, 30),
        (2025, "b", 300, 30),
    ]
    lines = [
        line(f"{y}-06-01", amount, product_key=k, profit_amount=p)
        for y, k, amount, p in sales
    ]
    products = create_df(
        spark, DIM_PRODUCTS, [{"product_key": key, "category": key} for key in "ab"]
    )
    bridge = mix_and_rate_bridge(create_df(spark, FACT_SALES, lines), products, 2025)
    assert_same_rows(
        texts(bridge, "category", "mix_points", "rate_points"),
        [("a", "-10.0000", "-2.5000"), ("b", "2.5000", "0.0000")],
    )


def test_lost_profit_is_exact_for_large_amounts(spark):
    large_amount = 9 * 10**13
    lines = [
        line("2024-06-01", large_amount, profit_amount=6 * 10**13),
        line("2025-06-01", large_amount + 1, profit_amount=0),
    ]
    losses = rank_products_by_margin_erosion(
        create_df(spark, FACT_SALES, lines), create_df(spark, DIM_PRODUCTS, []), 2025
    )
    assert texts(losses, "profit_lost") == [("60000000000000.67",)]


def test_acceleration_is_change_in_growth_over_gap_filled_months(spark):
    days = [f"2024-0{month}-01" for month in range(1, 5)]
    star = create_star(
        spark,
        fact_sales=[line(day, amount) for day, amount in zip(days, [100, 110, 143])],
        dim_date=[{"date_key": day} for day in days],
    )
    result = category_acceleration(star).orderBy("sales_month")
    assert texts(result, "mom_growth_pct", "acceleration_points") == [
        (None, None),
        ("10.00", None),
        ("30.00", "20.00"),
        ("-100.00", "-130.00"),
    ]
