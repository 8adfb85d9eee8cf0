"""Test forecasts, predictions, clustering and discount scenarios, including holdout accuracy."""

from datetime import date
from math import exp, log

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support import assert_matches_sql, create_df, line, texts, collect_tuples
from tillstar.plans.customers import jobs
from tillstar.plans.customers.clusters import cluster_by_rfm
from tillstar.plans.customers.predictions import lapse_outlook, value_outlook
from tillstar.plans.margins.discounts import simulate_discount_caps
from tillstar.plans.margins.jobs import discount_cap_effect
from tillstar.plans.revenue.forecast import seasonal_forecast
from tillstar.plans.revenue.jobs import forecast_category_revenue
from tillstar.schema import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from tillstar.sources.tables import read_fact

CUTOFF = date(2025, 6, 30)
BUYERS_AT_CUTOFF = """
    SELECT customer_key, {columns}
    FROM (SELECT *, order_date <= '2025-06-30' AS past FROM fact_sales)
    WHERE order_date <= '2025-12-31'
    GROUP BY customer_key HAVING bool_or(past)
"""
CHURN_FEATURES_SQL = """
    DATE '2025-06-30' - max(order_date) FILTER (past) AS recency_days,
    count(DISTINCT order_id) FILTER (past) AS past_orders, bool_and(past) AS lapsed
"""
VALUE_FEATURES_SQL = """
    coalesce(sum(sales_amount) FILTER (past), 0) AS past_revenue,
    coalesce(sum(sales_amount) FILTER (NOT past), 0) AS actual_revenue
"""


def test_churn_predictions_meet_auc_and_brier_score_thresholds(spark, shop_dir):
    predictions = jobs.predict_customer_lapse(spark, shop_dir).toPandas()
    churned = predictions.lapsed
    ranks = predictions.lapse_probability.rank()
    roc_auc = (ranks[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()
    assert roc_auc >= 0.8
    assert ((predictions.lapse_probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_value_predictions_correlate_with_actuals_and_beat_zero_baseline(
    spark, shop_dir
):
    predictions = jobs.predict_customer_value(spark, shop_dir).toPandas()
    actual = predictions.actual_revenue.astype(float)
    predicted = predictions.predicted_revenue
    assert actual.rank().corr(predicted.rank()) >= 0.5
    assert (actual - predicted).abs().mean() < actual.abs().mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)


@pytest.mark.parametrize("buyers", [2, 19, 20])
def test_churn_model_learns_from_small_training_sets(spark, buyers):
    active_dates = ["2024-11-01", "2024-12-01", "2025-03-01"]
    churned_dates = ["2024-02-01"]
    lines = [
        line(day, n, customer_key=str(n))
        for n in range(buyers)
        for day in (active_dates, churned_dates)[n % 2]
    ]
    predictions_df = lapse_outlook(create_df(spark, FACT_SALES, lines), CUTOFF)
    probabilities = dict(
        collect_tuples(predictions_df, "customer_key", "lapse_probability")
    )
    assert probabilities["0"] < probabilities["1"]


@pytest.mark.parametrize("outlook", [lapse_outlook, value_outlook])
def test_predictions_ignore_post_cutoff_data_and_row_order(spark, shop_dir, outlook):
    def collect_predictions(df):
        return {row[0]: row[-1] for row in collect_tuples(outlook(df, CUTOFF))}

    fact_df = read_fact(spark, shop_dir)
    history_df = fact_df.where(col("order_date") <= CUTOFF)
    assert collect_predictions(fact_df) == collect_predictions(
        history_df.repartition(5)
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "facts", "greatest"),
    [
        (jobs.predict_customer_lapse, CHURN_FEATURES_SQL, 1),
        (jobs.predict_customer_value, VALUE_FEATURES_SQL, 1e9),
    ],
    ids=["lapse", "value"],
)
def test_predictions_handle_edge_case_and_empty_tables(
    spark, request, folder, job, facts, greatest
):
    data_dir = request.getfixturevalue(folder)
    result_df = job(spark, data_dir)
    observed_df = result_df.drop(result_df.columns[-1])
    assert_matches_sql(observed_df, BUYERS_AT_CUTOFF.format(columns=facts), data_dir)
    assert all(0 <= row[-1] <= greatest for row in collect_tuples(result_df))


def test_predictions_fall_back_to_defaults_without_training_history(spark):
    fact_df = create_df(spark, FACT_SALES, [line("2025-06-01", 10)])
    assert collect_tuples(lapse_outlook(fact_df, CUTOFF), "lapse_probability") == [
        (0.5,)
    ]
    assert collect_tuples(value_outlook(fact_df, CUTOFF), "predicted_revenue") == [
        (5.0,)
    ]


@pytest.mark.parametrize("folder", ["shop_dir", "odd_dir"])
def test_clusters_are_compact_converged_and_numbered_by_revenue(spark, request, folder):
    customers = jobs.cluster_customers(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    revenue = customers.revenue.astype(float).clip(lower=0)
    features = np.column_stack(
        [customers.recency_days, np.log1p(customers.total_orders), np.log1p(revenue)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers.cluster_id.to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_clusters_do_not_depend_on_row_order(spark, shop_dir, like_a_cluster):
    fact_df = read_fact(spark, shop_dir)
    assert set(collect_tuples(cluster_by_rfm(fact_df))) == set(
        collect_tuples(cluster_by_rfm(fact_df.repartition(5)))
    )


@pytest.mark.parametrize(
    ("amounts", "clusters"),
    [
        ([], 0),
        ([5, 5, 5], 1),
        ([0, -3, None, 9, 9], 2),
        ([1, 9000, 9000.0001, 9000.0002, 9000.0003], 4),
    ],
)
def test_cluster_count_drops_only_with_too_few_distinct_feature_vectors(
    spark, amounts, clusters
):
    lines = [
        line("2024-01-01", amount, customer_key=f"c{n}")
        for n, amount in enumerate(amounts)
    ]
    actual = collect_tuples(
        cluster_by_rfm(create_df(spark, FACT_SALES, lines)), "cluster_id"
    )
    assert set(actual) == {(index + 1,) for index in range(clusters)}


def test_forecast_beats_last_quarter_mean_baseline(spark, shop_dir):
    forecasts = forecast_category_revenue(spark, shop_dir).toPandas()
    actual = forecasts.actual_revenue.astype(float)
    errors = {
        column: (forecasts[column] - actual).abs().sum()
        for column in forecasts.columns[-2:]
    }
    assert errors["forecast_revenue"] <= 0.8 * errors["baseline_revenue"]


def test_forecast_scales_seasonality_by_trend_and_ignores_post_cutoff_data(spark):
    lines = [line(f"2024-{month:02}-09", 100 * month) for month in range(1, 13)]
    lines += [line(f"2025-{month:02}-09", 150 * month) for month in range(1, 10)]
    lines += [line("2023-12-31", 777), line("2025-11-30", 5)]
    lines += [line("2025-10-01", 9, product_key="new")]
    products_df = create_df(
        spark, DIM_PRODUCTS, [{"product_key": "new", "category": "Unseen"}]
    )
    fact_df = create_df(spark, FACT_SALES, lines)
    assert texts(
        seasonal_forecast(fact_df, products_df, date(2024, 1, 1), date(2025, 9, 30))
    ) == [
        (None, "2025-10-01", "0.0000", 1200.0, 1500.0),
        (None, "2025-11-01", "5.0000", 1200.0, 1650.0),
        (None, "2025-12-01", "0.0000", 1200.0, 1800.0),
    ]
    short_forecast_df = seasonal_forecast(
        fact_df, products_df, date(2025, 7, 1), date(2025, 9, 30), horizon=1
    )
    assert collect_tuples(short_forecast_df, "forecast_revenue") == [(1200.0,)]


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_forecasts_are_finite_and_non_negative_on_edge_case_tables(
    spark, request, folder
):
    forecasts = collect_tuples(
        forecast_category_revenue(spark, request.getfixturevalue(folder))
    )
    assert all(0 <= row[-1] < 1e12 for row in forecasts)


def test_discount_cap_simulation_recovers_volume_response_despite_bulk_buyers(spark):
    def make_sale(customer_key, units, discount):
        revenue = units * 10 * (1 - discount)
        fields = {
            "customer_key": customer_key,
            "quantity": units,
            "discount_pct": discount,
        }
        return line("2024-01-01", revenue, profit_amount=revenue - 6 * units, **fields)

    # A 50% discount doubles units in both segments. Traders buy 100x the units, mostly at 50% off.
    lines = [make_sale("home", 1, 0)] * 9 + [make_sale("home", 2, 0.5)]
    lines += [make_sale("trader", 100, 0)] + [make_sale("trader", 200, 0.5)] * 9
    lines += [make_sale("home", -1, 0.5), make_sale("home", 1, 15)]
    customers = [{"customer_key": key, "segment": key} for key in ("home", "trader")]
    uncapped, capped = (
        simulate_discount_caps(
            create_df(spark, FACT_SALES, lines),
            create_df(spark, DIM_PRODUCTS, []),
            create_df(spark, DIM_CUSTOMERS, customers),
            caps=[0.25, 0.5],
        )
        .sort(desc("discount_cap"))
        .collect()
    )

    remaining_units = 1802 * exp(-0.25 * 2 * log(2))
    assert capped.volume_response == pytest.approx(2 * log(2), abs=1e-6)
    assert (
        capped.line_count,
        capped.capped_lines,
        capped.profit_change_if_lines_lost,
    ) == (20, 10, 1802)
    assert float(capped.units_change) == pytest.approx(remaining_units - 1802, abs=0.01)
    assert float(capped.profit_change) == pytest.approx(
        remaining_units * 1.5 + 1802, abs=0.01
    )
    assert (uncapped.capped_lines, uncapped.profit_change) == (0, 0)


@pytest.mark.parametrize("folder", ["shop_dir", "odd_dir", "empty_dir"])
def test_discount_cap_never_increases_volume(spark, request, folder):
    scenarios = discount_cap_effect(spark, request.getfixturevalue(folder)).collect()
    assert all(-row.units <= row.units_change <= 0 for row in scenarios)
