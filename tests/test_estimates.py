"""Compare sketches, approximate quantiles and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import desc, format_string

from tests.support import assert_same_rows, connect_duckdb, collect_tuples
from tillstar import read_star
from tillstar.functions.labels import VALUE_TIERS
from tillstar.plans.customers.jobs import (
    approx_order_value_quantiles,
    approx_value_tiers,
)
from tillstar.plans.publishing.extracts import is_sampled
from tillstar.plans.publishing.jobs import approx_distinct_rollup, sample_star_extract
from tillstar.schema import RELATIONSHIPS


@pytest.fixture(params=["shop_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT grain, date_trunc(grain, order_date)::DATE, category,
               count(*), count(DISTINCT customer_key), count(DISTINCT order_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM fact_sales)
        LEFT JOIN (SELECT product_key, min(category) AS category FROM dim_products GROUP BY ALL)
            USING (product_key)
        GROUP BY ALL
        """)
    expected = {row[:3]: row[3:] for row in expected.fetchall()}
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_distinct_rollup(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for group, (line_count, *distinct_counts) in expected.items():
        assert actual[group][0] == line_count
        assert list(actual[group][1:]) == pytest.approx(
            distinct_counts, rel=0.04, abs=1
        )


def test_order_value_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT segment, year(day), list(amount ORDER BY amount)
        FROM (SELECT customer_key, min(order_date) AS day, sum(sales_amount) AS amount
              FROM fact_sales WHERE order_id IS NOT NULL GROUP BY customer_key, order_id)
        LEFT JOIN (SELECT customer_key, min(segment) AS segment FROM dim_customers GROUP BY ALL)
            USING (customer_key)
        WHERE amount IS NOT NULL
        GROUP BY ALL
        """)
    expected = {
        (segment, year): values for segment, year, values in expected.fetchall()
    }
    actual = collect_tuples(approx_order_value_quantiles(spark, data_dir))
    assert len(actual) == len(expected)
    for segment, year, count, *estimates in actual:
        values = expected[segment, year]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert values[0] <= estimate <= values[-1]
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1


def test_approx_tiers_split_near_quartiles_and_keep_ties_together(spark, data_dir):
    actual = collect_tuples(
        approx_value_tiers(spark, data_dir).orderBy(desc("revenue"))
    )
    query = "SELECT customer_key, coalesce(sum(sales_amount), 0) FROM fact_sales GROUP BY ALL"
    assert_same_rows(
        [row[:2] for row in actual], connect_duckdb(data_dir).sql(query).fetchall()
    )

    tie_counts = Counter(revenue for _, revenue, _, _ in actual)
    quartiles = [quartile for _, _, quartile, _ in actual]
    assert quartiles == sorted(quartiles)
    assert len({row[1:] for row in actual}) == len(tie_counts)
    assert all(tier == VALUE_TIERS[quartile - 1] for _, _, quartile, tier in actual)
    for quartile in (1, 2, 3):
        boundary = bisect_right(quartiles, quartile)
        boundary_ties = max(
            (tie_counts[row[1]] for row in actual[max(boundary - 1, 0) : boundary + 1]),
            default=0,
        )
        assert (
            abs(boundary - quartile * len(actual) / 4)
            <= 0.005 * len(actual) + 1 + boundary_ties
        )


def test_sample_keeps_full_customer_histories_and_referenced_dimension_rows(
    spark, data_dir, tmp_path
):
    sampling_df = sample_star_extract(spark, data_dir, str(tmp_path))
    sample_flags = dict(collect_tuples(sampling_df, "customer_key", "sampled"))
    assert (
        abs(sum(sample_flags.values()) - 0.1 * len(sample_flags))
        <= 1.5 * sqrt(len(sample_flags)) + 1
    )

    source = read_star(spark, data_dir)
    sample = read_star(spark, str(tmp_path))
    expected_lines = [
        row for row in source.fact_sales.collect() if sample_flags[row.customer_key]
    ]
    assert_same_rows(sample.fact_sales.collect(), expected_lines)
    assert_same_rows(collect_tuples(sample.dim_date), collect_tuples(source.dim_date))
    for relationship in RELATIONSHIPS[:3]:
        referenced_keys = {row[relationship.fact_column] for row in expected_lines}
        expected = [
            row
            for row in collect_tuples(source[relationship.dimension])
            if row[0] in referenced_keys
        ]
        assert_same_rows(collect_tuples(sample[relationship.dimension]), expected)


@pytest.mark.parametrize("fraction", [0, 0.1, 0.5, 1])
def test_sampling_is_unbiased_for_similar_keys(spark, fraction):
    keys_df = spark.range(0, 1_000_000, 10).withColumn(
        "customer_key", format_string("c%09d", "id")
    )
    sampled_count = keys_df.filter(is_sampled(fraction, seed=1)).count()
    standard_error = sqrt(100_000 * fraction * (1 - fraction))
    assert abs(sampled_count - 100_000 * fraction) <= 3 * standard_error
