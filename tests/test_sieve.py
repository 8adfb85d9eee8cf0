"""Tests that Bloom filter joins and quarantining avoid shuffling unaffected rows."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    line,
    count_shuffled_rows,
    collect_tuples,
    write_tables,
)
from tillstar import read_star
from tillstar.operators import sieve
from tillstar.plans.quality.diagnostics import quarantine_invalid_lines
from tillstar.schema import FACT_SALES
from tillstar.sources.stored import StoredTable


@pytest.fixture
def rows(spark):
    return spark.range(5000).selectExpr("nullif(id % 2500, 7) AS key", "id")


@pytest.fixture
def table(spark):
    return spark.range(7, 3000, 30).selectExpr("nullif(id, 7) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_is_exact_with_saturated_bloom_filter(
    like_a_cluster, monkeypatch, rows, table, how
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 4)
    result = sieve.bloom_lookup_join(rows, table, "key", how)
    assert_same_rows(
        collect_tuples(result), collect_tuples(rows.join(table, "key", how))
    )


def test_unmatched_rows_are_not_shuffled(like_a_cluster, rows, table):
    assert (
        count_shuffled_rows(sieve.bloom_lookup_join(rows, table, "key", "left_anti"))
        < 500
    )


def test_valid_lines_are_written_to_date_partitions_without_shuffle(
    spark, like_a_cluster, tmp_path
):
    days = ["2024-01-01", "2024-01-02"]
    valid_lines = []
    for n in range(1000):
        keys = {"order_line_key": f"L{n}", "customer_key": f"c{n % 7}"}
        valid_lines.append(line(days[n % 2], n, profit_amount=1, **keys))
    dirty_lines = [
        valid_lines[0],
        {**valid_lines[1], "quantity": 2},
        {**valid_lines[2], "order_line_key": "orphan", "product_key": "unknown"},
        {**valid_lines[3], "order_line_key": "nobody's", "customer_key": None},
        {**valid_lines[4], "order_line_key": "refund", "sales_amount": -1},
    ]
    data_dir = write_tables(
        tmp_path / "in",
        fact_sales=valid_lines + dirty_lines,
        dim_customers=[{}, *({"customer_key": f"c{n}"} for n in range(7))],
        dim_products=[{"product_key": "P"}],
        dim_locations=[{"location_key": "G"}],
        dim_date=[{"date_key": day} for day in days],
    )
    star = read_star(spark, data_dir)
    source, target = (
        StoredTable.of(spark, str(tmp_path / name), FACT_SALES) for name in "ab"
    )
    source.overwrite(star.fact_sales)

    partitioned_star = replace(star, fact_sales=source.read())
    valid_df, quarantined_df = quarantine_invalid_lines(
        partitioned_star, str(tmp_path), store_clean=False
    )
    assert sorted(collect_tuples(quarantined_df, "order_line_key", "reasons")) == [
        *[("L1", "conflicting_key")] * 2,
        ("nobody's", "orphan_customer"),
        ("orphan", "orphan_product"),
        ("refund", "negative_amount"),
    ]
    assert count_shuffled_rows(valid_df) < 20

    target.overwrite(valid_df, arranged=True)
    assert sorted(collect_tuples(target.read(), "sales_amount")) == [
        (n,) for n in range(1000) if n != 1
    ]
    paths = list(Path(target.path).glob("order_date=*/*.parquet"))
    keys_per_file = [pq.read_table(path)["customer_key"].to_pylist() for path in paths]
    assert keys_per_file and all(
        file_keys == sorted(file_keys) for file_keys in keys_per_file
    )
