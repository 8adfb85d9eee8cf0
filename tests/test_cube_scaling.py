"""Tests for cube aggregation and lookup joins on inputs too large for a few tasks."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from tillstar.operators import joins
from tillstar.operators.cube import cube_distinct_count


@pytest.fixture
def sales(spark):
    """Skewed sales: half share one buyer, a third have a null item, and some keys are unmatched."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 701) AS buyer",
        "if(id % 3 = 0, null, id % 311) AS item",
    )


@pytest.fixture
def tables(spark):
    return {
        key: spark.range(size).selectExpr(f"id AS {key}", f"-id AS {key}_value")
        for key, size in {"buyer": 600, "item": 300}.items()
    }


def test_distinct_count_scales_shuffle_partitions_with_row_count(spark):
    visits_df = spark.range(5_000_000).selectExpr("id AS visitor", "id % 7 AS weekday")
    plan = get_physical_plan(
        cube_distinct_count(visits_df, ["weekday"], "visitor", "n")
    )
    assert re.findall(r"Exchange hashpartitioning\(visitor.*, (\d+)\)", plan) == [
        "20",
        "20",
    ]


@pytest.mark.parametrize(("tile_rows", "shuffles"), [(1000, 3), (100, 3), (10, 4)])
def test_tiled_lookups_match_left_joins(
    like_a_cluster, monkeypatch, sales, tables, tile_rows, shuffles
):
    monkeypatch.setattr(joins, "TILE_ROWS", tile_rows)
    result_df = joins.lookup_join_all(sales, tables, tiled=True)
    assert get_physical_plan(result_df).count("Exchange") == shuffles
    expected_df = sales.join(tables["buyer"], "buyer", "left").join(
        tables["item"], "item", "left"
    )
    assert_same_rows(
        collect_tuples(result_df), collect_tuples(expected_df, *result_df.columns)
    )


def test_tiled_lookups_balance_skewed_keys_across_partitions(
    like_a_cluster, sales, tables
):
    result_df = joins.lookup_join_all(sales, tables, tiled=True)
    partition_sizes = [
        size
        for (size,) in collect_tuples(
            result_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * 30_000 / 8
