"""Compare the scalable operators with Spark built-ins or brute-force implementations."""

import random
from collections import Counter
from itertools import combinations
from math import prod

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    grouping_id,
    lag,
    lit,
    ntile,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import assert_same_rows, get_physical_plan, settings, collect_tuples
from tillstar.operators.components import connected_components_by_value
from tillstar.operators.cube import cube_distinct_count
from tillstar.operators.itemsets import find_frequent_itemsets, one_item_longer
from tillstar.operators.joins import lookup_join, lookup_join_all
from tillstar.operators.ordering import Ordering
from tillstar.sources.scratch import materialize


def skewed_random_column(seed: int, num_values: int):
    """Return a seeded random column: null, 0 (about half of non-nulls), or 1 to ``num_values``."""
    bucket = pmod(xxhash64("id", lit(seed)), 2 * num_values + 1)
    return when(bucket > 0, greatest(bucket - num_values, lit(0)))


def count_rows_per_partition(df):
    return [
        count
        for (count,) in collect_tuples(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]


@pytest.fixture
def skewed(spark):
    return spark.range(60_000, numPartitions=16).withColumn(
        "key", skewed_random_column(1, 500)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, like_a_cluster, skewed, how):
    lookup_df = spark.range(0, 600, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    actual_df = lookup_join(skewed, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(actual_df)
    assert_same_rows(
        collect_tuples(actual_df), collect_tuples(skewed.join(lookup_df, "key", how))
    )


def test_salted_lookup_distributes_identical_rows(spark, like_a_cluster, skewed):
    lookup_df = spark.range(600).select(
        col("id").alias("key"), col("id").alias("value")
    )
    joined_df = lookup_join(skewed.select("key"), lookup_df, "key")
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("value").alias("rows")
    )
    assert (
        max(size for (size,) in collect_tuples(partition_sizes_df, "rows"))
        < 0.3 * 60_000
    )


def test_salted_lookup_distributes_hot_key_from_single_partition(
    spark, like_a_cluster, skewed
):
    lookup_df = spark.range(600).select(
        col("id").alias("key"), col("id").alias("value")
    )
    assert (
        max(
            count_rows_per_partition(
                lookup_join(skewed.coalesce(1), lookup_df, "key", "inner")
            )
        )
        < 0.3 * 60_000
    )


def test_multiple_lookups_scan_input_once_to_detect_skew(spark, like_a_cluster, skewed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = skewed.withColumn("other", skewed_random_column(2, 300))
    lookup_tables = {key: spark.range(600).toDF(key) for key in ("key", "other")}
    joined_df = lookup_join_all(
        df.mapInArrow(count_rows_read, df.schema), lookup_tables
    )
    assert rows_read.value == 60_000
    assert joined_df.count() == 60_000


def test_ordering_maps_64_ranges_to_64_balanced_partitions(
    spark, like_a_cluster, skewed
):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        ordering = Ordering.of(skewed, "key", "id").with_running({"position": lit(1)})
        partition_sizes = count_rows_per_partition(
            ordering.rows().filter("position > 0")
        )
    assert len(partition_sizes) == 64 and max(partition_sizes) < 1.5 * 60_000 / 64


def test_small_lookup_table_is_broadcast_without_shuffle(spark, skewed):
    plan = get_physical_plan(
        lookup_join(skewed, spark.range(9).toDF("key"), "key", "left_semi")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("count", [0, 1, 3, 5, 1002])
def test_ntile_and_rank_match_window_functions(spark, like_a_cluster, count):
    df = spark.range(count).withColumns(
        {"value": skewed_random_column(1, 9), "group": skewed_random_column(2, 3)}
    )
    value_desc = desc_nulls_last("value")
    ordering = Ordering.of(df, value_desc, "id").with_tile("tile", 4)
    expected_df = df.select(
        "*",
        ntile(4).over(Window.orderBy(value_desc, "id")),
        rank().over(Window.partitionBy("group").orderBy(value_desc)),
    )
    actual_df = ordering.with_rank("rank", "value", within=["group"]).rows()
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


@pytest.mark.parametrize("within", [[], ["group"]])
def test_running_sums_and_lag_match_window_functions(spark, like_a_cluster, within):
    df = spark.range(1000).withColumns(
        {"value": skewed_random_column(1, 2), "group": skewed_random_column(2, 3)}
    )
    value = col("value")
    ordering = Ordering.of(df, *within, "id").with_running(
        sums={"number": lit(1), "so_far": value},
        previous={"before": value},
        within=within,
    )
    window = Window.partitionBy(*within).orderBy("id")
    expected_df = df.select(
        "*",
        row_number().over(window),
        coalesce(F.sum(value).over(window), lit(0)),
        lag(value).over(window),
    )
    assert_same_rows(collect_tuples(ordering.rows()), collect_tuples(expected_df))


def test_task_retries_do_not_drop_or_duplicate_rows(spark, like_a_cluster, skewed):
    def fail_on_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 3 == 0:
            raise OSError(
                "made-up failure of a task that has already produced its rows"
            )

    def inject_failures(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    lookup_df = spark.range(600).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = inject_failures(lookup_join(inject_failures(skewed), lookup_df, "key"))
    actual_df = Ordering.of(joined_df, "value", "id").with_tile("tile", 7).rows()
    tile = ntile(7).over(Window.orderBy("value", "id"))
    assert_same_rows(
        collect_tuples(actual_df),
        collect_tuples(skewed.join(lookup_df, "key", "left").select("*", tile)),
    )


def test_distinct_counts_match_built_in_cube(spark, like_a_cluster):
    attributes = {
        name: skewed_random_column(seed, 2) for seed, name in enumerate("abc")
    }
    df = spark.range(3000).withColumns(
        {**attributes, "visitor": skewed_random_column(9, 700)}
    )
    cube = df.dropna(subset="visitor").cube(*attributes)
    expected_df = cube.agg(
        grouping_id().alias("rolled_up"), count_distinct("visitor").alias("n")
    )
    actual_df = cube_distinct_count(df, list(attributes), "visitor", "n")
    assert_same_rows(
        collect_tuples(actual_df), collect_tuples(expected_df, *actual_df.columns)
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 1400)
    chain = nodes[:1000]
    hub = nodes[1000:1300]
    ring = nodes[1300:1390]
    isolated = nodes[1390:]
    rows = [
        (node, f"chain{n + offset}")
        for n, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [
        (node, f"ring{(n + offset) % 90}")
        for n, node in enumerate(ring)
        for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in hub * 2] + [(node, None) for node in isolated]
    actual_df = connected_components_by_value(
        spark.createDataFrame(rows, "node long, value string"), "node", "value", "root"
    )
    expected = [
        (node, min(component))
        for component in (chain, hub, ring)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(collect_tuples(actual_df), expected)


@pytest.mark.parametrize(
    ("count", "min_support", "block_items"),
    [(40, 1, 4), (40, 4, 2), (120, 8, 128), (500, 42, 4)],
)
def test_frequent_itemsets_match_brute_force(spark, count, min_support, block_items):
    rng = random.Random(min_support)
    baskets = [
        set(rng.sample(range(14), rng.choice([1, 2, 2, 3, 5, 12])))
        for _ in range(count)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    supports = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (
            list(itemset),
            support,
            support / count / prod(supports[(item,)] / count for item in itemset),
        )
        for itemset, support in supports.items()
        if len(itemset) > 1 and support >= min_support
    ]
    baskets_df = spark.createDataFrame(
        [*rows, *rows[:9], (None, 1), (None, 2)], "basket int, item int"
    )
    actual_df = find_frequent_itemsets(
        baskets_df, "basket", "item", min_support, 4, block_items
    )
    assert_same_rows(collect_tuples(actual_df), expected)


def test_basket_with_all_items_counts_toward_support_without_expansion(spark):
    # Expanding the basket's 20,000 frequent items would produce 200 million pairs.
    items_df = spark.range(20_000).select(col("id").alias("item"))
    pair_id = floor(col("item") / 2)
    baskets_df = items_df.withColumn(
        "basket", explode(array(lit(-1), pair_id, pair_id + 10_000))
    )
    actual_df = find_frequent_itemsets(
        baskets_df, "basket", "item", min_support=3, max_size=3
    )
    assert collect_tuples(actual_df.groupBy(F.size("items"), "support").count()) == [
        (2, 3, 10_000)
    ]


def test_many_large_baskets_count_toward_support_without_expansion(spark, monkeypatch):
    expansion_counts = []

    def expansion_spy(occurrences_df, item_columns):
        expanded_df = one_item_longer(occurrences_df, item_columns)
        expansion_counts.append(expanded_df.count())
        return expanded_df

    monkeypatch.setattr("tillstar.operators.itemsets.one_item_longer", expansion_spy)
    # Expanding 300 baskets of 200 items would produce six million pairs.
    items_df = spark.range(60_000).select(col("id").alias("item"))
    pair_id = floor(col("item") / 2)
    large_basket_id = -1 - floor(col("item") / 200)
    baskets_df = items_df.withColumn("basket", explode(array(large_basket_id, pair_id)))
    actual_df = find_frequent_itemsets(
        baskets_df, "basket", "item", min_support=2, max_size=2
    )
    assert collect_tuples(actual_df.groupBy("support").count()) == [
        (2, 30_000)
    ] and expansion_counts == [30_000]


def test_large_basket_expansion_is_split_across_tasks(spark):
    basket_df = spark.range(1000).selectExpr(
        "0 AS basket", "8 AS blocks", "id AS item_1"
    )
    pair_counts = count_rows_per_partition(
        one_item_longer(materialize(basket_df), ["item_1", "item_2"])
    )
    assert sum(pair_counts) == 1000 * 999 / 2 and max(pair_counts) < 0.4 * sum(
        pair_counts
    )
