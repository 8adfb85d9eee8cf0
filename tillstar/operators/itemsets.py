"""Exact frequent itemset mining with a maximum itemset size.

Spark's FP-growth cannot limit itemset size, so ten large baskets with forty items in common
would produce 2^40 itemsets. This uses Apriori instead, adding one item at a time by joining two
frequent itemsets (Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994).

Two optimisations handle any number of large baskets. Their items are hashed into blocks, and each
pair of blocks forms a tile that any task can expand. Candidate generation also prunes each
itemset's ``min_support - 1`` largest baskets: a frequent itemset must occur in a smaller basket
too, so it is generated there and then looked up in the pruned baskets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillstar.operators.joins import lookup_join, lookup_join_all
from tillstar.operators.reshape import union_all
from tillstar.session import shuffle_partitions
from tillstar.sources.scratch import materialize, materialize_steps

# Approximate block size. A basket with more than one block is considered large.
ITEMS_PER_BLOCK = 128


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    max_size: int,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items that occur in at least ``min_support`` baskets.

    Returns ``items`` in ascending order, their ``support``, and their ``lift``: the ratio of
    observed support to the support expected if items were bought independently.
    """
    if min_support < 1 or max_size < 2:
        raise ValueError("Frequent sets need min_support >= 1 and max_size >= 2")
    pairs = df.select(col(basket_col).alias("basket"), col(item_col).alias("item_1"))
    item_cols = [f"item_{position}" for position in range(1, max_size + 1)]

    def mine_itemsets() -> DataFrame:
        basket_items = materialize(pairs.dropna().distinct())
        frequent_items = materialize(
            _filter_by_support(basket_items, ["item_1"], min_support)
        )
        block_count = ceil(count("*") / items_per_block).cast("int").alias("blocks")
        baskets = materialize(basket_items.groupBy("basket").agg(block_count))
        tables = {"item_1": frequent_items, "basket": baskets.filter(col("blocks") > 1)}
        occurrences = (
            lookup_join_all(basket_items, tables)
            .dropna(subset="support")
            .drop("support")
        )
        occurrences = materialize(occurrences.fillna({"blocks": 1}))
        itemsets = union_all(_grow_itemsets(occurrences, item_cols, min_support))
        return _with_lift(
            itemsets, item_cols, frequent_items, basket_count=max(baskets.count(), 1)
        )

    return materialize_steps(df.sparkSession, mine_itemsets)


def one_item_longer(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    """Self-join, per basket and tile, the itemsets that differ only in their last item."""
    *prefix_cols, last_col, new_col = item_cols
    block = col("block")
    tiles = transform(
        sequence(lit(0), col("blocks") - 1),
        lambda other: struct(
            least(block, other).alias("i"), greatest(block, other).alias("j")
        ),
    )
    join_keys = ["basket", "blocks", *prefix_cols, "i", "j"]
    # Small tiles expand into many pairs, so the partition count must not depend on input size.
    tiled = (
        occurrences.withColumn("block", pmod(xxhash64(last_col), "blocks").cast("int"))
        .select("*", inline(tiles))
        .repartition(shuffle_partitions(occurrences.sparkSession), *join_keys)
    )
    belongs_to_tile = (col("low.block") != col("high.block")) | (col("i") == col("j"))
    return (
        tiled.alias("low")
        .join(tiled.alias("high").hint("merge"), join_keys)
        .filter((col(f"low.{last_col}") < col(f"high.{last_col}")) & belongs_to_tile)
        .select(
            "basket",
            "blocks",
            *prefix_cols,
            f"low.{last_col}",
            col(f"high.{last_col}").alias(new_col),
        )
    )


def _grow_itemsets(
    occurrences: DataFrame, all_item_cols: list[str], min_support: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size, starting from the occurrences of frequent items."""
    for size in range(2, len(all_item_cols) + 1):
        item_cols = all_item_cols[:size]
        candidates = _generate_candidates(occurrences, item_cols, min_support)
        frequent = materialize(_filter_by_support(candidates, item_cols, min_support))
        yield frequent
        if size < len(all_item_cols):
            key = _itemset_array(item_cols, "set")
            matched = lookup_join(
                candidates.select("*", key), frequent.select(key), "set", "left_semi"
            )
            occurrences = materialize(matched.drop("set"))


def _generate_candidates(
    occurrences: DataFrame, item_cols: list[str], min_support: int
) -> DataFrame:
    """Generate occurrences of the next itemset size, guaranteed complete for frequent itemsets."""
    keyed = occurrences.select(
        "*",
        _itemset_array(item_cols[:-1], "set"),
        _basket_size_sort_key().alias("place"),
    )
    large_basket_itemsets = keyed.filter(col("blocks") > 1).select("set", "place")
    rank = row_number().over(Window.partitionBy("set").orderBy("place"))
    pruned_baskets = materialize(
        large_basket_itemsets.withColumn("rank", rank)
        .filter(col("rank") < min_support)
        .groupBy("set")
        .agg(sort_array(collect_list("place")).alias("spared"))
    )
    is_pruned = coalesce(array_contains("spared", col("place")), lit(False))
    unpruned = (
        lookup_join(keyed, pruned_baskets, "set")
        .filter(~is_pruned)
        .select(occurrences.columns)
    )
    candidates = materialize(one_item_longer(unpruned, item_cols))
    recovered = _find_in_pruned_baskets(
        candidates, pruned_baskets, large_basket_itemsets, item_cols, min_support
    )
    return candidates.unionByName(materialize(recovered))


def _find_in_pruned_baskets(
    candidates: DataFrame,
    pruned_baskets: DataFrame,
    basket_itemsets: DataFrame,
    item_cols: list[str],
    min_support: int,
) -> DataFrame:
    """Find occurrences of candidates in baskets that were pruned for either parent itemset."""
    parents = {"low": item_cols[:-1], "high": [*item_cols[:-2], item_cols[-1]]}
    counts = candidates.groupBy(*item_cols).count()
    counts = counts.select(
        "*", *[_itemset_array(cols, parent) for parent, cols in parents.items()]
    )
    joined = lookup_join_all(
        counts,
        {parent: pruned_baskets.toDF(parent, f"{parent}_spared") for parent in parents},
    )
    low, high = (coalesce(f"{parent}_spared", array()) for parent in parents)

    def may_contain(pruned_keys: Column, basket_key: Column) -> Column:
        is_past_cutoff = (F.size(pruned_keys) == min_support - 1) & (
            basket_key > array_max(pruned_keys)
        )
        return array_contains(pruned_keys, basket_key) | is_past_cutoff

    basket_keys = F.filter(
        array_union(low, high),
        lambda key: may_contain(low, key) & may_contain(high, key),
    )
    probes = (
        joined.withColumn("places", basket_keys)
        .filter(col("count") + F.size("places") >= min_support)
        .select(*item_cols, *parents, explode("places").alias("place"))
    )
    for parent in parents:
        probes = probes.join(
            basket_itemsets.toDF(parent, "place"), [parent, "place"], "left_semi"
        )
    return probes.select(
        "place.basket", (-col("place.shortness")).alias("blocks"), *item_cols
    )


def _filter_by_support(
    occurrences: DataFrame, item_cols: list[str], min_support: int
) -> DataFrame:
    counts = occurrences.groupBy(*item_cols).agg(count("*").alias("support"))
    return counts.filter(col("support") >= min_support)


def _itemset_array(item_cols: list[str], name: str) -> Column:
    return array(*item_cols).alias(name)


def _basket_size_sort_key() -> Column:
    return struct((-col("blocks")).alias("shortness"), "basket")


def _with_lift(
    itemsets: DataFrame,
    item_cols: list[str],
    frequent_items: DataFrame,
    basket_count: int,
) -> DataFrame:
    frequency = col("support") / basket_count
    item_frequencies = {
        name: frequent_items.select("item_1", frequency).toDF(name, f"{name}_share")
        for name in item_cols
    }
    expected_frequency = prod(coalesce(f"{name}_share", lit(1.0)) for name in item_cols)
    return lookup_join_all(itemsets, item_frequencies).select(
        array_compact(array(*item_cols)).alias("items"),
        "support",
        (frequency / expected_frequency).alias("lift"),
    )
