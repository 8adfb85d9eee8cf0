"""Market basket analysis: products that are frequently ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, size

from tillstar.operators.itemsets import find_frequent_itemsets


def products_ordered_together(
    fact: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return itemsets found in at least ``min_support`` orders, with one column per product.

    Useful for pricing, since repricing a low-margin product can affect products sold with it.
    """
    itemsets = find_frequent_itemsets(
        fact, "order_id", "product_key", min_support, max_size
    )
    product_cols = [get("items", i).alias(f"product_{i + 1}") for i in range(max_size)]
    return itemsets.select(
        *product_cols, size("items").cast("long").alias("set_size"), "support", "lift"
    )
