"""Identity resolution for customer keys that refer to the same customer."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, lit, nullif, translate, trim

from tillstar.functions.money import sum_or_zero
from tillstar.operators.components import connected_components_by_value
from tillstar.operators.joins import lookup_join
from tillstar.operators.reshape import union_all
from tillstar.plans.customers.lifetime import buyer_revenue
from tillstar.schema import DIM_CUSTOMERS
from tillstar.sources.scratch import materialize


def resolve_identities(
    customers: DataFrame, updates: DataFrame, fact: DataFrame
) -> DataFrame:
    """Map each customer key to its identity group, with the group's size and revenue.

    Keys are linked when any of their versions share a source id, ignoring surrounding spaces and
    ASCII case. Account merges are transitive, so links are followed to any depth.
    """
    versions = union_customer_versions(customers, updates).withColumn(
        "source_id", source_id()
    )
    master_keys = connected_components_by_value(
        versions, "customer_key", "source_id", "master_key"
    )
    members = materialize(
        versions.select("customer_key")
        .distinct()
        .join(master_keys, "customer_key", "left")
        .join(buyer_revenue(fact), "customer_key", "left")
        .withColumn("master_key", coalesce("master_key", "customer_key"))
    )
    groups = members.groupBy("master_key").agg(
        count("*").alias("group_size"), sum_or_zero("revenue").alias("group_revenue")
    )
    return lookup_join(members, groups, "master_key").select(
        "customer_key", "master_key", "group_size", "group_revenue"
    )


def union_customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the customer dimension with its updates; dimension rows have no ``update_id``."""
    return union_all([customers, updates.select("update_id", *DIM_CUSTOMERS.columns)])


def source_id() -> Column:
    """Return ``customer_id`` trimmed and ASCII-lowercased, or null if the result is empty."""
    normalized = translate(
        trim("customer_id"), string.ascii_uppercase, string.ascii_lowercase
    )
    return nullif(normalized, lit(""))
