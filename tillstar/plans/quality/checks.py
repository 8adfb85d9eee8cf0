"""The six post-load data quality checks. Keys are matched exactly and duplicates are counted."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.money import round_amount, sum_or_zero
from tillstar.operators.reshape import any_of, explode_rows, alias_columns, union_all
from tillstar.plans.revenue.growth import monthly_revenue
from tillstar.schema import (
    DATE,
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_SALES,
    RELATIONSHIPS,
    STAR_TABLES,
    TEXT,
    Relationship,
    Star,
    TableSpec,
)

UNIQUE_KEY_TABLES = (FACT_SALES, DIM_CUSTOMERS, DIM_PRODUCTS)

# Published check names, keyed by the fact column that each one tests.
ORPHAN_CHECKS = {
    "customer_key": "orphan_customer_key",
    "product_key": "orphan_product_key",
    "location_key": "orphan_location_key",
    "order_date": "order_date_outside_dim_date",
}
NULL_CHECKS = {
    "order_date": "null_order_dates",
    "sales_amount": "null_sales_amount",
    "profit_amount": "null_profit_amount",
    "customer_key": "null_customer_key",
    "product_key": "null_product_key",
}


def row_counts(star: Star) -> DataFrame:
    """Count the rows in each table, for comparison with the expected volumes."""
    return union_all(
        star[table].agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in STAR_TABLES
    )


def key_usage(star: Star, *measures: str) -> DataFrame:
    """Count fact ``lines`` and dimension ``matches`` and sum ``measures`` per relationship and key.

    Fact and dimension rows are counted in one aggregation, so checking four foreign keys takes one
    scan and no join: nothing is broadcast, and partial aggregation reduces a skewed key to one row
    per task before the shuffle. Every relationship has a row, even if the tables are empty. Use
    ``relationship_label`` to identify a row's relationship.
    """

    def build_key_columns(index: int, value: Column) -> dict[str, Column]:
        key_column = "day" if RELATIONSHIPS[index].dimension is DIM_DATE else "text"
        typed_nulls = {"text": lit(None).cast(TEXT), "day": lit(None).cast(DATE)}
        return {"link": lit(index), **typed_nulls, key_column: value}

    keys = [
        build_key_columns(i, col(rel.fact_column))
        for i, rel in enumerate(RELATIONSHIPS)
    ]
    fact_keys = star.fact_sales.select(
        explode_rows(keys), lit(True).alias("is_line"), *measures
    )
    dimension_keys = [
        star.parent(rel)
        .filter(isnotnull(rel.fact_column))
        .select(*alias_columns(key), lit(False).alias("is_line"))
        for rel, key in zip(RELATIONSHIPS, keys)
    ]
    placeholder_rows = fact_keys.sparkSession.range(len(keys), numPartitions=1).toDF(
        "link"
    )
    return (
        union_all([fact_keys, *dimension_keys, placeholder_rows])
        .groupBy("link", "text", "day")
        .agg(
            count_if("is_line").alias("lines"),
            count_if(~col("is_line")).alias("matches"),
            *[sum_or_zero(measure).alias(measure) for measure in measures],
        )
    )


def relationship_label(label_fn: Callable[[Relationship], str]) -> Column:
    """Return a column that labels each ``key_usage`` row with its relationship."""
    return lit([label_fn(rel) for rel in RELATIONSHIPS])[col("link")]


def orphan_counts(star: Star) -> DataFrame:
    """Count the fact rows with no matching row in each dimension."""
    orphan_count = when(col("matches") == 0, col("lines")).otherwise(0)
    check_name = relationship_label(lambda rel: ORPHAN_CHECKS[rel.fact_column]).alias(
        "check_name"
    )
    return (
        key_usage(star)
        .groupBy(check_name)
        .agg(F.sum(orphan_count).alias("violation_count"))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of ``key`` with their number of ``occurrences``."""
    key_counts = df.groupBy(key).agg(count("*").alias("occurrences"))
    return key_counts.filter(col("occurrences") > 1)


def duplicate_keys(
    star: Star, tables: Sequence[TableSpec] = UNIQUE_KEY_TABLES
) -> DataFrame:
    """Return each table's duplicate keys. ``order_line_key`` holds the value for every table."""
    return union_all(
        find_duplicate_keys(star[table], table.key).select(
            lit(f"{table.name}.{table.key}").alias("key_checked"),
            col(table.key).alias(FACT_SALES.key),
            "occurrences",
        )
        for table in tables
    )


def invalid_value_conditions() -> dict[str, Column]:
    """Return the null and negative revenue conditions by check name. Negative profit is valid."""
    null_conditions = {name: isnull(column) for column, name in NULL_CHECKS.items()}
    return null_conditions | {"negative_sales_amount": col("sales_amount") < 0}


def count_invalid_values(fact: DataFrame) -> DataFrame:
    """Return one row with a violation count for each of the ``invalid_value_conditions``."""
    conditions = invalid_value_conditions()
    # Predicate pushdown uses Parquet statistics to skip files with no invalid rows.
    invalid_rows = fact.filter(any_of(conditions.values()))
    return invalid_rows.agg(
        *[count_if(cond).alias(name) for name, cond in conditions.items()]
    )


def revenue_reconciliation(
    fact: DataFrame, rollup: DataFrame | None = None
) -> DataFrame:
    """Reconcile fact revenue with the ``total_revenue`` of an unrounded rollup, to the cent.

    Defaults to the growth report's monthly rollup; pass a stored rollup to audit it instead.
    """
    rollup = monthly_revenue(fact) if rollup is None else rollup
    totals = fact.agg(
        round_amount(F.sum("sales_amount")).alias("total_from_fact")
    ).withColumn(
        "total_from_monthly_rollup",
        round_amount(rollup.agg(F.sum("total_revenue")).scalar()),
    )
    difference = col("total_from_fact") - col("total_from_monthly_rollup")
    return totals.withColumn("difference", round_amount(difference))


def date_coverage(fact: DataFrame) -> DataFrame:
    """Return the order date range and the number of months with orders, to expose outlier dates."""
    return fact.agg(
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
        count_distinct(truncate_to_month("order_date")).alias(
            "distinct_months_covered"
        ),
    )
