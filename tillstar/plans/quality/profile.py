"""Column-level data profiling with exact statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    stack,
    trim,
    when,
)

from tillstar.functions.money import coalesce_zero
from tillstar.operators.reshape import any_of, union_all
from tillstar.schema import STAR_TABLES, TEXT, Star


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and the top value's frequency per table and column.

    String columns also get counts of blank and space-padded values, and their total length.
    """
    text = col("text")
    is_not_null = col("present")
    is_text = col("is_text")
    is_blank = trim(text) == ""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        union_all(_value_counts(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name", is_text)
        .agg(
            F.sum("rows").alias("row_count"),
            count_where(~is_not_null).alias("null_count"),
            when(is_text, count_where(is_blank)).alias("blank_count"),
            when(is_text, count_where(~is_blank & (trim(text) != text))).alias(
                "padded_count"
            ),
            count_if(is_not_null).alias("distinct_count"),
            coalesce_zero(F.max(when(is_not_null, col("rows")))).alias(
                "top_value_rows"
            ),
            when(is_text, coalesce_zero(F.sum(length(text) * col("rows")))).alias(
                "text_length"
            ),
        )
        .drop("is_text")
    )


def profile_star(star: Star) -> DataFrame:
    """Profile all five star schema tables with ``profile_tables``."""
    return profile_tables({table.name: star[table] for table in STAR_TABLES})


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count the ``rows`` for each value of each column in a single scan of the table.

    Values are unpivoted into one column per data type, so they can be counted without casting.
    """
    columns = df.columns
    text_columns = [field.name for field in df.schema if field.dataType == TEXT]
    data_types = list(dict.fromkeys([TEXT, *(field.dataType for field in df.schema)]))
    value_columns = ["text", *(f"slot_{i}" for i in range(1, len(data_types)))]
    typed_nulls = {data_type: lit(None).cast(data_type) for data_type in data_types}
    stack_args = []
    for index, field in enumerate(df.schema):
        stack_args += [
            lit(index),
            *(typed_nulls | {field.dataType: col(field.name)}).values(),
        ]
    stacked = df.select(
        stack(lit(len(columns)), *stack_args).alias("place", *value_columns)
    )
    counts = stacked.groupBy("place", *value_columns).agg(
        lit(columns)[col("place")].alias("column_name"),
        count("*").alias("rows"),
        any_of(map(isnotnull, value_columns)).alias("present"),
    )
    # Add a zero-count row per column so that an empty table's columns still appear in the result.
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("rows")
    )
    return union_all(
        [counts.drop("place", *value_columns[1:]), placeholder_rows]
    ).withColumns(
        {
            "table_name": lit(table_name),
            "is_text": col("column_name").isin(text_columns),
        }
    )
