"""Exact distinct counts for every grouping set of a small cube."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, first, lit, when

from tillstar.operators.sizing import (
    SLICE_COLUMN,
    repartition_by_slice,
    estimate_task_count,
)

GROUPING_ID_COLUMN = "rolled_up"


def cube_distinct_count(
    df: DataFrame, attributes: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count distinct values over ``df.cube(*attributes)``, with ``grouping_id()`` as ``rolled_up``.

    The built-in cube shuffles every row once per grouping set, 16 times for four attributes. This
    shuffles the rows once and their distinct cells once. Cells are partitioned by ``value_col``
    and deduplicated locally, only along attributes that vary for that value: an order has one
    month and one region, so its counts are additive over those. Even a skewed value sends a
    bounded number of rows per cube cell to its partition. The input is counted first to choose
    the number of partitions, so it should ideally be materialized.
    """
    attribute_bits = {
        attribute: 1 << index for index, attribute in enumerate(reversed(attributes))
    }
    masks = range(1 << len(attributes))
    num_partitions = estimate_task_count(df)
    non_null = df.filter(col(value_col).isNotNull()).select(value_col, *attributes)
    cells = (
        repartition_by_slice(non_null, num_partitions, value_col, *attributes)
        .distinct()
        .drop(SLICE_COLUMN)
    )
    cells = cells.repartition(num_partitions, value_col)

    value_window = Window.partitionBy(value_col)
    varying_mask = sum(
        when(
            col(attribute).eqNullSafe(first(attribute).over(value_window)), 0
        ).otherwise(bit)
        for attribute, bit in attribute_bits.items()
    )
    cells = cells.withColumn("_varying", varying_mask).withColumn(
        "_varying", bit_or("_varying").over(value_window)
    )

    submasks = lit(
        [[submask for submask in masks if submask & mask == submask] for mask in masks]
    )
    partial_counts = (
        cells.withColumn("_dropped", explode(submasks[col("_varying")]))
        .withColumns(_mask_attributes(attribute_bits, "_dropped"))
        .distinct()
        .groupBy("_varying", "_dropped", *attributes)
        .count()
    )
    return (
        partial_counts.withColumn(
            GROUPING_ID_COLUMN, explode(lit(list(masks)).cast("array<long>"))
        )
        .filter(col(GROUPING_ID_COLUMN).bitwiseAND(col("_varying")) == col("_dropped"))
        .withColumns(_mask_attributes(attribute_bits, GROUPING_ID_COLUMN))
        .groupBy(GROUPING_ID_COLUMN, *attributes)
        .agg(F.sum("count").alias(output_col))
    )


def _mask_attributes(
    attribute_bits: Mapping[str, int], mask_col: str
) -> dict[str, Column]:
    """Return expressions that null out each attribute whose bit is set in ``mask_col``."""
    return {
        attribute: when(col(mask_col).bitwiseAND(bit) == 0, col(attribute))
        for attribute, bit in attribute_bits.items()
    }
