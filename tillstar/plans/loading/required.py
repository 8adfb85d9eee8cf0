"""Required column checks. Spark does not enforce NOT NULL on Parquet, so writers validate first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from tillstar.operators.reshape import any_of
from tillstar.plans.quality.gate import ValidationFailed
from tillstar.schema import TableSpec


def missing_required(df: DataFrame, table: TableSpec) -> DataFrame:
    """Count the nulls in ``df`` for each column that ``table`` requires."""
    # This filter is pushed down to Parquet's null-count statistics, skipping files without nulls.
    invalid_df = df.filter(any_of(map(isnull, table.required)))
    null_counts_df = invalid_df.agg(
        *[count_if(isnull(name)).alias(name) for name in table.required]
    )
    return null_counts_df.unpivot([], table.required, "column_name", "missing_rows")


def enforce_required_columns(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return ``df``, or raise ``ValidationFailed`` if a required column of ``table`` has nulls."""
    violations = missing_required(df, table).filter(col("missing_rows") > 0).collect()
    if violations:
        raise ValidationFailed(
            {f"null {table.name}.{name}": count for name, count in violations}
        )
    return df
