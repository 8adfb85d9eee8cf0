"""Conform a source system's flat export to the star schema's column names and types."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, raise_error, when
from pyspark.sql.types import DataType

from tillstar.functions.dates import utc_date, parse_utc_timestamp
from tillstar.operators.reshape import true_condition_names
from tillstar.schema import (
    DATE,
    TIMESTAMP,
    INTEGER,
    MONEY,
    ORDER_EXPORT,
    STAR_TABLES,
    TEXT,
)
from tillstar.sources import files
from tillstar.sources.csv_files import read_csv_as_text
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_as_written, read_table

# Default mapping from export column names to star schema column names.
COLUMN_MAP = {
    "order_no": "order_id",
    "ordered_at": "order_timestamp",
    "shipped_at": "ship_date",
    "customer_no": "customer_id",
    "sku": "product_id",
    "amount": "sales_amount",
    "discount": "discount_pct",
    "profit": "profit_amount",
}

_MALFORMED_COLUMN = "malformed_record"


def read_export(
    spark: SparkSession,
    data_dir: str,
    column_map: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """The ``conformed_lines`` of a folder's ``order_export.parquet`` or ``order_export.csv``."""
    csv_path = f"{data_dir}/{ORDER_EXPORT.name}.csv"
    if files.exists(spark, csv_path):
        export = read_csv_as_text(spark, csv_path)
    else:
        export = (read_as_written if column_map else read_table)(
            spark, data_dir, ORDER_EXPORT
        )
    return conform_lines(export, read_column_map(spark, column_map), date_format)


def read_column_map(spark: SparkSession, path: str | None) -> Mapping[str, str]:
    """Read a source-to-target column mapping from JSON, or return the default if given no path."""
    return json.loads(files.read_text(spark, path)) if path else COLUMN_MAP


def conform_lines(
    export: DataFrame,
    column_map: Mapping[str, str] = COLUMN_MAP,
    date_format: str | None = None,
) -> DataFrame:
    """Rename and cast the export's columns to match the star schema, and add ``order_date``.

    In many tools, joining a number to a string or a timestamp to a date silently matches nothing,
    so IDs are cast to strings and timestamps that represent dates become UTC dates. Date strings
    are parsed as ISO, or as UTC using a ``date_format`` such as dd/MM/yyyy. The job fails if a
    cast would lose or round a value.
    """
    lines = export.withColumnsRenamed(dict(column_map))
    converted_cols = {}
    for name, (value, is_valid) in _type_conversions(lines, date_format).items():
        error_message = concat(
            lit(f"{name} does not fit its type: "), col(name).cast(TEXT)
        )
        converted_cols[name] = when(is_valid, value).otherwise(
            raise_error(error_message)
        )
    return _with_order_date(lines.withColumns(converted_cols))


def read_csv_with_rejects(
    spark: SparkSession,
    path: str,
    column_map: Mapping[str, str],
    date_format: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files into conformed lines and unparseable records (as strings with ``reasons``)."""
    records = read_csv_as_text(spark, path, _MALFORMED_COLUMN, multi_line=True)
    records = records.withColumnsRenamed(dict(column_map))
    conversions = _type_conversions(records, date_format)
    reject_conditions = {
        f"unreadable_{name}": ~is_valid for name, (_, is_valid) in conversions.items()
    }
    reject_conditions = {
        "wrong_field_count": isnotnull(_MALFORMED_COLUMN),
        **reject_conditions,
    }
    converted_cols = {name: value for name, (value, _) in conversions.items()}
    valid_lines = (
        filter_valid_lines(records, reject_conditions)
        .drop(_MALFORMED_COLUMN)
        .withColumns(converted_cols)
    )
    return materialize(_with_order_date(valid_lines)), get_rejected_lines(
        records, reject_conditions
    )


def load_reject_conditions() -> dict[str, Column]:
    """Return the conditions, keyed by reason, that prevent a conformed line from being loaded."""
    return {
        "missing_order_time": isnull("order_timestamp"),
        "missing_customer": isnull("customer_id"),
        "missing_product": isnull("product_id"),
    }


def validation_reject_conditions() -> dict[str, Column]:
    """Return the load reject conditions plus those for lines that would fail validation."""
    return load_reject_conditions() | {
        "null_amount": isnull("sales_amount"),
        "null_profit": isnull("profit_amount"),
        "negative_amount": col("sales_amount").isNotNull() & (col("sales_amount") < 0),
    }


def filter_valid_lines(
    lines: DataFrame, reject_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the lines that match none of ``reject_conditions``."""
    for condition in reject_conditions.values():
        lines = lines.filter(~condition)
    return lines


def get_rejected_lines(
    lines: DataFrame, reject_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return distinct lines that match any reject condition, listing all matches in ``reasons``."""
    return (
        lines.withColumn("reasons", true_condition_names(reject_conditions))
        .filter("reasons != ''")
        .distinct()
    )


def _with_order_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_date", utc_date("order_timestamp"))


def _type_conversions(
    lines: DataFrame, date_format: str | None
) -> dict[str, tuple[Column, Column]]:
    """Map each column that needs a cast to its converted value and a validity condition."""
    target_types = {f.name: f.dataType for table in STAR_TABLES for f in table.schema}
    target_types["row_id"] = INTEGER
    conversions = {}
    for field in lines.schema:
        target_type = target_types.get(field.name, field.dataType)
        value = col(field.name)
        if target_type != field.dataType:
            converted = _convert_type(value, field.dataType, target_type, date_format)
            is_exact = (
                converted == value.try_cast("decimal(38,9)")
                if target_type == MONEY
                else lit(True)
            )
            conversions[field.name] = converted, value.isNull() | (
                converted.isNotNull() & is_exact
            )
    return conversions


def _convert_type(
    value: Column, source_type: DataType, target_type: DataType, date_format: str | None
) -> Column:
    if target_type not in (TIMESTAMP, DATE):
        return value.try_cast(target_type)
    if source_type != TIMESTAMP:
        value = parse_utc_timestamp(
            value.cast(TEXT), date_format if source_type == TEXT else None
        )
    return value if target_type == TIMESTAMP else utc_date(value)
