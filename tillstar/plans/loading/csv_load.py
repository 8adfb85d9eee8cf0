"""Load incoming CSV files from a landing table of numbered lines.

Each file is accepted or rejected as a whole, so the sender can fix and resend it without
creating duplicate rows. Its lines are still validated and loaded in parallel across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count_if, lit, when
from pyspark.sql.types import StructType

from tillstar.functions.money import total
from tillstar.operators.joins import lookup_join
from tillstar.schema import FACT_SALES, STAR_TABLES, Star
from tillstar.sources.csv_records import (
    Schemas,
    validate_records,
    split_fields,
    typed_field,
    typed_fields,
)
from tillstar.sources.schema_files import read_schema, write_schema
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.warehouse import Warehouse

STANDARD_SCHEMAS: Schemas = {table.name: table.schema for table in STAR_TABLES}
HEADER_LINES = 1


def read_schemas(spark: SparkSession, schema_dir: str) -> Schemas:
    """Read the schemas of the five tables from their schema files."""
    return {
        table.name: read_schema(spark, schema_dir, table.name) for table in STAR_TABLES
    }


def publish_standard_schemas(warehouse: Warehouse) -> str:
    """Write the standard schema files to the warehouse for senders; return their directory."""
    schema_dir = f"{warehouse.location}/schemas"
    for name, schema in STANDARD_SCHEMAS.items():
        write_schema(warehouse.spark, schema_dir, name, schema)
    return schema_dir


def parse_valid_records(
    lines_df: DataFrame, table_name: str, schema: StructType
) -> DataFrame:
    """Parse a table's valid records with their ``line_id``, even from files with invalid ones."""
    records_df = _validate_lines(lines_df.filter(_is_data_line()), {table_name: schema})
    return records_df.filter(col("reason").isNull()).select(
        "line_id", *typed_fields(schema)
    )


def bad_records(lines_df: DataFrame, schemas: Schemas = STANDARD_SCHEMAS) -> DataFrame:
    """Return each invalid record with its source location, raw text and rejection reason."""
    records_df = _validate_lines(lines_df.filter(_is_data_line()), schemas)
    return records_df.filter(col("reason").isNotNull()).drop("fields")


def validate_files(
    lines_df: DataFrame, schemas: Schemas = STANDARD_SCHEMAS
) -> DataFrame:
    """Return each file's record counts, load status, and the rows and revenue it contributes."""
    record_count = count_if(_is_data_line())
    invalid_count = count_if(_is_data_line() & col("reason").isNotNull())
    amount = typed_field(schemas[FACT_SALES.name], "sales_amount")
    is_valid_sale = (
        _is_data_line()
        & col("reason").isNull()
        & (col("table_name") == FACT_SALES.name)
    )
    revenue = total(when(is_valid_sale, amount))
    load_order = array_position(
        lit([table.name for table in STAR_TABLES]), col("table_name")
    )
    return (
        _validate_lines(lines_df, schemas)
        .groupBy("table_name", "file_name")
        .agg(
            load_order.alias("load_order"),
            record_count.alias("records"),
            invalid_count.alias("bad_records"),
            when(invalid_count == 0, "loaded").otherwise("refused").alias("status"),
            when(invalid_count == 0, record_count).otherwise(0).alias("rows_loaded"),
            when(invalid_count == 0, revenue).alias("amount_loaded"),
        )
    )


def loadable_rows(
    lines_df: DataFrame, file_status_df: DataFrame, table_name: str, schema: StructType
) -> DataFrame:
    """Return a table's typed rows with their ``file_name``, excluding rejected files."""
    matches_table = col("table_name") == table_name
    rejected_files_df = file_status_df.filter(
        matches_table & (col("status") == "refused")
    ).select("file_name")
    records_df = lookup_join(
        lines_df.filter(matches_table & _is_data_line()),
        rejected_files_df,
        "file_name",
        "left_anti",
    )
    return split_fields(records_df).select(*typed_fields(schema), "file_name")


def load_star(
    lines_df: DataFrame, schemas: Schemas, warehouse: Warehouse
) -> tuple[Star, DataFrame]:
    """Overwrite the star schema from the valid files; return it and the load log of all files."""
    file_status_df = validate_files(lines_df, schemas)
    log_df = warehouse.publish(
        "load_log", "Files of the last CSV load and their fate", file_status_df
    )
    tables = {
        name: loadable_rows(lines_df, log_df, name, schema).drop("file_name")
        for name, schema in schemas.items()
    }
    with scratch_scope():
        # Materialize the fact table so that sampling it for its layout does not reparse every line.
        tables[FACT_SALES.name] = materialize(tables[FACT_SALES.name])
        return warehouse.write_star(Star(**tables)), log_df


def _is_data_line() -> Column:
    return col("line_no") > HEADER_LINES


def _validate_lines(lines_df: DataFrame, schemas: Schemas) -> DataFrame:
    return validate_records(
        lines_df.filter(col("table_name").isin(list(schemas))), schemas
    )
