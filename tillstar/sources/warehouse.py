"""A catalog namespace of external Parquet tables under a single root location."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructField, StructType

from tillstar.operators.reshape import explode_rows, union_all
from tillstar.schema import FACT_SALES, STAR_TABLES, Star, TableSpec
from tillstar.session import run_concurrently
from tillstar.sources import files
from tillstar.sources.schema_files import type_name
from tillstar.sources.scratch import register_cleanup, resolve_output_dir
from tillstar.sources.stored import StoredTable
from tillstar.sources.tables import empty_dataframe

DEFAULT_NAMESPACE = "sales"
DESCRIPTION = "Retail sales star and the reports published from it"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Warehouse:
    """Storage location and catalog namespace for a star schema and its reports.

    The tables are external, so the files are the source of truth: a session with an empty catalog
    can rerun any job against the same location.
    """

    spark: SparkSession
    namespace: str
    location: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*", self.namespace, re.ASCII):
            raise ValueError(f"Not a plain namespace name: {self.namespace!r}")

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str | None = None,
        namespace: str | None = None,
    ) -> Warehouse:
        """Open a warehouse, creating its namespace if it does not exist.

        If no location is given, create a temporary warehouse in scratch space with a unique
        namespace, which is dropped when the enclosing ``scratch_scope`` exits.
        """
        if namespace and not location:
            raise ValueError(
                f"Namespace {namespace} needs a location to keep its tables in"
            )
        name = namespace or (
            DEFAULT_NAMESPACE if location else f"trial_{uuid.uuid4().hex}"
        )
        warehouse = cls(
            spark, name, files.qualify_path(spark, resolve_output_dir(spark, location))
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} COMMENT {_sql_string_literal(DESCRIPTION)} "
            f"LOCATION {_sql_string_literal(warehouse.location)}"
        )
        if not location:
            register_cleanup(
                partial(spark.sql, f"DROP DATABASE IF EXISTS {name} CASCADE")
            )
        return warehouse

    def create_tables(self, like: Star | None = None) -> None:
        """Create the five star schema tables empty, replacing any existing tables and their data.

        Use the schemas of the tables in ``like`` if given, otherwise the standard schemas.
        """
        schemas = {t.name: like[t].schema if like else t.schema for t in STAR_TABLES}
        empty_dfs = {
            name: empty_dataframe(self.spark, schema)
            for name, schema in schemas.items()
        }
        run_concurrently(
            self.spark, [partial(self.write, t, empty_dfs[t.name]) for t in STAR_TABLES]
        )

    def write(
        self, table: TableSpec, df: DataFrame, *, arranged: bool = False
    ) -> DataFrame:
        """Create or replace a table with the schema and rows of ``df``; return the stored data.

        ``arranged`` is passed to ``StoredTable.overwrite``.
        """
        required_columns = table.required
        fields = [
            StructField(f.name, f.dataType, f.name not in required_columns)
            for f in df.schema
        ]
        table = replace(table, schema=StructType(fields))
        stored_table = StoredTable.of(self.spark, self.location, table)
        stored_table.overwrite(df, arranged=arranged)
        self.register(table, stored_table.path)
        return stored_table.read()

    def publish(self, name: str, description: str, df: DataFrame) -> DataFrame:
        """Create or replace a report, log or quarantine table; return the stored data."""
        nullable_schema = StructType(
            [StructField(f.name, f.dataType) for f in df.schema]
        )
        return self.write(TableSpec(name, description, nullable_schema), df)

    def write_star(self, star: Star, *, fact_arranged: bool = False) -> Star:
        """Overwrite the four dimensions, then the fact table; return the stored tables."""
        dimensions = [table for table in STAR_TABLES if table is not FACT_SALES]
        dim_dfs = run_concurrently(
            self.spark, [partial(self.write, t, star[t]) for t in dimensions]
        )
        return Star(
            **{table.name: df for table, df in zip(dimensions, dim_dfs)},
            fact_sales=self.write(FACT_SALES, star.fact_sales, arranged=fact_arranged),
        )

    def attach(self, table: TableSpec, path: str) -> None:
        """Register Parquet data from another location, detecting whether it is partitioned."""
        table, child_names = table.as_stored(), files.child_names(self.spark, path)
        is_partitioned = any(
            name.startswith(f"{table.partition_by}=") for name in child_names
        )
        self.register(
            table if is_partitioned else replace(table, partition_by=None), path
        )

    def register(
        self, table: TableSpec, path: str, batch_column: str | None = None
    ) -> None:
        """Register the Parquet data at ``path`` in the catalog, replacing any existing entry.

        Spark drops NOT NULL constraints on Parquet tables and moves partition columns to the end,
        so the required columns and declared column order are saved as table properties.
        ``batch_column`` names the additional partition column used by streaming writes.
        """
        name = self.qualified_name(table.name)
        partition_columns = ", ".join(filter(None, [table.partition_by, batch_column]))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        columns_ddl = table.schema.toDDL() + (
            f", {batch_column} BIGINT" if batch_column else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"""
            CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause}
            COMMENT {_sql_string_literal(table.description)}
            LOCATION {_sql_string_literal(files.qualify_path(self.spark, path))}
            TBLPROPERTIES (
                'column_order' = {_sql_string_literal(",".join(table.columns))},
                'required_columns' = {_sql_string_literal(",".join(table.required))}
            )
            """)
        if partition_columns:
            self.spark.catalog.recoverPartitions(name)

    def qualified_name(self, table_name: str) -> str:
        """Return the table name qualified with the namespace."""
        return f"{self.namespace}.{table_name}"

    def table(self, table_name: str) -> DataFrame:
        """Read a table from the catalog, with its columns in their declared order."""
        column_order = self._listed(table_name, "column_order")
        return self.spark.table(self.qualified_name(table_name)).select(column_order)

    def star(self) -> Star:
        """Read the five star schema tables from the catalog."""
        return Star(**{table.name: self.table(table.name) for table in STAR_TABLES})

    def describe(self) -> DataFrame:
        """Return one row per star schema column, with its catalog metadata and table row count."""
        return union_all(self._describe(table.name) for table in STAR_TABLES)

    def _describe(self, table_name: str) -> DataFrame:
        df = self.table(table_name)
        required_columns = self._listed(table_name, "required_columns")
        column_metadata = explode_rows(
            {
                "table_name": table_name,
                "column_name": field.name,
                "position": lit(position).cast("long"),
                "data_type": type_name(field.dataType),
                "required": field.name in required_columns,
            }
            for position, field in enumerate(df.schema, start=1)
        )
        return df.agg(count("*").alias("row_count")).select(
            column_metadata, "row_count"
        )

    def _listed(self, table_name: str, table_property: str) -> list[str]:
        query = (
            f"SHOW TBLPROPERTIES {self.qualified_name(table_name)} ('{table_property}')"
        )
        return self.spark.sql(query).first().value.split(",")
