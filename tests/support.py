"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tillstar import schema
from tillstar.schema import Star, TableSpec

INPUT_TABLES = (
    *schema.STAR_TABLES,
    schema.ORDER_EXPORT,
    schema.CSV_LINES,
    schema.LINE_UPDATES,
    schema.CUSTOMER_UPDATES,
    schema.MARKETING_SPEND,
)

# Small inputs would otherwise be broadcast and sorted in one task, bypassing the code paths
# used at scale.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_PARSERS = {
    schema.MONEY: lambda value: Decimal(str(value)),
    schema.DATE: lambda value: date.fromisoformat(str(value)),
    schema.TIMESTAMP: lambda value: datetime.fromisoformat(str(value)).replace(
        tzinfo=UTC
    ),
}


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def get_shared_data_dir(size: str) -> str:
    """Return the directory of generated input tables for the given dataset size."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def to_arrow_table(table: TableSpec, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``table``.

    Missing columns are null. Dates, timestamps and monetary amounts may be given as strings.
    """
    rows = list(rows)
    columns = {}
    for field in table.schema:
        parse = _PARSERS.get(field.dataType, lambda value: value)
        values = [
            None if row.get(field.name) is None else parse(row[field.name])
            for row in rows
        ]
        columns[field.name] = pa.array(values, to_arrow_type(field.dataType))
    return pa.table(columns)


def create_df(
    spark: SparkSession, table: TableSpec, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def create_star(spark: SparkSession, **tables: Iterable[Mapping[str, object]]) -> Star:
    return Star(
        **{
            t.name: create_df(spark, t, tables.get(t.name, []))
            for t in schema.STAR_TABLES
        }
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = to_arrow_table(table, tables.get(table.name, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def line(day: str | date, amount: object, **overrides: object) -> dict[str, object]:
    """Build an order line, using defaults for any key columns not provided."""
    default_keys = {
        "order_line_key": "L",
        "customer_key": "C",
        "product_key": "P",
        "location_key": "G",
    }
    return {**default_keys, "order_date": day, "sales_amount": amount, **overrides}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view per input table and disk spill disabled."""
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "6GB"})
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
    return connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples, with UTC timestamps in any session or system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def texts(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order, converting decimals and dates to strings. Decimal scale is preserved."""
    return [
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in collect_tuples(df, *columns)
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets. Only floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert list(actual_row) == [
                (
                    pytest.approx(value, rel=1e-7, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Execute ``df`` and return the description and metrics of each physical plan node."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    stack, nodes = [plan], []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        metric_names = node.metrics().keys().mkString(" ").split()
        nodes.append(
            (
                node.simpleString(100),
                {n: node.longMetric(n).value() for n in metric_names},
            )
        )
    return nodes


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return sum(
        metrics.get("shuffleRecordsWritten", 0)
        for _, metrics in collect_plan_metrics(df)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]
