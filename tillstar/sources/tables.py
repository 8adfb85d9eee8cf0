"""Readers for input tables stored as ``<name>.parquet`` files or directories with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstar.schema import FACT_SALES, STAR_TABLES, Star, TableSpec
from tillstar.session import preferring
from tillstar.sources import files

# Maximum input size per micro-batch. A larger backlog is split across several batches.
BATCH_BYTES = 16 * 1024**3
# By default, Spark silently skips files over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table: TableSpec) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet path with all columns, including partition columns, in ``schema`` order."""
    # By default, Spark starts one listing task per partition directory; one per core is much faster.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(schema.names)


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), table.as_stored().schema)


def read_table_or_empty(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    """Read a table from ``data_dir``, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, table_path(data_dir, table)):
        return read_table(spark, data_dir, table)
    return empty_dataframe(spark, table.schema)


def read_as_written(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table from ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, table))


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table from ``data_dir``."""
    return read_table(spark, data_dir, FACT_SALES)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the five star schema tables from ``data_dir``."""
    return Star(
        **{table.name: read_table(spark, data_dir, table) for table in STAR_TABLES}
    )


def file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that processes each incoming file once, regardless of its age."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: TableSpec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream, in arrival order."""
    path = table_path(data_dir, table)
    if files.is_file(spark, path):
        # The file stream source only accepts a single file if the path is a glob pattern.
        path = f"{data_dir}/{{{table.name}.parquet}}"
    return (
        file_stream_reader(spark, batch_bytes)
        .schema(table.schema)
        .parquet(path)
        .select(table.columns)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of ``schema``."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )
