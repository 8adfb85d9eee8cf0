"""CSV I/O: ingest source files as numbered lines and export tables losslessly."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstar.functions.dates import format_utc_timestamp
from tillstar.schema import CSV_LINES, TIMESTAMP, STAR_TABLES, TEXT
from tillstar.sources import files
from tillstar.sources.scratch import materialize
from tillstar.sources.stored import overwrite_writer

# CSV file name filters, as a glob and as a regex. Hadoop only recognizes lowercase
# compression extensions.
_CSV_GLOB = "*.{[cC][sS][vV],[tT][xX][tT]}{,.gz,.bz2}"
_CSV_NAME_PATTERN = r"\.(?i:csv|txt)(\.gz|\.bz2)?\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Cap the file size: quoted fields may span lines, so exported files are not splittable.
RECORDS_PER_FILE = 250_000

# Standard CSV: quotes are escaped by doubling; backslashes, NULs and whitespace are preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    """Read the CSV files under ``directory`` as lines, with their file path and split offset."""
    lines = reader.text(
        directory, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=_CSV_GLOB
    )
    return lines.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a unique ``line_id`` and a per-file ``line_no`` to the output of ``read_text_lines``.

    Large files are read in multiple splits, and IDs are only sequential within a split. The IDs
    are materialized once, then converted to line numbers using cumulative split line counts.
    """
    lines_with_ids = materialize(
        lines.withColumn("line_id", monotonically_increasing_id())
    )
    split_stats = lines_with_ids.groupBy("file_name", "split").agg(
        count("*").alias("size"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = split_stats.select(
        "file_name", "split", (last_line_no - col("last_id")).alias("shift")
    )
    return lines_with_ids.join(materialize(offsets), ["file_name", "split"]).select(
        "line_id",
        "file_name",
        (col("line_id") + col("shift")).alias("line_no"),
        "line_text",
    )


def land_csv_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Build the loader's landing table from a directory of source CSV files.

    Files that ``infer_table_name`` cannot match get an empty table name and are not loaded.
    """
    return (
        number_lines(read_text_lines(spark.read, directory))
        .withColumn("file_name", relative_file_name(spark, directory))
        .withColumn("table_name", infer_table_name(col("file_name")))
        .select(CSV_LINES.columns)
    )


def relative_file_name(spark: SparkSession, directory: str) -> Column:
    """Convert the fully qualified ``file_name`` to a path relative to ``directory``."""
    depth = len(re.findall("[^/]+", files.qualify_path(spark, directory)))
    return regexp_replace("file_name", rf"^(?:[^/]+/+){{{depth}}}", "")


def infer_table_name(file_name: Column) -> Column:
    """Infer the star schema table from the file name prefix, or the nearest matching directory.

    Case-insensitive: ``Fact_Sales_March.CSV`` and ``fact_sales/part-0.csv`` map to ``fact_sales``.
    """
    table_names = "|".join(table.name for table in STAR_TABLES)
    return regexp_extract(lower(file_name), f"^(?:.*/)?({table_names})", 1)


def list_skipped_files(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    """List ``file_name`` and ``reason`` for files ``read_text_lines`` skips. No file is opened."""
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(directory, recursiveFileLookup=True)
    )
    return files_df.filter(~col("path").rlike(_CSV_NAME_PATTERN)).select(
        col("path").alias("file_name"), lit("not_csv").alias("reason")
    )


def list_unmatched_files(lines: DataFrame) -> DataFrame:
    """List ``file_name`` and ``reason`` for ingested files that match no star schema table."""
    unmatched_df = lines.filter(
        ~col("table_name").isin([table.name for table in STAR_TABLES])
    )
    return unmatched_df.select(
        "file_name", lit("unknown_table").alias("reason")
    ).distinct()


def write_csv(df: DataFrame, directory: str) -> None:
    """Overwrite ``directory`` with CSV files that round-trip through ``read_csv``.

    The only exception is empty strings, which CSV cannot distinguish from null. Each file holds
    at most ``RECORDS_PER_FILE`` records.
    """
    timestamp_exprs = {
        f.name: format_utc_timestamp(f.name)
        for f in df.schema
        if f.dataType == TIMESTAMP
    }
    writer = overwrite_writer(df.withColumns(timestamp_exprs)).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    )
    writer.options(**_CSV_OPTIONS, quoteAll=True).csv(directory)


def read_csv(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read exported CSV files with ``schema``, failing on any value that does not conform."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    empty_to_null = {
        f.name: nullif(f.name, lit("")) for f in schema if f.dataType == TEXT
    }
    return reader.csv(directory).withColumns(empty_to_null)


def read_csv_as_text(
    spark: SparkSession,
    path: str,
    corrupt_record_col: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read external CSV files as string columns named by the header, which all files must share.

    A record with the wrong field count fails the read, unless ``corrupt_record_col`` is given to
    capture it. With ``multi_line``, quoted fields may span lines and each file is read by one task.
    """
    options = {
        option: value for option, value in _CSV_OPTIONS.items() if option != "lineSep"
    }
    reader = spark.read.options(**options, multiLine=multi_line, enforceSchema=False)
    if corrupt_record_col is None:
        return reader.csv(path, mode="FAILFAST")
    schema = StructType([*reader.csv(path).schema]).add(corrupt_record_col, TEXT)
    # Materialize to prevent column pruning: Spark only checks field counts if it reads all columns.
    return materialize(
        reader.schema(schema).csv(path, columnNameOfCorruptRecord=corrupt_record_col)
    )
