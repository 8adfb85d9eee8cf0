"""Exactly-once ingestion of CSV files from an inbox directory into star schema tables.

Files must appear atomically, for example by being renamed into the inbox, and may be of any age.
Each batch writes its own partition in every table or date partition it appends to, so a batch
replayed after a restart overwrites its previous output instead of duplicating it. Files that fail
schema validation or match no table are logged in ``refused_files``, and non-CSV files in
``ignored_files``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tillstar.operators.reshape import union_all
from tillstar.plans.loading.csv_load import validate_files, loadable_rows
from tillstar.plans.loading.runs import publish_reports, store_validation_results
from tillstar.plans.quality.gate import failed_checks
from tillstar.schema import FACT_SALES, INTEGER, STAR_TABLES, TEXT, TableSpec
from tillstar.session import run_concurrently
from tillstar.sources import csv_files, files
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.stored import (
    STREAM_MARKER,
    cluster_by_range,
    overwrite_writer,
    store,
)
from tillstar.sources.tables import (
    BATCH_BYTES,
    file_stream_reader,
    read_parquet,
    read_star,
    table_path,
)
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.live import LiveTable, StreamTarget

_LINEAGE_FIELDS = [StructField("file_name", TEXT), StructField("load_batch", INTEGER)]


def start_fact_ingestion(
    spark: SparkSession,
    inbox_dir: str,
    target: StreamTarget,
    batch_bytes: int = BATCH_BYTES,
) -> LiveTable:
    """Append valid files from ``inbox_dir`` to the target's fact table for downstream jobs."""
    table_name = lit(FACT_SALES.name)
    queries = _start_ingestion(
        spark, inbox_dir, target, [FACT_SALES], table_name, lambda: None, batch_bytes
    )
    schema_with_lineage = StructType([*FACT_SALES.schema, *_LINEAGE_FIELDS])
    return LiveTable(
        queries,
        partial(
            read_parquet,
            spark,
            table_path(target.folder, FACT_SALES),
            schema_with_lineage,
        ),
    )


def start_report_pipeline(
    warehouse: Warehouse,
    inbox_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> list[StreamingQuery]:
    """Append valid files to all five tables and republish reports whenever quality checks pass.

    Files are matched to tables by file or directory name prefix. Order lines that arrive before
    their dimension rows fail the quality gate, so reports stay unchanged until those rows arrive.
    """
    spark = warehouse.spark

    def refresh_reports() -> None:
        for table in STAR_TABLES:
            path = table_path(warehouse.location, table)
            warehouse.register(table, path, batch_column="load_batch")
        star = read_star(spark, warehouse.location)
        if not failed_checks(store_validation_results(star, warehouse)):
            publish_reports(star, warehouse)

    table_name = csv_files.infer_table_name(
        csv_files.relative_file_name(spark, inbox_dir)
    )
    target = StreamTarget(warehouse.location, interval)
    return _start_ingestion(
        spark, inbox_dir, target, STAR_TABLES, table_name, refresh_reports, batch_bytes
    )


def _start_ingestion(
    spark: SparkSession,
    inbox_dir: str,
    target: StreamTarget,
    tables: Sequence[TableSpec],
    table_name: Column,
    after_batch: Callable[[], None],
    batch_bytes: int,
) -> list[StreamingQuery]:
    for table in tables:
        _mark_as_streamed(spark, table_path(target.folder, table))

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = csv_files.number_lines(batch_df).withColumn("table_name", table_name)
        validation_df = materialize(validate_files(lines_df))
        invalid_df = validation_df.filter(col("status") == "refused")
        rejected_dfs = [
            invalid_df.withColumn("reason", lit("bad_records")),
            csv_files.list_unmatched_files(lines_df),
        ]
        store(
            union_all(rejected_dfs),
            f"{target.folder}/refused_files/load_batch={batch_id}",
        )

        def append_to_table(table: TableSpec) -> None:
            partition_columns = [*filter(None, [table.partition_by]), "load_batch"]
            df = loadable_rows(lines_df, validation_df, table.name, table.schema)
            df = df.withColumn("load_batch", lit(batch_id))
            if table.partition_by:
                df = cluster_by_range(
                    materialize(df), *partition_columns, *table.cluster_by
                )
            writer = overwrite_writer(df, only_written_partitions=True).partitionBy(
                *partition_columns
            )
            writer.parquet(table_path(target.folder, table))

        run_concurrently(spark, [partial(append_to_table, table) for table in tables])
        after_batch()

    incoming_df = csv_files.read_text_lines(
        file_stream_reader(spark, batch_bytes), inbox_dir
    )
    ignored_df = csv_files.list_skipped_files(
        file_stream_reader(spark, batch_bytes), inbox_dir
    )
    ignored_writer = ignored_df.writeStream.format("parquet").option(
        "path", f"{target.folder}/ignored_files"
    )
    return [
        target.start(
            spark, "loaded_lines", incoming_df.writeStream.foreachBatch(process_batch)
        ),
        target.start(spark, "ignored_files", ignored_writer),
    ]


def _mark_as_streamed(spark: SparkSession, path: str) -> None:
    """Mark a table as stream-managed. Mixing batch partitions and plain files would break reads."""
    child_names = files.child_names(spark, path)
    if child_names and STREAM_MARKER not in child_names:
        raise ValueError(
            f"{path} holds a table that no stream has loaded; name another folder"
        )
    files.write_text(spark, f"{path}/{STREAM_MARKER}", "")
