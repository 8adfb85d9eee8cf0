"""Plain Parquet output tables, partitioned and clustered for pruning, with partition rewrites."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from tillstar.operators.sizing import estimate_task_count
from tillstar.schema import TableSpec
from tillstar.session import shuffle_partitions
from tillstar.sources import files
from tillstar.sources.tables import empty_dataframe, read_parquet, table_path

# Marker file for tables that a streaming job appends to using its own subdirectories.
STREAM_MARKER = "_STREAMED"
# Number of rows one task can sort without spilling, given a few hundred MB of memory.
SORTED_ROWS_PER_TASK = 1_000_000


def overwrite_writer(
    df: DataFrame, *, only_written_partitions: bool = False
) -> DataFrameWriter:
    """Return an overwrite-mode writer that ignores the session's partition overwrite mode."""
    mode = "dynamic" if only_written_partitions else "static"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    return writer.options(**files.WRITE_SUCCESS_MARKER)


def cluster_by_range(
    df: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` so each output file covers its own range of ``columns``.

    Range partitioning spreads a skewed date or customer over several tasks. Adding the input
    partition ID as a tiebreaker also splits rows that have equal values in all of ``columns``.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            tasks or shuffle_partitions(df.sparkSession), *columns, "_origin"
        )
        .drop("_origin")
        .sortWithinPartitions(*columns)
    )


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and read it back."""
    overwrite_writer(df).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table, optionally partitioned by a date column and clustered within partitions.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    @classmethod
    def of(cls, spark: SparkSession, directory: str, table: TableSpec) -> StoredTable:
        """Create an instance with the spec's layout, at its standard path under ``directory``."""
        path = table_path(directory, table)
        return cls(spark, path, table.schema, table.partition_by, table.cluster_by)

    def read(self) -> DataFrame:
        """Read the table."""
        return read_parquet(self.spark, self.path, self.schema)

    def overwrite(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the whole table with ``df``, which must not be read from this table.

        Set ``arranged`` if each date is already colocated in a few tasks, e.g. when reading from a
        table with the same layout. This skips the shuffle: each file is still sorted, but key
        ranges may overlap between files of the same date.
        """
        if self._read_journal():
            self._write_journal()
        self._end_generation()
        self._write(df, arranged=arranged)

    def generation(self) -> str:
        """Return a generation ID that is stable across rewrites and changes on a full reload."""
        has_generation_file = files.exists(self.spark, self._generation)
        if not (has_generation_file and files.read_text(self.spark, self._generation)):
            files.write_text(self.spark, self._generation, uuid.uuid4().hex)
        return files.read_text(self.spark, self._generation)

    def seed(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Run the initial load if the table is missing or a previous attempt was interrupted."""
        journal = self._read_journal()
        if "seeding" in journal or not (journal or files.exists(self.spark, self.path)):
            self._write_journal(seeding=True)
            self._end_generation()
            df = build_initial_df()
            self._write(df, tasks=self._sorting_tasks(df))
            self._write_journal()

    def rewrite(self, df: DataFrame, partitions: Sequence[date] | None = None) -> None:
        """Overwrite ``partitions``, or the whole table, with ``df``, which may read this table.

        Parquet overwrites are not atomic, so a mid-write failure would lose the rows a rerun
        needs. The new rows are therefore staged next to the table first and recorded in a
        journal, which ``recover`` uses to complete the write. Other partitions are unchanged.
        """
        if partitions is not None:
            self._require_partitioned()
            if not partitions:
                return
        overwrite_writer(df.select(self.schema.fieldNames())).parquet(self._staged)
        partition_dates = (
            None if partitions is None else [day.isoformat() for day in partitions]
        )
        self._write_journal(partitions=partition_dates)
        self.recover()
        overwrite_writer(empty_dataframe(self.spark, self.schema)).parquet(self._staged)

    def recover(self) -> None:
        """Complete a pending or interrupted rewrite, if there is one."""
        journal = self._read_journal()
        if "partitions" not in journal:
            return
        staged_df = read_parquet(self.spark, self._staged, self.schema)
        partition_dates = journal["partitions"]
        tasks = self._sorting_tasks(staged_df)
        self._write(
            staged_df, only_written_partitions=partition_dates is not None, tasks=tasks
        )
        if partition_dates is not None:
            written_partitions = (
                staged_df.select(col(self.partition_by).cast("string"))
                .distinct()
                .collect()
            )
            empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition_by)
            for day in set(partition_dates) - {row[0] for row in written_partitions}:
                overwrite_writer(empty_df).parquet(
                    f"{self.path}/{self.partition_by}={day}"
                )
        self._write_journal()

    @property
    def _staged(self) -> str:
        return f"{self.path}.rewrite/rows"

    @property
    def _journal(self) -> str:
        return f"{self.path}.rewrite/journal.json"

    @property
    def _generation(self) -> str:
        return f"{self.path}.rewrite/generation"

    def _end_generation(self) -> None:
        if files.exists(self.spark, self._generation):
            files.write_text(self.spark, self._generation, "")

    def _require_partitioned(self) -> None:
        """Validate the partition layout; in any other, a rewrite would append, not replace."""
        allowed_prefixes = (f"{self.partition_by}=", "_", ".")
        names = files.child_names(self.spark, self.path)
        if STREAM_MARKER in names or not all(
            name.startswith(allowed_prefixes) for name in names
        ):
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition_by} alone"
            )

    def _read_journal(self) -> dict:
        if not files.exists(self.spark, self._journal):
            return {}
        try:
            return json.loads(files.read_text(self.spark, self._journal))
        except json.JSONDecodeError:
            # Partial write while setting or clearing the journal; the table is intact either way.
            return {}

    def _write_journal(self, **pending: object) -> None:
        files.write_text(self.spark, self._journal, json.dumps(pending))

    def _sorting_tasks(self, df: DataFrame) -> int | None:
        return (
            estimate_task_count(df, SORTED_ROWS_PER_TASK) if self.cluster_by else None
        )

    def _write(
        self,
        df: DataFrame,
        only_written_partitions: bool = False,
        *,
        tasks: int | None = None,
        arranged: bool = False,
    ) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        sort_cols = [*partition_cols, *self.cluster_by]
        df = df.select(self.schema.fieldNames())
        if sort_cols and arranged:
            df = df.sortWithinPartitions(*sort_cols)
        elif sort_cols:
            df = cluster_by_range(df, *sort_cols, tasks=tasks)
        writer = overwrite_writer(df, only_written_partitions=only_written_partitions)
        writer.partitionBy(*partition_cols).parquet(self.path)
