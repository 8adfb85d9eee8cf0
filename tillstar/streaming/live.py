"""Helpers for starting streaming queries and reading their output tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.session import preferring
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import empty_dataframe
from tillstar.streaming.upsert_table import UpsertTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """The shared directory for a stream's tables and checkpoints, and its trigger interval.

    Without an ``interval`` such as "1 minute", the stream processes all available data and stops.
    Restarting it with the same directory resumes from the last checkpoint.
    """

    folder: str
    interval: str | None = None

    def start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start a streaming query that is checkpointed under ``name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        with preferring(spark, _STATE_SETTINGS):
            return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class LiveTable:
    """Running streaming queries and a ``read`` function that returns their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries; they can be restarted later."""
        for query in self.queries:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where that key first appears.

    A streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, so rows are first
    deduplicated map-side, as a batch aggregation would do automatically.
    """
    key_columns = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_columns
    )


def start_upsert_stream(
    totals_df: DataFrame, key_columns: Sequence[str], name: str, target: StreamTarget
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregate into the table ``name`` after each batch."""
    spark = totals_df.sparkSession
    table = UpsertTable(spark, f"{target.folder}/{name}", totals_df.schema, key_columns)
    writer = totals_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return LiveTable([target.start(spark, name, writer)], table.read)


def start_incremental_aggregation(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    key_columns: Sequence[str],
    name: str,
    target: StreamTarget,
) -> LiveTable:
    """Apply ``aggregate_batch`` to each micro-batch and add the sums to the table ``name``.

    This suits low-cardinality aggregates that need joins: unlike a stream, a micro-batch can be
    joined to a large dimension in a way that avoids skew.
    """
    spark = stream_df.sparkSession
    schema = aggregate_batch(empty_dataframe(spark, stream_df.schema)).schema
    table = UpsertTable(spark, f"{target.folder}/{name}", schema, key_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            table.add(aggregate_batch(batch_df), batch_id)

    return LiveTable(
        [target.start(spark, name, stream_df.writeStream.foreachBatch(process_batch))],
        table.read,
    )
