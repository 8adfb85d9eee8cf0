"""Track which updates have been applied to a stored table across runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tillstar.plans.maintenance.feeds import get_latest_updates
from tillstar.schema import TableSpec
from tillstar.sources import files
from tillstar.sources.stored import StoredTable, store
from tillstar.sources.tables import empty_dataframe

_DONE_MARKER = "_APPLIED"


class UpdateLog:
    """Write-ahead log of each batch's latest updates to ``table``, including deletes.

    A batch is logged in a numbered directory before it is applied and marked as committed
    afterwards. A batch left uncommitted by an interrupted run is replayed with the next one, so no
    update is lost or overwritten by an older one. A full reload of the table starts an empty log.
    """

    def __init__(self, table: StoredTable, feed: TableSpec, key: str) -> None:
        self._spark = table.spark
        self._folder = f"{table.path}.updates/{table.generation()}"
        self._feed = feed
        self._key = key

    def noted(self) -> DataFrame:
        """Return all logged updates, including those currently being applied."""
        return self._read(self._deliveries())

    @contextmanager
    def applying(self, updates_df: DataFrame) -> Iterator[DataFrame]:
        """Log and yield each key's latest update if it is newer than all those already applied.

        The caller applies them in the ``with`` block; the batch is committed if the block succeeds.
        """
        batch_dirs = self._deliveries()
        committed_count = len(batch_dirs)
        while committed_count and not files.exists(
            self._spark, f"{batch_dirs[committed_count - 1]}/{_DONE_MARKER}"
        ):
            committed_count -= 1
        pending_df = updates_df.select(self._feed.columns).union(
            self._read(batch_dirs[committed_count:])
        )
        applied_by_key = self._read(batch_dirs[:committed_count]).groupBy(self._key)
        new_updates_df = (
            get_latest_updates(pending_df, self._key)
            .join(
                applied_by_key.agg(F.max("update_id").alias("applied")),
                self._key,
                "left",
            )
            .filter(isnull("applied") | (col("update_id") > col("applied")))
        )
        batch_dir = f"{self._folder}/{len(batch_dirs):012}"
        yield store(new_updates_df.select(self._feed.columns), batch_dir)
        files.write_text(self._spark, f"{batch_dir}/{_DONE_MARKER}", "")

    def _deliveries(self) -> list[str]:
        batch_dirs = [
            f"{self._folder}/{name}"
            for name in files.child_names(self._spark, self._folder)
        ]
        has_partial_write = batch_dirs and not files.is_write_complete(
            self._spark, batch_dirs[-1]
        )
        return batch_dirs[:-1] if has_partial_write else batch_dirs

    def _read(self, batch_dirs: list[str]) -> DataFrame:
        if not batch_dirs:
            return empty_dataframe(self._spark, self._feed.schema).limit(0)
        return self._spark.read.schema(self._feed.schema).parquet(*batch_dirs)
