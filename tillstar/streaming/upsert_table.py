"""A merge-on-read Parquet table with one current row per key, updated by micro-batches."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from tillstar.operators.reshape import union_all
from tillstar.sources import files
from tillstar.sources.stored import overwrite_writer
from tillstar.sources.tables import empty_dataframe

_BATCH_COLUMN = "_batch"
_BATCH_DIR_PATTERN = re.compile(r"(?P<batch>\d+)-(?P<kind>changes|snapshot)")


@dataclass(frozen=True)
class UpsertTable:
    """Stores the latest row for each key, with a write cost proportional to the batch size.

    Each batch writes only its changed rows to its own directory, and readers select the latest row
    per key. A batch replayed after a restart overwrites its directory, and partially written
    batches are ignored. A full snapshot is written every ``snapshot_every`` batches, so a reader
    never merges more than that many directories.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    snapshot_every: int = 20

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in ``df``, which must have at most one row per key."""
        df = df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long"))
        kind = "snapshot" if batch_id % self.snapshot_every == 0 else "changes"
        if kind == "snapshot" and (
            previous_dirs := self._live_folders(before=batch_id)
        ):
            df = self._newest(df.unionByName(self._scan(previous_dirs)))
        overwrite_writer(df).parquet(f"{self.path}/{batch_id:012d}-{kind}")

    def add(self, totals_df: DataFrame, batch_id: int) -> None:
        """Add ``totals_df`` to each key's totals from before this batch and upsert the result."""
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in self.schema
            if field.name not in self.key
        ]
        combined_df = union_all(
            [totals_df.withColumn("_new", lit(True)), self.read(before=batch_id)]
        )
        summed_df = combined_df.groupBy(*self.key).agg(
            *sum_exprs, F.max("_new").alias("_new")
        )
        self.upsert(summed_df.filter("_new").drop("_new"), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of the latest complete batch (with an ID below ``before``, if given)."""
        batch_dirs = self._live_folders(before)
        if not batch_dirs:
            return empty_dataframe(self.spark, self.schema)
        df = self._scan(batch_dirs)
        return (df if len(batch_dirs) == 1 else self._newest(df)).drop(_BATCH_COLUMN)

    def superseded_folders(self) -> list[str]:
        """List directories superseded by the latest snapshot, for a retention policy to expire."""
        oldest_live_dir = min(self._live_folders(), default="")
        return [
            f"{self.path}/{match[0]}"
            for match in self._folders()
            if match[0] < oldest_live_dir
        ]

    def _folders(self) -> list[re.Match]:
        names = files.child_names(self.spark, self.path)
        return [
            match for name in names if (match := _BATCH_DIR_PATTERN.fullmatch(name))
        ]

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the directories of the latest complete snapshot and subsequent complete batches."""
        live_dirs = []
        for match in reversed(self._folders()):
            is_before_cutoff = before is None or int(match["batch"]) < before
            if is_before_cutoff and files.is_write_complete(
                self.spark, f"{self.path}/{match[0]}"
            ):
                live_dirs.append(match[0])
                if match["kind"] == "snapshot":
                    break
        return live_dirs

    def _scan(self, batch_dirs: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in batch_dirs]
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*versions_df.columns), _BATCH_COLUMN).alias("newest")
        return versions_df.groupBy(*self.key).agg(latest_row).select("newest.*")
