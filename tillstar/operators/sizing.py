"""Shuffle sizing that scales the partition count with the input to bound the data per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillstar.session import shuffle_partitions

# Target input rows for a task that keeps a few groups per row in memory.
ROWS_PER_TASK = 250_000
# Higher task counts need a tuned cluster, so must be set through the session's shuffle partitions.
MAX_TASKS = 20_000
SLICE_COLUMN = "_slice"
SLICES_PER_KEY = 64


def estimate_task_count(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Estimate the tasks needed to shuffle ``df``, at least the session's shuffle partition count.

    This triggers a count, which for a Parquet table reads only the footers.
    """
    num_tasks = min(math.ceil(df.count() / rows_per_task), MAX_TASKS)
    return max(num_tasks, shuffle_partitions(df.sparkSession))


def repartition_by_slice(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and a new salt column, ``SLICE_COLUMN``, ready for grouping by both.

    The salt comes from the input partition ID, so a skewed key is spread across tasks and
    produces at most ``SLICES_PER_KEY`` rows after grouping.
    """
    salted = df.withColumn(SLICE_COLUMN, spark_partition_id() % SLICES_PER_KEY)
    return salted.repartition(num_partitions, *keys, SLICE_COLUMN)
