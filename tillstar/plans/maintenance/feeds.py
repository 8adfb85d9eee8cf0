"""Change feed validation and deduplication, shared by batch merges and streaming jobs.

Feeds may contain duplicate and out-of-order updates. For each key, the update with the highest
``update_id`` takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct

from tillstar.operators.reshape import true_condition_names
from tillstar.schema import FACT_SALES


def filter_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Keep all deletes, plus line updates that have no nulls in required columns."""
    return updates_df.filter(col("is_deleted") | (_missing_columns() == ""))


def rejected_updates(updates_df: DataFrame) -> DataFrame:
    """Return non-delete updates with nulls in required columns, listed in ``missing_columns``."""
    validated_df = updates_df.withColumn("missing_columns", _missing_columns())
    return validated_df.filter(~col("is_deleted") & (col("missing_columns") != ""))


def newest(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the latest update's ``columns`` as the struct ``newest``.

    Unlike a window function, it discards old versions before the shuffle, however many a key has.
    """
    return max_by(struct(*columns), "update_id").alias("newest")


def get_latest_updates(updates_df: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each key."""
    return (
        updates_df.groupBy(key)
        .agg(newest(updates_df.drop(key).columns))
        .select(key, "newest.*")
    )


def _missing_columns() -> Column:
    return true_condition_names({name: isnull(name) for name in FACT_SALES.required})
