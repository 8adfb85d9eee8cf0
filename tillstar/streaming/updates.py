"""Tables maintained from the line update feed, which has duplicate and out-of-order events."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from tillstar.functions.dates import truncate_to_month, utc_date
from tillstar.operators.reshape import any_of, union_all
from tillstar.plans.maintenance.feeds import (
    filter_valid_updates,
    newest,
    rejected_updates,
)
from tillstar.plans.quality.diagnostics import ORPHAN_FLAGS, flag_orphans
from tillstar.schema import FACT_SALES, Star
from tillstar.sources.scratch import materialize
from tillstar.streaming.live import (
    LiveTable,
    StreamTarget,
    deduplicate_stream,
    start_incremental_aggregation,
    start_upsert_stream,
)


def stream_latest_lines(updates_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain the latest version of each changed line, and quarantine rejected updates.

    Deleted lines are retained as tombstones so that an older, late-arriving update cannot restore
    them.
    """
    key = FACT_SALES.key
    latest_df = (
        deduplicate_stream(filter_valid_updates(updates_df), ["update_id"])
        .groupBy(key)
        .agg(newest(updates_df.drop(key).columns), count("*").alias("versions"))
        .select(key, "newest.*", "versions")
    )
    live_table = start_upsert_stream(latest_df, [key], "current_lines", target)

    name = "rejected_line_updates"
    quarantine_writer = rejected_updates(updates_df).writeStream.format("parquet")
    quarantine_writer = quarantine_writer.option("path", f"{target.folder}/{name}")
    quarantine_query = target.start(updates_df.sparkSession, name, quarantine_writer)
    return replace(live_table, queries=[*live_table.queries, quarantine_query])


def stream_quality_counts(
    updates_df: DataFrame, star: Star, target: StreamTarget
) -> LiveTable:
    """Maintain daily counts of duplicates and quality issues in the feed, upstream of the fact table.

    Only the dimensions of ``star`` are read. Duplicate updates are excluded from all other counts,
    and deletions carry no values, so they are exempt from the quality checks.
    """
    dated_df = updates_df.withColumn("sent_date", utc_date("sent_at"))
    checked_columns = [
        "update_id",
        "is_deleted",
        *FACT_SALES.required,
        "sales_amount",
        "profit_amount",
    ]
    deduplicated_df = deduplicate_stream(
        dated_df.select("sent_date", *checked_columns), ["update_id"]
    )
    # Each incoming record also emits a marker row with a null update_id, used to count duplicates.
    events = union_all([deduplicated_df, dated_df.select("sent_date")])
    aggregate_batch = partial(_aggregate_daily_quality, star=star)
    return start_incremental_aggregation(
        events, aggregate_batch, ["sent_date"], "daily_quality", target
    )


def _aggregate_daily_quality(events: DataFrame, star: Star) -> DataFrame:
    issue_conditions = {
        "missing_required": any_of(map(isnull, FACT_SALES.required)),
        "orphans": any_of(
            isnotnull(foreign_key.fact_column) & col(flag)
            for foreign_key, flag in ORPHAN_FLAGS.items()
        ),
        "null_amounts": isnull("sales_amount") | isnull("profit_amount"),
        "negative_amounts": col("sales_amount") < 0,
        "earlier_month": col("order_date") < truncate_to_month("sent_date"),
    }
    is_upsert = ~col("is_deleted")
    # Materialize the batch, because a second pass would rerun its stateful deduplication.
    events = materialize(events)
    is_marker = isnull("update_id")
    return (
        union_all(
            [flag_orphans(events.filter(~is_marker), star), events.filter(is_marker)]
        )
        .groupBy("sent_date")
        .agg(
            count("update_id").alias("updates"),
            (count_if(is_marker) - count("update_id")).alias("repeats"),
            count_if("is_deleted").alias("deletions"),
            *[
                count_if(is_upsert & condition).alias(name)
                for name, condition in issue_conditions.items()
            ],
        )
    )
