"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    INPUT_TABLES,
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    line,
    texts,
    collect_tuples,
)
from tillstar.catalog import get_equivalent_sql
from tillstar.plans.revenue.jobs import monthly_revenue_growth
from tillstar.schema import FACT_SALES, LINE_UPDATES
from tillstar.sources.tables import stream_table
from tillstar.streaming import jobs, sales
from tillstar.streaming.live import StreamTarget
from tillstar.streaming.upsert_table import UpsertTable

STREAMED_TABLES = (FACT_SALES, LINE_UPDATES)


def backdate_file(path: Path, years: int) -> None:
    os.utime(path, (time.time() - years * 365 * 86_400,) * 2)


def add_backdated_file(data_dir: Path, table, rows) -> None:
    """Add a Parquet file with a modification time one year earlier than the previous file's."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(to_arrow_table(table, rows), table_dir / f"{file_index}.parquet")
    backdate_file(table_dir / f"{file_index}.parquet", file_index)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_monthly_growth,
        jobs.stream_hourly_category_revenue,
        jobs.stream_customer_lifetime,
        jobs.stream_line_updates,
        jobs.stream_quality_monitor,
    ],
)
def test_stream_matches_batch_result_with_out_of_order_data_and_replay(
    spark, tmp_path, job
):
    tables = generate_edge_case_tables(seed=1)
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for table in INPUT_TABLES:
        random.Random(2).shuffle(tables[table.name])
        if table not in STREAMED_TABLES:
            add_backdated_file(data_dir, table, tables[table.name])

    for part in range(2):
        for table in STREAMED_TABLES:
            add_backdated_file(data_dir, table, tables[table.name][part::2])
        for checkpoint in output_dir.glob("checkpoints/*"):
            delete_last_commit(checkpoint)
        result = job(spark, str(data_dir), str(output_dir))
    assert_matches_sql(result, get_equivalent_sql(job), str(data_dir))

    if job is jobs.stream_line_updates:
        rejected_df = spark.read.parquet(str(output_dir / "rejected_line_updates"))
        assert sorted(collect_tuples(rejected_df, "update_id")) == sorted(
            (row["update_id"],)
            for row in tables["line_updates"]
            if not row["is_deleted"]
            and None in [row[name] for name in FACT_SALES.required]
        )


def test_running_stream_recomputes_later_months_on_late_data(spark, tmp_path):
    add_backdated_file(
        tmp_path, FACT_SALES, [line("2024-01-05", 100), line("2024-02-05", 120)]
    )
    lines = stream_table(spark, str(tmp_path), FACT_SALES)
    report = sales.keep_monthly_growth(
        lines, StreamTarget(str(tmp_path / "out"), "1 second")
    )
    (query,) = report.queries
    try:
        query.processAllAvailable()
        assert ("20.00", "Growth") in texts(
            report.read(), "mom_growth_pct", "mom_trend_flag"
        )
        add_backdated_file(tmp_path, FACT_SALES, [line("2024-01-06", 50)])
        query.processAllAvailable()
        assert ("-20.00", "Decline") in texts(
            report.read(), "mom_growth_pct", "mom_trend_flag"
        )
        assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    finally:
        report.stop()


def test_micro_batch_failure_stops_job_and_propagates_error(
    spark, tmp_path, monkeypatch
):
    def raise_storage_error(self, df, batch_id):
        raise OSError("storage is full")

    add_backdated_file(
        tmp_path, LINE_UPDATES, generate_edge_case_tables()["line_updates"]
    )
    monkeypatch.setattr(UpsertTable, "upsert", raise_storage_error)
    with pytest.raises(StreamingQueryException, match="storage is full"):
        jobs.stream_line_updates(spark, str(tmp_path), interval="1 second")
    assert not spark.streams.active


def test_upsert_table_keeps_latest_rows_across_snapshots(spark, tmp_path):
    def create_batch(*rows):
        return spark.createDataFrame(list(rows), "key string, value int")

    table = UpsertTable(
        spark, str(tmp_path), create_batch().schema, ["key"], snapshot_every=2
    )
    assert collect_tuples(table.read()) == []
    table.upsert(create_batch(("a", 0), (None, 0), ("c", 0)), 0)
    table.upsert(create_batch((None, 1)), 1)
    for _ in range(2):
        table.upsert(create_batch(("b", 2)), 2)
    table.upsert(create_batch(("a", None)), 3)
    table.upsert(create_batch(("a", 4)), 4)
    next(tmp_path.glob("*4-snapshot/_SUCCESS")).unlink()

    assert dict(collect_tuples(table.read())) == {"a": None, None: 1, "b": 2, "c": 0}
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "000000000000-snapshot",
        "000000000001-changes",
    ]


def test_each_csv_file_is_loaded_or_rejected_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    inbox.mkdir()

    def write_csv(name, *amounts):
        records = [f"k,o,2023-01-31,,,c,p,g,,1,{amount},0," for amount in amounts]
        (inbox / name).write_text("\n".join(["header", *records]) + "\n")

    def load():
        return texts(jobs.load_csv_inbox(spark, str(inbox), str(output_dir)))

    assert load() == []
    write_csv("a.csv", 1, 1)
    # Deliberately invalid amounts.
    write_csv("b.csv", 10, "ten", "1.23456")
    write_csv("only_header.csv")
    assert load() == [("2023-01-31", 1, 2, "2.0000", None)]

    delete_last_commit(output_dir / "checkpoints" / "loaded_lines")
    write_csv("b_mended.CSV", 10, 10, "1.2346")
    backdate_file(inbox / "b_mended.CSV", 1)
    write_csv("c.xlsx", 100)
    assert load() == [("2023-01-31", 2, 5, "23.2346", None)]
    rejected = spark.read.parquet(str(output_dir / "refused_files")).collect()
    assert [(Path(row.file_name).name, row.bad_records) for row in rejected] == [
        ("b.csv", 2)
    ]
    ignored = spark.read.parquet(str(output_dir / "ignored_files")).collect()
    assert [(Path(row.file_name).name, row.reason) for row in ignored] == [
        ("c.xlsx", "not_csv")
    ]
    assert texts(monthly_revenue_growth(spark, str(output_dir)), "total_revenue") == [
        ("23.23",)
    ]


def test_late_arriving_dimensions_delay_reports_without_data_loss(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def load(**records):
        for name, record in records.items():
            (inbox / f"{name}.csv").write_text(f"header\n{record}\n")
        return texts(
            jobs.stream_csv_to_reports(
                spark, str(inbox), str(tmp_path / "out"), "streamed"
            )
        )

    assert load() == []
    assert (
        load(
            Fact_Sales_1="1,o,2023-01-31,,,c,p,g,,1,10,0,2",
            notes="x",
            dim_locations="g,,,,,,",
        )
        == []
    )
    assert_same_rows(
        load(
            dim_date="2023-01-31,,,,,,,,,",
            dim_products="p,,,Tools,,,",
            dim_customers="c,,Ada,,,",
        ),
        [
            (
                "monthly_revenue_growth",
                "2023-01-01",
                "Tier 5: Baseline (No Prior Data)",
                1,
                "10.00",
            ),
            ("category_yoy_performance", "2023-01-01", "Tools", 1, "10.00"),
            ("customer_value_segmentation", None, "VIP / Champion", 1, "10.00"),
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "refused_files"))
    assert collect_tuples(rejected_df, "reason") == [("unknown_table",)]
    assert spark.table("streamed.fact_sales").count() == 1
