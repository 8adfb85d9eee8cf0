"""Tests for table layout, the warehouse catalog, and recovery from interrupted rewrites."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    create_df,
    line,
    get_physical_plan,
    settings,
    texts,
    collect_tuples,
    write_tables,
)
from tillstar import Warehouse
from tillstar.catalog import all_jobs
from tillstar.plans.loading.required import enforce_required_columns
from tillstar.plans.maintenance import merges
from tillstar.plans.maintenance.jobs import (
    merge_line_updates,
    refresh_monthly_rollup,
    upsert_dim_customers,
)
from tillstar.plans.quality.gate import ValidationFailed
from tillstar.schema import (
    CUSTOMER_UPDATES,
    DIM_CUSTOMERS,
    FACT_SALES,
    LINE_UPDATES,
    STAR_TABLES,
)
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.stored import StoredTable

LINES = [
    line("2024-01-01", 1, order_line_key="kept"),
    line("2024-01-01", 1, order_line_key="kept"),
    line("2024-02-01", 2, order_line_key="moved"),
    line("2024-03-01", 3, order_line_key="deleted"),
    line("2024-03-01", 3, order_line_key="deleted"),
    line("2024-03-01", 4, order_line_key="bystander"),
]
UPDATES = [
    line("2024-04-01", 20, order_line_key="moved", update_id=2, is_deleted=False),
    line("2024-05-01", 10, order_line_key="moved", update_id=1, is_deleted=False),
    line(None, 30, order_line_key="moved", update_id=3, is_deleted=False),
    {"order_line_key": "deleted", "update_id": 4, "is_deleted": True},
    {"order_line_key": "unknown", "update_id": 5, "is_deleted": True},
]
MERGED = [
    ("kept", "2024-01-01", "1.0000"),
    ("kept", "2024-01-01", "1.0000"),
    ("bystander", "2024-03-01", "4.0000"),
    ("moved", "2024-04-01", "20.0000"),
]


@pytest.fixture
def fact(spark, tmp_path):
    table = StoredTable.of(spark, str(tmp_path), FACT_SALES)
    table.overwrite(create_df(spark, FACT_SALES, LINES))
    return table


def read_table_rows(table):
    return texts(table.read(), "order_line_key", "order_date", "sales_amount")


def list_partition_files(table, partition):
    return sorted(Path(table.path, partition).glob("*.parquet"))


def test_skewed_partition_is_split_into_sorted_non_overlapping_files(spark, fact):
    rows = [
        line(
            "2024-01-01",
            n,
            customer_key=f"c{n * 7 % 50:02}",
            product_key=f"p{n * 3 % 10}",
        )
        for n in range(2000)
    ]
    fact.overwrite(create_df(spark, FACT_SALES, rows))
    keys_per_file = sorted(
        [
            (row["customer_key"], row["product_key"])
            for row in pq.read_table(path).to_pylist()
        ]
        for path in list_partition_files(fact, "order_date=2024-01-01")
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 4 and len(keys) == 2000 and keys == sorted(keys)


def test_date_filter_prunes_partitions(fact):
    list_partition_files(fact, "order_date=2024-01-01")[0].write_text(
        "deliberately corrupted for this test"
    )
    march_df = fact.read().filter(col("order_date") >= date(2024, 3, 1))
    assert len(collect_tuples(march_df)) == 3
    assert "PartitionFilters: [isnotnull(order_date" in get_physical_plan(march_df)


def test_overwrite_drops_old_partitions_even_in_dynamic_mode(spark, fact):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        fact.overwrite(create_df(spark, FACT_SALES, LINES[:1]))
    assert read_table_rows(fact) == MERGED[:1]


def test_merge_skips_unaffected_partitions_and_is_idempotent(spark, fact):
    original_files = list_partition_files(fact, "order_date=2024-01-01")
    files_per_run = []
    for _ in range(2):
        merges.merge_lines(fact, create_df(spark, LINE_UPDATES, UPDATES))
        assert_same_rows(read_table_rows(fact), MERGED)
        files_per_run.append(sorted(fact.read().inputFiles()))
    assert (
        list_partition_files(fact, "order_date=2024-01-01") == original_files
        and files_per_run[0] == files_per_run[1]
    )


def test_merge_retry_recovers_partition_deleted_by_failed_write(
    spark, fact, monkeypatch
):
    def delete_partition_and_fail(*args, **kwargs):
        for path in list_partition_files(fact, "order_date=2024-03-01"):
            path.unlink()
        raise SimulatedFailure

    updates = create_df(spark, LINE_UPDATES, UPDATES)
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(StoredTable, "_write", delete_partition_and_fail)
        merges.merge_lines(fact, updates)
    merges.merge_lines(fact, updates)
    assert_same_rows(read_table_rows(fact), MERGED)


def test_merge_rejects_fact_not_partitioned_by_date(spark, tmp_path):
    unpartitioned = StoredTable.of(
        spark, write_tables(tmp_path, fact_sales=LINES), FACT_SALES
    )
    with pytest.raises(ValueError, match="not partitioned by order_date"):
        merges.merge_lines(unpartitioned, create_df(spark, LINE_UPDATES, UPDATES))
    assert len(read_table_rows(unpartitioned)) == len(LINES)


def test_seed_recovers_from_failure_but_does_not_overwrite_existing_table(
    spark, tmp_path
):
    table = StoredTable.of(spark, str(tmp_path), FACT_SALES)

    def create_dir_and_fail():
        Path(table.path).mkdir()
        raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        table.seed(create_dir_and_fail)
    table.seed(lambda: create_df(spark, FACT_SALES, LINES))
    Path(table.path, "_SUCCESS").unlink()
    table.seed(lambda: create_df(spark, FACT_SALES, []))
    assert len(read_table_rows(table)) == len(LINES)


@pytest.mark.parametrize(
    "job",
    [
        "create_warehouse",
        "store_star",
        "write_fact_partitioned",
        "quarantine_fact_lines",
        "sample_star_extract",
    ],
)
def test_job_refuses_to_overwrite_its_input(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, fact_sales=LINES)
    with pytest.raises(ValueError, match="its own input"):
        all_jobs()[job](spark, data_dir, output_dir=f"file://{data_dir}/")


def test_refresh_rewrites_only_changed_months_and_is_idempotent(spark, tmp_path):
    def refresh(name, updates):
        data_dir = write_tables(tmp_path / name, fact_sales=LINES, line_updates=updates)
        restated_df = refresh_monthly_rollup(spark, data_dir, str(tmp_path / "out"))
        return dict(
            texts(
                restated_df.filter("revenue_change != 0"),
                "sales_month",
                "revenue_change",
            )
        )

    def list_january_files():
        return sorted(
            tmp_path.glob("out/monthly_rollup/sales_month=2024-01-01/*.parquet")
        )

    assert refresh("early", UPDATES[1:2]) == {
        "2024-02-01": "-2.0000",
        "2024-05-01": "10.0000",
    }
    original_files = list_january_files()
    changes = {
        "2024-02-01": "-2.0000",
        "2024-03-01": "-6.0000",
        "2024-04-01": "20.0000",
    }
    assert refresh("all", UPDATES) == changes == refresh("stale", UPDATES[1:2])
    assert list_january_files() == original_files != []


def test_stale_batch_does_not_overwrite_newer_updates_or_restore_deleted_lines(
    spark, fact
):
    older_batch = [
        UPDATES[1],
        line("2024-03-01", 9, order_line_key="deleted", update_id=0, is_deleted=False),
    ]
    newer_batch = [UPDATES[0], *UPDATES[2:]]
    for batches in ([newer_batch, older_batch], [older_batch, newer_batch]):
        fact.overwrite(create_df(spark, FACT_SALES, LINES))
        for batch in batches:
            merges.merge_lines(fact, create_df(spark, LINE_UPDATES, batch))
        assert_same_rows(read_table_rows(fact), MERGED)


def test_interrupted_batch_is_applied_by_next_merge(spark, fact, monkeypatch):
    def raise_failure(*args):
        raise SimulatedFailure

    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(StoredTable, "rewrite", raise_failure)
        merges.merge_lines(fact, create_df(spark, LINE_UPDATES, UPDATES))
    merges.merge_lines(fact, create_df(spark, LINE_UPDATES, UPDATES[1:2]))
    assert_same_rows(read_table_rows(fact), MERGED)


def test_customer_merge_keeps_latest_name_across_runs(spark, tmp_path):
    customers = StoredTable.of(spark, str(tmp_path), DIM_CUSTOMERS)
    customers.overwrite(create_df(spark, DIM_CUSTOMERS, []))
    for update_id, name in [(2, "new"), (1, "old")]:
        update = {"update_id": update_id, "customer_key": "c", "customer_name": name}
        merges.merge_customers(customers, create_df(spark, CUSTOMER_UPDATES, [update]))
    assert collect_tuples(customers.read(), "customer_name") == [("new",)]


def test_month_layout_partitions_by_month_and_supports_pruning(spark, tmp_path):
    all_jobs()["write_fact_by_month"](
        spark, write_tables(tmp_path / "in", fact_sales=LINES), str(tmp_path)
    )
    table_path = tmp_path / "fact_sales.parquet"
    assert sorted(p.name for p in table_path.glob("*=*")) == [
        f"sales_month=2024-0{n}-01" for n in "123"
    ]
    next(table_path.glob("*02-01/*.parquet")).write_text(
        "deliberately corrupted for this test"
    )
    assert (
        len(
            collect_tuples(
                spark.read.parquet(str(table_path)).filter("sales_month = '2024-03-01'")
            )
        )
        == 3
    )


def test_customer_layout_writes_sorted_non_overlapping_files(spark, tmp_path):
    rows = [
        line(date(2024, 1, 1 + n % 28), n, customer_key=f"c{n * 7 % 50:02}")
        for n in range(2000)
    ]
    data_dir = write_tables(tmp_path / "in", fact_sales=rows)
    all_jobs()["write_fact_by_customer"](spark, data_dir, str(tmp_path))
    paths = tmp_path.glob("fact_sales.parquet/*.parquet")
    keys_per_file = sorted(
        pq.read_table(path)["customer_key"].to_pylist() for path in paths
    )
    assert len(keys_per_file) > 4 and sum(keys_per_file, []) == sorted(
        row["customer_key"] for row in rows
    )


@pytest.mark.parametrize(
    ("job", "folder", "amount"),
    [
        ("export_bi_extract", "bi_extract", "sales_amount"),
        ("dashboard_cube", "dashboard_cube", "revenue"),
    ],
)
def test_publishing_overwrites_previous_snapshot(spark, tmp_path, job, folder, amount):
    for value in (1, 2):
        data_dir = write_tables(
            tmp_path / f"in{value}", fact_sales=[line("2024-01-01", value)]
        )
        all_jobs()[job](spark, data_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / folder))
    assert set(collect_tuples(stored_df, amount)) == {(2,)}
    if job == "export_bi_extract":
        assert set(stored_df.columns) == {c for t in STAR_TABLES for c in t.columns} - {
            "date_key"
        }


def test_create_warehouse_infers_schema_from_input_files(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    path = tmp_path / "dim_products.parquet"
    pq.write_table(
        pq.read_table(path).select(["product_key", "unit_cost", "category"]), path
    )
    schema_df = all_jobs()["create_warehouse"](spark, data_dir).filter(
        "table_name = 'dim_products'"
    )
    assert collect_tuples(schema_df, "position", "column_name", "data_type") == [
        (1, "product_key", "STRING"),
        (2, "unit_cost", "NUMERIC"),
        (3, "category", "STRING"),
    ]


def test_merged_fact_and_rejected_updates_are_registered_in_catalog(
    spark, odd_dir, tmp_path
):
    merged_df = merge_line_updates(spark, odd_dir, str(tmp_path), "merged")
    assert_same_rows(
        collect_tuples(spark.table("merged.fact_sales"), *merged_df.columns),
        collect_tuples(merged_df),
    )
    reasons = {
        row.missing_columns for row in spark.table("merged.rejected_updates").collect()
    }
    assert reasons == set(FACT_SALES.required[1:])


def test_customer_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first = collect_tuples(
        upsert_dim_customers(spark, odd_dir, str(tmp_path), "upserted")
    )
    second = collect_tuples(
        upsert_dim_customers(spark, odd_dir, str(tmp_path), "upserted")
    )
    assert {row[-1] for row in first} == {"inserted", "updated", "unchanged"}
    assert {row[-1] for row in second} == {"unchanged"}
    assert_same_rows(
        collect_tuples(spark.table("upserted.dim_customers")),
        [row[:-1] for row in first],
    )


@pytest.mark.parametrize("namespace", ["first_session", "second_session"])
def test_create_tables_clears_existing_data_regardless_of_catalog_registration(
    spark, tmp_path, namespace
):
    existing = Warehouse.at(spark, str(tmp_path / "it's here"), "first_session")
    existing.write(FACT_SALES, create_df(spark, FACT_SALES, LINES))
    assert spark.table("first_session.fact_sales").count() == len(LINES)

    warehouse = Warehouse.at(spark, existing.location, namespace)
    warehouse.create_tables()
    assert collect_tuples(warehouse.describe(), "row_count") == [(0,)] * 43
    assert spark.catalog.getDatabase(namespace).description
    assert all(table.description for table in spark.catalog.listTables(namespace))
    columns = spark.catalog.listColumns(f"{namespace}.fact_sales")
    assert [column.name for column in columns if column.isPartition] == ["order_date"]


def test_namespace_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse.at(spark, str(tmp_path), "sales; SELECT 1")


def test_null_in_required_column_fails_validation(spark):
    with pytest.raises(ValidationFailed, match="fact_sales.order_date: 1"):
        enforce_required_columns(
            create_df(spark, FACT_SALES, [*LINES, line(None, 1)]), FACT_SALES
        )


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())

    with scratch_scope():
        assert materialize(materialized_df).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert materialized_df.count() == 3
