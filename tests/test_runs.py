"""End-to-end pipeline tests from raw input to reports, plus output checks for other write jobs."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tests.odd_tables import csv_lines
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    connect_duckdb,
    create_df,
    line,
    settings,
    texts,
    collect_tuples,
    write_tables,
)
from tillstar import Warehouse, read_star
from tillstar.plans.loading import runs
from tillstar.plans.loading.csv_load import STANDARD_SCHEMAS
from tillstar.plans.loading.jobs import load_star_from_csv
from tillstar.plans.maintenance.jobs import updates_to_reports
from tillstar.plans.modeling import star_builder
from tillstar.plans.modeling.flat_export import (
    COLUMN_MAP,
    conform_lines,
    load_reject_conditions,
)
from tillstar.plans.modeling.jobs import (
    build_dim_products,
    flat_to_star,
    import_shop_csv,
)
from tillstar.plans.quality.diagnostics import quarantine_invalid_lines
from tillstar.plans.quality.gate import Expectations, ValidationFailed
from tillstar.plans.quality.jobs import profit_cost_reconciliation
from tillstar.schema import CSV_LINES, ORDER_EXPORT
from tillstar.streaming.jobs import stream_monthly_growth

FILES = {
    ("dim_date", "a.csv"): ["2023-01-31,,,,,,,,,"],
    ("dim_locations", "a.csv"): ["g,,,,,,"],
    ("dim_products", "a.csv"): ["p,,,Tools,,,"],
    ("dim_customers", "a.csv"): ["c,,Ada,,,"],
    ("fact_sales", "a.csv"): ["1,o,2023-01-31,,,c,p,g,,1,10,0,2"],
    # The second record is deliberately malformed, so the whole file must be rejected.
    ("fact_sales", "b.csv"): ["2,o,2023-01-31,,,c,p,g,,1,500,0,2", "3,o,yesterday"],
}
ORPHAN_FILE = {("fact_sales", "c.csv"): ["4,o,2023-01-31,,,stranger,p,g,,1,7,0,2"]}

VALID_ROW = {
    "ordered_at": "2020-03-31 23:30",
    "customer_no": 1,
    "sku": "s",
    "amount": 10,
    "profit": 1,
}
EXPORT = [
    {**VALID_ROW, "row_id": 1, "category": "Old"},
    {**VALID_ROW, "row_id": 2, "category": "New"},
    {**VALID_ROW, "row_id": 2, "category": "New"},
    {**VALID_ROW, "row_id": 3, "category": "Refunded", "amount": -10},
    {**VALID_ROW, "row_id": 4, "sku": None, "profit": None},
    {**VALID_ROW, "row_id": 4, "sku": None, "profit": None},
]


def run_csv(warehouse, files):
    lines = create_df(warehouse.spark, CSV_LINES, csv_lines(files))
    return texts(runs.run_from_csv(lines, STANDARD_SCHEMAS, warehouse))


def has_reports(warehouse):
    return warehouse.spark.catalog.tableExists(
        warehouse.qualified_name("monthly_revenue_growth")
    )


def test_interrupted_csv_run_succeeds_on_retry(spark, monkeypatch):
    def raise_failure(*args):
        raise SimulatedFailure

    warehouse = Warehouse.at(spark)
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(runs, "validate", raise_failure)
        run_csv(warehouse, FILES)
    log = run_csv(warehouse, FILES)

    assert ("load", "fact_sales", 1, "10.0000") in log
    assert [row[2:] for row in log if row[0] == "validate"] == [(0, None)] * 12
    assert [row[2:] for row in log if row[0] == "report"] == [(1, "10.0000")] * 3
    assert has_reports(warehouse)


def test_failed_validation_is_logged_and_blocks_publishing(spark):
    warehouse = Warehouse.at(spark)
    log = run_csv(warehouse, FILES | ORPHAN_FILE)
    assert ("validate", "orphan_customer_key", 1, None) in log
    assert {row[0] for row in log} == {"load", "validate"}
    assert not has_reports(warehouse)
    assert (
        collect_tuples(warehouse.table("validation"), "gate_passed") == [(False,)] * 12
    )


def test_flat_export_run_loads_or_quarantines_each_distinct_row_and_is_idempotent(
    spark,
):
    warehouse = Warehouse.at(spark)
    export = conform_lines(create_df(spark, ORDER_EXPORT, EXPORT))
    with pytest.raises(ValidationFailed, match="date_coverage"):
        runs.run_from_flat_export(
            export, warehouse, expectations=Expectations(months_covered=2)
        )
    assert not has_reports(warehouse)

    report = runs.run_from_flat_export(export, warehouse)["category_yoy_performance"]
    assert texts(report, "category", "category_revenue") == [("New", "20.00")]
    assert sorted(collect_tuples(warehouse.table("fact_sales"), "order_line_key")) == [
        ("-1",),
        ("-2",),
    ]
    assert sorted(
        collect_tuples(warehouse.table("quarantined_export"), "row_id", "reasons")
    ) == [
        (3, "negative_amount"),
        (4, "missing_product,null_profit"),
    ]


def test_batch_and_streaming_jobs_read_loaded_warehouse(spark):
    warehouse = Warehouse.at(spark)
    lines = conform_lines(
        create_df(spark, ORDER_EXPORT, [{**VALID_ROW, "row_id": 1, "quantity": 4}])
    )
    runs.store_flat_export(lines, load_reject_conditions(), warehouse)
    products = profit_cost_reconciliation(spark, warehouse.location)
    assert texts(products, "unit_cost") == [("2.2500",)]
    months = stream_monthly_growth(spark, warehouse.location)
    assert texts(months, "sales_month", "total_revenue") == [("2020-03-01", "10.00")]


def test_custom_source_columns_are_renamed_and_cast(spark):
    export = (
        create_df(spark, ORDER_EXPORT, EXPORT[:1])
        .drop("amount")
        .withColumn("Net", lit(19.99))
    )
    lines = conform_lines(export, {**COLUMN_MAP, "Net": "sales_amount"})
    actual = texts(lines, "customer_id", "order_date", "sales_amount")
    assert actual == [("1", "2020-03-31", "19.9900")]


def test_builds_star_schema_from_flat_csv_with_column_map(spark, tmp_path):
    column_map = {
        "Row ID": "row_id",
        "Order Date": "order_timestamp",
        "Sales": "sales_amount",
    }
    column_map |= {"Customer ID": "customer_id", "Product ID": "product_id"}
    other_columns = [
        c
        for c in ORDER_EXPORT.columns
        if COLUMN_MAP.get(c, c) not in column_map.values()
    ]
    records = [
        '9,2020-03-31,1.5,007,"5"" nail"',
        "10,2020-03-31T23:30:00-02:00,2,007,bolt",
    ]
    lines = [
        ",".join([*column_map, *other_columns]),
        *[record + "," * len(other_columns) for record in records],
    ]
    (tmp_path / "order_export.csv").write_text("\r\n".join(lines))
    (tmp_path / "names.json").write_text(json.dumps(COLUMN_MAP | column_map))

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        joined_df = flat_to_star(
            spark, str(tmp_path), column_map=str(tmp_path / "names.json")
        )
        actual = texts(
            joined_df, "order_date", "customer_id", "product_id", "sales_amount"
        )
    assert sorted(actual) == [
        ("2020-03-31", "007", '5" nail', "1.5000"),
        ("2020-04-01", "007", "bolt", "2.0000"),
    ]


@pytest.mark.parametrize("amount", [Decimal("1.23456"), 1e15, "ten"])
def test_lossy_or_invalid_amount_cast_raises(spark, amount):
    export = create_df(spark, ORDER_EXPORT, EXPORT[:1]).withColumn(
        "amount", lit(amount)
    )
    with pytest.raises(SparkRuntimeException, match="sales_amount does not fit"):
        conform_lines(export).collect()


@pytest.mark.parametrize(("start_month", "days_in_next"), [(1, 0), (4, 275), (12, 31)])
def test_fiscal_year_is_labeled_by_end_year(spark, start_month, days_in_next):
    lines = conform_lines(create_df(spark, ORDER_EXPORT, EXPORT))
    years = [
        year
        for (year,) in collect_tuples(
            star_builder.build_calendar(lines, start_month), "fiscal_year"
        )
    ]
    assert years == [2020] * (366 - days_in_next) + [2021] * days_in_next


def test_union_of_valid_and_quarantined_lines_equals_deduplicated_fact(
    spark, shop_dir, tmp_path
):
    valid_df, quarantined_df = quarantine_invalid_lines(
        read_star(spark, shop_dir), str(tmp_path)
    )
    valid_rows = collect_tuples(valid_df)
    distinct_rows = (
        connect_duckdb(shop_dir).sql("SELECT DISTINCT * FROM fact_sales").fetchall()
    )
    assert_same_rows(
        valid_rows + collect_tuples(quarantined_df, *valid_df.columns), distinct_rows
    )
    assert len({row[0] for row in valid_rows}) == len(valid_rows) > 0


def test_15_digit_price_is_stored_without_precision_loss(spark, tmp_path):
    sale = {
        **VALID_ROW,
        "row_id": 1,
        "quantity": 1,
        "amount": 2 * 10**13,
        "discount": "0.9",
    }
    data_dir = write_tables(tmp_path / "in", order_export=[sale])
    flat_to_star(spark, data_dir, str(tmp_path), "wide_prices")
    stored_df = read_star(spark, str(tmp_path)).dim_products
    assert collect_tuples(stored_df) == collect_tuples(
        build_dim_products(spark, data_dir)
    )
    assert texts(stored_df, "standard_price") == [("200000000000000.0000",)]


def test_file_matching_is_case_insensitive_and_logs_ignored_files(spark, tmp_path):
    (inbox := tmp_path / "in").mkdir()
    for name in [
        "fact_sales_1.csv",
        "fact_sales_2.CSV",
        "Fact_Sales_3.csv",
        "sales.csv",
        "fact_sales.zip",
    ]:
        (inbox / name).write_text("header\n1,o,2023-01-31,,,c,p,g,,1,10,0,2\n")
    log = load_star_from_csv(spark, str(inbox), str(tmp_path / "out"), "any_case")
    assert collect_tuples(log, "rows_loaded") == [(1,)] * 3
    ignored = dict(collect_tuples(spark.table("any_case.ignored_files")))
    assert ignored == {"sales.csv": "unknown_table", "fact_sales.zip": "not_csv"}


def test_import_parses_day_first_dates_and_quarantines_malformed_records(
    spark, tmp_path
):
    leading_columns = ["row_id", "ordered_at", "amount", "customer_no", "sku"]
    other_columns = [
        column for column in ORDER_EXPORT.columns if column not in leading_columns
    ]
    # All records but the first are deliberately malformed.
    records = [
        "1,31/07/2012,1.5,7,a",
        "2,07/31/2012,1,7,a",
        "3,31/07/2012,ten,7,a",
        "4,31/07/2012,1,7,a,x",
    ]
    lines = [
        ",".join([*leading_columns, *other_columns]),
        *[record + "," * len(other_columns) for record in records],
    ]
    (inbox := tmp_path / "in").mkdir()
    (inbox / "orders.csv").write_text("\n".join(lines))

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        result = import_shop_csv(
            spark, str(inbox), str(tmp_path / "out"), "shop", None, "dd/MM/yyyy"
        )
        assert texts(result, "order_date", "sales_amount") == [("2012-07-31", "1.5000")]
    assert dict(
        collect_tuples(spark.table("shop.unreadable_records"), "row_id", "reasons")
    ) == {
        "2": "unreadable_order_timestamp",
        "3": "unreadable_sales_amount",
        "4": "wrong_field_count",
    }


def test_refresh_releases_quarantined_line_for_late_arriving_customer(spark, tmp_path):
    star = {
        "fact_sales": [line("2024-01-01", 10, profit_amount=1)],
        "dim_products": [{"product_key": "P"}] * 2,
        "dim_locations": [{"location_key": "G"}],
        "dim_date": [{"date_key": "2024-01-01"}],
    }
    late_updates = {"customer_updates": [{"update_id": 1, "customer_key": "C"}]}
    for run_index, (tables, expected) in enumerate(
        [(star, []), (late_updates, [("C", "10.00")])]
    ):
        data_dir = write_tables(tmp_path / f"in{run_index}", **tables)
        report = updates_to_reports(spark, data_dir, str(tmp_path / "out"), "refreshed")
        assert texts(report, "customer_key", "lifetime_revenue") == expected
        assert spark.table("refreshed.quarantined_lines").count() == 1 - len(expected)
