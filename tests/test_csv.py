import gzip
import json
import random

import pytest

from tests.odd_tables import VALID_FACT_RECORD, csv_lines
from tests.support import (
    assert_same_rows,
    create_df,
    line,
    settings,
    texts,
    collect_tuples,
)
from tillstar.plans.loading.csv_load import bad_records, parse_valid_records
from tillstar.plans.publishing.extracts import export_csv
from tillstar.schema import CSV_LINES, DIM_PRODUCTS, FACT_SALES, STAR_TABLES
from tillstar.sources.csv_files import land_csv_folder
from tillstar.sources.schema_files import schema_from_json, schema_to_json


def create_product_csv_lines(spark, records):
    return create_df(
        spark, CSV_LINES, csv_lines({("dim_products", "a.csv"): list(records)})
    )


def test_bad_records_report_first_error_and_leftmost_invalid_column(spark):
    # Synthetic, deliberately malformed records.
    cases = {
        'p,1,5" nail,,,1,1': ("quoting", None),
        'p,1,"open,,,1': ("quoting", None),
        "": ("field_count", None),
        "p,1,nail,,,1,1,": ("field_count", None),
        ",1,nail,,,1.23456,ten": ("bad_value", "unit_cost"),
        "p,1,nail,,,1, 1": ("bad_value", "standard_price"),
        '"",1,nail,,,1,1': ("missing_required", "product_key"),
    }
    actual = collect_tuples(
        bad_records(create_product_csv_lines(spark, cases)),
        "line_text",
        "reason",
        "column_name",
    )
    assert {text: (reason, column) for text, reason, column in actual} == cases


def test_parsing_preserves_valid_field_values(spark):
    lines_df = create_product_csv_lines(spark, ['p,007,"a, ""b"" \\", x ,"","-0.5",'])
    assert texts(
        parse_valid_records(lines_df, "dim_products", DIM_PRODUCTS.schema)
    ) == [(1, "p", "007", 'a, "b" \\', " x ", None, "-0.5000", None)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    # The target table must not be inferred from the input directory's own name.
    input_dir = tmp_path / "dim_date delivery"
    (input_dir / "dim_products").mkdir(parents=True)
    sales_lines = [f"line {n}" if n % 7 else "" for n in range(1, 3001)]
    (input_dir / "fact_sales_1.csv").write_text("\n".join(sales_lines) + "\n")
    (input_dir / "dim_products" / "part.csv.gz").write_bytes(
        gzip.compress(b"head\r\nbody\r\n")
    )
    (input_dir / "notes.csv").write_text("hello")
    (input_dir / "fact_sales_schema.json").write_text("[]")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        landing_df = land_csv_folder(spark, str(input_dir))
    expected = [
        ("fact_sales", "fact_sales_1.csv", n, t)
        for n, t in enumerate(sales_lines, start=1)
    ]
    expected += [
        ("dim_products", "dim_products/part.csv.gz", 1, "head"),
        ("dim_products", "dim_products/part.csv.gz", 2, "body"),
        ("", "notes.csv", 1, "hello"),
    ]
    assert_same_rows(collect_tuples(landing_df.drop("line_id")), expected)


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    rng = random.Random(5)
    fragments = [*',"\\\n\r\t #;0é𠮷\0\ufeff\u2028', "\r\n", "null", "\\N", '""']
    timestamps = [
        "2025-11-02 04:30:00.000001",
        "0001-01-02 00:00:00",
        "9999-12-30 23:59:59.5",
        None,
    ]
    rows = [
        line(
            rng.choice(["0001-01-01", "1582-10-10", "2024-02-29"]),
            rng.choice(["-99999999999999.9999", "0.0001", "100", None]),
            order_timestamp=rng.choice(timestamps),
            order_line_key="".join(rng.choices(fragments, k=rng.randrange(1, 5))),
            ship_mode="".join(rng.choices(fragments, k=rng.randrange(1, 5))),
        )
        for _ in range(3000)
    ]
    fact_df = create_df(spark, FACT_SALES, rows)
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        export_csv(fact_df.limit(5), str(tmp_path), "fact_sales")
        assert_same_rows(
            collect_tuples(export_csv(fact_df, str(tmp_path), "fact_sales")),
            collect_tuples(fact_df),
        )


def test_strict_loader_accepts_exported_csv(spark, tmp_path):
    record = dict(zip(FACT_SALES.columns, VALID_FACT_RECORD)) | {
        "ship_date": None,
        "quantity": 2,
    }
    fact_df = create_df(spark, FACT_SALES, [record])
    export_csv(fact_df, str(tmp_path), "fact_sales")
    loaded_df = parse_valid_records(
        land_csv_folder(spark, str(tmp_path)), "fact_sales", FACT_SALES.schema
    )
    assert collect_tuples(loaded_df.drop("line_id")) == collect_tuples(fact_df)


@pytest.mark.parametrize("table", STAR_TABLES, ids=lambda table: table.name)
def test_schema_round_trips_through_json(table):
    assert schema_from_json(schema_to_json(table.schema)) == table.schema


@pytest.mark.parametrize(
    "column", [{"type": "FLOAT"}, {"type": "STRING", "mode": "REPEATED"}]
)
def test_schema_from_json_rejects_unsupported_column(column):
    with pytest.raises(ValueError, match="price"):
        schema_from_json(json.dumps([{"name": "price", **column}]))


def test_export_limits_records_per_file_for_large_partition(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1).selectExpr("id", "'two\\nlines' AS note")
    exported_df = export_csv(df, str(tmp_path), "notes")
    grouped_by_file = exported_df.selectExpr(
        "input_file_name() AS file", "note"
    ).groupBy("file", "note")
    actual = sorted(collect_tuples(grouped_by_file.count(), "count", "note"))
    assert actual == [
        (row_count, "two\nlines") for row_count in (100_000, 250_000, 250_000)
    ]
