import pytest

from tests.support import line, texts, write_tables
from tillstar import read_star
from tillstar.catalog import all_jobs
from tillstar.cli import VALIDATION_FAILED, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        fact_sales=[line("2020-01-31", 5), line("2020-02-01", 7)],
        dim_products=[{"product_key": "P", "category": "Garden Tools"}],
    )
    options = ["--categories", "Toys", "Garden Tools", "--start", "2020-02-01"]
    assert (
        main(
            [
                "sliced_monthly_growth",
                data_dir,
                *options,
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert texts(spark.read.parquet(str(tmp_path / "out")), "total_revenue") == [
        ("7.00",)
    ]


def test_start_date_only_filter_includes_all_categories_and_later_dates(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", fact_sales=[line("2020-01-31", 5), line("2030-02-01", 7)]
    )
    options = ["--start", "2020-02-01", "--save", str(tmp_path / "out")]
    assert main(["sliced_monthly_growth", data_dir, *options]) == 0
    assert texts(spark.read.parquet(str(tmp_path / "out")), "total_revenue") == [
        ("7.00",)
    ]


def test_load_without_csv_files_raises_and_leaves_warehouse_unchanged(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path / "warehouse", fact_sales=[line("2020-01-31", 5)]
    )
    (tmp_path / "wrong").mkdir()
    with pytest.raises(ValueError, match="No CSV file"):
        main(["csv_to_reports", str(tmp_path / "wrong"), "--output-dir", warehouse_dir])
    assert read_star(spark, warehouse_dir).fact_sales.count() == 1


def test_dry_run_cleans_up_namespace_and_preserves_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, fact_sales=[line("2020-01-31", 5)])
    namespaces = spark.catalog.listDatabases()
    assert main(["attach_star", data_dir]) == 0
    assert spark.catalog.listDatabases() == namespaces
    assert read_star(spark, data_dir).fact_sales.count() == 1


def test_validation_failure_prints_checks_and_returns_error_code(
    spark, odd_dir, capsys
):
    assert main(["validation_gate", odd_dir]) == VALIDATION_FAILED
    captured = capsys.readouterr()
    assert "revenue_reconciliation" in captured.out and "duplicate_keys" in captured.err
