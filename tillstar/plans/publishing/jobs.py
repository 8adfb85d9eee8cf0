"""Dashboard and export jobs over a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillstar.functions.money import total, sum_or_zero
from tillstar.operators.reshape import union_all
from tillstar.plans.publishing import dashboard, extracts
from tillstar.plans.publishing.reports import REPORTS, filter_star
from tillstar.plans.quality.profile import profile_star
from tillstar.schema import DIM_PRODUCTS
from tillstar.session import preferring, run_concurrently
from tillstar.sources.files import require_separate_dirs
from tillstar.sources.scratch import resolve_output_dir
from tillstar.sources.stored import store
from tillstar.sources.tables import read_fact, read_star, read_table

# The dashboard's default filter: (categories, start date, end date).
DEFAULT_FILTER = (("Devices", "Seating"), date(2024, 3, 15), date(2025, 8, 20))


def headline_kpis(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Return one row of KPIs: revenue, growth, margin, top quartile and weakest category."""
    return dashboard.compute_headline_kpis(read_star(spark, data_dir), year)


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write totals and exact counts for every month, category, region and segment filter."""
    cube = dashboard.build_filter_cube(read_star(spark, data_dir))
    return store(cube, f"{resolve_output_dir(spark, output_dir)}/dashboard_cube")


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct customers and orders per category and period."""
    products = read_table(spark, data_dir, DIM_PRODUCTS)
    sketches = dashboard.monthly_sketches(read_fact(spark, data_dir), products)
    stored = store(
        sketches, f"{resolve_output_dir(spark, output_dir)}/monthly_sketches"
    )
    return dashboard.estimate_distinct_counts(stored)


def sliced_report(
    spark: SparkSession,
    data_dir: str,
    report: str = "category_yoy_performance",
    categories: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Run one of the three standard reports, filtered by category and date range.

    Omitted filters are not applied. If all three are omitted, ``DEFAULT_FILTER`` is used.
    """
    if (categories, start, end) == (None, None, None):
        categories, start, end = DEFAULT_FILTER
    if report not in REPORTS:
        raise ValueError(f"Unknown report {report}; choose from {', '.join(REPORTS)}")
    return REPORTS[report].build(
        filter_star(read_star(spark, data_dir), categories, start, end)
    )


def sliced_monthly_growth(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Run the monthly growth report, filtered by category and date range."""
    return sliced_report(
        spark, data_dir, "monthly_revenue_growth", categories, start, end
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact row with its customer, product, location and date attributes."""
    return extracts.denormalise_star(read_star(spark, data_dir))


def export_bi_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalised snapshot of the star schema and read back its most used columns."""
    denormalised = extracts.denormalise_star(read_star(spark, data_dir))
    with preferring(spark, extracts.DENORMALISED_ENCODING):
        stored = store(
            denormalised, f"{resolve_output_dir(spark, output_dir)}/bi_extract"
        )
    return stored.select(
        "order_line_key",
        "order_id",
        "order_date",
        "fiscal_year",
        "is_weekend",
        "customer_key",
        "customer_name",
        "segment",
        "product_key",
        "category",
        "sub_category",
        "location_key",
        "region",
        "postal_code",
        "quantity",
        "sales_amount",
        "profit_amount",
    )


def export_star_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all tables as CSV with schema files and profile every column as read back."""
    read_back = extracts.export_star(
        read_star(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return profile_star(read_back).drop("blank_count", "padded_count", "top_value_rows")


def export_reports_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three reports as CSV with schema files and return the output's control totals."""
    star = read_star(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)

    def export_report(name: str) -> DataFrame:
        return extracts.export_csv(REPORTS[name].build(star), folder, name).agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            total(REPORTS[name].revenue_column).alias("revenue"),
        )

    return union_all(
        run_concurrently(spark, [partial(export_report, name) for name in REPORTS])
    )


def sample_star_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a deterministic sample of full customer histories and flag which buyers it includes."""
    require_separate_dirs(spark, data_dir, output_dir)
    star = read_star(spark, data_dir)
    extracts.write_sample(star, resolve_output_dir(spark, output_dir), fraction, seed)
    return star.fact_sales.groupBy("customer_key").agg(
        count("*").alias("line_count"),
        sum_or_zero("sales_amount").alias("revenue"),
        extracts.is_sampled(fraction, seed).alias("sampled"),
    )
