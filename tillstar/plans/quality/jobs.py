"""Data quality jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.quality import audits, checks, diagnostics, gate, profile
from tillstar.schema import DIM_DATE, DIM_PRODUCTS, FACT_SALES
from tillstar.sources.files import require_separate_dirs
from tillstar.sources.scratch import resolve_output_dir
from tillstar.sources.tables import read_as_written, read_fact, read_star


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table."""
    return checks.row_counts(read_star(spark, data_dir))


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows with no matching customer, product, location or date."""
    return checks.orphan_counts(read_star(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the fact, customer and product tables."""
    return checks.duplicate_keys(read_star(spark, data_dir))


def check_nulls_and_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and negative revenue in the fact columns that reports depend on."""
    return checks.count_invalid_values(read_fact(spark, data_dir))


def check_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue between the fact table and its monthly rollup, to the cent."""
    return checks.revenue_reconciliation(read_fact(spark, data_dir))


def check_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order date range and the number of months covered."""
    return checks.date_coverage(read_fact(spark, data_dir))


def validation_gate(
    spark: SparkSession,
    data_dir: str,
    months_covered: int = 24,
    calendar_days: int = 731,
) -> DataFrame:
    """Run all checks and return their results with an overall flag for whether reports may run."""
    expectations = gate.Expectations(months_covered, {DIM_DATE.name: calendar_days})
    return gate.validate(read_star(spark, data_dir), expectations)


def orphan_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan fact rows, flagged with the dimensions that they fail to match."""
    orphans = diagnostics.find_orphan_lines(read_star(spark, data_dir))
    return orphans.select(
        *FACT_SALES.required, "sales_amount", *diagnostics.ORPHAN_FLAGS.values()
    )


def report_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact rows and revenue that an inner join to each dimension drops or duplicates."""
    return diagnostics.measure_join_impact(read_star(spark, data_dir))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate dimension keys and the columns, if any, in which their rows differ."""
    return diagnostics.find_key_conflicts(read_star(spark, data_dir))


def quarantine_fact_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantine fact tables and return the quarantined rows with their reasons."""
    require_separate_dirs(spark, data_dir, output_dir)
    folder = resolve_output_dir(spark, output_dir)
    _, quarantine = diagnostics.quarantine_invalid_lines(
        read_star(spark, data_dir), folder
    )
    return quarantine.select(
        *FACT_SALES.required, "sales_amount", "profit_amount", "copies", "reasons"
    )


def profile_star_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every star schema column for nulls, blanks, padding, cardinality and skew."""
    return profile.profile_star(read_star(spark, data_dir)).drop("text_length")


def profit_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's booked profit with its revenue minus cost of goods."""
    products = read_as_written(spark, data_dir, DIM_PRODUCTS)
    return audits.reconcile_product_profit(read_fact(spark, data_dir), products)


def first_order_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose recorded first order date contradicts their purchases."""
    return audits.find_first_order_date_mismatches(read_star(spark, data_dir))
