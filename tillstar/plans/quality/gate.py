"""Validation gate that combines all checks and stops a failing run before it publishes reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.money import coalesce_zero, round_amount, total, sum_or_zero
from tillstar.operators.reshape import any_of, alias_columns, union_all
from tillstar.plans.quality import checks
from tillstar.schema import FACT_SALES, RELATIONSHIPS, STAR_TABLES, Star


@dataclass(frozen=True)
class Expectations:
    """Expected date coverage and row counts. Tables not in ``exact_rows`` must be non-empty."""

    months_covered: int
    exact_rows: Mapping[str, int] = field(default_factory=dict)


class ValidationFailed(RuntimeError):
    """Raised when failed checks block reporting. ``violations`` maps each one to its count."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = dict(violations)
        summary = ", ".join(
            f"{name}: {count}" for name, count in sorted(violations.items())
        )
        super().__init__(f"Validation failed ({summary})")


def validate(star: Star, expectations: Expectations | None = None) -> DataFrame:
    """Return one row per check with its violation count and the overall ``gate_passed`` flag.

    Row counts and date coverage are checked only if ``expectations`` is provided.
    """
    conditions = checks.invalid_value_conditions()
    totals = [
        round_amount(sum_or_zero(name)) for name in ("sales_amount", "total_revenue")
    ]
    violations = {
        **{
            checks.ORPHAN_CHECKS[rel.fact_column]: _sum_where(
                col("link") == i, "orphans"
            )
            for i, rel in enumerate(RELATIONSHIPS)
        },
        **{
            name: coalesce_zero(F.sum(name)) for name in (*conditions, "duplicate_keys")
        },
        "revenue_reconciliation": (totals[0] != totals[1]).cast("long"),
    }
    # All checks share three scans of the fact table: by foreign key, by month and by line key.
    metrics = [
        checks.key_usage(star, "sales_amount").select(
            "link",
            when(col("matches") == 0, col("lines")).alias("orphans"),
            when(col("link") == 0, col("sales_amount")).alias("sales_amount"),
        ),
        star.fact_sales.groupBy(
            truncate_to_month("order_date").alias("sales_month")
        ).agg(
            *[count_if(cond).alias(name) for name, cond in conditions.items()],
            total("sales_amount").alias("total_revenue"),
            F.count("*").alias(FACT_SALES.name),
        ),
        checks.duplicate_keys(star).select(lit(1).alias("duplicate_keys")),
    ]
    if expectations:
        dimensions = [rel.dimension for rel in RELATIONSHIPS]
        metrics += [
            star[table].select(lit(1).alias(table.name)) for table in dimensions
        ]
        violations["row_counts"] = sum(
            _row_count_violation(t.name, expectations) for t in STAR_TABLES
        )
        coverage_mismatch = F.count("sales_month") != expectations.months_covered
        violations["date_coverage"] = coverage_mismatch.cast("long")
    all_passed = ~any_of(col(name) > 0 for name in violations)
    return (
        union_all(metrics)
        .agg(*alias_columns(violations))
        .withColumn("gate_passed", all_passed)
        .unpivot("gate_passed", list(violations), "check_name", "violation_count")
        .withColumn("passed", col("violation_count") == 0)
        .select("check_name", "violation_count", "passed", "gate_passed")
    )


def failed_checks(results: DataFrame) -> dict[str, int]:
    """Return the violation count of each failed check in the output of ``validate``."""
    return dict(
        results.filter(~col("passed")).select("check_name", "violation_count").collect()
    )


def require_checks_passed(results: DataFrame) -> None:
    """Raise ``ValidationFailed`` if any check in the output of ``validate`` failed."""
    if failed := failed_checks(results):
        raise ValidationFailed(failed)


def _sum_where(condition: Column, column: str) -> Column:
    return coalesce_zero(F.sum(when(condition, col(column))))


def _row_count_violation(table_name: str, expectations: Expectations) -> Column:
    actual = coalesce_zero(F.sum(table_name))
    expected = expectations.exact_rows.get(table_name)
    return (actual == 0 if expected is None else actual != expected).cast("long")
