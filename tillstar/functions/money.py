"""Exact decimal arithmetic for money.

Spark rounds every decimal quotient to the scale of its result type, which can be as low as six.
Rounding that again to cents, or comparing it with a threshold, gives wrong results near the
boundary: growth of 9.99996% would count as 10%. These expressions avoid the intermediate rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(28, 4)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def valid_discount(discount: Column | str) -> Column:
    """Return the discount if it is between 0 and 1, else null (e.g. 15 entered for 15%)."""
    return when(as_column(discount).between(0, 1), as_column(discount))


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce_zero(total(amount))


def round_amount(amount: Column | str, places: int = 2) -> Column:
    """Round an amount to ``places`` decimal places, with ties rounded away from zero."""
    return F.round(amount, places).cast(DecimalType(28, places))


def safe_divide(
    dividend: Column | str, divisor: Column | str, places: int = 2
) -> Column:
    """Divide and round once, to at most five decimal places. Return null for a zero divisor.

    Subtracting the remainder truncates the quotient to ``places + 1`` decimal places, so the
    extra digit alone determines the rounding.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be between 0 and 5, not {places}")
    scale_factor = lit(Decimal(10 ** (places + 1)))
    scaled_dividend = as_column(dividend) * scale_factor
    scaled_quotient = try_divide(
        scaled_dividend - try_mod(scaled_dividend, divisor), divisor
    )
    return round_amount(scaled_quotient / scale_factor, places)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, to two decimals; null if ``whole`` is 0."""
    return safe_divide(as_column(part) * 100, whole)


def growth_percent(current: Column | str, base: Column | str) -> Column:
    """Return the signed change from ``base`` to ``current`` as a percentage of ``base``."""
    return percent(as_column(current) - as_column(base), base)


def ratio_at_least(dividend: Column, divisor: Column, threshold: Decimal) -> Column:
    """Check if the exact ratio is at least ``threshold``; null if the ratio is undefined."""
    cutoff = divisor.cast(TOTAL_TYPE) * lit(threshold)
    return when(divisor > 0, dividend >= cutoff).when(divisor < 0, dividend <= cutoff)


def to_smallest_units(amount: Column | str) -> Column:
    """Convert an amount to integer ten-thousandths, so multiplication loses no precision."""
    return (as_column(amount) * 10**TOTAL_TYPE.scale).cast(DecimalType(38, 0))


def high_precision_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide to 18 decimal places, for sorting or further arithmetic; null for a zero divisor.

    The dividend must be below 10^16: narrowing its precision is what lets Spark keep that scale.
    """
    return try_divide(
        as_column(dividend).cast(DecimalType(20, 4)),
        as_column(divisor).cast(TOTAL_TYPE),
    )


def high_precision_product(left: Column, right: Column) -> Column:
    """Multiply two high-precision ratios below 10^10, to 17 decimals instead of Spark's six."""
    factor_type = DecimalType(28, 18)
    return left.cast(factor_type) * right.cast(factor_type)


def to_percentage_points(fraction: Column, places: int) -> Column:
    """Convert a fraction computed from high-precision ratios to rounded percentage points.

    The scale is reduced first to remove rounding error, so that an exact tie such as
    1/3 - 19997/60000 rounds correctly.
    """
    return round_amount(fraction.cast(DecimalType(34, 15)) * 100, places)
