"""Report labels for growth, margins and customer value.

Classifiers take unrounded amounts rather than percentages, so a value that only rounds up to
10.00 does not meet the 10% threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

from tillstar.functions.money import ratio_at_least

Bands = Sequence[tuple[str, Decimal | None]]

# Dashboard labels with their minimum ratios, best first. The last band is the catch-all.
GROWTH_TIERS: Bands = (
    ("Tier 1: High Growth", Decimal("0.10")),
    ("Tier 2: Stable Growth", Decimal("0")),
    ("Tier 3: Mild Decline", Decimal("-0.10")),
    ("Tier 4: At Risk", None),
)
MARGIN_HEALTH: Bands = (
    ("Healthy Margin", Decimal("0.25")),
    ("Watch List", Decimal("0.10")),
    ("Thin Margin", Decimal("0")),
    ("Loss-Making", None),
)
YEARLY_TRENDS: Bands = (
    ("Accelerating", Decimal("0.15")),
    ("Steady", Decimal("0")),
    ("Declining", None),
)

# Dashboard labels used when there is no prior period to compare with.
NO_GROWTH_TIER = "Tier 5: Baseline (No Prior Data)"
NO_MONTHLY_TREND = "First Month On Record"
NO_YEARLY_TREND = "No Prior Year Data"

# Dashboard labels for the revenue quartiles, highest first.
VALUE_TIERS = (
    "VIP / Champion",
    "Loyal Customer",
    "Developing Customer",
    "At-Risk / Low Engagement",
)


def _classify_ratio(
    dividend: Column, divisor: Column, bands: Bands, fallback: str
) -> Column:
    label = when(dividend.isNull() | divisor.isNull() | (divisor == 0), fallback)
    for name, threshold in bands[:-1]:
        label = label.when(ratio_at_least(dividend, divisor, threshold), name)
    return label.otherwise(bands[-1][0])


def monthly_trend(revenue: Column, previous: Column) -> Column:
    """Classify the month-over-month revenue trend. A month with null revenue counts as flat."""
    return (
        when(previous.isNull(), NO_MONTHLY_TREND)
        .when(revenue > previous, "Growth")
        .when(revenue < previous, "Decline")
        .otherwise("Flat")
    )


def growth_tier(
    revenue: Column, previous: Column, bands: Bands = GROWTH_TIERS
) -> Column:
    """Classify the growth from ``previous`` to ``revenue`` into a performance tier."""
    return _classify_ratio(revenue - previous, previous, bands, NO_GROWTH_TIER)


def yearly_trend(
    revenue: Column, previous: Column, bands: Bands = YEARLY_TRENDS
) -> Column:
    """Classify year-over-year revenue growth."""
    return _classify_ratio(revenue - previous, previous, bands, NO_YEARLY_TREND)


def margin_health(
    profit: Column, revenue: Column, bands: Bands = MARGIN_HEALTH
) -> Column:
    """Classify gross margin health. A margin that cannot be computed gets the worst label."""
    return _classify_ratio(profit, revenue, bands, bands[-1][0])


def value_tier(quartile: Column, tiers: Sequence[str] = VALUE_TIERS) -> Column:
    """Map a revenue quartile to its tier label. Null or out-of-range values get the last tier."""
    return coalesce(get(lit(list(tiers)), (quartile - 1).cast("int")), lit(tiers[-1]))
