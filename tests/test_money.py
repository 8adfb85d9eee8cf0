import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.support import settings, texts, collect_tuples
from tillstar.functions import labels, money


def pairs(spark, values):
    rows = [tuple(None if v is None else Decimal(v) for v in pair) for pair in values]
    return spark.createDataFrame(rows, "a decimal(28,4), b decimal(28,4)")


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = int(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(magnitude if value > 0 else -magnitude, 10**places)


def test_division_matches_exact_fractions_across_magnitudes(spark):
    rng = random.Random(1)

    def generate_amount():
        unscaled = rng.randrange(1, 10 ** rng.randrange(1, 21)) * rng.choice([1, -1])
        return Decimal(unscaled).scaleb(-4)

    values = [(generate_amount(), generate_amount()) for _ in range(2000)]
    # Values at or near a rounding midpoint, where double rounding gives the wrong result.
    values += [(f"12344999999999.999{digit}", "100000000000000") for digit in (8, 9)]
    values += [("12345000000000", "100000000000000"), ("-2.01", "2"), ("2.01", "-2")]
    result_df = pairs(spark, values).select(
        "a",
        "b",
        money.safe_divide("a", "b").alias("cents"),
        money.safe_divide("a", "b", places=4).alias("fine"),
        money.percent("a", "b").alias("percent"),
    )
    for a, b, quotient_2dp, quotient_4dp, percent in collect_tuples(result_df):
        exact = Fraction(a) / Fraction(b)
        assert quotient_2dp == round_half_away_from_zero(exact, 2)
        assert quotient_4dp == round_half_away_from_zero(exact, 4)
        assert percent == round_half_away_from_zero(100 * exact, 2)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_operand_or_zero_divisor_returns_null(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = pairs(spark, [("1", "0"), (None, "1"), ("1", None), ("0", "0")])
        assert collect_tuples(df.select(money.percent("a", "b"))) == [(None,)] * 4


def test_midpoint_difference_of_repeating_decimals_rounds_away_from_zero(spark):
    df = pairs(spark, [("19997", "60000"), ("20003", "60000")])
    one_third = money.high_precision_ratio(lit(1), lit(3))
    assert texts(
        df.select(
            money.to_percentage_points(
                one_third - money.high_precision_ratio("a", "b"), 2
            )
        )
    ) == [
        ("0.01",),
        ("-0.01",),
    ]


def test_growth_tier_uses_unrounded_growth_and_signed_base(spark):
    cases = {
        ("1099999999999999.9999", "1000000000000000"): "Tier 2: Stable Growth",
        ("1100000000000000", "1000000000000000"): "Tier 1: High Growth",
        ("90", "100"): "Tier 3: Mild Decline",
        ("89.9999", "100"): "Tier 4: At Risk",
        ("-110", "-100"): "Tier 1: High Growth",
        ("50", "-100"): "Tier 4: At Risk",
        ("50", "0"): "Tier 5: Baseline (No Prior Data)",
    }
    tiers_df = pairs(spark, cases).select(labels.growth_tier(col("a"), col("b")))
    assert [tier for (tier,) in collect_tuples(tiers_df)] == list(cases.values())
