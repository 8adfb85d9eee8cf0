"""Churn and revenue predictions for the months after a cutoff date.

The models are trained on features as of one horizon before the cutoff, with labels from the
horizon that ends at the cutoff. Later order lines only populate the actual outcome columns, so
no future data leaks into the predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    every,
    exp,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from tillstar.functions.dates import days_between
from tillstar.functions.money import sum_or_zero
from tillstar.operators.reshape import explode_rows
from tillstar.sources.scratch import materialize

# Half-life of the exponential decay applied to purchases in the activity feature.
HALF_LIFE_DAYS = 180
# Days added to a customer's history so that one recent purchase does not inflate the purchase rate.
PRIOR_DAYS = 90
# Pseudo-count of average purchases, so that one large purchase does not dominate a customer's mean.
PRIOR_PURCHASES = 3
RIDGE_PENALTY = 0.001
# Round coefficients so that results do not depend on task completion order.
COEFFICIENT_DECIMALS = 6

CHURN_FEATURES = ("activity", "overdue")
SPEND_FEATURES = ("activity", "overdue", "purchase_size")


def lapse_outlook(fact: DataFrame, cutoff: date, horizon_months: int = 6) -> DataFrame:
    """Return each buyer's probability of churn (no orders in the horizon) and actual outcome."""
    train_df, scoring_df = _build_snapshots(fact, cutoff, horizon_months)
    past_lines = fact.filter(col("order_date") <= cutoff)
    order_counts = past_lines.groupBy("customer_key").agg(
        count_distinct("order_id").alias("past_orders")
    )
    return scoring_df.join(order_counts, "customer_key").select(
        "customer_key",
        "recency_days",
        "past_orders",
        "lapsed",
        _churn_probability(train_df).alias("lapse_probability"),
    )


def value_outlook(fact: DataFrame, cutoff: date, horizon_months: int = 6) -> DataFrame:
    """Return each buyer's predicted and actual revenue within the horizon.

    The prediction is the retention probability times the expected spend if retained.
    """
    train_df, scoring_df = _build_snapshots(fact, cutoff, horizon_months)
    past_spend = greatest("past_revenue", lit(0))
    global_mean = scoring_df.agg(F.sum(past_spend) / F.sum("purchases")).first()[0] or 0
    smoothed_mean = (past_spend + PRIOR_PURCHASES * float(global_mean)) / (
        col("purchases") + PRIOR_PURCHASES
    )
    purchase_size = {"purchase_size": log1p(smoothed_mean)}

    retained_df = train_df.filter(col("actual_revenue") > 0).withColumns(purchase_size)
    log_spend = _fit_glm(retained_df, log("actual_revenue"), SPEND_FEATURES, "gaussian")
    spend = (
        smoothed_mean
        if log_spend is None
        else exp(log_spend) * _smearing_factor(retained_df, log_spend)
    )
    return scoring_df.withColumns(purchase_size).select(
        "customer_key",
        "past_revenue",
        "actual_revenue",
        ((1 - _churn_probability(train_df)) * spend).alias("predicted_revenue"),
    )


def _build_snapshots(
    fact: DataFrame, cutoff: date, horizon_months: int
) -> tuple[DataFrame, DataFrame]:
    """Build the training and scoring snapshots in a single pass.

    The training snapshot is as of one horizon before the cutoff, and the scoring snapshot as of
    the cutoff. Each contains all buyers up to that date, with their features and their outcomes
    over the following horizon. A purchase is a day on which the customer ordered.
    """

    def shift_cutoff(horizons: int) -> Column:
        return add_months(lit(cutoff) + 1, horizons * horizon_months) - 1

    periods = explode_rows(
        {"as_of": shift_cutoff(step), "until": shift_cutoff(step + 1)}
        for step in (-1, 0)
    )
    daily_revenue = (
        fact.filter(col("order_date") <= shift_cutoff(1))
        .groupBy("customer_key", "order_date")
        .agg(sum_or_zero("sales_amount").alias("revenue"))
        .select("*", periods)
        .filter(col("order_date") <= col("until"))
    )
    age_days = days_between("order_date", "as_of")
    is_past = age_days >= 0
    # Sum as decimals because floating-point sums depend on the order of addition.
    decay_weight = F.pow(0.5, age_days / HALF_LIFE_DAYS).cast("decimal(8,7)")
    snapshots = (
        daily_revenue.groupBy("customer_key", "as_of")
        .agg(
            count_if(is_past).alias("purchases"),
            F.min(when(is_past, age_days)).alias("recency_days"),
            F.max(age_days).alias("age_days"),
            F.sum(when(is_past, decay_weight)).alias("recent_purchases"),
            sum_or_zero(when(is_past, col("revenue"))).alias("past_revenue"),
            sum_or_zero(when(~is_past, col("revenue"))).alias("actual_revenue"),
            every(is_past).alias("lapsed"),
        )
        .filter(col("purchases") > 0)
    )
    purchase_rate = col("purchases") / (
        col("age_days") - col("recency_days") + PRIOR_DAYS
    )
    purchases_missed = purchase_rate * col("recency_days")
    features = {
        "activity": log1p("recent_purchases"),
        "overdue": log1p(purchases_missed),
    }
    snapshots = materialize(snapshots.withColumns(features))
    return snapshots.filter(col("as_of") < cutoff), snapshots.filter(
        col("as_of") == cutoff
    )


def _churn_probability(train_df: DataFrame) -> Column:
    log_odds = _fit_glm(train_df, col("lapsed"), CHURN_FEATURES, "binomial")
    if log_odds is not None:
        return 1 / (1 + exp(-log_odds))
    churned_count, total_count = train_df.agg(count_if("lapsed"), count("*")).first()
    return lit((churned_count + 1) / (total_count + 2))


def _smearing_factor(train_df: DataFrame, log_spend: Column) -> float:
    """Return the factor that converts a log-scale model's geometric mean to an arithmetic mean.

    This is Duan's smearing estimate. Without it, predictions would greatly underestimate revenue.
    """
    factor = train_df.agg(avg(col("actual_revenue") / exp(log_spend))).first()[0]
    return round(factor, COEFFICIENT_DECIMALS)


def _fit_glm(
    train_df: DataFrame, label: Column, features: Sequence[str], family: str
) -> Column | None:
    """Fit a GLM for ``label`` and return its linear predictor, or None if the label never varies."""
    labelled_df = train_df.select(label.cast("double").alias("label"), *features)
    if not labelled_df.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
        assembled_df
    )
    weights = [
        round(float(weight), COEFFICIENT_DECIMALS) for weight in model.coefficients
    ]
    intercept = lit(round(model.intercept, COEFFICIENT_DECIMALS))
    return sum(
        (col(name) * weight for name, weight in zip(features, weights)), intercept
    )
