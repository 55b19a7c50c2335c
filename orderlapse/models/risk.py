"""Risk models for order cancellation and shipment non-collection.

Both are logistic regressions on bucketized features. Rows in the same buckets have identical
feature vectors, so a single pass aggregates any amount of history into a bounded table of counts.
Training iterates over that table only, and scoring is a plain column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log2,
    rint,
    xxhash64,
    zeroifnull,
)

from orderlapse.functions.clock import timestamp_ntz_literal
from orderlapse.operators.classify import is_not_collected, matches_any_rule
from orderlapse.operators.joins import broadcast_if_small
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.scratch import materialize

# Basket features and their upper bounds; larger values are clamped.
BASKET_LIMITS = {
    "lines_band": 16,
    "value_band": 4096,
    "price_band": 1024,
    "quantity_band": 8,
}
BASKET_FEATURES = tuple(BASKET_LIMITS)
# Keeps the fit well defined when a feature is constant or perfectly separates the classes.
RIDGE_PENALTY = 1e-3
# A store's own history outweighs the prior once its expected non-collections exceed this count.
STORE_PRIOR_LOSSES = 3.0
HOURS_PER_BUCKET = 4


def cancellation_risk(
    items: DataFrame, train_before: date, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Train on orders placed before ``train_before`` and score the remaining orders.

    Uses only features available at checkout: basket size, basket value and time of day.
    """
    orders = materialize(
        items.groupBy("external_order_id")
        .agg(
            F.min("order_date").alias("ordered_at"),
            (count_if(matches_any_rule(params)) > 0).alias("was_cancelled"),
            *_bucketize_basket_features(),
        )
        .filter(col("ordered_at").isNotNull())
    )
    hour = F.hour("ordered_at")
    hour_buckets = {
        f"from_hour_{start}": hour.between(start, start + HOURS_PER_BUCKET - 1).cast(
            "int"
        )
        for start in range(HOURS_PER_BUCKET, 24, HOURS_PER_BUCKET)
    }
    orders = orders.withColumns(hour_buckets)
    feature_cols = [*BASKET_FEATURES, *hour_buckets]
    is_training = col("ordered_at") < timestamp_ntz_literal(train_before)

    log_odds = fit_log_odds(
        _count_outcomes(orders.filter(is_training), feature_cols, "was_cancelled"),
        feature_cols,
    )
    return orders.filter(~is_training).select(
        "external_order_id",
        "ordered_at",
        "was_cancelled",
        _sigmoid(log_odds).alias("risk"),
    )


def non_collection_risk(
    items: DataFrame, train_before: date, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Train on collection shipments created before ``train_before`` and score the remaining ones.

    Basket features give the base log-odds. A per-store offset then adjusts them by the ratio of
    observed to expected non-collections, shrunk toward zero for stores with little history.
    """
    ready_items = items.filter(
        (col("quantity_ready_to_collect") > 0)
        & ~col("str_id").isin(*params.rejection_stores)
    )
    shipments = materialize(
        ready_items.groupBy("shipment_id")
        .agg(
            F.min("do_created").alias("created_at"),
            (count_if(is_not_collected(params)) > 0).alias("not_collected"),
            # Hash the store ID, because min() on a string would force a sort-based aggregation.
            F.min(xxhash64("str_id")).alias("store"),
            *_bucketize_basket_features(),
        )
        .filter(col("created_at").isNotNull())
    )
    is_training = col("created_at") < timestamp_ntz_literal(train_before)
    outcome_counts = materialize(
        _count_outcomes(
            shipments.filter(is_training), ["store", *BASKET_FEATURES], "not_collected"
        )
    )

    log_odds = fit_log_odds(outcome_counts, BASKET_FEATURES)
    expected_events = F.sum(col("cases") * _sigmoid(log_odds))
    offset = log(
        (F.sum("events") + STORE_PRIOR_LOSSES) / (expected_events + STORE_PRIOR_LOSSES)
    )
    store_offsets = outcome_counts.groupBy("store").agg(offset.alias("store_shift"))

    risk = _sigmoid(log_odds + zeroifnull("store_shift"))
    return (
        shipments.filter(~is_training)
        .join(broadcast_if_small(store_offsets), "store", "left")
        .select("shipment_id", "created_at", "not_collected", risk.alias("risk"))
    )


def fit_log_odds(outcome_counts: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a binomial GLM to ``events`` out of ``cases`` and return the log-odds expression."""
    bucket_counts = materialize(
        outcome_counts.groupBy(*feature_cols).agg(
            F.sum("cases").alias("cases"), F.sum("events").alias("events")
        )
    )
    cases, events = (
        count or 0
        for count in bucket_counts.agg(F.sum("cases"), F.sum("events")).first()
    )
    if events in (0, cases):
        # With no training data or only one class, fall back to the smoothed base rate.
        return log(lit((events + 1) / (cases - events + 1)))

    training_data = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(bucket_counts.withColumn("label", col("events") / col("cases")))
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="cases", regParam=RIDGE_PENALTY
    ).fit(training_data)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _bucketize_basket_features() -> list[Column]:
    price = col("unit_price").cast("double")
    quantity = col("quantity")
    aggregates = {
        "lines_band": F.count("*"),
        # Round first so the floating-point sum is order-independent and the bucket is deterministic.
        "value_band": F.sum(rint(price * quantity)),
        "price_band": F.max(price),
        "quantity_band": F.max(quantity),
    }
    return [
        _log_bucket(aggregates[name], limit).alias(name)
        for name, limit in BASKET_LIMITS.items()
    ]


def _log_bucket(value: Column, limit: int) -> Column:
    """Bucketize from 1 to ``limit`` with two buckets per doubling; nulls go in the lowest bucket."""
    clamped = least(greatest(value, lit(1)), lit(limit))
    return rint(2 * log2(clamped)).cast("int")


def _count_outcomes(df: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("cases"), count_if(label_col).alias("events")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
