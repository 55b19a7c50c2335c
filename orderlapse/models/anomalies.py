"""Detect days with unusually high or low rejection counts for each store."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    month,
    rint,
    signum,
    sqrt,
    to_date,
    weekday,
    when,
)

from orderlapse.functions.bounds import is_in_reporting_window
from orderlapse.functions.money import line_cost, sum_or_zero
from orderlapse.operators.classify import is_rejected, get_parent_shipment_id
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.scratch import materialize

# Prior strength: above this many expected rejections, a group's data outweighs the prior estimate.
PRIOR_REJECTIONS = 10.0
MAX_RATE = 0.99
RATE_FACTORS = ["month", "weekday", "load"]
# Consecutive days form an episode while rejection odds this many times higher or lower fit better.
EPISODE_ODDS_RATIO = 8.0


def store_days(
    items: DataFrame, headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Count assigned and later rejected shipments per store and day, excluding rejection stores.

    A store rejects a shipment by reassigning all or part of it to another store or to a rejection
    store. ``rejected_cost`` is the cost of the lines cancelled as a direct result.
    """
    parent_id = get_parent_shipment_id().alias("shipment_id")
    rejected_lines = items.filter(is_rejected(params)).select(
        parent_id, line_cost().alias("cost")
    )
    rejections = (
        rejected_lines.unionByName(headers.select(parent_id), allowMissingColumns=True)
        .groupBy("shipment_id")
        .agg(sum_or_zero("cost").alias("rejected_cost"))
    )
    assigned_shipments = (
        headers.filter(~col("str_id").isin(*params.rejection_stores))
        .groupBy("shipment_id", "str_id")
        .agg(F.min("do_created").alias("given_at"))
        .filter(is_in_reporting_window(col("given_at"), params))
    )
    return (
        assigned_shipments.join(rejections, "shipment_id", "left")
        .groupBy("str_id", to_date("given_at").alias("store_date"))
        .agg(
            F.count("*").alias("shipments"),
            F.count("rejected_cost").alias("rejections"),
            sum_or_zero("rejected_cost").alias("rejected_cost"),
        )
    )


def flag_anomalies(daily_stats: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Add ``expected_rejections``, a signed ``score`` in standard deviations, and ``is_anomaly``.

    The expected rejection rate is a product of sequentially fitted factors: first global factors
    for month, weekday and load (daily volume relative to the store's average), then factors per
    store, store-weekday and store-month. The score is the binomial deviance residual, scaled down
    for stores with overdispersed daily counts.

    Most stores have too few shipments for a single day to be significant, so consecutive days that
    deviate in the same direction are also scored as an episode. Each day gets the more extreme of
    its own score and its episode's.
    """
    store_window = Window.partitionBy("str_id")
    log2_load = rint(log2(col("shipments") / avg("shipments").over(store_window)))
    features = materialize(
        daily_stats.withColumns(
            {
                "month": month("store_date"),
                "weekday": weekday("store_date"),
                "load": greatest(least(log2_load, lit(2)), lit(-2)).cast("int"),
            }
        )
    )
    # At most 12 x 7 x 5 rows.
    factor_totals = features.groupBy(*RATE_FACTORS).agg(
        F.sum("shipments").alias("shipments"), F.sum("rejections").alias("rejections")
    )
    global_window = Window.partitionBy()
    base_rate = (F.sum("rejections").over(global_window) + 1) / (
        F.sum("shipments").over(global_window) + 2
    )
    global_rates = _refine(
        factor_totals.withColumn("rate", base_rate), [[name] for name in RATE_FACTORS]
    )
    fitted = _refine(
        features.join(
            broadcast(global_rates.select(*RATE_FACTORS, "rate")), RATE_FACTORS
        ),
        [["str_id"], ["str_id", "weekday"], ["str_id", "month"]],
    ).withColumn("expected_rejections", col("shipments") * col("rate"))

    residuals = fitted.withColumn("residual", _deviance_residual(col))
    for name, odds_ratio in (
        ("high_spell", EPISODE_ODDS_RATIO),
        ("low_spell", 1 / EPISODE_ODDS_RATIO),
    ):
        residuals = _with_episode_residual(residuals, name, odds_ratio)
    high = greatest("residual", "high_spell")
    low = least("residual", "low_spell")
    # Cap the squared residuals so that anomalies do not inflate the dispersion estimate.
    dispersion = avg(least(col("residual") ** 2, lit(threshold**2))).over(store_window)
    score = when(high >= -low, high).otherwise(low) / sqrt(
        greatest(dispersion, lit(1.0))
    )
    scored = residuals.select(
        *daily_stats.columns, "expected_rejections", score.alias("score")
    )
    return scored.withColumn("is_anomaly", F.abs("score") >= threshold)


def _refine(df: DataFrame, groupings: Sequence[Sequence[str]]) -> DataFrame:
    """Scale ``rate`` by the smoothed observed-to-expected ratio of each grouping in turn."""
    for keys in groupings:
        window = Window.partitionBy(*keys)
        observed = F.sum("rejections").over(window) + PRIOR_REJECTIONS
        expected = F.sum(col("shipments") * col("rate")).over(window) + PRIOR_REJECTIONS
        df = df.withColumn(
            "rate", least(col("rate") * observed / expected, lit(MAX_RATE))
        )
    return df


def _with_episode_residual(
    daily_stats: DataFrame, output_col: str, odds_ratio: float
) -> DataFrame:
    """Add the pooled residual of each day's episode, or null for days outside an episode.

    A day's evidence is the log-likelihood ratio (LLR) of rejecting at ``odds_ratio`` times the
    baseline odds. A day is in an episode if some run of days ending on it and some run starting
    on it both have a positive total LLR.
    """
    asc_window = Window.partitionBy("str_id").orderBy("store_date")
    desc_window = Window.partitionBy("str_id").orderBy(col("store_date").desc())
    log_normalizer = log1p(col("rate") * (odds_ratio - 1))
    llr = col("rejections") * math.log(odds_ratio) - col("shipments") * log_normalizer
    cum_llr = col("evidence")
    prev_cum_llr = col("evidence") - llr
    in_episode = (cum_llr > F.min(prev_cum_llr).over(asc_window)) & (
        F.max(cum_llr).over(desc_window) > prev_cum_llr
    )
    episode_window = Window.partitionBy("str_id", "inside", "spell")
    pooled_residual = _deviance_residual(
        lambda column: F.sum(column).over(episode_window)
    )
    return (
        daily_stats.withColumn("evidence", F.sum(llr).over(asc_window))
        .withColumn("inside", in_episode)
        .withColumn("spell", count_if(~col("inside")).over(asc_window))
        .withColumn(output_col, when(col("inside"), pooled_residual))
        .drop("evidence", "inside", "spell")
    )


def _deviance_residual(get_column: Callable[[str], Column]) -> Column:
    observed, expected, trials = map(
        get_column, ("rejections", "expected_rejections", "shipments")
    )

    def deviance_term(count: Column, mean: Column) -> Column:
        return when(count > 0, count * log(count / mean)).otherwise(0.0)

    deviance = 2 * (
        deviance_term(observed, expected)
        + deviance_term(trials - observed, trials - expected)
    )
    return signum(observed - expected) * sqrt(greatest(deviance, lit(0.0)))
