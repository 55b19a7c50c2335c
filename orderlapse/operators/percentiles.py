"""Exact percentiles per group, without any task sorting a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from orderlapse.operators.joins import join_null_safe


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    band: int,
) -> DataFrame:
    """Return ``row_count`` and one column per entry in ``percentiles``, grouped by ``keys``.

    Uses the nearest-rank method: percentile p is the smallest value with at least p% of the rows
    at or below it. It is found from a histogram in two steps: cumulative counts over integer
    bands of width ``band`` locate the band containing it, then only that band's values are sorted.
    """
    histogram = df.groupBy(*keys, value.alias("value")).count()
    histogram = histogram.withColumn("band", floor(col("value") / band))

    group_window = Window.partitionBy(*keys)
    band_count = col("inside")
    count_below = col("below")
    band_filters = (
        _reaches_percentile(count_below + band_count, p)
        & ~_reaches_percentile(count_below, p)
        for p in percentiles.values()
    )
    target_bands = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum("count").alias("inside"))
        .withColumn(
            "below", F.sum(band_count).over(group_window.orderBy("band")) - band_count
        )
        .withColumn("row_count", F.sum(band_count).over(group_window))
        .filter(reduce(or_, band_filters))
    )

    cumulative_count = count_below + F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    percentile_aggs = (
        F.min(
            when(_reaches_percentile(col("covered"), percentile), col("value"))
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        join_null_safe(histogram, target_bands, [*keys, "band"])
        .withColumn("covered", cumulative_count)
        .groupBy(*keys, "row_count")
        .agg(*percentile_aggs)
    )


def _reaches_percentile(cumulative_count: Column, percentile: int) -> Column:
    return cumulative_count * 100 >= col("row_count") * percentile
