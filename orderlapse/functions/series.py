"""Iterative algorithms on a daily time series that are hard to write as column expressions.

They run on executors, after Spark has aggregated the order lines to one value per day.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SigmaClipResult(NamedTuple):
    """Summary statistics of a series after outlier removal."""

    kept: int
    mean: float
    spread: float | None
    passes: int


def sigma_clip(values: Sequence[int], num_stddevs: int) -> SigmaClipResult:
    """Drop values more than ``num_stddevs`` standard deviations from the mean, until convergence.

    The comparison is squared and cross-multiplied to use exact integer arithmetic, so a value on
    the threshold is always kept.
    """
    iterations = 0
    while True:
        n, total = len(values), sum(values)
        scaled_variance = n * sum(value * value for value in values) - total * total
        threshold = num_stddevs**2 * n * scaled_variance
        inliers = [
            value for value in values if (n * value - total) ** 2 * (n - 1) <= threshold
        ]
        if len(inliers) == n:
            stddev = math.sqrt(scaled_variance / (n * (n - 1))) if n > 1 else None
            return SigmaClipResult(n, total / n, stddev, iterations)
        values, iterations = inliers, iterations + 1


def lagged_ewma(values: Sequence[float], span: int) -> list[float | None]:
    """Return the exponentially weighted moving average of the values preceding each position."""
    means = accumulate(
        values[:-1], lambda mean, x: (2 * x + (span - 1) * mean) / (span + 1)
    )
    return [None, *means]


def find_optimal_segments(
    values: Sequence[float], segments: int, shortest: int
) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` slices that minimize the within-segment sum of squares.

    Uses Bellman's dynamic programming algorithm, which finds the exact optimum.
    """
    length = len(values)
    if segments * shortest > length:
        raise ValueError(
            f"{length} values do not hold {segments} segments of {shortest}"
        )
    prefix_sums = np.concatenate(
        [[0.0], np.cumsum(np.asarray(values) - np.mean(values))]
    )
    gain = np.full((segments + 1, length + 1), -np.inf)
    gain[0, 0] = 0.0
    last_start = np.zeros_like(gain, dtype=int)
    for end in range(shortest, length + 1):
        starts = np.arange(end - shortest + 1)
        scores = gain[:-1, starts] + (prefix_sums[end] - prefix_sums[starts]) ** 2 / (
            end - starts
        )
        gain[1:, end], last_start[1:, end] = scores.max(axis=1), scores.argmax(axis=1)

    boundaries = [length]
    for remaining in range(segments, 0, -1):
        boundaries.insert(0, int(last_start[remaining, boundaries[0]]))
    return list(zip(boundaries, boundaries[1:]))
