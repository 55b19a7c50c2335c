"""Compare the time series functions with reference implementations."""

from fractions import Fraction
from itertools import combinations
from statistics import mean, pvariance, variance

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlapse.functions.series import find_optimal_segments, sigma_clip, lagged_ewma

deterministic_settings = settings(deadline=None, derandomize=True)


@deterministic_settings
@given(
    st.lists(st.integers(0, 9), min_size=1, max_size=60),
    st.lists(st.integers(), max_size=3),
)
def test_sigma_clip_matches_reference(inliers, outliers):
    samples, passes = [Fraction(value) for value in inliers * 3 + outliers], 0
    while clipped := [
        x for x in samples if (x - mean(samples)) ** 2 > 9 * variance(samples)
    ]:
        samples, passes = [x for x in samples if x not in clipped], passes + 1
    expected = (
        len(samples),
        float(mean(samples)),
        float(variance(samples)) ** 0.5,
        passes,
    )
    assert sigma_clip(inliers * 3 + outliers, 3) == pytest.approx(expected)


def test_sigma_clip_keeps_boundary_values_and_single_value():
    assert sigma_clip([0] * 17 + [-3, 3], 3) == (19, 0, 1, 0)
    assert sigma_clip([5], 3) == (1, 5, None, 0)


@deterministic_settings
@given(st.lists(st.integers(-(10**6), 10**6), min_size=1, max_size=50))
def test_lagged_ewma_matches_pandas(costs):
    expected = pd.Series(costs).ewm(span=28, adjust=False).mean().tolist()[:-1]
    assert lagged_ewma(costs, 28) == pytest.approx([None, *expected], abs=1e-6)


@deterministic_settings
@given(st.lists(st.integers(0, 50), min_size=6, max_size=14))
def test_segmentation_minimizes_squared_error(counts):
    def sum_squared_errors(slices):
        return sum(
            pvariance(counts[start:end]) * (end - start) for start, end in slices
        )

    candidates = [
        [(0, first), (first, second), (second, len(counts))]
        for first, second in combinations(range(2, len(counts) - 1), 2)
        if second - first >= 2
    ]
    actual = find_optimal_segments(counts, segments=3, shortest=2)
    assert actual in candidates
    assert sum_squared_errors(actual) == pytest.approx(
        min(map(sum_squared_errors, candidates))
    )


def test_segmentation_raises_when_series_is_too_short():
    with pytest.raises(ValueError):
        find_optimal_segments([1, 2, 3], segments=2, shortest=2)
