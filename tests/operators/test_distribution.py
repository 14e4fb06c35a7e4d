"""Tests for quantiles and histograms, using NumPy as the reference."""

import numpy as np
import pytest

from flightlake.operators.distribution import (
    approximate_quantiles,
    exact_quantiles,
    histogram,
)
from tests.comparison import assert_rows_equal
from tests.made_up import INF, NAN, create_df

PROBABILITIES = [0.0, 0.25, 0.5, 0.9, 1.0]
NON_FINITE_VALUES = [None, NAN, INF, -INF]

_rng = np.random.default_rng(0)
SAMPLES = {
    "one value": [5.0],
    "four values": [1.0, 2.0, 3.0, 4.0],
    "mostly one value": [0.0] * 500 + [-0.0] * 500 + [-1.0, 1.0],
    "all in one band": (1e9 + np.arange(1_000) * 1e-3).tolist(),
    "every magnitude": (
        _rng.choice([-1, 1], 999) * 10 ** _rng.uniform(-300, 300, 999)
    ).tolist(),
    None: _rng.normal(200, 50, 5_000).round(2).tolist(),
}


def values(spark, numbers):
    return create_df(
        spark, "value double", zip([*numbers, *NON_FINITE_VALUES])
    ).repartition(4)


@pytest.mark.parametrize("values_per_task", [10, 100_000])
def test_exact_quantiles_interpolate_within_each_group(any_spark, values_per_task):
    rows = [
        (name, value)
        for name, sample in SAMPLES.items()
        for value in sample + NON_FINITE_VALUES
    ]
    df = create_df(any_spark, "name string, value double", [*rows, ("no value", NAN)])
    expected = [
        (name, probability, float(np.quantile(sample, probability)), len(sample))
        for name, sample in SAMPLES.items()
        for probability in PROBABILITIES
    ]
    quantiles_df = exact_quantiles(
        df, "value", PROBABILITIES, ["name"], values_per_task
    )
    assert_rows_equal(quantiles_df, expected)


def test_exact_quantiles_distinguish_adjacent_doubles(spark):
    adjacent_doubles = (1 + np.arange(101) * np.finfo(float).eps).tolist()
    median_df = exact_quantiles(
        values(spark, adjacent_doubles), "value", [0.5], values_per_task=10
    )
    assert median_df.first().quantile == adjacent_doubles[50]


@pytest.mark.parametrize("name", SAMPLES, ids=str)
def test_approximate_quantiles_return_observed_values_within_rank_error(spark, name):
    sorted_sample = np.sort(SAMPLES[name])
    estimates_df = approximate_quantiles(
        values(spark, SAMPLES[name]), "value", PROBABILITIES, 0.01
    )
    for probability, value, count in estimates_df.collect():
        ranks = np.flatnonzero(sorted_sample == value) + 1
        assert count == len(sorted_sample)
        assert np.abs(ranks - probability * count).min() <= 0.01 * count + 1


@pytest.mark.parametrize("probabilities", [[], [1.5]])
def test_exact_quantiles_reject_empty_or_out_of_range_probabilities(
    spark, probabilities
):
    with pytest.raises(ValueError, match="from 0 to 1"):
        exact_quantiles(values(spark, [1.0]), "value", probabilities)


@pytest.mark.parametrize(
    "sample", [[5.0, 5.0], [0.0, 1.0, 2.0, 8.0], _rng.normal(size=999)]
)
def test_histogram_bins_and_counts_match_numpy(spark, sample):
    counts, edges = (array.tolist() for array in np.histogram(sample, 40))
    expected = zip(range(1, 41), edges, edges[1:], counts)
    assert_rows_equal(histogram(values(spark, sample), "value", 40), expected)


def test_histogram_is_empty_without_finite_values(spark):
    assert_rows_equal(histogram(values(spark, []), "value", 40), [])
