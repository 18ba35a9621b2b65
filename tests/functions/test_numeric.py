import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtoll.functions import numeric
from roadtoll.functions.randomness import fingerprint, uniform_by_key
from tests.support import evaluate_column_function


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.135, 1.015, 2.675, -0.125, 1 / 3, 1e9 + 0.005]
    rounded = evaluate_column_function(
        spark, lambda x: numeric.round_half_even(x, 2), values, "double"
    )
    assert rounded == np.round(values, 2).tolist()


def test_safe_divide_returns_null_for_zero_divisor_and_avoids_negative_zero(spark):
    quotients = evaluate_column_function(
        spark, lambda x: numeric.safe_divide(F.lit(0), x), [0, None, -2], "int"
    )
    assert list(map(str, quotients)) == ["None", "None", "0.0"]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_column_function(spark, numeric.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_weighted_sum_does_not_overflow(spark):
    sums = evaluate_column_function(
        spark, lambda _: numeric.weighted_sum({"value": 3}), [2**31 - 1, None], "int"
    )
    assert sums == [3 * (2**31 - 1), None]


def test_digamma_satisfies_harmonic_number_identity(spark):
    arguments = [1, 2, 3, 10, 1000]
    expected = [sum(1 / i for i in range(1, x)) - np.euler_gamma for x in arguments]
    assert evaluate_column_function(
        spark, numeric.digamma, arguments, "int"
    ) == pytest.approx(expected, abs=1e-9)


def test_uniform_by_key_is_uniform_and_uncorrelated_across_seeds_and_salts(spark):
    random_columns = [
        uniform_by_key(["id"], 1, "a"),
        uniform_by_key(["id"], 1, "b"),
        uniform_by_key(["id"], 2, "a"),
    ]
    samples = np.array(spark.range(10_000).select("id", *random_columns).collect())
    assert np.abs(np.corrcoef(samples.T) - np.eye(4)).max() < 0.05
    assert np.abs(np.sort(samples[:, 1]) - np.linspace(0, 1, 10_000)).max() < 0.02


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 2
