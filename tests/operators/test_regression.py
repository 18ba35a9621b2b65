import math

import numpy as np
import pytest

from roadtoll.operators import distributions, trends
from roadtoll.operators.diagnostics import compute_diagnostics
from roadtoll.operators.regression import coefficient_table, fit_least_squares
from roadtoll.operators.small_tables import create_literal_df


def make_regression_df(spark, rows):
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    return create_literal_df(
        spark, indexed_rows, "id int, a double, b double, y double"
    )


def fit(df):
    return fit_least_squares(df, "y", {"model": ["a", "b"]})["model"]


@pytest.mark.parametrize("freedom", [1, 2, 7, 100, 5000, 5001, 10**5])
@pytest.mark.parametrize("t", [0.01, 1.4, 1.6, 4.0])
def test_t_p_value_matches_integrated_density(t, freedom):
    nodes, weights = np.polynomial.legendre.leggauss(80)
    scale = math.exp(math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2))
    density = (1 + (t * nodes) ** 2 / freedom) ** (-(freedom + 1) / 2)
    central_mass = t * (weights @ density) * scale / math.sqrt(freedom * math.pi)
    assert distributions.t_two_sided_p_value(-t, freedom) == pytest.approx(
        1 - central_mass, abs=2e-10
    )


@pytest.mark.parametrize("t", [1e-9, 0.5, 3.0, 30.0, 1e6])
def test_t_p_value_keeps_relative_accuracy_in_extreme_tails(t):
    exact_p_values = {
        1: 2 * math.atan(1 / t) / math.pi,
        10**18: math.erfc(t / math.sqrt(2)),
    }
    for dof, expected in exact_p_values.items():
        assert distributions.t_two_sided_p_value(t, dof) == pytest.approx(
            expected, rel=1e-11, abs=0
        )


def test_t_p_value_is_smooth_across_degrees_of_freedom():
    log_p_values = np.log(
        [distributions.t_two_sided_p_value(35.0, dof) for dof in range(4995, 5006)]
    )
    assert np.abs(np.diff(log_p_values, 4)).max() < 1e-10


def test_t_critical_values_match_reference_tables():
    critical_values = {
        1: 12.7062047,
        2: 4.3026527,
        10: 2.2281389,
        120: 1.9799304,
        10**12: 1.9599640,
    }
    for dof, expected in critical_values.items():
        assert distributions.t_critical_value(0.95, dof) == pytest.approx(
            expected, abs=1e-7
        )


def test_f_p_values_match_reference_tables():
    critical_values = {
        (1, 10): 4.9646,
        (2, 30): 3.3158,
        (3, 20): 3.0984,
        (6, 120): 2.1750,
    }
    for dofs, f in critical_values.items():
        assert distributions.f_test_p_value(f, *dofs) == pytest.approx(0.05, abs=1e-5)


def test_omnibus_statistic_matches_published_example_and_null_distribution():
    assert distributions.omnibus_normality(62, 1.0235, 4.5774) == pytest.approx(
        14.75, abs=0.01
    )
    assert distributions.omnibus_normality(7, 0.0, 3.0) is None
    samples = np.random.default_rng(1).normal(size=(4000, 100))
    z_scores = (samples - samples.mean(axis=1, keepdims=True)) / samples.std(
        axis=1, keepdims=True
    )
    statistics = [
        distributions.omnibus_normality(100, np.mean(z**3), np.mean(z**4))
        for z in z_scores
    ]
    assert np.mean(statistics) == pytest.approx(2, abs=0.1)


def test_fit_and_diagnostics_match_numpy(spark, as_if_large):
    rng = np.random.default_rng(1)
    design = np.column_stack([np.ones(60), rng.normal(1000, 1, 60), rng.random(60)])
    y = design @ [2, 0.5, -1] + rng.exponential(size=60)
    df = make_regression_df(
        spark, [*zip(design[:, 1], design[:, 2], y), (None, 1.0, 1.0), (1.0, 1.0, None)]
    )

    coefficients, (rss,), *_ = np.linalg.lstsq(design, y)
    std_errors = np.sqrt((np.linalg.pinv(design) ** 2).sum(axis=1) * rss / 57)
    terms = coefficient_table(spark, fit(df)).toPandas()
    assert list(terms.term) == ["intercept", "a", "b"] and set(terms.n) == {60}
    np.testing.assert_allclose(terms.coefficient, coefficients, rtol=1e-8)
    np.testing.assert_allclose(terms.t_value, coefficients / std_errors, rtol=1e-8)
    np.testing.assert_allclose(
        terms.ci_high - terms.ci_low, 2 * 2.0024655 * std_errors, rtol=1e-7
    )

    residuals = y - design @ coefficients
    summary = compute_diagnostics(df, fit(df), ["id"]).first()
    assert summary.durbin_watson == pytest.approx((np.diff(residuals) ** 2).sum() / rss)
    assert summary.condition_number == pytest.approx(np.linalg.cond(design), rel=1e-3)
    assert summary.residual_skew == pytest.approx(
        (residuals**3).mean() / residuals.std() ** 3
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 1.0, 5.0), (4.0, 4.0, 0.0)],
        [(n / 7, 0.1, n % 3) for n in range(50)],
        [(n / 7, 3 * n / 7 + 0.1, n % 3) for n in range(50)],
    ],
    ids=["no rows", "too few rows", "constant predictor", "dependent predictors"],
)
def test_degenerate_fit_returns_nulls(spark, rows):
    df = make_regression_df(spark, rows)
    for term in coefficient_table(spark, fit(df)).collect():
        assert term[1:] == (len(rows), *[None] * 7)
    assert compute_diagnostics(df, fit(df), ["id"]).first() == (len(rows), *[None] * 15)


@pytest.mark.parametrize("slope", [0.3, 0.0])
def test_perfect_fit_has_zero_std_error_and_null_test_statistics(spark, slope):
    df = make_regression_df(
        spark, [(n / 7, n % 3, 0.1 + slope * n / 7) for n in range(50)]
    )
    term = coefficient_table(spark, fit(df)).collect()[1]
    assert term.coefficient == term.ci_low == pytest.approx(slope)
    assert (term.std_error, term.t_value, term.p_value) == (0, None, None)
    assert compute_diagnostics(df, fit(df), ["id"]).first().r_squared is None


@pytest.fixture
def skewed_points(spark):
    rng = np.random.default_rng(2)
    x = rng.poisson(2, 800).astype(float)
    y = rng.binomial(4, 0.02 + 0.03 * x) / 4
    df = make_regression_df(spark, [(a, 0.1, b) for a, b in zip(x, y)])
    return x, y, trends.count_points(df, "y", ["a", "b"])


def test_trend_line_and_confidence_band_match_numpy(skewed_points):
    x, y, points_df = skewed_points
    result = trends.trend_lines(points_df).toPandas().sort_values("x")
    line = result[result.predictor == "a"]
    constant = result[result.predictor == "b"]
    coefficients, covariance = np.polyfit(x, y, 1, cov=True)
    design = np.column_stack([line.x, np.ones(len(line))])
    margin = 1.9629412 * np.sqrt(((design @ covariance) * design).sum(axis=1))
    np.testing.assert_allclose(line.fitted, design @ coefficients)
    np.testing.assert_allclose(line.band_high - line.fitted, margin, rtol=1e-6)
    np.testing.assert_allclose(
        line.mean_y, [y[x == x_value].mean() for x_value in line.x]
    )
    assert list(constant.rows) == [800] and constant[["slope", "band_low"]].isna().all(
        axis=None
    )


@pytest.mark.parametrize("points_per_block", [3, 1000])
def test_bootstrap_band_matches_row_resampling(
    skewed_points, monkeypatch, points_per_block
):
    monkeypatch.setattr(trends, "POINTS_PER_BLOCK", points_per_block)
    x, y, points_df = skewed_points
    result = (
        trends.bootstrap_bands(points_df).toPandas().sort_values(["predictor", "x"])
    )
    band = result[result.predictor == "a"]
    resamples = np.random.default_rng(3).integers(0, len(x), (8000, len(x)))
    predictions = [
        np.polyval(np.polyfit(x[idx], y[idx], 1), band.x) for idx in resamples
    ]
    low, high = np.percentile(predictions, [2.5, 97.5], axis=0)
    assert (abs(band.band_low - low) < 0.1 * (high - low)).all()
    assert (abs(band.band_high - high) < 0.1 * (high - low)).all()
    assert result[result.predictor == "b"].band_low.isna().all()

    repartitioned = (
        trends.bootstrap_bands(points_df.repartition(3))
        .toPandas()
        .sort_values(["predictor", "x"])
    )
    np.testing.assert_allclose(repartitioned.band_low, result.band_low, rtol=1e-9)
