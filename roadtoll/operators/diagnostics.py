"""Goodness-of-fit statistics and residual diagnostics for least-squares regression."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.numeric import sum_columns
from roadtoll.operators.distributions import f_test_p_value, omnibus_normality
from roadtoll.operators.ordering import SortKeys, with_lag_lead
from roadtoll.operators.regression import Fit
from roadtoll.operators.small_tables import create_literal_df

STATISTICS = (
    "r_squared",
    "adj_r_squared",
    "f_statistic",
    "log_likelihood",
    "aic",
    "bic",
    "residual_skew",
    "residual_kurtosis",
    "jarque_bera",
    "durbin_watson",
)
EXTENDED_STATISTICS = (
    "f_p_value",
    "jarque_bera_p_value",
    "omnibus",
    "omnibus_p_value",
    "condition_number",
)


def compute_diagnostics(df: DataFrame, fit: Fit, order: SortKeys) -> DataFrame:
    """Return one row with ``n`` and all statistics. ``df`` must be the training data of ``fit``.

    ``order`` is the row ordering used by the Durbin-Watson test for autocorrelation.
    The statistics are null if the fit is undefined or its residuals are all zero.
    """
    stats = {}
    if fit.solution is not None and fit.solution.residual_squares > 0:
        stats = _goodness_of_fit(fit) | _residual_statistics(df, fit, order)
    names = [*STATISTICS, *EXTENDED_STATISTICS]
    schema = ", ".join(["n bigint", *(f"{name} double" for name in names)])
    return create_literal_df(df.sparkSession, [(fit.n, *map(stats.get, names))], schema)


def _goodness_of_fit(fit: Fit) -> dict[str, float]:
    solution = fit.solution
    n = fit.n
    num_predictors = len(fit.predictors)
    rss = solution.residual_squares
    f_statistic = (
        (solution.total_squares - rss) / num_predictors / (rss / solution.freedom)
    )
    log_likelihood = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
    return {
        "r_squared": solution.r_squared,
        "adj_r_squared": 1 - (1 - solution.r_squared) * (n - 1) / solution.freedom,
        "f_statistic": f_statistic,
        "f_p_value": f_test_p_value(f_statistic, num_predictors, solution.freedom),
        "log_likelihood": log_likelihood,
        "aic": 2 * (num_predictors + 1) - 2 * log_likelihood,
        "bic": math.log(n) * (num_predictors + 1) - 2 * log_likelihood,
        "condition_number": solution.condition_number,
    }


def _residual_statistics(
    df: DataFrame, fit: Fit, order: SortKeys
) -> dict[str, float | None]:
    intercept, *slopes = fit.solution.coefficients.tolist()
    terms = (
        F.col(name) * slope for name, slope in zip(fit.predictors, slopes, strict=True)
    )
    residuals = (
        df.withColumn("residual", F.col(fit.target) - intercept - sum_columns(terms))
        .filter(F.isnotnull("residual"))
        .drop(fit.target, *fit.predictors)
    )
    diff = F.col("residual") - F.col("previous")
    skew, excess_kurtosis, sum_squared_diffs = (
        with_lag_lead(residuals, "residual", {"previous": -1}, order)
        .agg(F.skewness("residual"), F.kurtosis("residual"), F.sum(diff * diff))
        .first()
    )

    # Both normality statistics follow a chi-square distribution with two degrees of freedom.
    jarque_bera = fit.n / 6 * (skew**2 + excess_kurtosis**2 / 4)
    omnibus = omnibus_normality(fit.n, skew, excess_kurtosis + 3)
    return {
        "residual_skew": skew,
        "residual_kurtosis": excess_kurtosis + 3,
        "jarque_bera": jarque_bera,
        "jarque_bera_p_value": math.exp(-jarque_bera / 2),
        "omnibus": omnibus,
        "omnibus_p_value": None if omnibus is None else math.exp(-omnibus / 2),
        "durbin_watson": sum_squared_diffs / fit.solution.residual_squares,
    }
