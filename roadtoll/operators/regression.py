"""Ordinary least squares with an intercept.

A single aggregation computes the means and covariances for any number of models, which are then
solved on the driver. Unlike MLlib's solver, this reports an underdetermined fit as undefined.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roadtoll.operators.distributions import t_critical_value, t_two_sided_p_value
from roadtoll.operators.filtering import all_not_null
from roadtoll.operators.small_tables import create_literal_df

CONFIDENCE = 0.95

# A fraction of variance below this tolerance is rounding error and is treated as zero.
_NEGLIGIBLE_VARIANCE = 1e-13


@dataclass(frozen=True)
class Solution:
    """OLS coefficients (intercept first), their covariance matrix and the sums of squares."""

    coefficients: np.ndarray
    covariance: np.ndarray
    residual_squares: float
    total_squares: float
    freedom: int
    condition_number: float

    @property
    def r_squared(self) -> float | None:
        return (
            1 - self.residual_squares / self.total_squares
            if self.total_squares
            else None
        )


@dataclass(frozen=True)
class Fit:
    """A model fitted to ``n`` rows. Too few rows or dependent predictors leave no solution."""

    target: str
    predictors: tuple[str, ...]
    n: int
    solution: Solution | None


def fit_least_squares(
    df: DataFrame, target: str, models: Mapping[str, Sequence[str]]
) -> dict[str, Fit]:
    """Fit each named model on the rows where its predictors and the target are all non-null."""
    moments = df.agg(
        *(
            _aggregate_moments([*predictors, target]).alias(name)
            for name, predictors in models.items()
        )
    ).first()
    return {
        name: Fit(
            target,
            tuple(predictors),
            moments[name].n,
            _solve_from_moments(moments[name]),
        )
        for name, predictors in models.items()
    }


def _aggregate_moments(variables: Sequence[str]) -> Column:
    is_complete = all_not_null(variables)
    values = [F.when(is_complete, F.col(name).cast("double")) for name in variables]
    return F.struct(
        F.count_if(is_complete).alias("n"),
        F.array(*map(F.avg, values)).alias("means"),
        F.array(*(F.min(value) < F.max(value) for value in values)).alias("varies"),
        F.array(*(F.covar_pop(a, b) for a in values for b in values)).alias(
            "covariances"
        ),
    )


def _solve_from_moments(moments: Row) -> Solution | None:
    if moments.n == 0:
        return None
    nonconstant_mask = np.outer(moments.varies, moments.varies)
    scatter = (
        moments.n
        * np.reshape(moments.covariances, nonconstant_mask.shape)
        * nonconstant_mask
    )
    return solve_normal_equations(moments.n, np.array(moments.means), scatter)


def solve_normal_equations(
    n: int, means: np.ndarray, scatter: np.ndarray
) -> Solution | None:
    """Solve OLS from the means and scatter matrix (centred cross-products), with target last."""
    dof = n - len(means)
    norms = np.sqrt(np.diag(scatter)[:-1])
    if dof <= 0 or not norms.all():
        return None
    # Use correlations so that the collinearity check is scale-invariant.
    scales = np.outer(norms, norms)
    correlations = scatter[:-1, :-1] / scales
    if np.linalg.eigvalsh(correlations)[0] < _NEGLIGIBLE_VARIANCE:
        return None

    inverse = np.linalg.inv(correlations) / scales
    slopes = inverse @ scatter[:-1, -1]
    total_ss = float(scatter[-1, -1])
    residual_ss = total_ss - float(slopes @ scatter[:-1, -1])
    if residual_ss < _NEGLIGIBLE_VARIANCE * total_ss:
        residual_ss = 0.0

    jacobian = np.vstack([-means[:-1], np.eye(len(slopes))])
    unscaled_covariance = jacobian @ inverse @ jacobian.T
    unscaled_covariance[0, 0] += 1 / n
    return Solution(
        coefficients=np.array([means[-1] - slopes @ means[:-1], *slopes]),
        covariance=unscaled_covariance * residual_ss / dof,
        residual_squares=residual_ss,
        total_squares=total_ss,
        freedom=dof,
        condition_number=math.sqrt(np.linalg.cond(unscaled_covariance)),
    )


def coefficient_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return each term's estimate, standard error, t-test and 95% confidence interval."""
    terms = ("intercept", *fit.predictors)
    return create_literal_df(
        spark,
        [
            (term, fit.n, *_coefficient_statistics(fit.solution, index))
            for index, term in enumerate(terms)
        ],
        "term string, n bigint, coefficient double, std_error double, t_value double,"
        " p_value double, ci_low double, ci_high double, r_squared double",
    )


def _coefficient_statistics(solution: Solution | None, index: int) -> tuple:
    if solution is None:
        return (None,) * 7
    estimate = float(solution.coefficients[index])
    std_error = math.sqrt(solution.covariance[index, index])
    t_value = estimate / std_error if std_error else None
    p_value = t_two_sided_p_value(t_value, solution.freedom) if std_error else None
    margin = std_error * t_critical_value(CONFIDENCE, solution.freedom)
    interval = (estimate - margin, estimate + margin)
    return (estimate, std_error, t_value, p_value, *interval, solution.r_squared)
