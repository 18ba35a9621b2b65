"""Scalar p-values, critical values and test statistics for regression summaries."""

import math

import numpy as np

_BISECTION_ITERATIONS = 100
_MIN_OMNIBUS_ROWS = 8

# Double-exponential quadrature on [0, inf) (Takahasi and Mori, 1974), up to a constant factor.
_QUADRATURE_GRID = np.linspace(-4.5, 4.5, 577)
_QUADRATURE_NODES = np.exp(math.pi / 2 * np.sinh(_QUADRATURE_GRID))
_QUADRATURE_WEIGHTS = _QUADRATURE_NODES * np.cosh(_QUADRATURE_GRID)


def t_two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of ``t`` under Student's t-distribution.

    It is computed as a ratio of two integrals, which avoids the gamma function and is equally
    accurate for any degrees of freedom.
    """

    def integrate_tail(start: float) -> float:
        scale = (dof + start * start) / (dof * (1 + start))
        with np.errstate(over="ignore"):
            log_density = (
                -(dof + 1)
                / 2
                * np.log1p((start + scale * _QUADRATURE_NODES) ** 2 / dof)
            )
        return scale * float(_QUADRATURE_WEIGHTS @ np.exp(log_density))

    return (
        0.0
        if math.isinf(t * t)
        else min(integrate_tail(abs(t)) / integrate_tail(0), 1.0)
    )


def t_critical_value(confidence: float, dof: int) -> float:
    """Return the two-sided critical value of Student's t at the given confidence level."""
    low, high = 0.0, 1.0
    while t_two_sided_p_value(high, dof) > 1 - confidence:
        low, high = high, 2 * high
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        if t_two_sided_p_value(middle, dof) > 1 - confidence:
            low = middle
        else:
            high = middle
    return high


def f_test_p_value(f: float, model_dof: int, residual_dof: int) -> float:
    """Return the upper-tail probability of ``f`` under the F-distribution."""
    scaled_f = f * model_dof / residual_dof
    if scaled_f <= 0:
        return 1.0
    # Start from 0 or 1 model degrees of freedom and add one term per two more (DLMF 8.17.21).
    a, is_odd = residual_dof / 2, model_dof % 2
    p_value = (
        t_two_sided_p_value(math.sqrt(f * model_dof), residual_dof) if is_odd else 0.0
    )
    for b in (dof / 2 for dof in range(is_odd, model_dof, 2)):
        log_coeff = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b + 1)
        p_value += math.exp(
            log_coeff + b * math.log(scaled_f) - (a + b) * math.log1p(scaled_f)
        )
    return min(p_value, 1.0)


def omnibus_normality(n: int, skew: float, kurtosis: float) -> float | None:
    """Return the K-squared statistic of D'Agostino, Belanger and D'Agostino (1990).

    Returns None for fewer than eight rows.
    """
    if n < _MIN_OMNIBUS_ROWS:
        return None
    return _skew_z_score(n, skew) ** 2 + _kurtosis_z_score(n, kurtosis) ** 2


def _skew_z_score(n: int, skew: float) -> float:
    standardised = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess_kurtosis / (math.sqrt(4 + 2 * excess_kurtosis) + 2)
    return math.asinh(standardised * math.sqrt(w2_minus_1 / 2)) / math.sqrt(
        math.log1p(w2_minus_1) / 2
    )


def _kurtosis_z_score(n: int, kurtosis: float) -> float:
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    kurtosis_skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    kurtosis_skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / kurtosis_skew * (
        2 / kurtosis_skew + math.sqrt(1 + 4 / kurtosis_skew**2)
    )
    cube_root = math.cbrt((1 - 2 / a) / (1 + standardised * math.sqrt(2 / (a - 4))))
    return (1 - 2 / (9 * a) - cube_root) / math.sqrt(2 / (9 * a))
