"""Numeric column expressions with no built-in Spark equivalent."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes below this are treated as floating-point error.
ZERO_TOLERANCE = 1e-12

# Shift applied to the digamma argument so that the asymptotic series is accurate.
_DIGAMMA_SHIFT = 8

# Sums of up to this many terms are evaluated left to right, which matches NumPy's rounding.
_MAX_CHAIN_LENGTH = 7


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or null if any term is null."""
    terms = list(terms)
    if len(terms) <= _MAX_CHAIN_LENGTH:
        return reduce(operator.add, terms)
    # Pairwise summation keeps the expression tree shallow for any number of terms.
    middle = len(terms) // 2
    return sum_columns(terms[:middle]) + sum_columns(terms[middle:])


def weighted_sum(weights: Mapping[str, int]) -> Column:
    """Return the row-wise weighted sum of the named integer columns as a ``bigint``."""
    return sum_columns(
        F.col(name).cast("bigint") * weight for name, weight in weights.items()
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact over the full ``bigint`` range."""
    return F.call_function("div", dividend, F.lit(divisor))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is 0. Never returns negative zero."""
    return F.try_divide(numerator, denominator) + 0.0


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the binary value as NumPy does: 1.015 gives 1.01, whereas ``bround`` gives 1.02."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly 0."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def digamma(x: Column) -> Column:
    """Return the derivative of log-gamma at positive ``x``, accurate to about ten decimals."""
    shifted = x + float(_DIGAMMA_SHIFT)
    inv_sq = F.pow(shifted, -2)
    asymptotic = (
        F.ln(shifted)
        - 0.5 / shifted
        - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq / 252))
    )
    return asymptotic - sum_columns(
        1.0 / (x + float(step)) for step in range(_DIGAMMA_SHIFT)
    )
