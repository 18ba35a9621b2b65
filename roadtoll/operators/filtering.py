"""Filters that drop rows containing nulls."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[Column | str]) -> Column:
    return reduce(operator.and_, map(F.isnotnull, columns), F.lit(True))


def complete_cases(df: DataFrame) -> DataFrame:
    """Drop rows with any null. Unlike ``dropna``, this keeps NaN and allows predicate pushdown."""
    return df.filter(all_not_null(df.columns))
