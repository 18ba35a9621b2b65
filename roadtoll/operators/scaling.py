"""Min-max scaling, which gives columns equal weight in distance calculations."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadtoll.functions.numeric import snap_to_zero, finite


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def column_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with a struct per column, holding its finite ``min`` and ``max``."""
    values = {name: _null_if_non_finite(df, name) for name in columns}
    return df.agg(
        *(
            F.struct(F.min(value).alias("min"), F.max(value).alias("max")).alias(name)
            for name, value in values.items()
        )
    )


def scale_to_range(
    df: DataFrame, output_cols: Mapping[str, str], low: float = 0.0, high: float = 1.0
) -> DataFrame:
    """Scale columns to [low, high]. ``output_cols`` maps input column names to output names.

    A constant column becomes ``low``. NaN and infinite values become null.
    """
    bounds = column_bounds(df, list(output_cols)).first()

    def scale_column(name: str) -> Column:
        value = _null_if_non_finite(df, name)
        col_min, col_max = (bound or 0.0 for bound in bounds[name])
        if math.isinf(col_max - col_min):
            value = value / 2
            col_min = col_min / 2
            col_max = col_max / 2
        scaled = (value - col_min) / (col_max - col_min or 1.0)
        return (
            scaled
            if (low, high) == (0.0, 1.0)
            else snap_to_zero((high - low) * scaled + low)
        )

    return df.withColumns(
        {output: scale_column(name) for name, output in output_cols.items()}
    )


def _null_if_non_finite(df: DataFrame, name: str) -> Column:
    value = F.col(name).cast("double")
    return (
        finite(value)
        if df.schema[name].dataType.typeName() in ("float", "double")
        else value
    )
