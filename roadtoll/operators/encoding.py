"""Categorical encodings fitted on the full dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.frequencies import unpivot_as_strings
from roadtoll.operators.joins import join_lookup
from roadtoll.operators.ordering import with_row_number
from roadtoll.workspace import checkpoint

NULL_CODE = -1


def factorize(
    df: DataFrame, output_cols: Mapping[str, str], order: Sequence[str]
) -> DataFrame:
    """Label-encode columns as 0, 1, 2, ...; ``output_cols`` maps input names to output names.

    Codes are assigned in order of first appearance, with rows sorted by ``order`` and then by
    the value as a string. Nulls are encoded as ``NULL_CODE``.
    """
    first_seen = (
        unpivot_as_strings(df, list(output_cols), keep=order)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.min(F.struct(*order)).alias("first_seen"))
    )
    codes = with_row_number(
        first_seen, ["first_seen", "value"], "code", by=["column_name"]
    )

    for input_col, output_col in output_cols.items():
        lookup = codes.filter(F.col("column_name") == input_col).select(
            F.col("value").alias("_text"), F.col("code").alias("_code")
        )
        df = (
            join_lookup(
                df.withColumn("_text", F.col(input_col).cast("string")),
                lookup,
                ["_text"],
            )
            .withColumn(output_col, F.coalesce("_code", F.lit(NULL_CODE)))
            .drop("_text", "_code")
        )
    return df


def with_inverse_frequency(
    df: DataFrame, output_cols: Mapping[str, str], total: float
) -> DataFrame:
    """Add inverse-frequency weight columns; ``output_cols`` maps input names to output names.

    The weights of all rows with the same value sum to ``total``. Null values get a null weight.
    """
    joint_counts = checkpoint(df.groupBy(*output_cols).count())
    for input_col, output_col in output_cols.items():
        weights = joint_counts.groupBy(input_col).agg(
            (total / F.sum("count")).alias(output_col)
        )
        df = join_lookup(df, weights, [input_col])
    return df
