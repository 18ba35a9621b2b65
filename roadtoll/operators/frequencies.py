"""Value frequencies for multiple columns, computed in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.numeric import snap_to_zero, sum_or_zero
from roadtoll.operators.joins import join_lookup
from roadtoll.operators.ordering import with_row_number
from roadtoll.operators.small_tables import create_literal_df
from roadtoll.workspace import checkpoint


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, retaining ``keep``."""
    string_df = df.select(*keep, *(F.col(name).cast("string") for name in columns))
    return string_df.unpivot(list(keep), list(columns), "column_name", "value")


def compute_value_frequencies(
    df: DataFrame, columns: Sequence[str], populations: Mapping[str, Column]
) -> DataFrame:
    """Count each non-null value of ``columns`` per population, defined by a named row filter.

    Returns ``column_name``, ``value``, and per population ``<name>_count`` and ``<name>_share``.
    The share is relative to the population's non-null count for that column.
    """
    counts = checkpoint(
        unpivot_as_strings(
            df.withColumns(dict(populations)), columns, keep=list(populations)
        )
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(*(F.count_if(name).alias(f"{name}_count") for name in populations))
    )
    total_per_column = counts.groupBy("column_name").agg(
        *(F.sum(f"{name}_count").alias(name) for name in populations)
    )
    shares = {
        f"{name}_share": F.try_divide(f"{name}_count", name) for name in populations
    }
    with_totals = counts.join(F.broadcast(total_per_column), "column_name")
    return with_totals.withColumns(shares).drop(*populations)


def compute_entropies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``non_null_rows``, ``classes``, ``smallest_class``, ``entropy_bits`` per column."""
    class_sizes = (
        unpivot_as_strings(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("size"))
        .drop("value")
    )
    # Add a placeholder row per column so that all-null columns still appear in the result.
    placeholders = create_literal_df(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, size bigint",
    )
    size = F.col("size")
    num_rows = F.sum("size")
    num_classes = F.count("size")
    entropy = F.log2(num_rows) - F.sum(size * F.log2(size)) / num_rows
    return (
        class_sizes.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            sum_or_zero(size).alias("non_null_rows"),
            num_classes.alias("classes"),
            F.min(size).alias("smallest_class"),
            snap_to_zero(F.least(entropy, F.log2(num_classes))).alias("entropy_bits"),
        )
    )


def cross_tabulate(df: DataFrame, row: str, column: str, count_col: str) -> DataFrame:
    """Count each combination of two columns' values, with 0 for unobserved combinations.

    Rows with a null in either column are ignored. Only the two sets of distinct values are
    combined, so the cost of zero-filling is bounded by the size of the result.
    """
    counts = checkpoint(
        df.dropna(subset=[row, column])
        .groupBy(row, column)
        .agg(F.count("*").alias(count_col))
    )
    column_values = with_row_number(
        counts.select(column).distinct(), [column], "_heading"
    )
    column_indices = F.sequence(
        F.lit(0).cast("bigint"), F.lit(column_values.count() - 1)
    )
    grid = (
        counts.select(row).distinct().withColumn("_heading", F.explode(column_indices))
    )
    zeros = join_lookup(grid, column_values, ["_heading"]).select(
        row, column, F.lit(0).alias(count_col)
    )
    return (
        counts.unionByName(zeros)
        .groupBy(row, column)
        .agg(F.sum(count_col).alias(count_col))
    )
