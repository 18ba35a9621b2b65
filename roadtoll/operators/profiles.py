"""Descriptive statistics of columns, per group or for a whole table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.functions.numeric import snap_to_zero, sum_or_zero, integer_divide
from roadtoll.operators.ordering import with_group_totals
from roadtoll.operators.small_tables import create_literal_df

# The KLL sketch median is exact up to this many values, with a rank error within 0.1% beyond that.
MEDIAN_SKETCH_SIZE = 4096

# Distinct counts are exact up to 2 to this power, with a standard error of 0.8% beyond that.
DISTINCT_SKETCH_BITS = 14

# Per-task sketches are first merged into this many buckets, so that no single task merges them all.
SKETCH_LANES = 512


def describe_groups(df: DataFrame, group: str, measures: Sequence[str]) -> DataFrame:
    """Compute exact statistics of each measure's non-null values in each non-null group.

    Returns ``column_name``, ``value_count``, ``mean``, ``median``, ``std_dev`` (sample),
    ``min_value`` and ``max_value``. These are derived from a table of value counts, because Spark's
    built-in ``median`` holds all of a group's distinct values in one task's memory.
    """
    keys = [group, "column_name"]
    value = F.col("value")
    frequency = F.col("rows")
    n = F.col("rows_total")
    counts = (
        df.filter(F.col(group).isNotNull())
        .select(group, *(F.col(name).cast("double") for name in measures))
        .unpivot(group, list(measures), "column_name", "value")
        .groupBy(*keys, "value")
        .agg(F.count("value").alias("rows"))
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("rows_before") <= rank, value))

    mean = F.try_divide("value_total", n)
    median = (value_at(integer_divide(n - 1, 2)) + value_at(integer_divide(n, 2))) / 2
    sum_squares = F.sum(frequency * F.pow(value - mean, 2))
    std_dev = F.when(F.min(value) < F.max(value), F.sqrt(sum_squares / (n - 1))).when(
        n > 1, 0.0
    )
    return (
        with_group_totals(
            counts, {"rows": frequency, "value": value * frequency}, ["value"], keys
        )
        .groupBy(*keys, "rows_total")
        .agg(
            snap_to_zero(F.max(mean)).alias("mean"),
            median.alias("median"),
            std_dev.alias("std_dev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .withColumnRenamed("rows_total", "value_count")
    )


def approximate_medians(
    df: DataFrame, group: str, measures: Sequence[str]
) -> DataFrame:
    """Compute the exact count, min and max and an approximate median in a single pass.

    Returns one row per non-null group and measure with at least one non-null value.
    """
    agg_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.kll_sketch_agg_double(
                F.col(name).cast("double"), MEDIAN_SKETCH_SIZE
            ).alias("sketch"),
        )
        for name in measures
    )
    partials = _aggregate_by_task_bucket(
        df.filter(F.col(group).isNotNull()), [group], agg_structs
    )
    merged_sketch = F.kll_merge_agg_double("sketch", MEDIAN_SKETCH_SIZE)
    median = F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.5))
    return (
        partials.filter(F.col("value_count") > 0)
        .groupBy(group, "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            median.cast(partials.schema["min_value"].dataType).alias("approx_median"),
        )
    )


def approximate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_rows`` and Theta sketch ``approx_distinct``."""

    def build_agg_struct(name: str) -> Column:
        # Hash first to support all data types, and empty strings, which the sketch would skip.
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("rows"),
            F.theta_sketch_agg(hashed, DISTINCT_SKETCH_BITS).alias("sketch"),
        )

    # An empty input has no partial aggregates, but must still produce one row per column.
    column_names_df = create_literal_df(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    merged_sketch = F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    return (
        _aggregate_by_task_bucket(df, [], map(build_agg_struct, df.columns))
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero("rows").alias("non_null_rows"),
            F.theta_sketch_estimate(merged_sketch).alias("approx_distinct"),
        )
    )


def _aggregate_by_task_bucket(
    df: DataFrame, by: Sequence[str], agg_structs: Iterable[Column]
) -> DataFrame:
    """Return partial aggregates: one row per struct, group and bucket of input partitions."""
    return (
        df.withColumn("_lane", F.spark_partition_id() % SKETCH_LANES)
        .groupBy(*by, "_lane")
        .agg(F.array(*agg_structs).alias("summaries"))
        .select(*by, F.inline("summaries"))
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Report how many rows contain nulls, and in which columns.

    Returns one row per column with the table's ``total_rows`` and ``complete_rows``, the column's
    ``null_rows``, and ``only_null_rows``, the number of rows in which it is the only null column.
    """
    # Rows are counted by null pattern. A zero-count placeholder pattern handles empty input.
    placeholder_df = create_literal_df(
        df.sparkSession,
        [([False] * len(df.columns), 0)],
        "pattern array<boolean>, count bigint",
    )
    pattern_counts = df.groupBy(
        F.array(*map(F.isnull, df.columns)).alias("pattern")
    ).count()
    null_flags = F.map_from_arrays(F.lit(df.columns), "pattern")
    null_count = F.col("nulls")
    is_null = F.col("is_null")

    def count_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    return (
        pattern_counts.unionByName(placeholder_df)
        .withColumn("nulls", F.size(F.array_remove("pattern", False)))
        .select(
            "count",
            "nulls",
            F.explode_outer(null_flags).alias("column_name", "is_null"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            count_where(null_count == 0).alias("complete_rows"),
            count_where(is_null).alias("null_rows"),
            count_where(is_null & (null_count == 1)).alias("only_null_rows"),
        )
    )


def count_changes(df: DataFrame, new_values: Mapping[str, Column]) -> DataFrame:
    """Count the changed ``cells`` by ``column_name``, ``old_value`` and ``new_value``."""

    def diff_column(name: str, new: Column) -> Column:
        old = F.col(name)
        change_record = F.struct(
            F.lit(name).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), change_record)

    changes = F.array(*(diff_column(name, new) for name, new in new_values.items()))
    return (
        df.select(F.explode(changes).alias("change"))
        .filter(F.col("change").isNotNull())
        .groupBy("change.column_name", "change.old_value", "change.new_value")
        .agg(F.count("*").alias("cells"))
    )
