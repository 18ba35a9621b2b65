"""Row numbers, running totals and lag/lead over groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows
instead, compute within each partition, and combine the results using per-partition offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadtoll.functions.numeric import integer_divide
from roadtoll.operators.joins import join_lookup
from roadtoll.workspace import checkpoint

BLOCK = "_block"
PLACE = "_place"

# Number of consecutive rows per window partition when computing lag/lead.
NEIGHBOURHOOD_ROWS = 20_000

_IS_SPLIT = "_is_split"
_OFFSET = "_offset"
_SIZE = "_size"
_POSITION = "_position"

SortKeys = Sequence[Column | str]


def range_partition_and_sort(df: DataFrame, order: SortKeys) -> DataFrame:
    """Sort globally, adding the partition ID as ``BLOCK`` and a sequential row ID as ``PLACE``.

    Range boundaries come from a random sample, so the result is checkpointed to ensure that every
    later pass sees the same partitions.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        ordered.withColumns(
            {BLOCK: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}
        )
    )


def with_row_number(
    df: DataFrame, order: SortKeys, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number per group, in the given order. Group keys must not be null."""
    return with_presorted_row_number(
        range_partition_and_sort(df, [*by, *order]), name, by
    )


def with_presorted_row_number(
    sorted_df: DataFrame, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers to the output of ``range_partition_and_sort`` without reshuffling it."""
    sizes = sorted_df.groupBy(*by, BLOCK).agg(
        F.count("*").alias(_SIZE), F.min(PLACE).alias(PLACE)
    )
    offsets = sizes.select(
        *by, BLOCK, (_block_offset(by) - F.col(PLACE)).alias(_OFFSET)
    )
    joined = join_lookup(sorted_df, offsets, [*by, BLOCK])
    return joined.withColumn(name, F.col(PLACE) + F.col(_OFFSET)).drop(
        BLOCK, PLACE, _OFFSET
    )


def with_running_total(
    df: DataFrame, weight: str, order: SortKeys, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows. Group keys must not be null."""
    sorted_df = range_partition_and_sort(df, [*by, *order])
    sizes = sorted_df.groupBy(*by, BLOCK).agg(F.sum(weight).alias(_SIZE))
    offsets = sizes.select(*by, BLOCK, _block_offset(by).alias(_OFFSET))
    # Only a partition's first group can continue from an earlier one: at most a row per partition.
    nonzero_offsets = offsets.filter(F.col(_OFFSET) != 0)
    local_sum = F.sum(weight).over(Window.partitionBy(*by, BLOCK).orderBy(PLACE))
    return (
        sorted_df.join(F.broadcast(nonzero_offsets), [*by, BLOCK], "left")
        .withColumn(name, F.coalesce(_OFFSET, F.lit(0)) + local_sum - F.col(weight))
        .drop(BLOCK, PLACE, _OFFSET)
    )


def with_group_totals(
    df: DataFrame, exprs: Mapping[str, Column], order: SortKeys, by: Sequence[str]
) -> DataFrame:
    """Add each named expression's sum over the group's preceding rows and over the whole group.

    The output columns are ``<name>_before`` and ``<name>_total``, and null values count as 0. Group
    keys must not be null. Only a partition's first and last groups can span other partitions, so
    at most two rows per partition are broadcast, regardless of the number of groups.
    """
    exprs = {name: F.coalesce(expr, F.lit(0)) for name, expr in exprs.items()}
    sorted_df = range_partition_and_sort(df, [*by, *order])

    def window_sums(
        values: Mapping[str, Column], window: WindowSpec
    ) -> dict[str, Column]:
        frame_ends = {"before": -1, "total": Window.unboundedFollowing}
        return {
            f"{name}_{suffix}": F.coalesce(
                F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, end)),
                F.lit(0),
            )
            for name, value in values.items()
            for suffix, end in frame_ends.items()
        }

    group_window = Window.partitionBy(*by)
    cross_sums = window_sums(
        {name: F.col(_SIZE)[name] for name in exprs}, group_window.orderBy(BLOCK)
    )
    local_sums = window_sums(exprs, Window.partitionBy(*by, BLOCK).orderBy(PLACE))
    offsets = (
        sorted_df.groupBy(*by, BLOCK)
        .agg(
            F.struct(*(F.sum(expr).alias(name) for name, expr in exprs.items())).alias(
                _SIZE
            )
        )
        .select(
            *by,
            BLOCK,
            F.struct(*(value.alias(name) for name, value in cross_sums.items())).alias(
                _OFFSET
            ),
            (F.count("*").over(group_window) > 1).alias(_IS_SPLIT),
        )
        .filter(_IS_SPLIT)
    )
    offset, totals = F.col(_OFFSET), {}
    for before_col, total_col in (
        (f"{name}_before", f"{name}_total") for name in exprs
    ):
        totals[before_col] = (
            F.coalesce(offset[before_col], F.lit(0)) + local_sums[before_col]
        )
        totals[total_col] = F.coalesce(offset[total_col], local_sums[total_col])
    joined = sorted_df.join(F.broadcast(offsets), [*by, BLOCK], "left")
    return joined.select(
        *df.columns, *(value.alias(name) for name, value in totals.items())
    )


def _block_offset(by: Sequence[str]) -> Column:
    """Sum the group's sizes in earlier partitions. The window has at most a row per partition."""
    return F.sum(_SIZE).over(Window.partitionBy(*by).orderBy(BLOCK)) - F.col(_SIZE)


def with_lag_lead(
    df: DataFrame,
    value: Column | str,
    offsets: Mapping[str, int],
    order: SortKeys,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``value`` at each of the named row ``offsets``: positive for lead, negative for lag.

    The sorted rows are split into fixed-size buckets, and rows near a boundary are replicated to
    the adjacent bucket.
    """
    overlap = max(abs(offset) for offset in offsets.values())
    bucket_size = max(NEIGHBOURHOOD_ROWS, 2 * overlap)
    position = F.col(_POSITION)
    bucket_ids = F.sequence(
        integer_divide(position - overlap, bucket_size),
        integer_divide(position + overlap, bucket_size),
    )
    window = Window.partitionBy(*by, BLOCK).orderBy(_POSITION)
    shifted_cols = {
        name: F.lead(value, offset).over(window) for name, offset in offsets.items()
    }
    return (
        with_row_number(df, order, _POSITION, by)
        .withColumn(BLOCK, F.explode(bucket_ids))
        .withColumns(shifted_cols)
        .filter(F.col(BLOCK) == integer_divide(position, bucket_size))
        .drop(BLOCK, _POSITION)
    )
