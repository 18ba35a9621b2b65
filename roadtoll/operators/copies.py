"""Numbering of duplicate rows, so that each can get an independent random number.

Duplicates are counted before the shuffle and exploded again after it, because a window function
would send all copies of a row to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.operators.joins import aggregate_by_keys
from roadtoll.session import shuffle_partitions
from roadtoll.workspace import stage

COPY = "_copy"
COPIES = "_copies"

# A row with more copies than this is treated as skewed and exploded in batches across tasks.
FEW_COPIES = 32
COPIES_PER_RUN = 1024
MIN_LANES = 256

_RUN_START = "_run_start"


def number_copies(df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
    """Add ``COPY``, a zero-based index within each set of duplicates that makes every row unique.

    The result is cheap to read repeatedly. If most rows are unique, pass high-cardinality columns
    as ``spread_by`` to bound the size of the tasks that count duplicates.
    """
    return explode_duplicates(count_duplicates(df, spread_by))


def count_duplicates(df: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
    """Stage the distinct rows, with each row's number of occurrences in ``COPIES``."""

    def count_rows(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))

    return stage(
        aggregate_by_keys(df, spread_by, count_rows) if spread_by else count_rows(df)
    )


def explode_duplicates(counts: DataFrame) -> DataFrame:
    """Expand the output of ``count_duplicates`` to one row per occurrence, indexed by ``COPY``."""
    is_skewed = F.col(COPIES) > FEW_COPIES
    if counts.filter(is_skewed).count() == 0:
        return _explode_copy_range(counts, F.lit(0))

    # Shuffle a skewed row's batches as a bounded number of buckets, enough to balance the tasks.
    num_partitions = shuffle_partitions(counts.sparkSession)
    stride = F.lit(max(num_partitions, MIN_LANES) * COPIES_PER_RUN)
    last_copy = F.col(COPIES) - 1
    bucket_offsets = F.sequence(
        F.lit(0), F.least(stride - 1, last_copy), F.lit(COPIES_PER_RUN)
    )
    batches = (
        counts.filter(is_skewed)
        .withColumn(_RUN_START, F.explode(bucket_offsets))
        .repartition(num_partitions, *counts.columns, _RUN_START)
        .withColumn(_RUN_START, F.explode(F.sequence(_RUN_START, last_copy, stride)))
    )
    unskewed = _explode_copy_range(counts.filter(~is_skewed), F.lit(0))
    return unskewed.unionByName(
        _explode_copy_range(batches, F.col(_RUN_START)).drop(_RUN_START)
    )


def _explode_copy_range(counts: DataFrame, start: Column) -> DataFrame:
    end = F.least(start + COPIES_PER_RUN, F.col(COPIES)) - 1
    return counts.withColumn(COPY, F.explode(F.sequence(start, end))).drop(COPIES)
