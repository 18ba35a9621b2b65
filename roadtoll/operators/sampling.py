"""Random samples, splits and folds of exact sizes.

Each row gets a seeded hash of its ``key`` columns, which must identify it uniquely (use
``number_copies`` if they do not). A sample of m rows consists of the m lowest hashes, so the same
seed selects the same rows regardless of input order or partitioning.

The full dataset is never sorted or shuffled to find those hashes. A histogram locates the bucket
containing the m-th hash, only that bucket is sorted, and each row is compared with the resulting
threshold. This scans the key and label three times, so stage inputs that are expensive to compute.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtoll.functions.numeric import sum_columns, integer_divide
from roadtoll.functions.randomness import ticket
from roadtoll.functions.recoding import flag, map_values
from roadtoll.operators.imputation import RUN, replicate_per_run
from roadtoll.operators.joins import join_lookup
from roadtoll.session import shuffle_partitions
from roadtoll.workspace import checkpoint, stage

DEFAULT_SEED = 42
HOLD_OUT_SHARE = Fraction(1, 5)

# Up to this many classes, split boundaries are broadcast without a size check.
FEW_CLASSES = 1000

# Use enough hash buckets that sorting one is cheaper than a typical shuffle task.
MIN_RANGES = 1024
RANGES_PER_TASK = 4

# Oversampling margin, in standard deviations, when prefiltering rows for repeated samples.
SPARE_DEVIATIONS = 6

_CLASS = "_class"
_ORDER = "_order"
_RANGE = "_range"
_ROWS = "_rows"
_BEFORE = "_before"
_CLASS_SIZE = "_class_size"
_CUTS = "_cuts"
_STARTS = "_starts"
_PART = "_part"


def shuffle(df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``position``, a zero-based row number in random order."""
    keyed_df = _with_random_sort_key(df, F.lit(0), key, ticket(key, seed, "shuffle"))
    offsets = _build_bucket_histogram(keyed_df).select(_RANGE, _BEFORE)
    rank_in_bucket = F.row_number().over(Window.partitionBy(_RANGE).orderBy(_ORDER))
    position = F.col(_BEFORE) + rank_in_bucket - 1
    return join_lookup(keyed_df, offsets, [_RANGE]).select(
        *df.columns, position.alias("position")
    )


def mark_sample(
    df: DataFrame, key: Sequence[str], size: int | Fraction, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``in_sample``, true for ``size`` rows, or for that fraction of rows rounded down."""
    if isinstance(size, Fraction):
        sample_size = integer_divide(
            F.col(_CLASS_SIZE) * size.numerator, size.denominator
        )
    else:
        sample_size = F.lit(size)
    # All rows are in class 0. A literal 0 would turn the joins on class into nested loop joins.
    row_hash = ticket(key, seed, "sample")
    return _mark_first_split_as_sample(
        _stratified_split(df, row_hash.bitwiseAND(0), key, row_hash, [sample_size])
    )


def undersample(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    trial: str | None = None,
) -> DataFrame:
    """Add ``in_sample``, true for all positives and an equal number of negatives (all, if fewer).

    If ``trial`` names an integer column, each of its values is sampled independently.
    """
    stratum = F.col(label) if trial is None else 2 * F.col(trial) + F.col(label)
    key = key if trial is None else [*key, trial]
    trial_window = Window.partitionBy(F.shiftright(_CLASS, 1))
    num_positives = F.sum(F.pmod(_CLASS, F.lit(2)) * F.col(_CLASS_SIZE)).over(
        trial_window
    )
    split_df = _stratified_split(
        df, stratum, key, ticket(key, seed, "undersample"), [num_positives]
    )
    return _mark_first_split_as_sample(split_df)


def undersample_runs(
    df: DataFrame, label: str, key: Sequence[str], runs: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows ``undersample`` selects in each of ``runs`` trials, identified by ``RUN``.

    Sampling scans the table once rather than three times per run. The class sizes give a likely
    upper bound on the selected hashes, and only rows below it are staged and ranked. If any run has
    too few candidates, the sampling fraction is doubled, so the sample sizes are always exact.
    """
    is_positive = F.col(label) == 1
    is_negative = F.col(label) == 0
    num_positives, num_negatives = df.agg(
        F.count_if(is_positive), F.count_if(is_negative)
    ).first()
    if num_negatives <= num_positives:
        return replicate_per_run(df.filter(is_positive | is_negative), runs)
    positives_df = replicate_per_run(df.filter(is_positive), runs)
    if not num_positives:
        return positives_df

    key = [*key, RUN]
    negatives_df = replicate_per_run(df.filter(is_negative), runs)
    row_hash = ticket(key, seed, "undersample")
    fraction = (math.sqrt(num_positives) + SPARE_DEVIATIONS / 2) ** 2 / num_negatives
    while True:
        max_hash = min(math.ceil(fraction * 2**64), 2**64 - 1) - 2**63
        candidates = stage(negatives_df.filter(row_hash <= max_hash))
        if (
            candidates.groupBy(RUN)
            .count()
            .filter(F.col("count") >= num_positives)
            .count()
            == runs
        ):
            break
        fraction *= 2
    split_df = _stratified_split(
        candidates, F.col(RUN), key, row_hash, [F.lit(num_positives)]
    )
    return positives_df.unionByName(split_df.filter(F.col(_PART) == 0).drop(_PART))


def balance_classes(
    df: DataFrame, label: str, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``in_sample``, which downsamples every class to the size of the smallest class."""
    min_size = F.min(_CLASS_SIZE).over(Window.partitionBy())
    split_df = _stratified_split(
        df, F.col(label), key, ticket(key, seed, "balance"), [min_size]
    )
    return _mark_first_split_as_sample(split_df)


def assign_folds(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    num_folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based, stratified ``fold``. Within a class, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    cutoffs = [
        integer_divide(F.col(_CLASS_SIZE) * fold, num_folds)
        for fold in range(1, num_folds)
    ]
    split_df = _stratified_split(
        df, F.col(label), key, ticket(key, seed, "folds"), cutoffs
    )
    return split_df.withColumnRenamed(_PART, "fold")


def assign_splits(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    hold_outs: Sequence[str] = ("test", "validation"),
    share: Fraction = HOLD_OUT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: one of ``hold_outs``, or ``train``.

    Each hold-out set in turn takes ``share`` of the remaining rows, rounded up and stratified by
    class. Appending a hold-out set does not change the earlier ones.
    """
    end_cols = [f"_end_{index}" for index in range(len(hold_outs))]

    def with_ends(sizes: DataFrame) -> DataFrame:
        allocated = F.lit(0)
        for end_col in end_cols:
            sizes = allocate_quotas(
                sizes, F.col(_CLASS_SIZE) - allocated, share, _CLASS
            )
            sizes = sizes.withColumn(end_col, allocated + F.col("quota"))
            allocated = F.col(end_col)
        return sizes

    split_df = _stratified_split(
        df, F.col(label), key, ticket(key, seed, "split"), end_cols, with_ends
    )
    split_names = dict(enumerate([*hold_outs, "train"]))
    return split_df.withColumn("split", map_values(F.col(_PART), split_names)).drop(
        _PART
    )


def allocate_quotas(
    classes: DataFrame, size: Column, share: Fraction, name: str
) -> DataFrame:
    """Add ``quota``, each class's proportional allocation of ``share`` of all rows (rounded up).

    Uses the largest remainder method, breaking ties by the ``name`` column.
    """
    global_window = Window.partitionBy()
    population = F.col("_population")
    total = integer_divide(
        population * share.numerator + share.denominator - 1, share.denominator
    )
    # Cast to decimal because the product of two row counts can overflow a bigint.
    dividend = total.cast("decimal(18, 0)") * size
    divisor = F.greatest(population, F.lit(1))
    base_quota = integer_divide(dividend, divisor)
    remainder_rank = F.row_number().over(
        Window.orderBy((dividend % divisor).desc(), name)
    )
    unallocated = total - F.sum(base_quota).over(global_window)
    return (
        classes.withColumn("_population", F.sum(size).over(global_window))
        .withColumn("quota", base_quota + flag(remainder_rank <= unallocated))
        .drop("_population")
    )


def _with_random_sort_key(
    df: DataFrame, label: Column, key: Sequence[str], row_hash: Column
) -> DataFrame:
    min_buckets = max(MIN_RANGES, RANGES_PER_TASK * shuffle_partitions(df.sparkSession))
    bucket_bits = (min_buckets - 1).bit_length()
    return df.withColumns(
        {
            _CLASS: label,
            _ORDER: F.struct(row_hash.alias("_ticket"), *key),
            _RANGE: F.shiftright(row_hash, 64 - bucket_bits),
        }
    )


def _build_bucket_histogram(rows: DataFrame) -> DataFrame:
    """Count rows in and before each hash bucket, per class. Windows hold one row per bucket."""
    class_window = Window.partitionBy(_CLASS)
    return (
        rows.filter(F.col(_CLASS).isNotNull())
        .groupBy(_CLASS, _RANGE)
        .agg(F.count("*").alias(_ROWS))
        .withColumns(
            {
                _BEFORE: F.sum(_ROWS).over(class_window.orderBy(_RANGE)) - F.col(_ROWS),
                _CLASS_SIZE: F.sum(_ROWS).over(class_window),
            }
        )
    )


def _stratified_split(
    df: DataFrame,
    label: Column,
    key: Sequence[str],
    row_hash: Column,
    cutoffs: Sequence[Column | str],
    transform_sizes: Callable[[DataFrame], DataFrame] = lambda sizes: sizes,
) -> DataFrame:
    """Divide each class, ordered by ``row_hash``, into splits numbered from 0.

    ``cutoffs`` give the number of rows in a class before each split boundary. They are evaluated
    against a table of class sizes, to which ``transform_sizes`` may add columns. Rows with a null
    label get a null split.
    """
    rows = _with_random_sort_key(df, label, key, row_hash)
    histogram = checkpoint(_build_bucket_histogram(rows))
    is_first = F.col(_BEFORE) == 0
    can_broadcast = (
        len(histogram.filter(is_first).coalesce(1).take(FEW_CLASSES + 1)) <= FEW_CLASSES
    )

    def join_by_class(
        left: DataFrame, lookup: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        if can_broadcast:
            return left.join(F.broadcast(lookup), on, how)
        return join_lookup(left, lookup, on, how)

    sizes = histogram.filter(is_first).select(_CLASS, _CLASS_SIZE)
    ranks = transform_sizes(sizes.coalesce(1) if can_broadcast else sizes).withColumn(
        _CUTS, F.array(*cutoffs)
    )
    boundary_buckets = (
        join_by_class(histogram, ranks.select(_CLASS, _CUTS), [_CLASS], "inner")
        .select("*", F.posexplode(_CUTS).alias("_cut", "_rank"))
        .withColumn("_place", F.col("_rank") - F.col(_BEFORE) + 1)
        .filter(F.col("_place").between(1, F.col(_ROWS)))
        .select(_CLASS, _RANGE, "_cut", "_place")
    )
    candidates = join_by_class(
        rows.select(_CLASS, _RANGE, _ORDER), boundary_buckets, [_CLASS, _RANGE], "inner"
    )
    rows = join_by_class(
        rows,
        checkpoint(_find_split_boundaries(candidates, len(cutoffs))),
        [_CLASS],
        "left",
    )

    split_index = sum_columns(
        flag(F.col(_ORDER) >= F.get(_STARTS, i)) for i in range(len(cutoffs))
    )
    return rows.withColumn(_PART, F.when(F.isnotnull(_CLASS), split_index)).drop(
        _CLASS, _ORDER, _RANGE, _STARTS
    )


def _find_split_boundaries(candidates: DataFrame, num_cutoffs: int) -> DataFrame:
    """Return each class's sort key at each cutoff, or null for a cutoff beyond the last row."""
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(_CLASS, "_cut").orderBy(_ORDER)
    )
    boundaries = (
        F.max(F.when(F.col("_cut") == i, F.col(_ORDER))) for i in range(num_cutoffs)
    )
    return (
        candidates.withColumn("_found", rank_in_bucket == F.col("_place"))
        .filter("_found")
        .groupBy(_CLASS)
        .agg(F.array(*boundaries).alias(_STARTS))
    )


def _mark_first_split_as_sample(split_df: DataFrame) -> DataFrame:
    return split_df.withColumn("in_sample", F.col(_PART).eqNullSafe(0)).drop(_PART)
