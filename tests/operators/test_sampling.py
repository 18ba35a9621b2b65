import math
from collections import Counter
from fractions import Fraction
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadtoll.functions.randomness import ticket
from roadtoll.operators import sampling
from roadtoll.operators.imputation import RUN, replicate_per_run
from roadtoll.operators.small_tables import create_literal_df
from roadtoll.workspace import stage
from tests.support import assert_same_rows, within_binomial_tolerance

KEY = ["id"]


def labelled(spark, class_sizes: dict):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return create_literal_df(spark, enumerate(labels), "id bigint, label int")


def count_by_columns(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_shuffle_is_permutation_uncorrelated_with_key_and_other_seeds(spark):
    first, second = (
        [
            row.position
            for row in sorted(sampling.shuffle(spark.range(3000), KEY, seed).collect())
        ]
        for seed in (1, 2)
    )
    assert sorted(first) == list(range(3000))
    assert np.abs(np.corrcoef([first, second, range(3000)]) - np.eye(3)).max() < 0.1


def test_sample_selects_rows_with_lowest_random_sort_keys(spark, as_if_large):
    df = spark.range(5000)
    sample_df = (
        sampling.mark_sample(df, KEY, Fraction(1, 3), seed=5)
        .filter("in_sample")
        .select("id")
    )
    assert_same_rows(
        sample_df.collect(), df.orderBy(ticket(KEY, 5, "sample")).take(1666)
    )
    assert within_binomial_tolerance(sample_df.filter("id < 2000").count(), 2000, 1 / 3)


@pytest.mark.parametrize(
    ("size", "taken"), [(0, 0), (1, 1), (9, 9), (10, 10), (11, 10)]
)
def test_sample_size_edge_cases(spark, size, taken):
    assert (
        sampling.mark_sample(spark.range(10), KEY, size).filter("in_sample").count()
        == taken
    )


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [({1: 37, 0: 900}, {1: 37, 0: 37}), ({1: 9, 0: 4}, {1: 9, 0: 4}), ({0: 5}, {})],
)
def test_undersample_keeps_all_positives(spark, sizes, kept):
    marked_rows = sampling.undersample(labelled(spark, sizes), "label", KEY).collect()
    assert len(marked_rows) == sum(sizes.values())
    assert Counter(row.label for row in marked_rows if row.in_sample) == kept


@pytest.fixture
def staged_sizes(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame staged by the sampling operators."""
    row_counts = []

    def stage_spy(df):
        row_counts.append(df.count())
        return stage(df)

    monkeypatch.setattr(sampling, "stage", stage_spy)
    return row_counts


def assert_runs_equal_trials(df, runs: int) -> None:
    trials_df = sampling.undersample(
        replicate_per_run(df, runs), "label", KEY, trial=RUN
    )
    expected = count_by_columns(trials_df.filter("in_sample"), "id", "label", RUN)
    assert (
        count_by_columns(sampling.undersample_runs(df, "label", KEY, runs), "*")
        == expected
    )


@pytest.mark.parametrize(
    "sizes", [{1: 1, 0: 90, None: 3}, {1: 9, 0: 10}, {1: 9, 0: 4, None: 1}, {0: 5}, {}]
)
def test_undersample_runs_matches_undersampling_replicated_rows(spark, sizes):
    assert_runs_equal_trials(labelled(spark, sizes), runs=3)


def test_undersample_runs_stages_few_excess_rows(spark, staged_sizes):
    assert_runs_equal_trials(labelled(spark, {1: 400, 0: 20_000}), runs=5)
    (candidate_count,) = staged_sizes
    assert candidate_count < 1.5 * 400 * 5


def test_undersample_runs_increases_threshold_when_run_has_too_few_rows(
    spark, staged_sizes, monkeypatch
):
    monkeypatch.setattr(sampling, "SPARE_DEVIATIONS", 0)
    assert_runs_equal_trials(labelled(spark, {1: 30, 0: 900}), runs=20)
    assert len(staged_sizes) > 1


def test_balance_classes_ignores_null_labels(spark):
    marked_df = sampling.balance_classes(
        labelled(spark, {1: 7, 2: 800, 3: 8, None: 2}), "label", KEY
    )
    assert count_by_columns(marked_df.filter("in_sample"), "label") == {
        (1,): 7,
        (2,): 7,
        (3,): 7,
    }
    assert marked_df.filter("NOT in_sample").count() == 796


def test_balancing_and_splitting_support_high_cardinality_labels(spark):
    df = labelled(spark, {label: 2 + label % 3 for label in range(1500)})
    class_counts = count_by_columns(
        sampling.balance_classes(df, "label", KEY).filter("in_sample"), "label"
    )
    assert len(class_counts) == 1500 > sampling.FEW_CLASSES and set(
        class_counts.values()
    ) == {2}
    split_counts = count_by_columns(sampling.assign_splits(df, "label", KEY), "split")
    assert split_counts == {("test",): 900, ("validation",): 720, ("train",): 2880}


def test_fold_sizes_per_class_differ_by_at_most_one(spark):
    sizes = {0: 1003, 1: 41, 2: 3}
    counts = count_by_columns(
        sampling.assign_folds(labelled(spark, sizes), "label", KEY, 4), "label", "fold"
    )
    for label, size in sizes.items():
        fold_sizes = [counts[label, fold] for fold in range(4)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize("sizes", [{0: 1003, 1: 41}, {0: 3, 1: 3}, {1: 1}, {}])
def test_splits_are_stratified_with_exact_sizes(spark, sizes):
    counts = count_by_columns(
        sampling.assign_splits(labelled(spark, sizes), "label", KEY), "label", "split"
    )
    remaining = dict(sizes)
    for split in ("test", "validation"):
        total = sum(remaining.values())
        assert sum(counts[label, split] for label in remaining) == math.ceil(total / 5)
        for label in remaining:
            expected = math.ceil(total / 5) * remaining[label] / total if total else 0
            assert abs(counts[label, split] - expected) < 1
            remaining[label] -= counts[label, split]
    assert all(counts[label, "train"] == size for label, size in remaining.items())


def test_validation_split_does_not_change_test_split(spark):
    df = labelled(spark, {0: 200, 1: 30})
    two_way_df = sampling.assign_splits(df, "label", KEY, hold_outs=["test"])
    three_way_df = sampling.assign_splits(df, "label", KEY)
    is_test = F.col("split") == "test"
    assert_same_rows(
        two_way_df.filter(is_test).collect(), three_way_df.filter(is_test).collect()
    )


@pytest.mark.parametrize(
    "draw",
    [
        partial(sampling.shuffle, key=KEY),
        partial(sampling.assign_splits, label="label", key=KEY),
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, configure, draw):
    df = labelled(spark, {0: 2000, 1: 100})
    expected = draw(df.coalesce(1)).collect()
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(draw(df.orderBy(F.desc("id")).repartition(7)).collect(), expected)


@settings(database=None, deadline=None, max_examples=20)
@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=6), st.integers(0, 100))
def test_quotas_sum_to_total_and_are_within_one_of_proportional_share(
    spark, sizes, percent
):
    fraction = Fraction(percent, 100)
    total = math.ceil(sum(sizes) * fraction)
    classes_df = create_literal_df(spark, enumerate(sizes), "name int, size bigint")
    quotas = dict(
        sampling.allocate_quotas(classes_df, F.col("size"), fraction, "name")
        .drop("size")
        .collect()
    )
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[i] - Fraction(total * size, sum(sizes))) < 1
        for i, size in enumerate(sizes)
    )
