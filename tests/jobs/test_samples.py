import math
from collections import Counter

import pytest

from roadtoll.plans import samples
from roadtoll.plans.shared_sql import IS_LETHAL
from tests.support import connect_duckdb, within_binomial_tolerance

LABELLED_ACCIDENTS_SQL = f"SELECT accident_no, {IS_LETHAL} FROM accident"


@pytest.fixture
def run(spark, small_dir):
    """Run a job and check that its rows match the SQL result plus one trailing column."""

    def run_and_check(job, sql):
        rows = job(spark, small_dir).collect()
        assert Counter(row[:-1] for row in rows) == Counter(
            connect_duckdb(small_dir).sql(sql).fetchall()
        )
        return rows

    return run_and_check


def test_shuffle_rows(run):
    rows = run(samples.shuffle_rows, "SELECT accident_no FROM accident")
    assert sorted(row.position for row in rows) == list(range(len(rows)))


def test_sample_exact_samples_persons_not_crashes(run):
    rows = run(samples.sample_exact, "SELECT accident_no, person_id FROM person")
    assert sum(row.in_sample for row in rows) == len(rows) // 10
    ((largest_crash, person_count),) = Counter(
        row.accident_no for row in rows
    ).most_common(1)
    assert within_binomial_tolerance(
        sum(row.in_sample for row in rows if row.accident_no == largest_crash),
        person_count,
        0.1,
    )


def test_undersample_negatives(run):
    counts = Counter(
        row[1:] for row in run(samples.undersample_negatives, LABELLED_ACCIDENTS_SQL)
    )
    assert counts[1, True] == counts[0, True] > 0 == counts[1, False]


def test_balance_groups(run):
    rows = run(
        samples.balance_groups, "SELECT accident_no, person_id, inj_level FROM person"
    )
    group_sizes = Counter(row.inj_level for row in rows if row.inj_level is not None)
    sample_sizes = Counter(row.inj_level for row in rows if row.in_sample)
    assert sample_sizes == dict.fromkeys(group_sizes, min(group_sizes.values()))


def test_stratified_split(run):
    rows = run(samples.stratified_split, LABELLED_ACCIDENTS_SQL)
    sizes = Counter(row.split for row in rows)
    assert sizes["test"] == math.ceil(len(rows) / 5)
    assert sizes["validation"] == math.ceil((len(rows) - sizes["test"]) / 5)
    lethal_counts = Counter(row.split for row in rows if row.is_lethal)
    assert (
        abs(lethal_counts["test"] - sizes["test"] * lethal_counts.total() / len(rows))
        < 1
    )


def test_stratified_folds(run):
    counts = Counter(
        row[1:] for row in run(samples.stratified_folds, LABELLED_ACCIDENTS_SQL)
    )
    for label in (0, 1):
        sizes = [counts.pop((label, fold)) for fold in range(4)]
        assert max(sizes) - min(sizes) <= 1
    assert not counts
