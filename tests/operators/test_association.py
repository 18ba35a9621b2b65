import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadtoll.operators.association import (
    chi_square,
    count_pairs,
    mutual_information,
    normalise_mutual_information,
)
from roadtoll.operators.small_tables import create_literal_df
from tests.support import brute_force_mutual_information


def make_contingency_table(spark, counts):
    rows = [(x, y) for (x, y), n in np.ndenumerate(counts) for _ in range(n)] + [
        (0, None),
        (None, 0),
    ]
    return count_pairs(create_literal_df(spark, rows, "x int, y int"), [("x", "y")])


def test_two_by_two_table_matches_known_values(spark):
    table = make_contingency_table(spark, [[8, 2], [2, 8]])
    chi2_row = chi_square(table).first()
    mi_df = mutual_information(table)
    assert (chi2_row.n, chi2_row.degrees_of_freedom) == (20, 1)
    assert (chi2_row.chi_square, chi2_row.cramers_v) == pytest.approx(
        (5.0, 0.456435), abs=1e-6
    )
    per_bit = normalise_mutual_information(
        F.col("mi"), F.col("mean_entropy"), per_bit=True
    )
    assert mi_df.select("mean_entropy", "mi", "nmi", per_bit).first() == pytest.approx(
        (math.log(2), 0.192745, 0.278072, 0.192745), abs=1e-6
    )


@pytest.mark.parametrize(
    "counts", [[[5, 0, 1], [0, 7, 0], [2, 0, 9]], [[6, 0], [3, 4]], [[3, 3], [3, 4]]]
)
def test_chi_square_includes_empty_cells(spark, as_if_large, counts):
    observed = np.array(counts)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    deviation = np.maximum(
        np.abs(observed - expected) - (0.5 if observed.size == 4 else 0), 0
    )
    chi2_row = chi_square(make_contingency_table(spark, counts)).first()
    assert (chi2_row.r, chi2_row.k) == observed.shape
    assert chi2_row.chi_square == pytest.approx((deviation**2 / expected).sum())


@pytest.mark.parametrize(
    ("counts", "statistic", "mi", "nmi"),
    [
        ([[0]], None, None, None),
        ([[4]], 0, 0, None),
        ([[4, 3]], 0, 0, 0),
        ([[1]], 0, 0, None),
    ],
)
def test_degenerate_tables(spark, counts, statistic, mi, nmi):
    table = make_contingency_table(spark, counts)
    chi2_row = chi_square(table).first()
    mi_row = mutual_information(table).first()
    assert (chi2_row.n, chi2_row.chi_square, chi2_row.cramers_v) == (
        np.sum(counts),
        statistic,
        None,
    )
    assert (mi_row.n, mi_row.mi, mi_row.nmi) == (np.sum(counts), mi, nmi)


def test_large_integers_stay_distinct_categories(spark):
    rng = random.Random(3)
    pairs = [(2**60 + n % 50, rng.randrange(n % 3 + 1)) for n in range(600)]
    table = count_pairs(
        create_literal_df(spark, pairs, "x bigint, y int"), [("x", "y")]
    )
    result = mutual_information(table).first()
    assert result.x_classes == 50
    assert (result.mi, result.mean_entropy) == pytest.approx(
        brute_force_mutual_information(pairs)
    )
