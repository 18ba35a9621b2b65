from collections import Counter

import pytest

from roadtoll.functions.randomness import uniform_by_key
from roadtoll.operators.imputation import impute_from_group, fit_flag_probabilities
from roadtoll.operators.small_tables import create_literal_df
from tests.support import assert_same_rows, within_binomial_tolerance


@pytest.mark.parametrize(("invert", "chance"), [(False, 0.1), (True, 0.9)])
def test_imputes_flags_from_observed_group_distribution(spark, invert, chance):
    observed = [(1, 0, 90), (1, 1, 10), (0, 1, 1)]
    missing = [(1, None, 1)] * 2000 + [(0, None, 1), (None, None, 1)]
    rows = [(row_id, *row) for row_id, row in enumerate(observed + missing)]
    df = create_literal_df(spark, rows, "id int, box int, flag int, cases int")

    probs = fit_flag_probabilities(df, "flag", weight="cases", within="box")
    imputed = (probs.inverted() if invert else probs).fill(
        uniform_by_key(["id"], 1, "test")
    )
    counts = Counter(map(tuple, df.select("box", "flag", imputed).collect()))
    assert counts[1, 0, 0] == counts[1, 1, 1] == counts[0, 1, 1] == 1
    assert counts[1, None, 0] + counts[1, None, 1] == 2000
    assert within_binomial_tolerance(counts[1, None, 1], 2000, chance)
    assert counts[0, None, int(not invert)] == counts[None, None, None] == 1


def test_all_null_flag_stays_null(spark):
    df = create_literal_df(spark, [(1, None)], "cases int, flag int")
    imputed = fit_flag_probabilities(df, "flag", weight="cases").fill(
        uniform_by_key(["cases"], 1, "test")
    )
    assert df.select(imputed).first() == (None,)


def test_duplicate_rows_are_imputed_independently_and_proportionally(
    spark, as_if_large
):
    donors = {"common": 600, "second": 300, **{f"rare {n}": 1 for n in range(100)}}
    rows = [(1, value) for value, count in donors.items() for _ in range(count)]
    rows += [(1, None)] * 30_000 + [
        (2, "only"),
        (2, None),
        (3, None),
        (None, None),
        (None, "kept"),
    ]
    df = create_literal_df(spark, rows, "kind int, band string")

    imputed = impute_from_group(df, "band", "kind", "filled", seed=1).collect()
    counts = Counter(map(tuple, imputed))
    assert len(imputed) == len(rows)
    for value, count in donors.items():
        assert counts[1, value, value] == count
        assert within_binomial_tolerance(counts[1, None, value], 30_000, count / 1000)
    for row in [
        (2, None, "only"),
        (3, None, None),
        (None, None, None),
        (None, "kept", "kept"),
    ]:
        assert counts[row] == 1

    repartitioned = impute_from_group(
        df.repartition(5), "band", "kind", "filled", seed=1
    )
    assert_same_rows(repartitioned.collect(), imputed)
