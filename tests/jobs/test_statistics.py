"""Check statistics with no SQL equivalent against brute-force results on the same rows."""

import numpy as np
import pytest

from roadtoll.plans import associations, profiling, regressions, stability
from roadtoll.plans.shared_sql import IS_LETHAL, RECORDED_CRASHES
from roadtoll.records.balanced import load_balanced_crashes
from roadtoll.records.cleaning import Cleaning
from tests.support import (
    brute_force_mutual_information,
    brute_force_knn_mutual_information,
    complete_row,
    connect_duckdb,
    read_csv_rows,
    make_data_dir,
)


@pytest.fixture(scope="module")
def balanced(spark, small_dir):
    return load_balanced_crashes(spark, small_dir, Cleaning()).toPandas()


@pytest.fixture(scope="module")
def recorded(small_dir):
    return connect_duckdb(small_dir).sql(RECORDED_CRASHES).df()


def fit_reference_ols(crashes, predictors):
    """Fit OLS and return coefficients, standard errors and residuals (ordered by accident_no)."""
    data = (
        crashes.sort_values("accident_no")[[*predictors, "fatal_ratio"]]
        .dropna()
        .astype(float)
    )
    design = np.column_stack([np.ones(len(data)), data[list(predictors)]])
    coefficients = np.linalg.lstsq(design, data.fatal_ratio)[0]
    residuals = data.fatal_ratio.to_numpy() - design @ coefficients
    variance = residuals @ residuals / (len(data) - len(coefficients))
    return (
        coefficients,
        np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * variance),
        residuals,
    )


def test_balanced_sample_includes_all_lethal_crashes_with_person_records(
    balanced, small_dir
):
    sql = f"SELECT accident_no FROM accident SEMI JOIN person USING (accident_no) WHERE {IS_LETHAL}"
    lethal_ids = set(connect_duckdb(small_dir).sql(sql).df().accident_no)
    assert set(balanced[balanced.is_lethal == 1].accident_no) == lethal_ids
    assert balanced.accident_no.nunique() == len(balanced) == 2 * len(lethal_ids)


def test_accident_associations(spark, small_dir, balanced, tmp_path):
    scores = associations.accident_associations(
        spark, small_dir, str(tmp_path)
    ).collect()
    saved = {
        row["predictor"]: row
        for row in read_csv_rows(tmp_path / "accident_associations/nmi")
    }
    complete = balanced.dropna()
    assert len(scores) == 15
    for score in scores:
        mi, entropy = brute_force_mutual_information(
            list(zip(complete[score.predictor], complete[score.outcome]))
        )
        assert score[2:] == pytest.approx(
            (len(balanced), len(complete), mi, mi / entropy)
        )
        assert float(saved[score.predictor][score.outcome]) == score.nmi


@pytest.fixture
def men_die_dir(tmp_path):
    """Write duplicates of three person records in which sex perfectly predicts death."""
    common = {
        "accident_no": "C1",
        "person_id": "1",
        "age_group": "70+",
        "road_user_type": 3,
    }
    dead = {**common, "sex": "M", "inj_level": 1}
    alive = {**common, "sex": "F", "inj_level": 4}
    persons = [dead] * 30 + [{**dead, "sex": "NK"}] * 10 + [alive] * 500
    return make_data_dir(tmp_path / "data", person=persons)


def test_person_associations_count_duplicates_separately(spark, men_die_dir, tmp_path):
    scores = associations.person_associations(
        spark, men_die_dir, str(tmp_path)
    ).collect()
    assert (
        len(scores) == 10
        and len(read_csv_rows(tmp_path / "person_associations/mi")) == 5
    )
    for score in scores:
        assert (score.sample_rows, score.used_rows) == (80, 70)
        assert score.nmi == pytest.approx(1 if score.predictor == "sex" else 0)


def test_knn_person_associations(spark, men_die_dir):
    is_male = np.repeat([1, 0], [30, 40])
    jittered = is_male + 1e-6 * np.random.default_rng(1).normal(size=70)
    expected = brute_force_knn_mutual_information(jittered, is_male)
    _, entropy = brute_force_mutual_information(list(zip(is_male, is_male)))
    scores = associations.knn_person_associations(spark, men_die_dir).collect()
    assert len(scores) == 10
    for score in scores:
        mi = expected if score.predictor == "sex" else 0
        assert score[2:] == pytest.approx(
            (70, mi, mi / entropy, mi / entropy * np.log(2))
        )


def test_knn_accident_associations(spark, small_dir, balanced):
    rng = np.random.default_rng(1)
    complete = balanced.dropna().sort_values("accident_no")
    scores = associations.knn_accident_associations(spark, small_dir).collect()
    assert len(scores) == 15
    for score in scores:
        non_singleton_mask = complete.duplicated(score.outcome, keep=False).to_numpy()
        codes, labels = (
            complete[name].factorize()[0][non_singleton_mask] for name in score[:2]
        )
        jittered = (codes + 1e-6 * rng.normal(size=len(codes)) for _ in range(15))
        expected = np.mean(
            [brute_force_knn_mutual_information(x, labels) for x in jittered]
        )
        assert score.used_rows == len(codes)
        assert score.mi == pytest.approx(expected, abs=0.6 / np.sqrt(len(codes)))


def test_knn_mutual_information(spark, tiny_dir):
    joined = (
        connect_duckdb(tiny_dir)
        .sql("FROM vehicle JOIN accident USING (accident_no)")
        .df()
    )
    rng = np.random.default_rng(1)
    for estimate in associations.knn_mutual_information(spark, tiny_dir).collect():
        complete = joined[[estimate.feature, "severity"]].dropna()
        values, labels = (
            complete[complete.duplicated("severity", keep=False)].to_numpy(float).T
        )
        jittered = (values + 1e-6 * rng.normal(size=len(values)) for _ in range(15))
        expected = np.mean(
            [brute_force_knn_mutual_information(x, labels) for x in jittered]
        )
        assert estimate.n == len(values)
        assert estimate.mi == pytest.approx(expected, abs=0.6 / np.sqrt(estimate.n))


def test_ols_coefficients(spark, small_dir, recorded):
    terms = regressions.ols_coefficients(spark, small_dir).toPandas()
    coefficients, std_errors, residuals = fit_reference_ols(
        recorded, regressions.PREDICTORS
    )
    np.testing.assert_allclose(
        terms[["coefficient", "std_error"]].T, [coefficients, std_errors], rtol=1e-9
    )
    assert set(terms.n) == {len(residuals)}
    assert list(terms.p_value == 0) == list(terms.t_value.abs() > 6.12)


def test_fatal_ratio_regression(spark, small_dir, balanced):
    result = regressions.fatal_ratio_regression(spark, small_dir).toPandas()
    assert len(result) == 7 and set(result.sample_rows) == {len(balanced)}
    for model, predictors in regressions.MODELS.items():
        terms = result[result.model == model]
        coefficients, std_errors, residuals = fit_reference_ols(balanced, predictors)
        np.testing.assert_allclose(
            terms[["coefficient", "std_error"]].T, [coefficients, std_errors]
        )
        assert set(terms.used_rows) == {len(residuals)}


def test_balanced_ols_diagnostics(spark, small_dir, balanced):
    summary = regressions.balanced_ols_diagnostics(spark, small_dir).first()
    *_, residuals = fit_reference_ols(balanced, regressions.PREDICTORS)
    assert summary.n == len(residuals)
    assert summary.durbin_watson == pytest.approx(
        (np.diff(residuals) ** 2).sum() / (residuals**2).sum()
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (regressions.trend_line, "recorded"),
        (regressions.trend_bootstrap_band, "recorded"),
        (regressions.balanced_trend_line, "balanced"),
    ],
)
def test_trend_lines(spark, small_dir, request, job, rows):
    crashes = request.getfixturevalue(rows)
    result = job(spark, small_dir).toPandas()
    for predictor in regressions.PREDICTORS:
        line = result[result.predictor == predictor]
        (intercept, slope), _, residuals = fit_reference_ols(crashes, [predictor])
        assert set(line.n) == {len(residuals)}
        assert sorted(line.x) == sorted(
            set(crashes[[predictor, "fatal_ratio"]].dropna()[predictor])
        )
        np.testing.assert_allclose(line.fitted, intercept + slope * line.x)
        assert ((line.band_low < line.fitted) & (line.fitted < line.band_high)).all()


def test_approx_group_medians(spark, small_dir):
    vehicles = connect_duckdb(small_dir).sql("FROM vehicle").df()
    values_by_group = {
        (make, measure): np.sort(group[measure].dropna())
        for make, group in vehicles.groupby("vehicle_make")
        for measure in profiling.VEHICLE_MEASURES
        if group[measure].notna().any()
    }
    for row in profiling.approx_group_medians(spark, small_dir).collect():
        sorted_values = values_by_group.pop(row[:2])
        assert row[2:5] == (len(sorted_values), sorted_values[0], sorted_values[-1])
        ranks = 1 + np.flatnonzero(sorted_values == row.approx_median)
        assert (
            np.abs(ranks - len(sorted_values) / 2).min()
            <= 0.002 * len(sorted_values) + 1
        )
    assert not values_by_group


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_approx_distinct_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = profiling.approx_distinct_counts(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    assert len(rows) == 74
    for table, column, non_null_rows, estimate in rows:
        sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        value_count, distinct_count = connection.execute(sql).fetchone()
        assert (non_null_rows, estimate) == (
            value_count,
            pytest.approx(distinct_count, rel=0.03),
        )


def test_stability_matches_monte_carlo_reference(spark, tmp_path):
    # One passenger per crash, as (died, belt code, crash count). Code 9 has to be imputed.
    groups = [(1, "2", 10), (1, "9", 20), (0, "1", 50), (0, "2", 20), (0, "9", 30)]
    cases = [(died, belt) for died, belt, count in groups for _ in range(count)]
    crashes, persons = [], []
    for index, (died, belt) in enumerate(cases):
        crashes.append(
            complete_row("accident", accident_no=f"C{index}", no_persons_killed=died)
        )
        person = {
            "inj_level": 4 - 3 * died,
            "helmet_belt_worn": belt,
            "accident_no": f"C{index}",
        }
        persons.append(
            complete_row("person", road_user_type_desc="Passengers", **person)
        )
    data_dir = make_data_dir(tmp_path, accident=crashes, person=persons)
    stability_df = stability.association_stability(spark, data_dir, runs=200)
    actual = {row[:3]: row for row in stability_df.collect()}

    def simulate_run(rng) -> float:
        sample = cases[:30] + [cases[i] for i in 30 + rng.permutation(100)[:30]]
        unprotected_probs = {"1": 0, "2": 1, "9": 30 / 80}
        imputed = [
            (rng.random() < unprotected_probs[belt], died) for died, belt in sample
        ]
        return brute_force_mutual_information(imputed)[0]

    expected = np.array(
        [simulate_run(np.random.default_rng(seed)) for seed in range(2000)]
    )
    assert len(actual) == 25 and {row[3:5] for row in actual.values()} == {(200, 60)}
    for key in (
        ("accident", "unprotected_ratio", "is_lethal"),
        ("person", "unprotected", "dead"),
    ):
        assert actual[key].mean_mi == pytest.approx(
            expected.mean(), abs=0.3 * expected.std()
        )
        assert actual[key].std_mi == pytest.approx(expected.std(), rel=0.3)
        assert actual[key].top_share == pytest.approx(
            (expected > 1e-12).mean(), abs=0.05
        )
    # Every predictor has zero MI with a constant outcome, so the first by name always ranks top.
    assert actual["accident", "accident_type", "severity"][5:] == (0, 0, None, None, 1)


def test_stability_is_undefined_for_empty_input(spark, empty_dir):
    rows = stability.association_stability(spark, empty_dir).collect()
    assert [row[3:] for row in rows] == [(30, 0, None, None, None, None, 0)] * 25
