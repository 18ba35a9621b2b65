import re

import numpy as np
import pytest

from roadtoll.operators import clustering
from roadtoll.operators.clustering import (
    Clustering,
    NotConvergedError,
    assign_nearest,
    find_elbow,
    elbow_table,
    fit_as_completed,
    fit_kmeans,
    fit_restarts,
)
from roadtoll.operators.small_tables import create_literal_df
from tests.support import assert_converged, assert_fixed_point

FEATURE_COLUMNS = ["x", "y"]


def make_points_df(spark, points):
    return create_literal_df(spark, points, "x double, y double")


def test_recovers_known_clusters(spark, monkeypatch):
    rng = np.random.default_rng(1)
    true_centres = np.repeat([[0, 0], [5, 9], [10, 0]], 60, axis=0)
    points = np.round(true_centres + rng.normal(size=true_centres.shape), 1)
    df = make_points_df(spark, points.tolist())

    fits = fit_kmeans(df, FEATURE_COLUMNS, [1, 3], seed=1)
    labelled = assign_nearest(df, FEATURE_COLUMNS, fits[3].centres).toPandas()
    assert list(labelled.cluster) == [0] * 60 + [1] * 60 + [2] * 60
    assert_converged(points, labelled.cluster, 3)
    assert (fits[3].rows, fits[3].inertia) == pytest.approx(
        (180, labelled.squared_distance.sum())
    )
    assert fits[1].inertia == pytest.approx(((points - points.mean(axis=0)) ** 2).sum())

    monkeypatch.setattr(clustering, "POINTS_PER_PARTITION", 50)
    repartitioned_fits = fit_kmeans(df.repartition(5), FEATURE_COLUMNS, [3], seed=1)
    np.testing.assert_allclose(repartitioned_fits[3].centres, fits[3].centres)


def test_duplicates_are_weighted_and_k_is_capped_at_distinct_count(spark):
    df = make_points_df(
        spark, [(0.0, 0.0)] * 9 + [(10.0, 0.0), (None, 1.0), (np.inf, 1.0)]
    )
    fits = fit_kmeans(df, FEATURE_COLUMNS, [1, 2, 5], seed=1)
    assert (fits[1].centres, fits[1].inertia) == ([[1.0, 0.0]], 90.0)
    assert fits[2] == fits[5] and len(fits[5].centres) == 2 and fits[5].inertia == 0


def test_converges_on_grid_with_tied_distances(spark):
    points = np.array([(x, y) for x in range(7) for y in range(2)], dtype=float)
    df = make_points_df(spark, points.tolist())
    for k, fit in fit_kmeans(
        df, FEATURE_COLUMNS, range(2, 13), seed=1, restarts=1
    ).items():
        assert_converged(
            points,
            assign_nearest(df, FEATURE_COLUMNS, fit.centres).toPandas().cluster,
            k,
        )


def test_empty_cluster_is_reinitialised(spark, monkeypatch):
    initial_centres = [[0.0, 0.0], [100.0, 0.0], [200.0, 0.0]]
    monkeypatch.setattr(clustering, "_draw_start", lambda *_: initial_centres)
    points = np.array([(x, 0) for x in (0, 1, 5, 6, 20)], dtype=float)
    df = make_points_df(spark, points.tolist())
    fit = fit_kmeans(df, FEATURE_COLUMNS, [3], seed=1, restarts=1)[3]
    assert_converged(
        points, assign_nearest(df, FEATURE_COLUMNS, fit.centres).toPandas().cluster, 3
    )


@pytest.fixture(scope="module")
def cloud() -> np.ndarray:
    """Return points with no cluster structure, on which Lloyd's algorithm converges slowly."""
    return np.random.default_rng(0).normal(size=(600, 2))


def test_all_restarts_converge_and_lowest_inertia_is_selected(spark, cloud):
    df = make_points_df(spark, cloud.tolist())
    runs, best = (
        fit(df, FEATURE_COLUMNS, [4, 7], seed=3) for fit in (fit_restarts, fit_kmeans)
    )
    for k, fits in runs.items():
        assert [len(fit.centres) for fit in fits] == [k] * clustering.RESTARTS
        for fit in fits:
            assert_fixed_point(cloud, fit.centres, fit.sizes, fit.inertia)
        assert best[k].inertia == pytest.approx(
            min(fit.inertia for fit in fits), rel=1e-11
        )
    assert len({round(fit.inertia, 6) for fit in runs[7]}) > 1


def test_reaching_max_iterations_raises(spark, cloud):
    with pytest.raises(NotConvergedError, match="after 6 iterations"):
        fit_kmeans(
            make_points_df(spark, cloud.tolist()),
            FEATURE_COLUMNS,
            [7],
            seed=3,
            max_iterations=6,
        )


def test_fit_as_completed_yields_each_k_once_converged(spark, cloud):
    df = make_points_df(spark, cloud.tolist())
    completed = fit_as_completed(df, FEATURE_COLUMNS, [7, 1], seed=3, max_iterations=6)
    k, fits = next(completed)
    assert (k, len(fits)) == (1, clustering.RESTARTS)
    for fit in fits:
        assert_fixed_point(cloud, fit.centres, fit.sizes, fit.inertia)
    with pytest.raises(NotConvergedError):
        next(completed)


def test_initialises_many_imbalanced_clusters_in_few_jobs(spark):
    grid_points = [(1000.0 * x, 1000.0 * y) for x in range(8) for y in range(5)]
    blob = np.random.default_rng(0).normal(size=(3000, 2)).tolist()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "seeding")
    try:
        fit = fit_kmeans(
            make_points_df(spark, [*grid_points, *blob]), FEATURE_COLUMNS, [40], seed=1
        )[40]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(fit.sizes) == [1] * 39 + [3001]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("seeding")) < 20


def test_inertia_is_near_optimal_in_one_dimension(spark):
    values = np.sort(np.random.default_rng(2).exponential(size=150))
    costs = {
        (i, j): values[i:j].var() * (j - i) for j in range(1, 151) for i in range(j)
    }
    min_cost = {j: costs[0, j] for j in range(1, 151)}
    df = make_points_df(spark, [(x, 0.0) for x in values.tolist()])
    for k, fit in fit_kmeans(
        df, FEATURE_COLUMNS, clustering.ELBOW_RANGE, seed=1
    ).items():
        assert min_cost[150] * (1 - 1e-9) <= fit.inertia <= min_cost[150] * 1.15
        min_cost = {
            j: min(min_cost[i] + costs[i, j] for i in range(k, j))
            for j in range(k + 1, 151)
        }


def test_lloyd_step_uses_hash_aggregate_without_python_or_joins(spark, cloud, capsys):
    points = clustering._distinct_points(
        make_points_df(spark, cloud.tolist()), FEATURE_COLUMNS
    )
    clustering._make_lloyd_step(points, 14)(
        [cloud[:3].tolist(), cloud[:14].tolist()]
    ).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and not re.search(
        "Python|Arrow|Join|Sort|lambda", plan
    )


@pytest.mark.parametrize(
    ("inertias", "bend"),
    [
        ([90, 50, 12, 9, 7], 3),
        ([4, 2, 1 - 1e-12, 0, 0], 2),
        ([3, 2, 1, 0], 1),
        ([0, 0, 0], 1),
    ],
)
def test_elbow_is_farthest_below_chord_and_ties_prefer_smaller_k(inertias, bend):
    curve = {k: Clustering([], [], inertia) for k, inertia in enumerate(inertias, 1)}
    assert find_elbow(curve) == bend


@pytest.mark.parametrize(("counts", "restarts"), [([], 1), ([0, 1], 1), ([1], 0)])
def test_rejects_invalid_cluster_counts_or_restarts(spark, counts, restarts):
    with pytest.raises(ValueError, match="at least one"):
        fit_kmeans(make_points_df(spark, []), FEATURE_COLUMNS, counts, 1, restarts)


def test_no_valid_points(spark):
    df = make_points_df(spark, [(None, None)])
    fits = fit_kmeans(df, FEATURE_COLUMNS, [1, 2], seed=1)
    assert elbow_table(spark, fits).count() == 0
    assert assign_nearest(df, FEATURE_COLUMNS, fits[2].centres).first().cluster is None


def test_distances_are_exact_with_mixed_types_and_quoted_column_names(spark):
    df = create_literal_df(spark, [(3, 0.1)], "`speed zone` int, `from` double")
    centres = [(-100, 1e-7), (np.float64(1 / 3), -0.7)]
    (row,) = assign_nearest(df, df.columns, centres).collect()
    dx, dy = 3 - 1 / 3, 0.1 + 0.7
    assert (row.cluster, row.squared_distance) == (1, dx * dx + dy * dy)


def test_ties_resolve_to_lowest_cluster_index(spark):
    df = make_points_df(spark, [(0.5, 0.0), (0.5 + 1e-12, 0.0), (None, 0.0)])
    centres = [(0.0, 0.0), (1.0, 0.0)]
    assert [
        row.cluster for row in assign_nearest(df, FEATURE_COLUMNS, centres).collect()
    ] == [0, 1, None]
    assert [
        row.cluster for row in assign_nearest(df, FEATURE_COLUMNS, centres, 9).collect()
    ] == [0, 0, None]
