import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from roadtoll.plans import hazards, time_clusters
from roadtoll.plans.cluster_study import elbow_cluster_study
from roadtoll.plans.hazards_sql import HAZARD_POPULATION
from roadtoll.plans.shared_sql import SEVERITY_INDEX
from roadtoll.plans.time_clusters_sql import DEATH_GRID
from roadtoll.records import persons
from roadtoll.records.features import HAZARD_ATTRIBUTES
from roadtoll.sources.exports import PROFILE_KEYS
from roadtoll.sources.tables import load_tables
from tests.support import (
    assert_converged,
    assert_fixed_point,
    assert_same_rows,
    complete_row,
    connect_duckdb,
    read_csv_rows,
    make_data_dir,
)

CYCLICAL_FEATURES = ["day_sin", "day_cos", "hour_sin", "hour_cos"]


def min_max_scale(df: pd.DataFrame) -> np.ndarray:
    values = df.to_numpy(float)
    return (values - values.min(axis=0)) / np.ptp(values, axis=0)


def assert_clusters_exported(
    folder, labelled: pd.DataFrame, columns, sort_by, descending=False
):
    """Assert that each cluster has a sorted CSV of its rounded rows and a matching JSON profile."""
    assert len(list(folder.glob("rows/cluster=*"))) == labelled.cluster.nunique()
    for cluster, members in labelled.groupby("cluster"):
        exported = pd.DataFrame(read_csv_rows(folder / f"rows/cluster={cluster:.0f}"))
        exported = exported.apply(pd.to_numeric).astype(float)
        assert list(exported.columns) == list(columns)
        rounded = members[list(columns)].astype(float).round(2)
        np.testing.assert_array_equal(
            *(df.sort_values(list(columns)) for df in (exported, rounded))
        )
        sort_keys = exported[sort_by].values.tolist()
        assert sort_keys == sorted(sort_keys, reverse=descending)

        (profile_path,) = folder.glob(f"profiles/cluster={cluster:.0f}/*.json")
        profile = pd.DataFrame(json.loads(profile_path.read_text()), dtype=float)
        expected = exported.agg(["mean", "median", "std", "min", "max", "count"])
        np.testing.assert_allclose(profile, expected, atol=1e-9)


@pytest.mark.parametrize(
    ("job", "measure", "k"),
    [
        (time_clusters.weighted_time_clusters, "weighted_deaths", 9),
        (time_clusters.unweighted_time_clusters, "deaths", 3),
        (time_clusters.merged_time_clusters, "weighted_deaths", 9),
    ],
)
def test_time_clusters(spark, small_dir, tmp_path, job, measure, k):
    grid = (
        connect_duckdb(small_dir)
        .sql(DEATH_GRID)
        .df()
        .sort_values(["hour", "day_of_week"])
    )
    labelled = (
        job(spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values(["hour", "day_of_week"])
    )
    columns = ["hour", "day_of_week", measure]
    np.testing.assert_allclose(labelled[columns], grid[columns])
    assert_converged(
        grid[[*CYCLICAL_FEATURES, f"scaled_{measure}"]].to_numpy(), labelled.cluster, k
    )

    folder = tmp_path / job.__name__
    assert_clusters_exported(
        folder, labelled, columns, ["day_of_week", "hour"], descending=True
    )
    assert [int(row["k"]) for row in read_csv_rows(folder / "elbow")] == list(
        range(1, 15)
    )
    if "merged_cluster" in labelled:
        members = labelled.groupby("merged_cluster").cluster.agg(set).to_dict()
        assert members == {0: {0, 6}, 1: {1, 4}, 2: {2, 5, 7}, 3: {3}, 8: {8}}


@pytest.mark.parametrize(
    ("profiles", "clusters"),
    [
        (time_clusters.time_cluster_profiles, time_clusters.weighted_time_clusters),
        (hazards.hazard_cluster_profiles, hazards.hazard_clusters),
    ],
)
def test_profile_tables_match_exported_profiles(
    spark, tiny_dir, tmp_path, profiles, clusters
):
    clusters(spark, tiny_dir, str(tmp_path))
    exported = [
        (int(path.parent.name.removeprefix("cluster=")), measure, *statistics.values())
        for path in tmp_path.glob("*/profiles/*/*.json")
        for measure, statistics in json.loads(path.read_text()).items()
    ]
    profile_df = profiles(spark, tiny_dir).select(
        "cluster", "column_name", *PROFILE_KEYS.values()
    )
    assert exported
    assert_same_rows(profile_df.collect(), exported)


def test_time_cluster_elbow(spark, small_dir):
    grid = connect_duckdb(small_dir).sql(DEATH_GRID).df()
    curves = (
        time_clusters.time_cluster_elbow(spark, small_dir).toPandas().sort_values("k")
    )
    for name, feature in [
        ("weighted", "scaled_weighted_deaths"),
        ("raw", "scaled_deaths"),
    ]:
        curve = curves[curves.measure == name]
        points = grid[[*CYCLICAL_FEATURES, feature]]
        assert list(curve.k) == list(range(1, 15)) and set(curve.points) == {len(grid)}
        assert curve.inertia.iloc[0] == pytest.approx(
            points.var(ddof=0).sum() * len(points)
        )
        assert curve.inertia.is_monotonic_decreasing


def test_hazard_clusters_and_elbow_curve(spark, small_dir, tmp_path):
    result = hazards.hazard_clusters(spark, small_dir, str(tmp_path))
    population = connect_duckdb(small_dir).sql(
        f"SELECT * EXCLUDE (unprotected) FROM ({HAZARD_POPULATION})"
    )
    assert_same_rows(
        result.drop("unprotected", "cluster").collect(), population.fetchall()
    )
    cleaned = persons.clean(*load_tables(spark, small_dir, "person", "vehicle"))
    columns = ["accident_no", "person_id", "unprotected"]
    assert result.select(*columns).exceptAll(cleaned.select(*columns)).isEmpty()

    people = result.toPandas()
    labelled = people.dropna(subset="cluster")
    assert Counter(labelled.unprotected) == dict.fromkeys(
        [0, 1], people.unprotected.value_counts().min()
    )
    points = min_max_scale(labelled[["speed_zone", "unprotected"]])
    assert_converged(points, labelled.cluster, 4)
    assert_clusters_exported(
        tmp_path / "hazard_clusters", labelled, HAZARD_ATTRIBUTES, ["max_age"]
    )

    curve = hazards.hazard_cluster_elbow(spark, small_dir).toPandas()
    assert (
        set(curve.points) == {len(labelled)} and curve.inertia.is_monotonic_decreasing
    )
    assert curve.inertia[0] == pytest.approx(points.var(axis=0).sum() * len(points))


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_hazard_age_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = hazards.hazard_age_clusters(spark, data_dir)
    select_list = ", ".join(result.columns[:-1])
    sql = f"SELECT {select_list} FROM ({HAZARD_POPULATION}) WHERE unprotected < 2"
    assert_same_rows(
        result.drop("cluster").collect(), connect_duckdb(data_dir).sql(sql).fetchall()
    )
    people = result.toPandas()
    assert_converged(
        min_max_scale(people[["speed_zone", "max_age", "unprotected"]]),
        people.cluster,
        4,
    )


def test_crash_type_clusters(spark, small_dir, tmp_path):
    result = hazards.crash_type_clusters(spark, small_dir, str(tmp_path))
    fatal_crashes = connect_duckdb(small_dir).sql(
        f"SELECT accident_no, speed_zone, accident_type, {SEVERITY_INDEX} AS harm FROM accident"
        " WHERE severity = 1 AND speed_zone <= 130 AND accident_type + harm IS NOT NULL"
    )
    assert_same_rows(result.drop("cluster").collect(), fatal_crashes.fetchall())
    crashes = result.toPandas()
    attributes = result.columns[1:-1]
    assert_converged(min_max_scale(crashes[attributes]), crashes.cluster, 7)
    assert_clusters_exported(
        tmp_path / "crash_type_clusters", crashes, attributes, attributes
    )


def test_recovers_true_clusters_from_thousands_of_distinct_crashes(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_labels = rng.integers(0, 7, 6000)
    crashes = [
        {
            "accident_no": f"C{number}",
            "severity": 1,
            "speed_zone": 40 + 40 * (label % 3) + int(rng.integers(10)),
            "accident_type": 500 * (label // 3) + int(rng.integers(100)),
            "no_persons_killed": 0,
            "no_persons_inj_2": 0,
            "no_persons_inj_3": 100 * label + int(rng.integers(100)),
        }
        for number, label in enumerate(true_labels.tolist())
    ]
    labelled = hazards.crash_type_clusters(
        spark, make_data_dir(tmp_path, accident=crashes)
    ).toPandas()
    points = min_max_scale(labelled[["speed_zone", "accident_type", "severity_index"]])
    assert len(np.unique(points, axis=0)) > 5000
    assert_converged(points, labelled.cluster, 7)
    assert (
        len(set(zip(labelled.cluster, labelled.severity_index // 100, strict=True)))
        == 7
    )


def test_study_exports_each_clustering_at_elbow_k(spark, small_dir, tmp_path):
    summaries = elbow_cluster_study(spark, small_dir, str(tmp_path)).collect()
    studies = {row.study: row for row in summaries}
    grid = connect_duckdb(small_dir).sql(DEATH_GRID).df()
    people = (
        hazards.hazard_clusters(spark, small_dir).toPandas().dropna(subset="cluster")
    )
    crashes = hazards.crash_type_clusters(spark, small_dir).toPandas().iloc[:, 1:-1]
    study_inputs = {
        name: (
            grid[["hour", "day_of_week", measure]],
            grid[[*CYCLICAL_FEATURES, f"scaled_{measure}"]].values,
        )
        for name, measure in {"weighted": "weighted_deaths", "raw": "deaths"}.items()
    } | {
        "hazard": (
            people[[*HAZARD_ATTRIBUTES]],
            min_max_scale(people[["speed_zone", "unprotected"]]),
        ),
        "crash_type": (crashes, min_max_scale(crashes)),
    }
    sort_orders = {"hazard": (["max_age"], False), "crash_type": (list(crashes), False)}
    assert studies.keys() == study_inputs.keys()
    for name, (df, points) in study_inputs.items():
        _, count, inertias, k, centroids, sizes = studies[name]
        assert count == len(points) and inertias[0] == pytest.approx(
            points.var(0).sum() * count
        )
        chord_distances = np.linspace(inertias[0], inertias[-1], 14) - inertias
        assert k == len(centroids) == chord_distances.argmax() + 1
        assert_fixed_point(points, centroids, sizes, inertias[k - 1])

        folder = tmp_path / "elbow_cluster_study" / name
        labels = (
            ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).argmin(axis=1)
        )
        sort_order = sort_orders.get(name, (["day_of_week", "hour"], True))
        assert_clusters_exported(
            folder, df.assign(cluster=labels), list(df), *sort_order
        )
        assert [
            float(row["inertia"]) for row in read_csv_rows(folder / "elbow")
        ] == inertias


def test_per_study_overrides_apply_and_smaller_k_removes_stale_partitions(
    spark, tiny_dir, tmp_path
):
    def run(**overrides) -> dict:
        rows = elbow_cluster_study(
            spark, tiny_dir, str(tmp_path), **overrides
        ).collect()
        return {row.study: row for row in rows}

    first = run(k={"raw": 20})
    second = run(k={"raw": 2}, seed={"weighted": 7})
    assert (first["raw"].k, len(first["raw"].inertias), second["raw"].k) == (20, 14, 2)
    partition_dirs = tmp_path.glob("elbow_cluster_study/raw/*/cluster=*")
    assert Counter(path.name for path in partition_dirs) == {
        "cluster=0": 2,
        "cluster=1": 2,
    }
    assert first["weighted"].inertias != second["weighted"].inertias
    assert all(first[name] == second[name] for name in ("hazard", "crash_type"))
    with pytest.raises(ValueError, match="hazards"):
        run(k={"hazards": 3})


def test_single_point_yields_one_cluster_and_empty_studies_are_omitted(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path, accident=[complete_row("accident", accident_time=None)]
    )
    summaries = elbow_cluster_study(spark, data_dir, k={"crash_type": 5}).collect()
    assert summaries == [("crash_type", 1, [0.0] * 14, 1, [[0.0, 0.0, 0.0]], [1])]


def test_job_uses_explicit_k_or_elbow_method(spark, tiny_dir, tmp_path):
    merged = time_clusters.merged_time_clusters(
        spark, tiny_dir, merges={1: 0}, k=11, seed=5
    )
    assert {row[-2:] for row in merged.collect()} == {
        (n, 0 if n == 1 else n) for n in range(11)
    }

    labelled = hazards.crash_type_clusters(
        spark, tiny_dir, str(tmp_path), k=None
    ).toPandas()
    inertias = [
        float(row["inertia"])
        for row in read_csv_rows(tmp_path / "crash_type_clusters/elbow")
    ]
    chord_distances = np.linspace(inertias[0], inertias[-1], 14) - inertias
    assert labelled.cluster.nunique() == chord_distances.argmax() + 1
