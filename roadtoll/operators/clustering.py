"""Euclidean k-means implemented in pure Spark SQL.

Rows are first deduplicated into weighted points, which does not affect the result. A few rounds of
oversampling then select candidate centres (k-means||; Bahmani et al., VLDB 2012), which are used to
initialise every *run*, meaning one restart for one number of clusters. All runs are batched: each
Lloyd iteration is a single aggregation of the points against the centres of the runs that have not
yet converged. Only candidates and centres are collected to the driver.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions.numeric import finite, round_half_even
from roadtoll.functions.randomness import uniform_by_key
from roadtoll.operators.small_tables import create_literal_df
from roadtoll.workspace import checkpoint

ELBOW_RANGE = range(1, 15)
# Distances below the elbow curve's chord are rounded to this many decimals before comparison.
BEND_DECIMALS = 9

POINTS_PER_PARTITION = 20_000
RESTARTS = 10
MAX_ITERATIONS = 1000

SEEDING_ROUNDS = 3
# Each round samples this many candidates, or twice the largest k if that is greater.
CANDIDATES_PER_ROUND = 32
# Greedy k-means++ picks each initial centre as the best of this many sampled candidates.
DRAWS_PER_CENTRE = 4

# Centres are rounded to this many mantissa bits, because the lower bits depend on summation order.
_CENTRE_BITS = 40

Centres = list[list[float]]


class NotConvergedError(RuntimeError):
    """Raised when a run does not converge within the iteration limit."""


@dataclass(frozen=True)
class Clustering:
    """A k-means result: sorted centres, cluster sizes and inertia (sum of squared distances)."""

    centres: Centres
    sizes: list[int]
    inertia: float

    @property
    def rows(self) -> int:
        return sum(self.sizes)


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Iterable[int],
    seed: int,
    restarts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Run ``fit_restarts`` and return the first restart with the lowest inertia for each k."""
    fits_by_k = fit_restarts(
        df, features, cluster_counts, seed, restarts, max_iterations
    )
    return {k: select_best_clustering(fits) for k, fits in fits_by_k.items()}


def select_best_clustering(fits: Iterable[Clustering]) -> Clustering:
    """Return the first clustering with the lowest inertia, ignoring floating-point noise."""
    return min(fits, key=lambda fit: _round_mantissas(fit.inertia))


def fit_restarts(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Iterable[int],
    seed: int,
    restarts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, list[Clustering]]:
    """Run k-means to convergence ``restarts`` times for each k in ``cluster_counts``.

    Rows with a null or infinite feature are ignored. No cluster is left empty. A result has fewer
    than k clusters only if there are fewer than k distinct points, so empty input yields no
    clusters. Raises ``NotConvergedError`` if a run needs more than ``max_iterations``.
    """
    cluster_counts = list(cluster_counts)
    fits = dict(
        fit_as_completed(df, features, cluster_counts, seed, restarts, max_iterations)
    )
    return {k: fits[k] for k in cluster_counts}


def fit_as_completed(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Iterable[int],
    seed: int,
    restarts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> Iterator[tuple[int, list[Clustering]]]:
    """Yield each item of ``fit_restarts`` as soon as all of its restarts have converged.

    The remaining runs resume when the next item is requested, so a caller can start using the k it
    needs while another thread consumes the rest.
    """
    cluster_counts = list(cluster_counts)
    if min(cluster_counts, default=0) < 1 or restarts < 1:
        raise ValueError("There must be at least one cluster and one start.")
    points = _distinct_points(df, features)
    candidates = _oversample_candidates(
        points, max(CANDIDATES_PER_ROUND, 2 * max(cluster_counts)), seed
    )
    if not len(candidates):
        yield from ((k, [Clustering([], [], 0.0)] * restarts) for k in cluster_counts)
        return

    weights = _compute_candidate_weights(points, candidates)
    rngs = (
        np.random.default_rng([seed % 2**64, restart]) for restart in range(restarts)
    )
    inits = [_draw_start(candidates, weights, max(cluster_counts), rng) for rng in rngs]
    runs = {
        (k, i): sorted(init[:k]) for k in cluster_counts for i, init in enumerate(inits)
    }
    converged: dict[int, dict[int, Clustering]] = {k: {} for k in cluster_counts}
    for (k, restart), fit in _run_lloyd_iterations(
        points, runs, candidates, max_iterations
    ):
        converged[k][restart] = fit
        if len(converged[k]) == restarts:
            yield k, [converged[k][i] for i in range(restarts)]


def find_elbow(clusterings: Mapping[int, Clustering]) -> int:
    """Return the smallest k whose inertia is farthest below the chord between the curve's ends."""
    k_values = sorted(clusterings)
    inertias = np.array([clusterings[k].inertia for k in k_values])
    chord = np.interp(k_values, [k_values[0], k_values[-1]], inertias[[0, -1]])
    return k_values[np.round(chord - inertias, BEND_DECIMALS).argmax()]


def elbow_table(
    spark: SparkSession, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return the ``inertia`` for each ``k``. Once it levels off, more clusters add little."""
    rows = [
        (k, clustering.rows, clustering.inertia)
        for k, clustering in clusterings.items()
    ]
    table = create_literal_df(spark, rows, "k int, points bigint, inertia double")
    return table.filter(F.col("points") > 0)


def assign_nearest(
    df: DataFrame,
    features: Sequence[str],
    centres: Sequence[Sequence[float]],
    tie_decimals: int | None = None,
) -> DataFrame:
    """Add ``cluster``, the index of the nearest centre, and the ``squared_distance`` to it.

    Ties go to the lowest index. If ``tie_decimals`` is set, distances are rounded to that many
    decimal places before comparison.
    """
    if not centres:
        null = F.lit(None)
        return df.withColumns(
            {"cluster": null.cast("int"), "squared_distance": null.cast("double")}
        )
    feature_cols = ["`{}`".format(name.replace("`", "``")) for name in features]
    distances_sql = ", ".join(
        _squared_distance_sql(feature_cols, (f"double('{float(x)!r}')" for x in centre))
        for centre in centres
    )
    distances = [F.get("_distances", index) for index in range(len(centres))]
    sort_keys = F.array(
        *(
            distances
            if tie_decimals is None
            else (round_half_even(d, tie_decimals) for d in distances)
        )
    )
    return (
        # Wrapping the distances in explode evaluates them once, even if a later filter uses them.
        df.withColumn("_distances", F.expr(f"explode(array(array({distances_sql})))"))
        .withColumn(
            "cluster",
            (F.array_position(sort_keys, F.array_min(sort_keys)) - 1).cast("int"),
        )
        .withColumn("squared_distance", F.get("_distances", "cluster"))
        .drop("_distances")
    )


def _distinct_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Deduplicate the rows into points with columns ``x0``, ``x1``, ... and ``weight``.

    The partitioning and row order depend only on the data.
    """
    feature_cols = [f"x{i}" for i in range(len(features))]
    values = df.select(*(finite(F.col(name).cast("double")) for name in features)).toDF(
        *feature_cols
    )
    points = checkpoint(
        values.dropna().groupBy(*feature_cols).agg(F.count("*").alias("weight"))
    )
    num_partitions = points.count() // POINTS_PER_PARTITION + 1
    partitioned = points.repartition(
        num_partitions, *feature_cols
    ).sortWithinPartitions(*feature_cols)
    # Checkpointing drops partitioning metadata. Coalesce so that Spark can skip the shuffle when
    # there is a single partition.
    return checkpoint(partitioned).coalesce(num_partitions)


def _oversample_candidates(points: DataFrame, per_round: int, seed: int) -> np.ndarray:
    """Sample points in proportion to weight times squared distance from earlier candidates.

    Each point gets an exponentially distributed sort key, so a round is a plain top-k. Sampling is
    without replacement, so a round with too few results means every point is already a candidate.
    """
    feature_cols, candidates = points.columns[:-1], []
    for round_index in range(SEEDING_ROUNDS):
        rate = F.col("weight") * (F.col("nearest.distance") if candidates else 1)
        sort_key = F.try_divide(
            -F.log1p(-uniform_by_key(feature_cols, seed, f"k-means {round_index}")),
            rate,
        )
        keyed = _with_nearest_candidate(points, candidates).select(
            sort_key.alias("wait"), *feature_cols
        )
        sampled = keyed.orderBy(F.asc_nulls_last("wait"), *feature_cols).take(per_round)
        candidates += [point for sort_key, *point in sampled if sort_key is not None]
        if len(candidates) < (round_index + 1) * per_round:
            break
    return np.array(candidates)


def _compute_candidate_weights(points: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Count the input rows nearest to each candidate."""
    labelled = _with_nearest_candidate(points, candidates.tolist())
    counts = dict(labelled.groupBy("nearest.label").sum("weight").collect())
    return np.array([counts.get(label, 0) for label in range(len(candidates))])


def _with_nearest_candidate(points: DataFrame, candidates: Centres) -> DataFrame:
    feature_cols = points.columns[:-1]
    distance = _squared_distance_sql(
        feature_cols, _array_elements_sql("at", 0, len(feature_cols))
    )
    nearest = f"array_min(transform(pool, (at, label) -> struct({distance} AS distance, label)))"
    return points.withColumn("pool", _nested_array_literal(candidates)).withColumn(
        "nearest", F.expr(nearest)
    )


def _draw_start(
    candidates: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> Centres:
    """Choose initial centres from the weighted candidates using greedy k-means++.

    The first k centres are a valid initialisation for k clusters.
    """
    distances = _pairwise_squared_distances(candidates, candidates)
    chosen = [rng.choice(len(candidates), p=weights / weights.sum())]
    while (
        len(chosen) < count and (costs := weights * distances[chosen].min(axis=0)).any()
    ):
        trials = rng.choice(len(candidates), DRAWS_PER_CENTRE, p=costs / costs.sum())
        chosen.append(
            trials[np.minimum(costs, weights * distances[trials]).sum(axis=1).argmin()]
        )
    return candidates[chosen].tolist()


def _run_lloyd_iterations(
    points: DataFrame,
    active_runs: dict[tuple, Centres],
    candidates: np.ndarray,
    max_iterations: int,
) -> Iterator[tuple[tuple, Clustering]]:
    """Run Lloyd's algorithm, yielding each run once its centres equal their cluster means."""
    fits: dict[tuple, Clustering] = {}
    width = max(map(len, active_runs.values()))
    aggregate_clusters = _make_lloyd_step(points, width)
    for _ in range(max_iterations):
        runs, active_runs = active_runs, {}
        totals = np.zeros((len(runs), width, 2 + candidates.shape[1]))
        for run_index, label, sums in aggregate_clusters(list(runs.values())).collect():
            totals[run_index, label] = sums
        for (run, centres), sums in zip(runs.items(), totals, strict=True):
            sizes = sums[: len(centres), 0].astype(int)
            inertia = math.fsum(sums[:, 1])
            # A real update always lowers the inertia, so this one was only rounding error.
            if run in fits and inertia >= fits[run].inertia and all(fits[run].sizes):
                continue
            fits[run] = Clustering(centres, sizes.tolist(), inertia)
            non_empty = sums[np.flatnonzero(sizes)]
            new_centres = _reseed_empty_clusters(
                _round_mantissas(non_empty[:, 2:] / non_empty[:, :1]),
                len(centres),
                candidates,
            )
            if inertia and new_centres != centres:
                active_runs[run] = new_centres
        yield from ((run, fits[run]) for run in runs if run not in active_runs)
        if not active_runs:
            return
    raise NotConvergedError(
        f"{len(active_runs)} runs still move after {max_iterations} iterations."
    )


def _make_lloyd_step(
    points: DataFrame, width: int
) -> Callable[[Sequence[Centres]], DataFrame]:
    """Build a function that sums row counts, inertia and coordinates per ``run`` and ``label``.

    The centres enter the plan as data, so all iterations share the same expressions and generated
    code. A run with fewer than ``width`` centres is padded with its last centre. Ties go to the
    lowest label, so no points are assigned to the padding.
    """
    feature_cols = points.columns[:-1]
    labels = range(width)
    distance_exprs = (
        _squared_distance_sql(
            feature_cols,
            _array_elements_sql("at", label * len(feature_cols), len(feature_cols)),
        )
        for label in labels
    )
    sum_exprs = (
        f"sum(weight * {term})" for term in (1, "array_min(distances)", *feature_cols)
    )
    all_cols = F.col("*")
    distances = F.expr(f"array({', '.join(distance_exprs)}) AS distances")
    keys = F.col("run"), F.expr(
        "array_position(distances, array_min(distances)) - 1 AS label"
    )
    sums = F.expr(f"array({', '.join(sum_exprs)}) AS sums")

    def aggregate_clusters(runs: Sequence[Centres]) -> DataFrame:
        flat_centres = [
            [x for label in labels for x in run[min(label, len(run) - 1)]]
            for run in runs
        ]
        exploded = points.select(
            all_cols,
            F.posexplode(_nested_array_literal(flat_centres)).alias("run", "at"),
        )
        return exploded.select(all_cols, distances).groupBy(*keys).agg(sums)

    return aggregate_clusters


def _reseed_empty_clusters(
    means: np.ndarray, count: int, candidates: np.ndarray
) -> Centres:
    """Return the next centres, reinitialising each empty cluster at the farthest candidate."""
    while len(means) < count:
        means = np.vstack(
            [
                means,
                candidates[
                    _pairwise_squared_distances(means, candidates).min(axis=0).argmax()
                ],
            ]
        )
    # Sort the centres into their final order so that ties break as they do in ``assign_nearest``.
    return sorted(means.tolist())


def _squared_distance_sql(columns: Sequence[str], coordinates: Iterable[str]) -> str:
    """Build the SQL for the squared distance between two points given as SQL expressions."""
    diffs = (
        f"({column} - {coord})"
        for column, coord in zip(columns, coordinates, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _array_elements_sql(array: str, start: int, count: int) -> list[str]:
    return [f"get({array}, {index})" for index in range(start, start + count)]


def _nested_array_literal(values: Centres) -> Column:
    """Build a nested array literal from JSON, which avoids one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<array<double>>")


def _pairwise_squared_distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return sum((a[:, None] - b) ** 2 for a, b in zip(some.T, others.T, strict=True))


def _round_mantissas(values: np.ndarray | float) -> np.ndarray:
    mantissas, exponents = np.frexp(values)
    return np.ldexp(
        np.rint(np.ldexp(mantissas, _CENTRE_BITS)), exponents - _CENTRE_BITS
    )
