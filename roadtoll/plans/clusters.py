"""Shared pipeline for the clustering jobs: fit k-means on scaled points and export the clusters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadtoll.concurrency import run_concurrently
from roadtoll.operators.clustering import (
    ELBOW_RANGE,
    Clustering,
    assign_nearest,
    find_elbow,
    select_best_clustering,
    elbow_table,
    fit_as_completed,
    fit_kmeans,
)
from roadtoll.operators.ordering import SortKeys
from roadtoll.sources.exports import write_clusters, write_report
from roadtoll.workspace import checkpoint


@dataclass(frozen=True)
class ClusteringResult:
    """The elbow ``curve``, the ``chosen`` clustering, and the rows ``labelled`` by it."""

    curve: dict[int, Clustering]
    chosen: Clustering
    labelled: DataFrame


@dataclass(frozen=True)
class ClusteringInput:
    """Input rows with scaled ``coordinates``, plus the ``columns`` and sort ``order`` for export.

    The rows are scanned multiple times. Rows with a null coordinate are not assigned a cluster.
    """

    rows: DataFrame
    coordinates: Sequence[str]
    columns: Sequence[str] = ()
    order: SortKeys = ()

    def elbow(self, seed: int) -> DataFrame:
        curve = fit_kmeans(self.rows, self.coordinates, ELBOW_RANGE, seed)
        return elbow_table(self.rows.sparkSession, curve)

    def clustered(self, k: int, seed: int) -> DataFrame:
        """Fit k-means and return the rows with ``cluster`` added and the coordinates dropped."""
        return self._labelled(fit_kmeans(self.rows, self.coordinates, [k], seed)[k])

    def publish(self, path: str, k: int | None, seed: int) -> ClusteringResult:
        """Write the elbow curve, labelled rows and cluster profiles.

        If ``k`` is None, it is chosen by the elbow method. Otherwise its clusters are exported as
        soon as that fit converges, concurrently with the remaining fits for the curve.
        """
        spark = self.rows.sparkSession
        k_values = {*ELBOW_RANGE} if k is None else {*ELBOW_RANGE, k}
        completed_fits = fit_as_completed(
            self.rows, self.coordinates, sorted(k_values), seed
        )
        fits_by_k: dict[int, Clustering] = {}

        def wait_for_fit(target_k: int) -> Clustering:
            while target_k not in fits_by_k:
                completed_k, restarts = next(completed_fits)
                fits_by_k[completed_k] = select_best_clustering(restarts)
            return fits_by_k[target_k]

        def get_curve() -> dict[int, Clustering]:
            return {n_clusters: wait_for_fit(n_clusters) for n_clusters in ELBOW_RANGE}

        def export_curve() -> None:
            write_report(elbow_table(spark, get_curve()), ["k"], f"{path}/elbow")

        def export_clusters() -> DataFrame:
            labelled = checkpoint(self._labelled(chosen))
            write_clusters(labelled, self.columns, self.order, path)
            return labelled

        chosen = wait_for_fit(find_elbow(get_curve()) if k is None else k)
        labelled, _ = run_concurrently(spark, [export_clusters, export_curve])
        return ClusteringResult(get_curve(), chosen, labelled)

    def _labelled(self, clustering: Clustering) -> DataFrame:
        assignments = assign_nearest(self.rows, self.coordinates, clustering.centres)
        return assignments.drop(*self.coordinates, "squared_distance")
