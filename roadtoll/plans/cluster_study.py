"""Job that runs every clustering study end to end, from elbow curve to cluster export."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadtoll.concurrency import run_concurrently
from roadtoll.operators.small_tables import create_literal_df
from roadtoll.plans import hazards, time_clusters
from roadtoll.records.cleaning import Cleaning
from roadtoll.workspace import resolve_output_folder

STUDIES = ("weighted", "raw", "hazard", "crash_type")
SEED = 1

_SUMMARY_COLUMNS = (
    "study string, points bigint, inertias array<double>, k int, centres array<array<double>>,"
    " sizes array<bigint>"
)


def elbow_cluster_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: Mapping[str, int] | None = None,
    seed: Mapping[str, int] | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Cluster hours, people and crashes with k-means, choosing each k by the elbow method.

    The ``STUDIES`` cover the hours of the week by weighted and by raw deaths, the people in
    ``hazard_clusters`` and the crashes in ``crash_type_clusters``. ``k`` and ``seed`` are optional
    overrides keyed by study name. Returns one row per non-empty study, with its ``inertias`` for 1
    to 14 clusters and the ``centres`` and ``sizes`` of the selected clustering.

    Writes each study's elbow curve, labelled rows and profiles under ``elbow_cluster_study``.
    """
    k, seed = k or {}, seed or {}
    if unknown := {*k, *seed} - {*STUDIES}:
        raise ValueError(f"The studies are {STUDIES}, not {sorted(unknown)}.")
    path = f"{resolve_output_folder(spark, output_dir)}/elbow_cluster_study"
    accidents = cleaning.accidents(spark, data_dir)
    grid = time_clusters.build_hour_of_week_grid(accidents)
    input_builders = {
        "weighted": lambda: time_clusters.build_hour_points(grid, "weighted_deaths"),
        "raw": lambda: time_clusters.build_hour_points(grid, "deaths"),
        "hazard": lambda: hazards.build_balanced_points(
            cleaning.motorists(spark, data_dir)
        ),
        "crash_type": lambda: hazards.build_crash_points(accidents),
    }

    def run_study(study: str) -> tuple:
        result = input_builders[study]().publish(
            f"{path}/{study}", k.get(study), seed.get(study, SEED)
        )
        chosen = result.chosen
        inertias = [fit.inertia for fit in result.curve.values()]
        return (
            study,
            chosen.rows,
            inertias,
            len(chosen.centres),
            chosen.centres,
            chosen.sizes,
        )

    summaries = run_concurrently(
        spark, (partial(run_study, study) for study in STUDIES)
    )
    return create_literal_df(spark, summaries, _SUMMARY_COLUMNS).filter("points > 0")
