"""Jobs that cluster the 168 hours of the week by time and death count.

Hour of day and day of week are cyclically encoded, so that Saturday night is adjacent to Sunday
morning. The death count is a fifth feature, scaled to the same range.

The export jobs take the number of clusters as ``k``. With ``k=None`` they select it using the
elbow method.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.concurrency import run_concurrently
from roadtoll.functions.recoding import cyclic_encode, recode
from roadtoll.operators.profiles import describe_groups
from roadtoll.operators.ranking import union_labelled
from roadtoll.operators.scaling import scale_to_range
from roadtoll.plans.clusters import ClusteringInput
from roadtoll.records.accidents import count_by_hour_of_week, with_weighted_deaths
from roadtoll.sources.exports import round_for_export
from roadtoll.sources.tables import load_table
from roadtoll.workspace import resolve_output_folder, checkpoint

WEIGHTED_CLUSTERS = 9
UNWEIGHTED_CLUSTERS = 3
SEED = 120
MERGED_SEED = 100

# Maps each of the nine clusters to a merged group, identified by its lowest cluster ID.
CLUSTER_MERGES = {0: 0, 1: 1, 2: 2, 3: 3, 4: 1, 5: 2, 6: 0, 7: 2, 8: 8}


def death_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and inverse-frequency-weighted deaths by hour of the week.

    ``weighted_deaths`` normalises deaths by the crash counts for the weekday and the hour of day,
    so that an hour does not rank highly on crash volume alone.
    """
    return build_hour_of_week_grid(load_table(spark, data_dir, "accident"))


def time_cluster_elbow(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute elbow curves over 1 to 14 hour-of-week clusters, for weighted and raw deaths."""
    grid = death_grid(spark, data_dir)
    measures = {"weighted": "weighted_deaths", "raw": "deaths"}
    tasks = (
        partial(build_hour_points(grid, measure).elbow, seed)
        for measure in measures.values()
    )
    return union_labelled(
        dict(zip(measures, run_concurrently(spark, tasks), strict=True)), "measure"
    )


def weighted_time_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = WEIGHTED_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Group the hours of the week into ``k`` clusters by weighted deaths, and export each.

    Writes the clusters' rows and profiles, and the elbow curve, under ``weighted_time_clusters``.
    """
    return publish_weighted_clusters(
        death_grid(spark, data_dir), resolve_output_folder(spark, output_dir), k, seed
    )


def unweighted_time_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = UNWEIGHTED_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Group the hours of the week into ``k`` clusters by raw deaths, and export each.

    Writes the clusters' rows and profiles, and the elbow curve, under ``unweighted_time_clusters``.
    """
    folder = resolve_output_folder(spark, output_dir)
    return publish_unweighted_clusters(death_grid(spark, data_dir), folder, k, seed)


def merged_time_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    merges: Mapping[int, int] = CLUSTER_MERGES,
    k: int | None = WEIGHTED_CLUSTERS,
    seed: int = MERGED_SEED,
) -> DataFrame:
    """Fit and export ``k`` clusters by weighted deaths, then merge them into fewer groups.

    ``merges`` is chosen manually after inspecting the clusters. Unmapped clusters keep their own
    ID. Writes the clusters' rows and profiles, and the elbow curve, under
    ``merged_time_clusters``.
    """
    folder = resolve_output_folder(spark, output_dir)
    return publish_merged_clusters(death_grid(spark, data_dir), folder, merges, k, seed)


def time_cluster_profiles(
    spark: SparkSession, data_dir: str, k: int = WEIGHTED_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Compute summary statistics of hour, weekday and weighted deaths for each weighted cluster."""
    points = build_hour_points(death_grid(spark, data_dir), "weighted_deaths")
    labelled = round_for_export(points.clustered(k, seed))
    return describe_groups(labelled, "cluster", points.columns)


def build_hour_of_week_grid(accidents: DataFrame) -> DataFrame:
    """Return death counts and clustering features for each hour of the week with a fatal crash."""
    # There are at most 200 rows, so coalesce to one partition to avoid downstream shuffles.
    counts = checkpoint(count_by_hour_of_week(accidents)).coalesce(1)
    fatal_hours = with_weighted_deaths(counts).filter(F.col("fatal_accidents") > 0)
    encoded = fatal_hours.drop("accidents").withColumns(
        {
            **cyclic_encode(F.col("day_of_week"), 7, "day"),
            **cyclic_encode(F.col("hour"), 24, "hour"),
        }
    )
    scaled_names = {
        measure: f"scaled_{measure}" for measure in ("deaths", "weighted_deaths")
    }
    return scale_to_range(
        checkpoint(encoded).coalesce(1), scaled_names, low=-1.0, high=1.0
    )


def build_hour_points(grid: DataFrame, measure: str) -> ClusteringInput:
    """Build clustering input from cyclic time features and ``deaths`` or ``weighted_deaths``."""
    feature_columns = [
        "day_sin",
        "day_cos",
        "hour_sin",
        "hour_cos",
        f"scaled_{measure}",
    ]
    columns = ["hour", "day_of_week", measure]
    sort_order = [F.desc("day_of_week"), F.desc("hour")]
    return ClusteringInput(
        grid.select(*columns, *feature_columns), feature_columns, columns, sort_order
    )


def publish_weighted_clusters(
    grid: DataFrame, folder: str, k: int | None = WEIGHTED_CLUSTERS, seed: int = SEED
) -> DataFrame:
    path = f"{folder}/weighted_time_clusters"
    return build_hour_points(grid, "weighted_deaths").publish(path, k, seed).labelled


def publish_unweighted_clusters(
    grid: DataFrame, folder: str, k: int | None = UNWEIGHTED_CLUSTERS, seed: int = SEED
) -> DataFrame:
    path = f"{folder}/unweighted_time_clusters"
    return build_hour_points(grid, "deaths").publish(path, k, seed).labelled


def publish_merged_clusters(
    grid: DataFrame,
    folder: str,
    merges: Mapping[int, int] = CLUSTER_MERGES,
    k: int | None = WEIGHTED_CLUSTERS,
    seed: int = MERGED_SEED,
) -> DataFrame:
    path = f"{folder}/merged_time_clusters"
    labelled = (
        build_hour_points(grid, "weighted_deaths").publish(path, k, seed).labelled
    )
    return labelled.withColumn("merged_cluster", recode(F.col("cluster"), merges))
