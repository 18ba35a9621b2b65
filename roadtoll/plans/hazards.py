"""Jobs that cluster fatal crashes, and the drivers, riders and passengers in them.

The export jobs take the number of clusters as ``k``. With ``k=None`` they select it by the elbow
method. ``seed`` controls cluster initialisation and does not affect sampling.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import codes
from roadtoll.functions import crash
from roadtoll.functions.numeric import snap_to_zero
from roadtoll.operators.clustering import assign_nearest
from roadtoll.operators.copies import COPY, number_copies
from roadtoll.operators.joins import join_parent
from roadtoll.operators.profiles import describe_groups
from roadtoll.operators.sampling import balance_classes
from roadtoll.operators.scaling import scale_to_range
from roadtoll.plans.clusters import ClusteringInput
from roadtoll.records.cleaning import Cleaning
from roadtoll.records.features import HAZARD_ATTRIBUTES, motorists_in_fatal_crashes
from roadtoll.sources.tables import load_table, load_tables
from roadtoll.workspace import resolve_output_folder, stage

SEED = 1
HAZARD_CLUSTERS = 4
CRASH_TYPE_CLUSTERS = 7

SPEED_AND_PROTECTION = ("speed_zone", "unprotected")

# Centroids as (scaled speed zone, unprotected flag): low and high speed for each flag value.
DEFAULT_CENTRES = ((0.25, 0.0), (0.75, 0.0), (0.25, 1.0), (0.75, 1.0))

_PERSON_KEY = ("accident_no", "person_id")


def hazard_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers, riders and passengers in fatal crashes, without imputing protection.

    Excludes people of unknown sex or age and crashes without a valid speed limit. ``max_age`` is
    the upper bound of the person's age group.
    """
    accident, person = load_tables(spark, data_dir, "accident", "person")
    flagged = person.withColumn(
        "unprotected", crash.fill_unknown_flag(crash.unprotected_flag())
    )
    return motorists_in_fatal_crashes(accident, flagged)


def hazard_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: Cleaning = Cleaning(),
    k: int | None = HAZARD_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster people in fatal crashes by speed zone and protection, and export each cluster.

    Unprotected people are a small minority, so the classes are first balanced by undersampling.
    People outside the sample have a null cluster.

    Writes the clusters' rows and profiles, and the elbow curve, under ``hazard_clusters``.
    """
    population = cleaning.motorists(spark, data_dir)
    return publish_hazard_clusters(
        population, resolve_output_folder(spark, output_dir), k, seed
    )


def hazard_cluster_elbow(
    spark: SparkSession,
    data_dir: str,
    cleaning: Cleaning = Cleaning(),
    seed: int = SEED,
) -> DataFrame:
    """Compute the elbow curve for 1 to 14 clusters on the sample used by ``hazard_clusters``."""
    return build_balanced_points(cleaning.motorists(spark, data_dir)).elbow(seed)


def hazard_cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    cleaning: Cleaning = Cleaning(),
    k: int = HAZARD_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Summarise person attributes and crash severity for each cluster in ``hazard_clusters``."""
    labelled = build_balanced_points(cleaning.motorists(spark, data_dir)).clustered(
        k, seed
    )
    return describe_groups(labelled, "cluster", HAZARD_ATTRIBUTES)


def hazard_age_clusters(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("speed_zone", "max_age", "unprotected"),
    k: int = HAZARD_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster people in fatal crashes by speed zone, age and protection, without imputation."""
    known = hazard_population(spark, data_dir).filter(
        F.col("unprotected") != codes.UNKNOWN
    )
    return _build_scaled_points(
        known.select(*_PERSON_KEY, *attributes), attributes
    ).clustered(k, seed)


def crash_type_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int | None = CRASH_TYPE_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster fatal crashes by speed zone, crash type and severity index, and export each cluster.

    Writes the clusters' rows and profiles, and the elbow curve, under ``crash_type_clusters``.
    """
    accident = load_table(spark, data_dir, "accident")
    return publish_crash_type_clusters(
        accident, resolve_output_folder(spark, output_dir), k, seed
    )


def assign_clusters(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[Sequence[float]] = DEFAULT_CENTRES,
) -> DataFrame:
    """Assign each person with known protection to the nearest centroid in ``centres``.

    This applies clusters fitted on fatal crashes to all crashes. Each centroid is a speed zone
    scaled to [0, 1] and a protection flag.
    """
    accident, person = load_tables(spark, data_dir, "accident", "person")
    people = person.select(*_PERSON_KEY, crash.unprotected_flag().alias("unprotected"))
    speed_zones = accident.filter(crash.has_speed_limit()).select(
        "accident_no", "speed_zone"
    )
    joined = stage(
        join_parent(people.dropna(), speed_zones, ["accident_no"], key_source=person)
    )
    scaled = scale_to_range(joined, {"speed_zone": "scaled_speed_zone"})
    assigned = assign_nearest(
        scaled, ["scaled_speed_zone", "unprotected"], centres, tie_decimals=9
    )
    distance = snap_to_zero(F.col("squared_distance")).alias("squared_distance")
    return assigned.select(*_PERSON_KEY, *SPEED_AND_PROTECTION, "cluster", distance)


def publish_hazard_clusters(
    population: DataFrame,
    folder: str,
    k: int | None = HAZARD_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Run ``hazard_clusters`` on a population whose protection is already imputed."""
    published = build_balanced_points(population).publish(
        f"{folder}/hazard_clusters", k, seed
    )
    return published.labelled.drop(COPY)


def publish_crash_type_clusters(
    accidents: DataFrame,
    folder: str,
    k: int | None = CRASH_TYPE_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Run ``crash_type_clusters`` on the given accident DataFrame."""
    return (
        build_crash_points(accidents)
        .publish(f"{folder}/crash_type_clusters", k, seed)
        .labelled
    )


def build_balanced_points(population: DataFrame) -> ClusteringInput:
    """Build scaled speed and protection features, null for rows outside the balanced sample."""
    people = number_copies(population)
    feature_columns = _scaled_column_names(SPEED_AND_PROTECTION)
    flagged = stage(balance_classes(people, "unprotected", people.columns, SEED))
    sampled_features = (
        F.when(F.col("in_sample"), F.col(name)).alias(scaled_name)
        for name, scaled_name in zip(SPEED_AND_PROTECTION, feature_columns, strict=True)
    )
    scaled = scale_to_range(
        flagged.select(*people.columns, *sampled_features),
        {n: n for n in feature_columns},
    )
    sort_columns = ["max_age", *_PERSON_KEY, COPY]
    return ClusteringInput(scaled, feature_columns, HAZARD_ATTRIBUTES, sort_columns)


def build_crash_points(accidents: DataFrame) -> ClusteringInput:
    """Build clustering input from fatal crashes with a speed limit, type and severity index."""
    attributes = ("speed_zone", "accident_type", "severity_index")
    crashes = (
        accidents.filter(crash.is_fatal() & crash.has_speed_limit())
        .withColumn("severity_index", crash.severity_index())
        .select("accident_no", *attributes)
        .dropna()
    )
    return _build_scaled_points(crashes, attributes)


def _build_scaled_points(df: DataFrame, attributes: Sequence[str]) -> ClusteringInput:
    feature_columns = _scaled_column_names(attributes)
    scaled = scale_to_range(
        stage(df), dict(zip(attributes, feature_columns, strict=True))
    )
    return ClusteringInput(
        scaled, feature_columns, attributes, [*attributes, "accident_no"]
    )


def _scaled_column_names(attributes: Sequence[str]) -> list[str]:
    return [f"scaled_{name}" for name in attributes]
