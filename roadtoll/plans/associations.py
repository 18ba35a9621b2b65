"""Jobs that measure the statistical association between crash circumstances and outcomes."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.concurrency import run_concurrently
from roadtoll.functions import crash
from roadtoll.operators.association import (
    chi_square,
    count_pairs,
    mutual_information,
    normalise_mutual_information,
)
from roadtoll.operators.copies import COPY
from roadtoll.operators.encoding import factorize
from roadtoll.operators.filtering import complete_cases
from roadtoll.operators.joins import join_parent
from roadtoll.operators.neighbours import neighbour_information
from roadtoll.records import vehicles
from roadtoll.records.balanced import (
    PERSON_ATTRIBUTES,
    build_balanced_person_sample,
    load_balanced_crashes,
)
from roadtoll.records.cleaning import Cleaning
from roadtoll.records.features import LABEL, build_unimputed_crash_variables
from roadtoll.sources.exports import write_report
from roadtoll.sources.tables import load_table, load_tables
from roadtoll.workspace import resolve_output_folder, checkpoint, stage

CRASH_PREDICTORS = (
    "at_intersection",
    "no_of_vehicles",
    "accident_type",
    "unprotected_ratio",
    "road_geometry",
)
CRASH_OUTCOMES = ("severity", LABEL, "fatal_ratio")

PERSON_PREDICTORS = (
    "sex",
    "age_group",
    "in_metal_box",
    "road_user_type",
    "unprotected",
)
PERSON_OUTCOMES = ("dead", "inj_level")

VEHICLE_PREDICTORS = (
    "vehicle_type",
    "vehicle_body_style",
    "vehicle_make",
    "vehicle_model",
    "vehicle_year_manuf",
)
VEHICLE_MEASUREMENTS = ("tare_weight", "cubic_capacity", "vehicle_year_manuf")

TESTED_CIRCUMSTANCES = (
    "at_intersection",
    "no_of_vehicles",
    "accident_type",
    "road_geometry",
    "light_condition",
    "speed_zone",
)
ACCIDENT_CATEGORIES = (
    "accident_type",
    "day_week_desc",
    "dca_code",
    "light_condition",
    "police_attend",
    "rma",
    "road_geometry",
    "severity",
    "speed_zone",
)


def mutual_information_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information between crash predictors and outcomes, unsampled and unimputed.

    Every distinct value is treated as a category. ``mi`` is in nats, and ``nmi`` normalises it to
    range from 0 for independent variables to 1 for variables that determine each other.
    """
    variables = build_unimputed_crash_variables(
        *load_tables(spark, data_dir, "accident", "person")
    )
    return _mutual_information_matrix(variables, CRASH_PREDICTORS, CRASH_OUTCOMES)


def accident_associations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Compute mutual information between crash predictors and outcomes on a balanced sample.

    The sample has equal numbers of lethal and non-lethal crashes. Writes the raw and normalised
    matrices under ``accident_associations``.
    """
    sample = load_balanced_crashes(spark, data_dir, cleaning)
    return publish_crash_associations(sample, resolve_output_folder(spark, output_dir))


def person_associations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Compute mutual information between person attributes and injuries on a balanced sample.

    The sample has equal numbers of fatalities and survivors. Writes the raw and normalised
    matrices under ``person_associations``.
    """
    cleaned_persons = cleaning.persons(spark, data_dir, PERSON_ATTRIBUTES)
    return publish_person_associations(
        cleaned_persons, resolve_output_folder(spark, output_dir)
    )


def vehicle_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information between vehicle attributes and whether an occupant died."""
    person, vehicle = load_tables(spark, data_dir, "person", "vehicle")
    outcomes = person.groupBy(*vehicles.VEHICLE_KEY).agg(
        F.max(crash.died()).alias("occupant_died")
    )
    occupied_vehicles = join_parent(
        vehicles.clean(vehicle), outcomes, vehicles.VEHICLE_KEY
    )
    pairs = [(name, "occupant_died") for name in VEHICLE_PREDICTORS]
    return mutual_information(count_pairs(occupied_vehicles, pairs)).select(
        F.col("x_name").alias("predictor"),
        "n",
        F.col("x_classes").alias("categories"),
        "mi",
        "nmi",
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each crash circumstance and lethality."""
    flagged = load_table(spark, data_dir, "accident").withColumns(
        {"at_intersection": crash.at_intersection(), LABEL: crash.is_lethal()}
    )
    tests = chi_square(
        count_pairs(flagged, [(name, LABEL) for name in TESTED_CIRCUMSTANCES])
    )
    return tests.select(
        F.col("x_name").alias("predictor"), "n", "degrees_of_freedom", "chi_square"
    )


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias-corrected Cramér's V for every pair of categorical accident attributes.

    A value near 1 indicates redundant attributes, so a model needs only one of the two.
    """
    pairs = list(combinations(ACCIDENT_CATEGORIES, 2))
    tests = chi_square(count_pairs(load_table(spark, data_dir, "accident"), pairs))
    return tests.withColumnsRenamed({"x_name": "column_a", "y_name": "column_b"}).drop(
        "degrees_of_freedom"
    )


def knn_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mutual information of vehicle measurements and speed zone with severity.

    Uses the k-nearest-neighbour estimator, which requires no binning.
    """
    accident, vehicle = load_tables(spark, data_dir, "accident", "vehicle")
    crash_vehicles = join_parent(
        vehicle.select("accident_no", *VEHICLE_MEASUREMENTS),
        accident.select("accident_no", "speed_zone", "severity"),
        ["accident_no"],
    )
    pairs = [(name, "severity") for name in (*VEHICLE_MEASUREMENTS, "speed_zone")]
    estimates = neighbour_information(count_pairs(crash_vehicles, pairs))
    return estimates.select(F.col("x_name").alias("feature"), "n", "mi")


def knn_accident_associations(
    spark: SparkSession, data_dir: str, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Compute ``accident_associations`` with the k-nearest-neighbour estimator on category codes.

    This avoids the count-based estimator's upward bias for predictors with many rare values.
    """
    sample = load_balanced_crashes(spark, data_dir, cleaning)
    return _knn_mutual_information_matrix(
        sample, ["accident_no"], CRASH_PREDICTORS, CRASH_OUTCOMES
    )


def knn_person_associations(
    spark: SparkSession, data_dir: str, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Compute ``person_associations`` with the k-nearest-neighbour estimator on category codes."""
    sample = build_balanced_person_sample(
        cleaning.persons(spark, data_dir, PERSON_ATTRIBUTES)
    )
    return _knn_mutual_information_matrix(
        sample, [COPY], PERSON_PREDICTORS, PERSON_OUTCOMES
    )


def publish_crash_associations(sample: DataFrame, folder: str) -> DataFrame:
    """Compute and write ``accident_associations`` from an already balanced sample."""
    path = f"{folder}/accident_associations"
    return _publish_matrices(sample, CRASH_PREDICTORS, CRASH_OUTCOMES, path)


def publish_person_associations(cleaned_persons: DataFrame, folder: str) -> DataFrame:
    """Compute and write ``person_associations`` from already cleaned person records."""
    sample = build_balanced_person_sample(cleaned_persons)
    path = f"{folder}/person_associations"
    return _publish_matrices(sample, PERSON_PREDICTORS, PERSON_OUTCOMES, path)


def _knn_mutual_information_matrix(
    sample: DataFrame,
    order_by: Sequence[str],
    predictors: Sequence[str],
    outcomes: Sequence[str],
) -> DataFrame:
    """Estimate k-nearest-neighbour mutual information for every predictor and outcome pair.

    ``nmi`` is normalised by the mean entropy in nats, and ``nmi_per_bit`` by that entropy in bits.
    """
    complete_rows = stage(
        complete_cases(sample.select(*order_by, *predictors, *outcomes))
    )
    encoded = factorize(complete_rows, {name: name for name in predictors}, order_by)
    contingency = count_pairs(encoded, list(product(predictors, outcomes)))
    entropies = mutual_information(contingency).select(
        "x_name", "y_name", "mean_entropy"
    )
    mi = F.col("mi")
    mean_entropy = F.col("mean_entropy")
    return (
        neighbour_information(contingency)
        .join(entropies, ["x_name", "y_name"])
        .select(
            F.col("x_name").alias("predictor"),
            F.col("y_name").alias("outcome"),
            F.col("n").alias("used_rows"),
            mi,
            normalise_mutual_information(mi, mean_entropy).alias("nmi"),
            normalise_mutual_information(mi, mean_entropy, per_bit=True).alias(
                "nmi_per_bit"
            ),
        )
    )


def _mutual_information_matrix(
    df: DataFrame, predictors: Sequence[str], outcomes: Sequence[str]
) -> DataFrame:
    """Compute mutual information for all pairs on the same complete cases, for comparability."""
    complete_rows = complete_cases(df.select(*predictors, *outcomes))
    return mutual_information(
        count_pairs(complete_rows, list(product(predictors, outcomes)))
    ).select(
        F.col("x_name").alias("predictor"),
        F.col("y_name").alias("outcome"),
        "n",
        "mi",
        "nmi",
    )


def _publish_matrices(
    sample: DataFrame, predictors: Sequence[str], outcomes: Sequence[str], path: str
) -> DataFrame:
    scores = checkpoint(
        _mutual_information_matrix(sample, predictors, outcomes).select(
            "predictor",
            "outcome",
            F.lit(sample.count()).cast("bigint").alias("sample_rows"),
            F.col("n").alias("used_rows"),
            "mi",
            "nmi",
        )
    )

    def write_matrix(metric: str) -> None:
        matrix = (
            scores.groupBy("predictor").pivot("outcome", list(outcomes)).max(metric)
        )
        write_report(matrix, ["predictor"], f"{path}/{metric}")

    run_concurrently(
        sample.sparkSession, [partial(write_matrix, "mi"), partial(write_matrix, "nmi")]
    )
    return scores
