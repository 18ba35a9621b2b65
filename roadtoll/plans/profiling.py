"""Jobs that profile the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.functions import crash
from roadtoll.operators.frequencies import (
    cross_tabulate,
    compute_entropies,
    compute_value_frequencies,
)
from roadtoll.operators.profiles import approximate_cardinalities, approximate_medians
from roadtoll.operators.ranking import union_labelled
from roadtoll.sources.exports import round_for_export, write_profiles
from roadtoll.sources.schemas import CRASH_TABLES
from roadtoll.sources.tables import load_table
from roadtoll.workspace import resolve_output_folder

PERSON_CATEGORIES = (
    "sex",
    "age_group",
    "inj_level",
    "seating_position",
    "helmet_belt_worn",
    "road_user_type",
    "licence_state",
    "taken_hospital",
    "ejected_code",
)
CIRCUMSTANCE_COLUMNS = (
    "accident_type_desc",
    "road_geometry_desc",
    "day_week_desc",
    "light_condition",
    "speed_zone",
)
CRASH_MEASURES = (
    "speed_zone",
    "no_of_vehicles",
    "no_persons",
    "severity_index",
    "fatal_ratio",
)
VEHICLE_MEASURES = (
    "tare_weight",
    "vehicle_weight",
    "cubic_capacity",
    "vehicle_year_manuf",
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in the categorical person columns to reveal class imbalance and misspellings."""
    person = load_table(spark, data_dir, "person")
    counts = compute_value_frequencies(person, PERSON_CATEGORIES, {"all": F.lit(True)})
    return counts.withColumnsRenamed({"all_count": "occurrences", "all_share": "share"})


def compare_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the percentage distributions of circumstances in fatal crashes and all crashes."""
    populations = {"all": F.lit(True), "fatal": crash.is_fatal()}
    return compute_value_frequencies(
        load_table(spark, data_dir, "accident"), CIRCUMSTANCE_COLUMNS, populations
    ).select(
        "column_name",
        "value",
        "all_count",
        "fatal_count",
        *(
            (100 * F.col(f"{name}_share")).alias(f"{name}_percent")
            for name in populations
        ),
    )


def column_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardinality, smallest class size and entropy of each accident attribute."""
    attributes = load_table(spark, data_dir, "accident").drop("accident_no")
    return compute_entropies(attributes, attributes.columns)


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by movement code and severity, including zero-count combinations."""
    accident = load_table(spark, data_dir, "accident")
    return cross_tabulate(accident, "dca_code", "severity", "accidents")


def group_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact summary statistics of five rounded measures for each crash type.

    Writes one JSON profile per type under ``crash_type_profiles``.
    """
    measures = load_table(spark, data_dir, "accident").withColumns(
        {"severity_index": crash.severity_index(), "fatal_ratio": crash.fatal_ratio()}
    )
    path = f"{resolve_output_folder(spark, output_dir)}/crash_type_profiles"
    return write_profiles(
        round_for_export(measures), "accident_type", CRASH_MEASURES, path
    )


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median weight, engine size and year for each vehicle make in one pass."""
    vehicle = load_table(spark, data_dir, "vehicle")
    return approximate_medians(vehicle, "vehicle_make", VEHICLE_MEASURES)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column to distinguish categories from identifiers."""
    estimates = {
        name: approximate_cardinalities(load_table(spark, data_dir, name))
        for name in CRASH_TABLES
    }
    return union_labelled(estimates, "table_name")
